"""Key definitions and common filters for price observations."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, year

from shelfwatch.functions.columns import alias_columns
from shelfwatch.functions.dates import date_literal, week_start
from shelfwatch.functions.numbers import finite_or_null
from shelfwatch.functions.text import leaf_category
from shelfwatch.operators.frames import derive_once

CATEGORY_KEYS = ("category",)
OFFER_KEYS = ("product_id", "merchant")

# Deduplication key. It includes the price, so a corrected price counts as a new observation.
OBSERVATION_KEYS = ("product_id", "merchant", "price_date", "category_name", "price")

# Sort order for stored and exported observations.
STORAGE_ORDER = ("price_date", "category_name", "product_id", "merchant")


def with_category(df: DataFrame) -> DataFrame:
    """Add `category`, the leaf of the `category_name` path."""
    return derive_once(df, "category", leaf_category("category_name"))


def with_finite_prices(observations: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return observations.withColumn("price", finite_or_null("price"))


def dated_observations(observations: DataFrame) -> DataFrame:
    """Drop rows with a null date, add `week_start`, `month_start` and `year`, and set non-finite prices to null."""
    period_cols = {
        "week_start": week_start("price_date"),
        "month_start": trunc("price_date", "month"),
        "year": year("price_date"),
    }
    return observations.filter("price_date IS NOT NULL").withColumns(
        {"price": finite_or_null("price"), **period_cols}
    )


def categorised_observations(observations: DataFrame) -> DataFrame:
    """Return observations with a date and a category. Null-price rows are kept because they extend the calendar."""
    return with_category(
        dated_observations(observations.filter("category_name IS NOT NULL"))
    ).filter("category IS NOT NULL")


def pre_aggregate(
    observations: DataFrame, keys: Sequence[str], *columns: str, **aggregates: Column
) -> DataFrame:
    """Compute partial aggregates by `keys` and `columns`, excluding rows with a null date or key.

    For the `category` key, rows are grouped by the full path and the leaf is derived afterwards, so paths are parsed
    once per group instead of once per row. Paths that share a leaf remain separate rows for the caller to combine.
    """
    source_keys = ["category_name" if key == "category" else key for key in keys]
    partial_aggs = (
        dated_observations(observations)
        .filter(" AND ".join(f"{key} IS NOT NULL" for key in source_keys) or "true")
        .groupBy(*source_keys, *columns)
        .agg(*alias_columns(aggregates))
    )
    if "category" not in keys:
        return partial_aggs
    return (
        with_category(partial_aggs).filter("category IS NOT NULL").drop("category_name")
    )


def count_prices(
    observations: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Count occurrences of each price by `keys` and `columns`, as input for `median_from_counts`."""
    return pre_aggregate(observations, keys, *columns, "price", weight=count("price"))


def filter_positive_prices(
    df: DataFrame, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep rows with a finite, positive price and no nulls in `required_cols`."""
    conditions = [
        "price > 0",
        "price < double('inf')",
        *(f"{name} IS NOT NULL" for name in required_cols),
    ]
    return df.filter(" AND ".join(conditions))


def priced_offers(observations: DataFrame) -> DataFrame:
    """Return dated observations with a finite, positive price and a non-null product and merchant."""
    return dated_observations(filter_positive_prices(observations, OFFER_KEYS))


def filter_until(observations: DataFrame, cutoff: date) -> DataFrame:
    """Keep observations dated on or before `cutoff`."""
    return observations.filter(col("price_date") <= date_literal(cutoff))


def days_of_weeks(week_starts: Iterable[date]) -> list[date]:
    """Return every date in the weeks starting on the given Mondays."""
    return [
        monday + timedelta(days=n)
        for monday in week_starts
        for n in range(min(7, (date.max - monday).days + 1))
    ]


def filter_by_dates(observations: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Keep observations on the given dates, using range predicates that can be pushed down to the Parquet scan."""
    date_ranges: list[list[date]] = []
    for day in sorted(set(dates)):
        if date_ranges and (day - date_ranges[-1][1]).days == 1:
            date_ranges[-1][1] = day
        else:
            date_ranges.append([day, day])
    conditions = [
        f"(price_date >= DATE '{start}' AND price_date <= DATE '{end}')"
        for start, end in date_ranges
    ]
    return observations.filter(" OR ".join(conditions) or "false")


def latest_date(
    observations: DataFrame, lower_bound: date | None = None
) -> date | None:
    """Return the latest price date across all rows, regardless of category or price.

    Pass a known, inclusive `lower_bound` to let the Parquet scan skip earlier data.
    """
    if lower_bound:
        observations = observations.filter(
            col("price_date") >= date_literal(lower_bound)
        )
    return observations.agg(F.max("price_date")).first()[0]
