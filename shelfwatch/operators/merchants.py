"""Comparisons between merchants, and between suppliers, on like-for-like products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, median, rank, rint

from shelfwatch.functions.numbers import (
    SIGNIFICANT_DECIMALS,
    pct_change,
    round_half_even,
)
from shelfwatch.functions.text import UNKNOWN_NAME
from shelfwatch.operators.calendar import BASELINE_WEEKS, observed_calendar
from shelfwatch.operators.growth import baseline_growth
from shelfwatch.operators.medians import exact_median
from shelfwatch.operators.observations import (
    dated_observations,
    days_of_weeks,
    filter_by_dates,
    filter_positive_prices,
    priced_offers,
)
from shelfwatch.operators.offers import weekly_offer_prices
from shelfwatch.operators.series import WeeklySeries, weekly_medians

PRODUCT_WEEK_KEYS = ("product_id", "week_start")


def _merchant_prices(observations: DataFrame) -> DataFrame:
    """Return one row per product, week and known merchant. `level` is the scaled, rounded price used to detect ties."""
    prices = weekly_offer_prices(
        priced_offers(observations).filter(col("merchant") != UNKNOWN_NAME),
        PRODUCT_WEEK_KEYS,
    )
    return prices.withColumn(
        "level", rint(col("median_price") * 10**SIGNIFICANT_DECIMALS)
    )


def product_price_spread(observations: DataFrame) -> DataFrame:
    """Return the cheapest and most expensive merchants and their price spread per product-week with 2+ merchants."""
    return (
        _merchant_prices(observations)
        .groupBy(*PRODUCT_WEEK_KEYS)
        .agg(
            count("*").alias("merchant_count"),
            F.min("median_price").alias("min_price"),
            F.max("median_price").alias("max_price"),
            expr("min(struct(level, merchant)).merchant AS cheapest_merchant"),
            expr("min(struct(-level, merchant)).merchant AS dearest_merchant"),
        )
        .filter("merchant_count >= 2")
        .withColumn(
            "spread_pct", round_half_even(pct_change("max_price", "min_price"), 1)
        )
    )


def merchant_price_levels(observations: DataFrame) -> DataFrame:
    """Return each merchant's weekly median price-to-market ratio, as a percentage, and how often it is cheapest.

    Only products with at least two merchants are included. The market price is the median of the merchants' prices,
    and all merchants tied for the lowest price count as cheapest.
    """
    product_week_window = Window.partitionBy(*PRODUCT_WEEK_KEYS)
    ratios = (
        _merchant_prices(observations)
        .withColumns(
            {
                "merchant_count": count("*").over(product_week_window),
                "ratio": col("median_price")
                / median("median_price").over(product_week_window),
                "is_cheapest": col("level") == F.min("level").over(product_week_window),
            }
        )
        .filter("merchant_count >= 2")
    )
    medians = exact_median(
        ratios,
        ["merchant", "week_start"],
        "ratio",
        {"cheapest_count": expr("int(is_cheapest)")},
    )
    return medians.selectExpr(
        "merchant",
        "week_start",
        "observation_count AS product_count",
        "100 * median_ratio AS price_level",
        "cheapest_count",
    )


def merchant_inflation(
    observations: DataFrame, baseline_weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Rank merchants within each category by their price increase since the baseline period.

    Medians are computed only for the baseline weeks and the last week; the scan skips the weeks in between.
    """
    keys = ("category", "merchant")
    valid_df = observations.filter("merchant IS NOT NULL")
    calendar = observed_calendar(valid_df, baseline_weeks=baseline_weeks)
    weekly_df = weekly_medians(
        filter_by_dates(
            valid_df, days_of_weeks(calendar.baseline_mondays + calendar.mondays[-1:])
        ),
        keys,
    )
    rank_window = Window.partitionBy("category").orderBy(desc("pct_from_baseline"))
    return (
        baseline_growth(WeeklySeries(weekly_df, keys, calendar))
        .filter("pct_from_baseline IS NOT NULL")
        .select(
            *keys,
            "baseline",
            "last_median",
            "pct_from_baseline",
            rank().over(rank_window).alias("rank"),
        )
    )


def supplier_changes(
    observations: DataFrame, from_year: int = 2025, to_year: int = 2026
) -> DataFrame:
    """Summarize each supplier's changes in yearly median price, for the products it sold in both years."""
    product_keys = ("supplier_code", "product_id")
    year_filter = " OR ".join(
        f"price_date BETWEEN DATE '{y}-01-01' AND DATE '{y}-12-31'"
        for y in (from_year, to_year)
    )
    prices = dated_observations(
        filter_positive_prices(observations, product_keys).filter(year_filter)
    )
    changes = (
        exact_median(prices, [*product_keys, "year"], cluster_by=product_keys)
        .groupBy(*product_keys)
        .agg(
            expr(f"max(IF(year = {from_year}, median_price, NULL)) AS earlier"),
            expr(f"max(IF(year = {to_year}, median_price, NULL)) AS later"),
        )
        .filter("earlier IS NOT NULL AND later IS NOT NULL")
        .withColumn("change", pct_change("later", "earlier"))
    )
    rounded_change = round_half_even("change", 1)
    directions = {
        "increase": rounded_change > 0,
        "decrease": rounded_change < 0,
        "unchanged": rounded_change == 0,
    }
    direction_flags = {
        name: condition.cast("int") for name, condition in directions.items()
    }
    return exact_median(changes, ["supplier_code"], "change", direction_flags).select(
        "supplier_code",
        col("observation_count").alias("product_count"),
        *direction_flags,
        round_half_even("median_change", 1).alias("median_pct_change"),
    )
