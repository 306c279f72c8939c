"""Select a representative product per category and compute the cost of the resulting basket."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from shelfwatch.functions.dates import date_literal
from shelfwatch.functions.numbers import round_for_comparison
from shelfwatch.operators.calendar import observed_calendar
from shelfwatch.operators.frames import join_lookup
from shelfwatch.operators.medians import median_from_counts
from shelfwatch.operators.observations import (
    CATEGORY_KEYS,
    categorised_observations,
    count_prices,
    filter_until,
)
from shelfwatch.operators.series import WeeklySeries, fill_forward, weekly_medians
from shelfwatch.session import materialize

# Inclusive end date of the period used to select representative products.
BASELINE_CUTOFF = date(2024, 12, 22)

# Sort columns for ranking candidate observations, in priority order. Nulls sort last.
RANKING_ORDER = (
    "dist",
    "price_date",
    "product_id",
    "merchant",
    "price",
    "product_name",
)


def cutoff_medians(
    observations: DataFrame, cutoff: date = BASELINE_CUTOFF
) -> DataFrame:
    """Compute `category_median`, each category's median raw price on or before `cutoff`."""
    medians = median_from_counts(
        count_prices(filter_until(observations, cutoff), CATEGORY_KEYS), CATEGORY_KEYS
    )
    return medians.selectExpr("category", "median_price AS category_median")


def distance_to_median(
    observations: DataFrame, cutoff: date = BASELINE_CUTOFF
) -> DataFrame:
    """Return categorised observations up to `cutoff` with `category_median` and the absolute deviation from it, `dist`."""
    with_medians = join_lookup(
        categorised_observations(filter_until(observations, cutoff)),
        cutoff_medians(observations, cutoff),
        CATEGORY_KEYS,
    )
    return with_medians.withColumn(
        "dist", round_for_comparison(expr("abs(price - category_median)"))
    )


def representative_products(
    observations: DataFrame, cutoff: date = BASELINE_CUTOFF
) -> DataFrame:
    """Select the product priced closest to each category's median, using observations up to `cutoff`."""
    sort_keys_sql = ", ".join(f"{name} IS NULL, {name}" for name in RANKING_ORDER)
    return (
        distance_to_median(observations, cutoff)
        .filter("price IS NOT NULL")
        .groupBy("category")
        .agg(expr(f"min(struct({sort_keys_sql}, category_median)) AS best"))
        .select(
            "category",
            "best.product_id",
            "best.product_name",
            "best.price",
            "best.category_median",
        )
    )


def representative_basket_cost(
    observations: DataFrame, cutoff: date = BASELINE_CUTOFF
) -> DataFrame:
    """Compute the weekly cost of a basket with one of each representative product, starting in the week of `cutoff`.

    Each product is priced at its weekly median across all merchants, forward-filled for weeks with no price.
    `cost_index` is 100 in the first week.
    """
    basket = representative_products(observations, cutoff).select("product_id")
    weekly_prices = weekly_medians(
        join_lookup(observations, basket, ["product_id"], "left_semi"), ["product_id"]
    )
    series = WeeklySeries(
        weekly_prices, ("product_id",), observed_calendar(observations, keys=())
    )

    base_week = date_literal(cutoff - timedelta(days=cutoff.weekday()))
    weekly_costs = materialize(
        fill_forward(series)
        .filter(col("week_start") >= base_week)
        .groupBy("week_start")
        .agg(
            count("*").alias("product_count"),
            count("median_price").alias("observed_count"),
            F.sum("filled_median").alias("basket_cost"),
        )
    )
    base_cost = (
        weekly_costs.filter(col("week_start") == base_week)
        .select("basket_cost")
        .scalar()
    )
    return weekly_costs.withColumn(
        "cost_index", try_divide(col("basket_cost") * 100, base_cost)
    )
