"""Fresh-produce basket metrics: retailer costs relative to the market, and weekly item prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lit,
    sequence,
)

from shelfwatch.functions.dates import week_start
from shelfwatch.functions.numbers import pct_change, round_half_even
from shelfwatch.operators.frames import join_lookup
from shelfwatch.operators.medians import exact_median
from shelfwatch.operators.observations import filter_positive_prices
from shelfwatch.session import materialize

PERIOD = ("valid_from", "valid_to")


def _lowest_prices(baskets: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    """Return the lowest positive price per retailer, item and period, so duplicates carry no extra weight."""
    return (
        filter_positive_prices(baskets, ["item"])
        .groupBy("retailer", "item", *period_cols)
        .agg(F.min("price").alias("price"))
    )


def retailer_costs(baskets: DataFrame) -> DataFrame:
    """Compare each retailer's basket cost per period with the cost of the same items at market median prices."""
    prices = materialize(_lowest_prices(baskets, PERIOD))
    market_medians = exact_median(prices, ["item", *PERIOD]).drop("observation_count")
    return (
        join_lookup(prices, market_medians, ["item", *PERIOD])
        .groupBy("retailer", *PERIOD)
        .agg(
            count("*").alias("item_count"),
            F.sum("price").alias("basket_cost"),
            F.sum("median_price").alias("market_cost"),
        )
        .withColumn("cost_index", expr("try_divide(100 * basket_cost, market_cost)"))
    )


def weekly_item_prices(baskets: DataFrame) -> DataFrame:
    """Compute each item's weekly median across retailers and the percentage change from its previous priced week.

    A price is included in every week that overlaps its validity period.
    """
    first_week = week_start("valid_from")
    weekly_rows = (
        baskets.filter("valid_to >= valid_from")
        .withColumn(
            "days_on",
            explode(sequence(lit(0), datediff("valid_to", first_week), lit(7))),
        )
        .withColumn("week_start", date_add(first_week, "days_on"))
    )
    medians = exact_median(
        _lowest_prices(weekly_rows, ["week_start"]), ["item", "week_start"]
    )
    previous_median = lag("median_price").over(
        Window.partitionBy("item").orderBy("week_start")
    )
    return medians.withColumnRenamed("observation_count", "retailer_count").withColumn(
        "pct_change", round_half_even(pct_change("median_price", previous_median), 1)
    )
