"""Approximate statistics with bounded memory per group, for datasets where exact computation is too expensive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    year,
)

from shelfwatch.operators.observations import (
    CATEGORY_KEYS,
    OFFER_KEYS,
    categorised_observations,
)

# Accuracy for `percentile_approx`. The rank error is 1 / accuracy, or 0.1 percent.
MEDIAN_ACCURACY = 1000

# KLL quantile sketch size parameter (k). Gives a rank error near 0.35 percent using about 20 KB.
QUANTILE_SKETCH_SIZE = 800

# Distinct counts are exact up to 2**14 values, and have a standard error of 0.8 percent above that.
DISTINCT_SKETCH_BITS = 14

PRICE_BANDS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_weekly_medians(
    observations: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    accuracy: int = MEDIAN_ACCURACY,
) -> DataFrame:
    """Compute the exact price count and approximate median price per key and week in a single shuffle."""
    approx_median = percentile_approx("price", 0.5, accuracy).alias("median_price")
    prices = categorised_observations(observations).filter("price IS NOT NULL")
    return prices.groupBy(*keys, "week_start").agg(
        count("*").alias("observation_count"), approx_median
    )


def monthly_price_sketches(
    observations: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    sketch_size: int = QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Build a compact, mergeable KLL `sketch` of the price distribution per key and month."""
    return (
        categorised_observations(observations)
        .filter("price IS NOT NULL")
        .groupBy(*keys, "month_start")
        .agg(
            count("*").alias("observation_count"),
            kll_sketch_agg_double("price", sketch_size).alias("sketch"),
        )
    )


def yearly_quantiles(
    monthly_sketches: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    quantiles: Mapping[str, float] = PRICE_BANDS,
    sketch_size: int = QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Estimate price quantiles per key and calendar year by merging monthly sketches."""
    yearly_sketches = monthly_sketches.groupBy(
        *keys, year("month_start").alias("year")
    ).agg(
        F.sum("observation_count").alias("observation_count"),
        kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )
    quantile_cols = {
        name: kll_sketch_get_quantile_double("sketch", lit(rank))
        for name, rank in quantiles.items()
    }
    return yearly_sketches.withColumns(quantile_cols).drop("sketch")


def approx_coverage(
    observations: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Compute the row count and approximate distinct product and offer counts per key and month."""
    grouped_by_month = categorised_observations(observations).groupBy(
        *keys, "month_start"
    )
    return grouped_by_month.agg(
        count("*").alias("row_count"),
        _distinct_estimate("product_id").alias("product_count"),
        _distinct_estimate(*OFFER_KEYS).alias("offer_count"),
    )


def _distinct_estimate(*columns: str) -> Column:
    """Estimate a distinct count. Theta sketches keep the smallest hashes, so duplicates and row order have no effect."""
    all_non_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    sketch = theta_sketch_agg(
        when(all_non_null, xxhash64(*columns)), DISTINCT_SKETCH_BITS
    )
    return theta_sketch_estimate(sketch)
