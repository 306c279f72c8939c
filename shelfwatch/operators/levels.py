"""Change point detection for price level shifts, which an overall growth rate does not show."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    exp,
    lag,
    ln,
    pandas_udf,
    sort_array,
    struct,
)

from shelfwatch.functions.numbers import pct_change
from shelfwatch.operators.observations import CATEGORY_KEYS

MIN_WEEKS = 8

# Reduction in the squared error of log prices required to justify an additional segment.
PERIOD_PENALTY = 0.02

# Segmentations whose costs are within this tolerance are treated as tied.
COST_TOLERANCE = 1e-9


def segment_price_levels(
    df: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    min_weeks: int = MIN_WEEKS,
    penalty: float = PERIOD_PENALTY,
) -> DataFrame:
    """Segment each key's weeks with a positive `median_price`, returning `price_level` and `shift_pct` per segment.

    Minimizes the squared error of log prices around their segment mean, plus `penalty` per segment. A segment has at
    least `min_weeks` priced weeks, unless the key has fewer in total; gaps neither count nor end a segment. Ties are
    broken by the earliest start of the last segment, then of the one before it, and so on. The level is the geometric
    mean, and the shift is its change from the previous segment. Each key is collected into a single row, with at most
    one value per calendar week.
    """

    def find_segment_starts(values: np.ndarray) -> np.ndarray:
        """Return the start index of each week's segment, using optimal partitioning by dynamic programming."""
        sums, sq_sums = (
            np.concatenate([[0], np.cumsum((values - values.mean()) ** power)])
            for power in (1, 2)
        )

        def compute_costs(end: int) -> np.ndarray:
            starts = np.arange(end - min_weeks + 1)
            return (
                sq_sums[end]
                - sq_sums[starts]
                - (sums[end] - sums[starts]) ** 2 / (end - starts)
                + penalty
            )

        min_costs = np.concatenate([[0], np.full(len(values), np.inf)])
        for end in range(min_weeks, len(values) + 1):
            min_costs[end] = (
                min_costs[: end - min_weeks + 1] + compute_costs(end)
            ).min()
        segment_starts, end, tolerance = (
            np.zeros(len(values), np.int32),
            len(values),
            COST_TOLERANCE,
        )
        while end >= min_weeks:
            excess_costs = (
                min_costs[: end - min_weeks + 1] + compute_costs(end) - min_costs[end]
            )
            start = int((excess_costs <= tolerance).argmax())
            segment_starts[start:end] = start
            end, tolerance = start, tolerance - excess_costs[start]
        return segment_starts

    @pandas_udf("array<int>")
    def assign_segments(log_prices: pd.Series) -> pd.Series:
        return log_prices.map(find_segment_starts)

    priced_df = df.where("median_price > 0").withColumn("log_price", ln("median_price"))
    series_df = priced_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("week_start", "log_price"))).alias("weeks")
    )
    weekly_df = series_df.withColumn(
        "period", assign_segments.asNondeterministic()("weeks.log_price")
    ).selectExpr(*keys, "inline(arrays_zip(weeks, period)) AS (week, period)")
    segments = weekly_df.groupBy(*keys, "period").agg(
        F.min("week.week_start").alias("first_week"),
        F.max("week.week_start").alias("last_week"),
        count("*").alias("week_count"),
        exp(avg("week.log_price")).alias("price_level"),
    )
    lagged_df = segments.withColumn(
        "level_before",
        lag("price_level").over(Window.partitionBy(*keys).orderBy("period")),
    )
    return lagged_df.withColumn(
        "shift_pct", pct_change("price_level", "level_before")
    ).drop("period", "level_before")
