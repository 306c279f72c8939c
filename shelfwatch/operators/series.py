"""Weekly and monthly price series.

Series are in long format, with one row per key and period. The default key is the category, but any columns can be
used, so the same statistics apply to products, offers and merchants. After aggregation each key has at most one row
per calendar week, so per-key windows and medians stay small regardless of the number of observations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    date_add,
    datediff,
    expr,
    lag,
    last,
    lead,
    median,
    sort_array,
    struct,
    trunc,
)

from shelfwatch.functions.columns import ColumnOrName, as_column
from shelfwatch.functions.dates import date_literal, months_since_epoch
from shelfwatch.operators.calendar import (
    BASELINE_WEEKS,
    Calendar,
    infer_calendar,
    observed_calendar,
)
from shelfwatch.operators.medians import median_and_mean_prices, median_from_counts
from shelfwatch.operators.observations import CATEGORY_KEYS, count_prices
from shelfwatch.session import materialize


@dataclass(frozen=True)
class WeeklySeries:
    """Weekly prices on a shared calendar. `cells` has the key columns, `week_start` and a nullable `median_price`."""

    cells: DataFrame
    keys: tuple[str, ...]
    calendar: Calendar

    @classmethod
    def from_cells(
        cls,
        cells: DataFrame,
        keys: Sequence[str] = CATEGORY_KEYS,
        baseline_weeks: int = BASELINE_WEEKS,
    ) -> "WeeklySeries":
        """Build a series from weekly aggregates. `cells` is read more than once, so it should be materialized."""
        return cls(
            cells, tuple(keys), infer_calendar(cells, "median_price", baseline_weeks)
        )

    @classmethod
    def from_observations(
        cls,
        observations: DataFrame,
        keys: Sequence[str] = CATEGORY_KEYS,
        baseline_weeks: int = BASELINE_WEEKS,
    ) -> "WeeklySeries":
        """The series of weekly medians. The observations are scanned once, however many statistics follow."""
        cells = weekly_medians(observations, keys).drop("observation_count")
        return cls.from_cells(materialize(cells), keys, baseline_weeks)

    @classmethod
    def of_fine_keys(
        cls,
        observations: DataFrame,
        keys: Sequence[str],
        baseline_weeks: int = BASELINE_WEEKS,
    ) -> "WeeklySeries":
        """Build a series for high-cardinality keys, such as products, where aggregation barely reduces the row count.

        The result is not materialized. It is partitioned by key, so one statistic can follow without another shuffle.
        """
        cells = median_from_counts(
            count_prices(observations, keys, "week_start"),
            [*keys, "week_start"],
            cluster_by=keys,
        )
        rows_with_keys = observations.dropna(subset=list(keys))
        return cls(
            cells.drop("observation_count"),
            tuple(keys),
            observed_calendar(rows_with_keys, (), baseline_weeks),
        )

    @property
    def per_key(self) -> WindowSpec:
        """Window partitioned by the series keys."""
        return Window.partitionBy(*self.keys)

    @property
    def in_time_order(self) -> WindowSpec:
        """Window partitioned by the series keys and ordered by `week_start`."""
        return self.per_key.orderBy("week_start")

    def observed_weeks(self) -> list[date]:
        """Return the weeks that have at least one row, even if its price is null."""
        return self.cells.agg(sort_array(collect_set("week_start"))).first()[0]

    def missing_weeks(self) -> list[date]:
        """Return the calendar weeks that have no rows."""
        return sorted(set(self.calendar.mondays).difference(self.observed_weeks()))


def weekly_medians(
    observations: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Compute the price count and exact median price for each observed key and week."""
    return median_from_counts(
        count_prices(observations, keys, "week_start"), [*keys, "week_start"]
    )


def fill_week_gaps(series: WeeklySeries) -> DataFrame:
    """Return a row for every key and calendar week, with its `week_index`. Value columns are null in added rows.

    To avoid a join, each row is exploded to cover the gap after it. A key's first row also covers the gap before it.
    """
    value_cols = [
        name
        for name in series.cells.columns
        if name not in (*series.keys, "week_start")
    ]
    first_week = date_literal(series.calendar.first)
    week_window = series.in_time_order
    indexed = series.cells.withColumn(
        "own_index", (datediff("week_start", first_week) / 7).cast("int")
    ).withColumns(
        {
            "index_before": lag("own_index").over(week_window),
            "index_after": lead("own_index", default=series.calendar.week_count).over(
                week_window
            ),
        }
    )
    week_indices = expr(
        "explode(sequence(IF(index_before IS NULL, 0, own_index), index_after - 1))"
    )
    return indexed.withColumn("week_index", week_indices).select(
        *series.keys,
        date_add(first_week, expr("week_index * 7")).alias("week_start"),
        "week_index",
        *(
            expr(f"IF(week_index = own_index, {name}, NULL) AS {name}")
            for name in value_cols
        ),
    )


def fill_forward(series: WeeklySeries) -> DataFrame:
    """Fill in missing weeks and add `filled_median`, the forward-filled `median_price`."""
    running_window = series.in_time_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return fill_week_gaps(series).withColumn(
        "filled_median", last("median_price", ignorenulls=True).over(running_window)
    )


def collect_in_week_order(value_col: ColumnOrName) -> Column:
    """Return an aggregate expression that collects `value_col` into an array ordered by week, preserving nulls."""
    return sort_array(
        collect_list(struct("week_start", as_column(value_col).alias("value")))
    )["value"]


def weekly_and_monthly_prices(
    observations: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Compute mean and median prices per week and per calendar month in a single scan of the observations.

    `period` is `week` or `month`, and `period_start` is the period's first day.
    """
    period_price_counts = count_prices(
        observations, keys, "week_start", "month_start"
    ).selectExpr(
        *keys,
        "price",
        "weight",
        "stack(2, 'week', week_start, 'month', month_start) AS (period, period_start)",
    )
    return median_and_mean_prices(
        period_price_counts, [*keys, "period", "period_start"]
    )


def monthly_prices(
    observations: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Each key's monthly median, mean and median of weekly medians; all null for a month with rows but no price.

    A week belongs to the month of its Monday.
    """
    return (
        weekly_and_monthly_prices(observations, keys)
        .groupBy(*keys, trunc("period_start", "month").alias("month_start"))
        .agg(
            expr("max(IF(period = 'month', median_price, NULL)) AS median_price"),
            expr("max(IF(period = 'month', mean_price, NULL)) AS mean_price"),
            expr("median(IF(period = 'week', median_price, NULL)) AS median_of_weeks"),
        )
        .select(
            *keys,
            "month_start",
            months_since_epoch("month_start").alias("month_num"),
            "median_price",
            "mean_price",
            "median_of_weeks",
        )
    )


def monthly_median_of_weeks(series: WeeklySeries) -> DataFrame:
    """Compute a monthly `price` from the series alone, as the median over the weeks whose Monday is in that month."""
    month_start = trunc("week_start", "month").alias("month_start")
    return series.cells.groupBy(*series.keys, month_start).agg(
        median("median_price").alias("price")
    )
