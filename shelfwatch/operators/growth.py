"""Long-term price metrics: change from the baseline period, compound growth and linear trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    median,
    regr_r2,
    regr_slope,
    when,
)

from shelfwatch.functions.dates import date_literal, months_since_epoch
from shelfwatch.functions.numbers import (
    GREEK_LABELS,
    FLOAT_TOLERANCE,
    DirectionLabels,
    compound_growth,
    round_for_comparison,
    direction,
    pct_change,
    round_half_even,
)
from shelfwatch.operators.calendar import BASELINE_WEEKS, Calendar, observed_calendar
from shelfwatch.operators.observations import (
    CATEGORY_KEYS,
    days_of_weeks,
    filter_by_dates,
)
from shelfwatch.operators.series import (
    WeeklySeries,
    fill_week_gaps,
    monthly_prices,
    weekly_medians,
)

DAYS_PER_YEAR = 365

# Minimum number of months with a price required to fit a trend to medians and to means.
MIN_MEDIAN_MONTHS = 3
MIN_MEAN_MONTHS = 2


def baseline_prices(
    observations: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    baseline_weeks: int = BASELINE_WEEKS,
) -> DataFrame:
    """Return the `baseline` of each key observed in the baseline period, without computing medians for later weeks."""
    baseline_dates = days_of_weeks(
        observed_calendar(observations, keys, baseline_weeks).baseline_mondays
    )
    weekly_df = weekly_medians(filter_by_dates(observations, baseline_dates), keys)
    return weekly_df.groupBy(*keys).agg(median("median_price").alias("baseline"))


def change_from_baseline(
    series: WeeklySeries, weekly_df: DataFrame | None = None
) -> DataFrame:
    """Add `baseline` and the unrounded `pct_from_baseline` to `weekly_df`, which defaults to `series.cells`.

    The baseline is the median of a key's weekly medians in the baseline period. It is null for keys first seen later.
    """
    in_baseline = col("week_start") <= date_literal(series.calendar.baseline_end)
    baseline = median(when(in_baseline, col("median_price"))).over(series.per_key)
    with_baseline = (series.cells if weekly_df is None else weekly_df).withColumn(
        "baseline", baseline
    )
    return with_baseline.withColumn(
        "pct_from_baseline", pct_change("median_price", "baseline")
    )


def after_baseline(weekly_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter to the weeks after the baseline period."""
    return weekly_df.filter(col("week_start") > date_literal(calendar.baseline_end))


def heatmap(series: WeeklySeries) -> DataFrame:
    """Return each key's unrounded change from baseline for every week after the baseline period, including gaps."""
    return after_baseline(
        change_from_baseline(series, fill_week_gaps(series)), series.calendar
    )


def growth_aggregates(
    calendar: Calendar, labels: DirectionLabels = GREEK_LABELS
) -> list[Column]:
    """Build the per-key aggregate expressions that `baseline_growth` applies to `change_from_baseline` output."""
    is_last_week = col("week_start") == date_literal(calendar.last)
    is_after_baseline = col("week_start") > date_literal(calendar.baseline_end)
    baseline = F.max("baseline")
    last_median = F.max(when(is_last_week, col("median_price")))
    last_change = pct_change(last_median, baseline)
    return [
        baseline.alias("baseline"),
        last_median.alias("last_median"),
        round_half_even(last_change, 1).alias("pct_from_baseline"),
        round_half_even(
            median(when(is_after_baseline, col("pct_from_baseline"))), 1
        ).alias("pct_typical"),
        direction(
            round_for_comparison(last_change), labels, null_label=labels.unchanged
        ).alias("direction"),
        round_half_even(
            _growth_since_baseline(last_median, baseline, calendar), 2
        ).alias("cagr"),
    ]


def _growth_since_baseline(
    last_median: Column, baseline: Column, calendar: Calendar
) -> Column:
    """Return the CAGR since the baseline period: null if that period is incomplete, zero if no weeks follow it."""
    elapsed_weeks = calendar.week_count - calendar.baseline_weeks
    if elapsed_weeks > 0:
        return compound_growth(
            last_median, baseline, years=elapsed_weeks * 7 / DAYS_PER_YEAR
        )
    return lit(0.0 if elapsed_weeks == 0 else None).cast("double")


def baseline_growth(
    series: WeeklySeries, labels: DirectionLabels = GREEK_LABELS
) -> DataFrame:
    """Return each key's baseline, latest and median change from it, direction and compound annual growth rate."""
    return (
        change_from_baseline(series)
        .groupBy(*series.keys)
        .agg(*growth_aggregates(series.calendar, labels))
    )


def linear_trend(
    monthly_df: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    min_months: int | Column = MIN_MEDIAN_MONTHS,
) -> DataFrame:
    """Regress `price` on `month_start` per key, returning the least-squares slope in euros per month and R-squared.

    A constant price has slope 0 and a null R-squared, since there is no variance to explain.
    """
    month_index = months_since_epoch("month_start")
    regression_df = monthly_df.groupBy(*keys).agg(
        count("price").alias("month_count"),
        regr_slope("price", month_index).alias("slope"),
        regr_r2("price", month_index).alias("fit"),
        (F.max("price") - F.min("price") > FLOAT_TOLERANCE).alias("moves"),
    )
    has_min_months = col("month_count") >= min_months
    return regression_df.select(
        *keys,
        "month_count",
        when(has_min_months, round_half_even(expr("IF(moves, slope, 0)"), 4)).alias(
            "slope_per_month"
        ),
        when(has_min_months, round_half_even(expr("IF(moves, fit, NULL)"), 3)).alias(
            "r_squared"
        ),
    )


def trends_by_basis(
    observations: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Fit a linear trend per key for each monthly price `basis`: `median`, `mean` and `median_of_weeks`."""
    monthly_df = monthly_prices(observations, keys).selectExpr(
        *keys,
        "month_start",
        "stack(3, 'median', median_price, 'mean', mean_price, 'median_of_weeks', median_of_weeks) AS (basis, price)",
    )
    min_months = when(col("basis") == "mean", MIN_MEAN_MONTHS).otherwise(
        MIN_MEDIAN_MONTHS
    )
    return linear_trend(monthly_df, [*keys, "basis"], min_months)
