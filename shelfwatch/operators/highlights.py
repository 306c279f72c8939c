"""Short-term price metrics: week-over-week and year-over-year changes, robust z-scores and top movers."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    expr,
    isnotnull,
    lag,
    median,
    row_number,
    try_divide,
    unix_date,
    when,
)

from shelfwatch.functions.columns import alias_columns
from shelfwatch.functions.dates import date_literal, same_week_last_year
from shelfwatch.functions.numbers import (
    round_for_comparison,
    pct_change,
    robust_scale,
    round_half_even,
    snap_to_zero,
)
from shelfwatch.operators.calendar import Calendar, infer_calendar
from shelfwatch.operators.frames import create_local_df
from shelfwatch.operators.observations import (
    CATEGORY_KEYS,
    days_of_weeks,
    filter_by_dates,
    pre_aggregate,
)
from shelfwatch.operators.ranking import top
from shelfwatch.operators.series import WeeklySeries, fill_forward, weekly_medians
from shelfwatch.session import materialize

TOP_COUNT = 5

# Lower bound, in percentage points, on the scale used to standardize weekly changes.
MIN_CHANGE_SCALE = 0.5


def _change_aggregates(calendar: Calendar) -> dict[str, Column]:
    """Build the per-key aggregate expressions for `latest_changes`."""
    current, previous, year_ago = (
        F.max(when(col("week_start") == date_literal(week_start), col("median_price")))
        for week_start in (calendar.current, calendar.previous, calendar.year_ago)
    )
    return {
        "current_median": current,
        "prev_median": previous,
        "last_year_median": year_ago,
        "wow_pct": pct_change(current, previous),
        "yoy_pct": pct_change(current, year_ago),
    }


def latest_changes(series: WeeklySeries) -> DataFrame:
    """Return each key's current, previous and year-ago medians, with the unrounded `wow_pct` and `yoy_pct`.

    All keys use the same three weeks, and missing prices are not forward-filled.
    """
    return series.cells.groupBy(*series.keys).agg(
        *alias_columns(_change_aggregates(series.calendar))
    )


def recent_changes(
    observations: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Compute `latest_changes` directly from observations, taking medians for only the three compared weeks.

    A cheap first pass finds those weeks and the full set of keys; the second pass skips all other weeks.
    """
    coverage_df = materialize(
        pre_aggregate(observations, keys, "week_start", price=F.max("price"))
    )
    calendar = infer_calendar(coverage_df, "price")
    comparison_dates = days_of_weeks(
        filter(None, (calendar.current, calendar.previous, calendar.year_ago))
    )
    weekly_df = weekly_medians(filter_by_dates(observations, comparison_dates), keys)
    with_all_keys = weekly_df.unionByName(
        coverage_df.select(*keys), allowMissingColumns=True
    )
    return with_all_keys.groupBy(*keys).agg(
        *alias_columns(_change_aggregates(calendar))
    )


def weekly_changes(series: WeeklySeries, fill_gaps: bool = True) -> DataFrame:
    """Return the dense weekly series with `wow_pct`, the change from the previous calendar week.

    With `fill_gaps`, prices are forward-filled: a missing week has zero change and the week after the gap gets the
    full change. Otherwise both are null.
    """
    price_col = "filled_median" if fill_gaps else "median_price"
    lagged_df = fill_forward(series).withColumn(
        "before", lag(price_col).over(series.in_time_order)
    )
    return lagged_df.withColumn(
        "wow_pct", snap_to_zero((try_divide(price_col, "before") - 1) * 100)
    ).drop("before")


def centred_changes(series: WeeklySeries, fill_gaps: bool = True) -> DataFrame:
    """Return `weekly_changes` with `centre`, each key's median weekly change."""
    return weekly_changes(series, fill_gaps).withColumn(
        "centre", median("wow_pct").over(series.per_key)
    )


def score_aggregates(
    calendar: Calendar, min_scale: float = MIN_CHANGE_SCALE
) -> list[Column]:
    """Build the per-key aggregate expressions that `change_scores` applies to `centred_changes` output."""
    change_aggs = _change_aggregates(calendar)
    centre = snap_to_zero(F.max("centre"))
    scale = robust_scale(expr("median(abs(wow_pct - centre))"), min_scale)
    zscore = try_divide(change_aggs["wow_pct"] - centre, scale)
    return alias_columns(
        {**change_aggs, "centre": centre, "scale": scale, "zscore": zscore}
    )


def change_scores(
    series: WeeklySeries, fill_gaps: bool = True, min_scale: float = MIN_CHANGE_SCALE
) -> DataFrame:
    """Return `latest_changes` with a robust `zscore` of each key's latest weekly change.

    `centre` is the median of the key's weekly changes, and `scale` is derived from their median absolute deviation.
    """
    return (
        centred_changes(series, fill_gaps)
        .groupBy(*series.keys)
        .agg(*score_aggregates(series.calendar, min_scale))
    )


def wow_summary(changes: DataFrame) -> DataFrame:
    """Return one row counting the keys whose price increased, decreased or was unchanged in the latest week."""
    change = snap_to_zero("wow_pct")
    return changes.agg(
        count_if(change > 0).alias("increase"),
        count_if(change < 0).alias("decrease"),
        count_if(change == 0).alias("unchanged"),
    )


def _top_n(
    df: DataFrame,
    metric: str,
    keys: Sequence[str],
    limit: int,
    **output_columns: Column
) -> DataFrame:
    ranked_df = top(
        df.filter(isnotnull(metric)), [desc(round_for_comparison(metric)), *keys], limit
    )
    return ranked_df.select("rank", *keys, *alias_columns(output_columns))


def top_wow(
    changes: DataFrame, keys: Sequence[str] = CATEGORY_KEYS, limit: int = TOP_COUNT
) -> DataFrame:
    """Return the top week-over-week changes in descending order. Decreases can appear if there are few increases."""
    return _top_n(
        changes,
        "wow_pct",
        keys,
        limit,
        pct_change=round_half_even("wow_pct", 1),
        current_median=round_half_even("current_median", 2),
        prev_median=round_half_even("prev_median", 2),
    )


def top_yoy(
    changes: DataFrame, keys: Sequence[str] = CATEGORY_KEYS, limit: int = TOP_COUNT
) -> DataFrame:
    """Return the top year-over-year changes in descending order."""
    return _top_n(
        changes,
        "yoy_pct",
        keys,
        limit,
        pct_change=round_half_even("yoy_pct", 1),
        current_median=round_half_even("current_median", 2),
        last_year_median=round_half_even("last_year_median", 2),
    )


def top_zscore(
    scores: DataFrame, keys: Sequence[str] = CATEGORY_KEYS, limit: int = TOP_COUNT
) -> DataFrame:
    """Return the highest signed z-scores, which identify the current week's most unusual increases."""
    return _top_n(
        scores,
        "zscore",
        keys,
        limit,
        zscore=round_half_even("zscore", 2),
        wow_pct=round_half_even("wow_pct", 1),
        current_median=round_half_even("current_median", 2),
        prev_median=round_half_even("prev_median", 2),
    )


def year_over_year(
    weekly_df: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Return rows with a non-null price, adding the prior year's median for the same ISO week and `yoy_pct`."""
    priced_df = weekly_df.filter("median_price IS NOT NULL")
    date_window = Window.partitionBy(*keys).orderBy(unix_date("week_start"))
    lookback_days = datediff("week_start", same_week_last_year("week_start"))
    candidate_medians = [
        when(
            lookback_days == days,
            F.max("median_price").over(date_window.rangeBetween(-days, -days)),
        )
        for days in (52 * 7, 53 * 7)
    ]
    with_last_year = priced_df.withColumn(
        "last_year_median", coalesce(*candidate_medians)
    )
    return with_last_year.withColumn(
        "yoy_pct", round_half_even(pct_change("median_price", "last_year_median"), 1)
    )


def historical_top_wow(series: WeeklySeries, limit: int = TOP_COUNT) -> DataFrame:
    """Return the top week-over-week changes as of each week with prices, except the first."""
    priced_df = series.cells.filter("median_price IS NOT NULL")
    weeks = replace(series, cells=priced_df).observed_weeks()
    week_pairs = create_local_df(
        priced_df.sparkSession,
        (
            {"prev_week_start": prev_week, "week_start": week}
            for prev_week, week in zip(weeks, weeks[1:])
        ),
        "prev_week_start date, week_start date",
    )
    changes = priced_df.withColumns(
        {
            "prev_week_start": lag("week_start").over(series.in_time_order),
            "change": pct_change(
                "median_price", lag("median_price").over(series.in_time_order)
            ),
        }
    ).join(week_pairs, ["prev_week_start", "week_start"], "left_semi")
    rank_window = Window.partitionBy("week_start").orderBy(
        desc(round_for_comparison("change")), *series.keys
    )
    return (
        changes.filter("change IS NOT NULL")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= limit)
        .select(
            "week_start",
            "rank",
            *series.keys,
            "prev_week_start",
            round_half_even("change", 1).alias("pct_change")
        )
    )
