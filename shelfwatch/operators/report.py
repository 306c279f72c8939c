"""Dashboard report content: per-category entries and weekly highlights."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shelfwatch.functions.numbers import round_half_even
from shelfwatch.operators.calendar import Calendar, infer_calendar, week_label
from shelfwatch.operators.frames import create_local_df
from shelfwatch.operators.growth import (
    change_from_baseline,
    growth_aggregates,
    linear_trend,
)
from shelfwatch.operators.highlights import (
    centred_changes,
    score_aggregates,
    top_wow,
    top_yoy,
    top_zscore,
    wow_summary,
)
from shelfwatch.operators.observations import (
    dated_observations,
    latest_date,
    with_category,
)
from shelfwatch.operators.series import WeeklySeries, collect_in_week_order
from shelfwatch.session import run_concurrently, materialize

HEADER_SCHEMA = """
    last_data_date date, week_count bigint, category_count bigint, last_week string, prev_week string,
    last_year_week string, baseline_period string, baseline_weeks_count int"""


def header_fields(calendar: Calendar, last_data_date: date | None) -> dict:
    """Return the report header fields: latest data date, comparison weeks and baseline period."""
    return {
        "last_data_date": last_data_date,
        "last_week": week_label(calendar.current),
        "prev_week": week_label(calendar.previous),
        "last_year_week": week_label(calendar.year_ago),
        "baseline_period": calendar.baseline_period,
        "baseline_weeks_count": calendar.baseline_weeks,
    }


def report_header(history: DataFrame) -> DataFrame:
    """Build the single-row report header, including week and category counts, without computing medians."""
    coverage = materialize(
        dated_observations(history)
        .groupBy("category_name", "week_start")
        .agg(F.max("price").alias("price"), F.max("price_date").alias("price_date"))
    )
    categorised = with_category(coverage).filter("category IS NOT NULL")
    calendar = infer_calendar(categorised, "price")
    counts = {
        "week_count": calendar.week_count,
        "category_count": categorised.select("category").distinct().count(),
    }
    return create_local_df(
        history.sparkSession,
        [header_fields(calendar, latest_date(coverage)) | counts],
        HEADER_SCHEMA,
    )


def category_statistics(series: WeeklySeries, monthly_prices: DataFrame) -> DataFrame:
    """Build each category's report `entry`, along with the unrounded changes and z-score used to rank highlights.

    All series statistics are computed in a single pass. Trends are fitted to `monthly_prices`.
    """
    calendar = series.calendar
    baseline_changes = collect_in_week_order(round_half_even("pct_from_baseline", 1))
    summary = (
        change_from_baseline(series, centred_changes(series))
        .groupBy("category")
        .agg(
            *growth_aggregates(calendar),
            *score_aggregates(calendar),
            collect_in_week_order(round_half_even("median_price", 2)).alias(
                "weekly_median"
            ),
            F.slice(
                baseline_changes, calendar.baseline_weeks + 1, calendar.week_count
            ).alias("heatmap"),
        )
    )
    stats = struct(
        "cagr",
        "slope_per_month",
        "r_squared",
        "direction",
        "pct_from_baseline",
        "pct_typical",
        round_half_even("zscore", 2).alias("zscore"),
        round_half_even("wow_pct", 1).alias("wow_latest"),
    )
    entry = struct(
        col("category").alias("name"),
        "weekly_median",
        col("heatmap").alias("pct_from_baseline"),
        stats.alias("stats"),
    )
    return (
        summary.join(linear_trend(monthly_prices), "category")
        .withColumn("entry", entry)
        .drop("weekly_median", "heatmap")
    )


def weekly_highlights(statistics: DataFrame) -> dict:
    """Collect the three top-five lists and the counts of price rises and falls in report format."""

    def collect_records(top_five: DataFrame) -> list[dict]:
        return [
            row.asDict()
            for row in top_five.withColumnRenamed("category", "name")
            .drop("rank")
            .collect()
        ]

    sections = {
        "top5_wow": lambda: collect_records(top_wow(statistics)),
        "top5_yoy": lambda: collect_records(top_yoy(statistics)),
        "wow_summary": lambda: wow_summary(statistics).first().asDict(),
        "top5_zscore": lambda: collect_records(top_zscore(statistics)),
    }
    return dict(
        zip(sections, run_concurrently(statistics.sparkSession, *sections.values()))
    )
