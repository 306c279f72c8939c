"""Week-over-week and year-over-year category price changes, anomaly scores and top-N rankings."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.dates import year_week
from shelfwatch.operators import highlights
from shelfwatch.operators.frames import round_columns
from shelfwatch.operators.series import weekly_medians
from shelfwatch.queries.inputs import category_series
from shelfwatch.sources import tables


def _latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return highlights.recent_changes(tables.price_history(spark, data_dir))


def wow_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week price change per category and week, forward-filling missing prices."""
    changes_df = highlights.weekly_changes(category_series(spark, data_dir))
    return changes_df.select("category", "week_start", "filled_median", "wow_pct")


def yoy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year inflation per category and week, against the same ISO week of the previous year."""
    changes_df = highlights.year_over_year(
        weekly_medians(tables.price_history(spark, data_dir))
    )
    labelled_df = changes_df.withColumn("year_week", year_week("week_start"))
    return labelled_df.select(
        "category",
        "week_start",
        "year_week",
        "median_price",
        "last_year_median",
        "yoy_pct",
    )


def latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's latest weekly median with its week-over-week and year-over-year changes."""
    changes_df = _latest_changes(spark, data_dir)
    return round_columns(
        changes_df,
        current_median=2,
        prev_median=2,
        last_year_median=2,
        wow_pct=1,
        yoy_pct=1,
    )


def wow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories whose median price increased, decreased or was unchanged in the latest week."""
    return highlights.wow_summary(_latest_changes(spark, data_dir))


def top_wow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five categories that rose most in the latest week."""
    return highlights.top_wow(_latest_changes(spark, data_dir))


def top_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by year-over-year price change in the latest week."""
    return highlights.top_yoy(_latest_changes(spark, data_dir))


def robust_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the robust z-score of each category's latest weekly change relative to its own past changes."""
    scores_df = highlights.change_scores(category_series(spark, data_dir))
    output_df = scores_df.selectExpr(
        "category", "centre", "scale", "wow_pct AS wow_latest", "zscore"
    )
    return round_columns(output_df, wow_latest=1, zscore=2)


def top_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by robust z-score in the latest week."""
    return highlights.top_zscore(
        highlights.change_scores(category_series(spark, data_dir))
    )


def weekly_movers_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by week-over-week change for every past week, to backfill the dashboard."""
    return highlights.historical_top_wow(category_series(spark, data_dir))
