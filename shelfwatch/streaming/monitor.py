"""Data quality metrics for the daily feed, per merchant, over a sliding window of landing dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    isnull,
    lit,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.numbers import finite_or_null
from shelfwatch.functions.text import UNKNOWN_NAME
from shelfwatch.operators.daily import with_parsed_dates
from shelfwatch.sources.store import Table
from shelfwatch.streaming.runner import append_idempotently, start_foreach_batch

WINDOW_DAYS = 7

# A row is stale if its price date is more than this many days before its landing date.
STALE_DAYS = 7

HEALTH_SCHEMA = """
    window_start date, merchant string,
    row_count bigint, bad_date_count bigint, no_price_count bigint, stale_count bigint"""
WINDOW_MERCHANT_KEY = ("window_start", "merchant")
COUNT_COLUMNS = ("row_count", "bad_date_count", "no_price_count", "stale_count")


def load_health_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of per-batch partial counts by window and merchant."""
    return Table(
        spark,
        f"{folder}/load_health",
        HEALTH_SCHEMA,
        date_column="window_start",
        period="year",
    )


def read_load_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total counts for each window and merchant."""
    return _sum_counts(load_health_table(spark, folder).read())


def load_health(
    daily: DataFrame, window_days: int = WINDOW_DAYS, stale_days: int = STALE_DAYS
) -> DataFrame:
    """Count rows, invalid dates, missing prices and stale rows per merchant and window. Windows start every midnight.

    Rows are pre-aggregated by day, so only the daily counts are exploded across windows.
    """
    flagged_rows = with_parsed_dates(daily).select(
        to_date("landed_at").alias("landed"),
        coalesce("merchant", lit(UNKNOWN_NAME)).alias("merchant"),
        isnull("price_date").alias("bad_date"),
        isnull(finite_or_null("price")).alias("no_price"),
        expr(f"datediff(date(landed_at), price_date) > {stale_days} AS stale"),
    )
    count_exprs = [
        count_if(flag).alias(f"{flag}_count")
        for flag in ("bad_date", "no_price", "stale")
    ]
    daily_counts = flagged_rows.groupBy("landed", "merchant").agg(
        count("*").alias("row_count"), *count_exprs
    )
    exploded_counts = daily_counts.withColumn(
        "age", explode(lit(list(range(window_days))))
    )
    return _sum_counts(
        exploded_counts.withColumn("window_start", date_sub("landed", "age"))
    )


def start_load_monitor(
    daily: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append each batch's counts to `load_health_table`. Sums need no watermark, so late rows are always included."""

    def append_counts(batch: DataFrame, batch_id: int) -> None:
        append_idempotently(
            load_health_table(batch.sparkSession, folder),
            load_health(batch),
            batch_id,
            _sum_counts,
        )

    return [
        start_foreach_batch(
            daily, append_counts, f"{folder}/checkpoints/load_counts", interval
        )
    ]


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*WINDOW_MERCHANT_KEY).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
