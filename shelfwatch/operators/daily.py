"""Validation, deduplication, freshness checks and change detection for daily price files.

Daily rows are observations with an unparsed date string, plus `row_id`, `file_name` and `landed_at`. Deduplication
uses partial aggregation, so heavily duplicated observations do not cause skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
)

from shelfwatch.functions.dates import (
    date_literal,
    file_date,
    months_since_epoch,
    parse_day_first,
    week_start,
    year_week,
)
from shelfwatch.operators.copies import deduplicate
from shelfwatch.operators.frames import join_lookup, derive_once, create_local_df
from shelfwatch.operators.observations import (
    OBSERVATION_KEYS,
    OFFER_KEYS,
    with_category,
    with_finite_prices,
)
from shelfwatch.session import materialize

# Columns that sort rows by arrival.
ARRIVAL_ORDER = ("landed_at", "row_id")


def with_parsed_dates(df: DataFrame) -> DataFrame:
    """Parse the `price_date` string as a date, setting invalid values to null."""
    return derive_once(df, "price_date", parse_day_first("price_date"))


def valid_rows(daily: DataFrame) -> DataFrame:
    """Return daily rows with a valid date as observations, with dates parsed and non-finite prices set to null."""
    return with_finite_prices(with_parsed_dates(daily)).filter("price_date IS NOT NULL")


def rejected_rows(daily: DataFrame) -> DataFrame:
    """Return the raw daily rows without a valid date, adding a rejection `reason`."""
    rejected = daily.filter(isnull(parse_day_first("price_date")))
    return rejected.withColumn("reason", lit("bad_date"))


def normalize(daily: DataFrame) -> DataFrame:
    """Parse dates and add each row's week, month, category and first validation failure (`problem`)."""
    validation_expr = """
        CASE WHEN price_date IS NULL THEN 'bad_date'
             WHEN category IS NULL THEN 'no_category'
             WHEN price IS NULL THEN 'no_price'
             WHEN price <= 0 THEN 'price_not_positive' END"""
    return with_category(with_finite_prices(with_parsed_dates(daily))).withColumns(
        {
            "year_week": year_week("price_date"),
            "week_start": week_start("price_date"),
            "month_num": months_since_epoch("price_date"),
            "problem": expr(validation_expr),
        }
    )


def deduplicate_observations(
    observations: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first occurrence of each observation by `order`, with the number of occurrences as `copy_count`."""
    return deduplicate(observations, OBSERVATION_KEYS, order)


def filter_new_arrivals(
    daily: DataFrame, seen_files: Sequence[str], watermark: str | None
) -> DataFrame:
    """Keep rows that come from files not in `seen_files` or that landed after `watermark`.

    This is a simple predicate on file name and landing time, so the scan can prune files and row groups.
    """
    if not seen_files:
        return daily
    is_after_watermark = col("landed_at") > lit(watermark or "0001-01-01").cast(
        "timestamp_ntz"
    )
    return daily.filter(is_after_watermark | ~col("file_name").isin(list(seen_files)))


def file_summaries(daily: DataFrame) -> DataFrame:
    """Return one row per file with the `file_date` from its name, its `latest_date` and its dominant week.

    The dominant week, `week_start`, is the week with the most rows; ties go to the later week. `week_latest_date` is
    the latest date in that week. Rows are pre-aggregated by date string, so each distinct value is parsed once per file.
    """
    weekly_counts = (
        with_parsed_dates(daily.groupBy("file_name", "price_date").count())
        .groupBy("file_name", week_start("price_date").alias("week_start"))
        .agg(
            expr("sum(IF(price_date IS NULL, 0, count)) AS size"),
            F.max("price_date").alias("week_latest_date"),
        )
    )
    file_stats = weekly_counts.groupBy("file_name").agg(
        F.max("week_latest_date").alias("latest_date"),
        expr("max(struct(size, week_start, week_latest_date)) AS dominant"),
    )
    return file_stats.select(
        "file_name",
        file_date("file_name").alias("file_date"),
        "latest_date",
        "dominant.week_start",
        "dominant.week_latest_date",
    )


def dominant_week_rows(daily: DataFrame) -> DataFrame:
    """Return the valid rows in each file's dominant week, with the latest date across the whole file."""
    dominant_weeks = file_summaries(daily).selectExpr(
        "file_name", "week_start", "latest_date AS file_latest_date"
    )
    rows = valid_rows(daily).withColumn("week_start", week_start("price_date"))
    return join_lookup(
        rows,
        dominant_weeks.withColumn("year_week", year_week("week_start")),
        ["file_name", "week_start"],
    )


def _file_dates(df: DataFrame) -> DataFrame:
    return derive_once(
        df.select("file_name").distinct(), "file_date", file_date("file_name")
    )


def newest_file(df: DataFrame) -> tuple[str | None, date | None]:
    """Return the name and date of the file with the latest date in its name. Undated names sort last."""
    latest_file = (
        _file_dates(df).orderBy(desc_nulls_last("file_date"), "file_name").first()
    )
    return tuple(latest_file or (None, None))


def newest_snapshot(daily: DataFrame) -> DataFrame:
    """Return the rows of the latest file with its `file_date`. Other files are pruned from the scan."""
    file_name, snapshot_date = newest_file(daily)
    return with_finite_prices(daily.filter(col("file_name") == file_name)).withColumn(
        "file_date", date_literal(snapshot_date)
    )


def check_freshness(daily: DataFrame, last_data_date: date | None) -> DataFrame:
    """Flag whether each file is already covered by stored data up to `last_data_date`, and whether it is the latest."""
    files = materialize(
        file_summaries(daily).select("file_name", "file_date", "latest_date")
    )
    latest_file_name, _ = newest_file(files)
    return files.withColumn("last_data_date", date_literal(last_data_date)).withColumns(
        {
            "up_to_date": expr("coalesce(latest_date <= last_data_date, false)"),
            "is_newest": col("file_name") == latest_file_name,
        }
    )


def load_audit(daily: DataFrame) -> DataFrame:
    """Count each file's rejected, duplicate and new rows, and its distinct categories and weeks."""
    row_counts = with_category(
        with_parsed_dates(
            daily.groupBy("file_name", "price_date", "category_name").count()
        )
    )
    file_stats = row_counts.groupBy("file_name").agg(
        expr("sum(count) AS row_count"),
        expr("sum(IF(price_date IS NULL, count, 0)) AS bad_date_count"),
        expr(
            "count(DISTINCT IF(price_date IS NULL, NULL, category)) AS category_count"
        ),
        count_distinct(week_start("price_date")).alias("week_count"),
    )
    deduplicated = deduplicate_observations(
        valid_rows(daily).select(*OBSERVATION_KEYS, *ARRIVAL_ORDER, "file_name")
    )
    new_counts = deduplicated.groupBy("file_name").agg(count("*").alias("new_count"))
    return (
        file_stats.join(new_counts, "file_name", "left")
        .fillna({"new_count": 0})
        .selectExpr(
            "file_name",
            "row_count",
            "bad_date_count",
            "row_count - bad_date_count - new_count AS duplicate_count",
            "new_count",
            "category_count",
            "week_count",
        )
    )


def price_corrections(daily: DataFrame) -> DataFrame:
    """Find offers published with multiple prices for the same date, returning the first and last versions."""
    version = struct(*ARRIVAL_ORDER, "price", "file_name")
    return (
        valid_rows(daily.dropna(subset=list(OFFER_KEYS)))
        .filter("price IS NOT NULL")
        .groupBy(*OFFER_KEYS, "price_date", "price")
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .groupBy(*OFFER_KEYS, "price_date")
        .agg(
            count("*").alias("price_count"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter("price_count >= 2")
        .selectExpr(
            *OFFER_KEYS,
            "price_date",
            "price_count",
            "first.price AS first_price",
            "last.price AS last_price",
            "first.file_name AS first_file",
            "last.file_name AS last_file",
        )
    )


def snapshot_changes(daily: DataFrame) -> DataFrame:
    """Detect offers `added`, `removed` or `repriced` in each dated file relative to the previous file.

    Uses lag and lead over each offer's listings to avoid a self-join between snapshots.
    """
    file_names = [
        row.file_name
        for row in sorted(
            _file_dates(daily).dropna().select("file_date", "file_name").collect()
        )
    ]
    padded_names = [None, *file_names, None]
    file_order = create_local_df(
        daily.sparkSession,
        (
            {"file_name": name, "position": index, "next_file": padded_names[index + 2]}
            for index, name in enumerate(file_names)
        ),
        "file_name string, position int, next_file string",
    )
    offer_window = Window.partitionBy(*OFFER_KEYS).orderBy("position")
    listings = (
        with_finite_prices(daily.dropna(subset=list(OFFER_KEYS)))
        .groupBy("file_name", *OFFER_KEYS)
        .agg(max_by("price", "row_id").alias("price"))
        .join(file_order, "file_name")
        .withColumns(
            {
                "was_listed": lag("position")
                .over(offer_window)
                .eqNullSafe(col("position") - 1),
                "stays_listed": lead("position")
                .over(offer_window)
                .eqNullSafe(col("position") + 1),
                "price_before": lag("price").over(offer_window),
            }
        )
    )
    events_expr = """
        stack(3,
            position > 0 AND NOT was_listed,                    file_name, 'added',    NULL,         price,
            was_listed AND price IS DISTINCT FROM price_before, file_name, 'repriced', price_before, price,
            next_file IS NOT NULL AND NOT stays_listed,         next_file, 'removed',  price,        NULL
        ) AS (happened, file_name, change, old_price, new_price)"""
    changes = listings.selectExpr(*OFFER_KEYS, events_expr).filter("happened")
    return changes.select("file_name", *OFFER_KEYS, "change", "old_price", "new_price")
