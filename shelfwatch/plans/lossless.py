"""Lossless refresh: merge every unprocessed daily file, including late-arriving rows and same-date corrections.

Daily files are read as a stream, and its checkpoint tracks which have been processed. Medians cannot be merged
incrementally, so distinct observations are stored and every week with new ones is recomputed. New observations are
committed only after the series is updated, and all other steps are idempotent, so an interrupted run is safe to rerun.
"""

import logging
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, struct, when

from shelfwatch.functions.dates import week_start
from shelfwatch.operators.daily import with_parsed_dates
from shelfwatch.operators.gathering import SALT_COLUMN, gather
from shelfwatch.operators.observations import (
    OBSERVATION_KEYS,
    dated_observations,
    days_of_weeks,
    filter_by_dates,
)
from shelfwatch.operators.series import weekly_medians
from shelfwatch.plans.history import (
    CELL_KEYS,
    observation_table,
    quarantine_bad_dates,
    quarantine_table,
    series_table,
)
from shelfwatch.plans.refresh import write_series_report
from shelfwatch.plans.table_updates import (
    insert_missing,
    find_missing_rows,
    compact_partitions,
    upsert,
)
from shelfwatch.session import (
    run_concurrently,
    materialize,
    materialize_as_parquet,
    working_copies,
)
from shelfwatch.sources.filesystem import FileSystem
from shelfwatch.sources.landed import (
    FILE_VERSION_KEY,
    stream_daily_files,
    list_daily_files,
    read_file_versions,
)
from shelfwatch.sources.report_document import REPORT_FILE
from shelfwatch.sources.store import Table
from shelfwatch.streaming.runner import await_all, start_foreach_batch

log = logging.getLogger(__name__)


class LosslessSummary(NamedTuple):
    """Counts of the files processed, observations added and weeks recomputed in a run."""

    files_taken: int
    observations_added: int
    weeks_updated: int


class _MergeResult(NamedTuple):
    """The file count, new observation count and affected week start dates for one batch."""

    files: int
    observations: int
    mondays: list[date]


def file_ledger(spark: SparkSession, folder: str) -> Table:
    """Return the table that records the daily files merged into the series and their arrival times."""
    return Table(spark, f"{folder}/ledger", "file_name string, landed_at timestamp_ntz")


def add_history(history: DataFrame, folder: str) -> None:
    """Backfill the observations and series from the merged price table, once. The next refresh updates the report."""
    if not observation_table(history.sparkSession, folder).notes.get("has_history"):
        with working_copies(history.sparkSession):
            _add_observations(dated_observations(history), folder)
        observation_table(history.sparkSession, folder).annotate(has_history=True)


def refresh_lossless(daily: DataFrame, folder: str, run_date: date) -> LosslessSummary:
    """Merge unprocessed files from a stream of daily rows, recompute the affected weeks and rewrite the report.

    The result matches a full rebuild regardless of how files are ordered, batched or replayed. A run with no new data
    writes nothing. Like any streaming checkpoint, a state folder is tied to a single source.
    """
    return _finalize_run(
        daily.sparkSession,
        _process_new_files(daily, _latest_file_arrivals, folder),
        folder,
        run_date,
    )


def refresh_from_csv(
    spark: SparkSession, inbox: str, folder: str, run_date: date, **options: str
) -> LosslessSummary:
    """Run the lossless refresh on a folder of daily CSV files, including files overwritten by a collector rerun.

    The checkpoint tracks only file names, so overwritten files are detected by anti-joining the folder listing with
    the ledger. No other file is read twice. Options such as `maxFilesPerTrigger` limit the batch size.
    """
    results = _process_new_files(
        stream_daily_files(spark, inbox, **options), _all_file_arrivals, folder
    )
    with working_copies(spark):
        processed = file_ledger(spark, folder).read()
        modified = materialize(
            list_daily_files(spark, inbox).join(
                processed, list(FILE_VERSION_KEY), "left_anti"
            )
        )
        if not modified.isEmpty():
            results.append(
                _merge_files(
                    read_file_versions(modified, inbox), lambda _: modified, folder
                )
            )
    return _finalize_run(spark, results, folder, run_date)


def _latest_file_arrivals(daily: DataFrame) -> DataFrame:
    return daily.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def _all_file_arrivals(daily: DataFrame) -> DataFrame:
    """Return the distinct pairs of file name and arrival time.

    All rows of a raw file share one arrival time, and collectors in different folders may use the same file name.
    """
    return daily.select(*FILE_VERSION_KEY).distinct()


def _process_new_files(
    daily: DataFrame, get_arrivals: Callable[[DataFrame], DataFrame], folder: str
) -> list[_MergeResult]:
    results = []

    def merge_batch(batch: DataFrame, _: int) -> None:
        results.append(_merge_files(batch, get_arrivals, folder))

    await_all(
        [
            start_foreach_batch(
                daily, merge_batch, f"{folder}/checkpoints/daily_files", interval=None
            )
        ]
    )
    return results


def _merge_files(
    daily: DataFrame, get_arrivals: Callable[[DataFrame], DataFrame], folder: str
) -> _MergeResult:
    """Parse a batch of daily rows once, merge them, and then record their files in the ledger."""
    spark = daily.sparkSession
    parsed = _parse_daily_rows(daily).persist()
    try:
        # Populate the cache first. Concurrent jobs would otherwise occupy cores while blocked waiting for it.
        entries = materialize(get_arrivals(parsed))
        (added_count, week_starts), _ = run_concurrently(
            spark,
            lambda: _add_observations(dated_observations(parsed), folder),
            lambda: quarantine_bad_dates(
                parsed.filter("price_date IS NULL").select("rejected.*"), folder
            ),
        )
    finally:
        parsed.unpersist()
    file_names = entries.select("file_name").distinct()
    ledger = file_ledger(spark, folder)
    file_count, _ = run_concurrently(
        spark,
        file_names.count,
        lambda: insert_missing(ledger, entries, FILE_VERSION_KEY),
    )
    for get_table in (observation_table, quarantine_table, file_ledger):
        compact_partitions(get_table(spark, folder))
    return _MergeResult(file_count, added_count, week_starts)


def _parse_daily_rows(daily: DataFrame) -> DataFrame:
    """Parse dates and select the observation and file keys. Rows without a valid date keep all fields in `rejected`."""
    raw_record = struct(
        *(
            col("date_text" if name == "price_date" else name).alias(name)
            for name in daily.columns
        )
    )
    df = with_parsed_dates(daily.withColumn("date_text", col("price_date")))
    return df.select(
        *OBSERVATION_KEYS,
        *FILE_VERSION_KEY,
        when(isnull("price_date"), raw_record).alias("rejected"),
    )


def _add_observations(df: DataFrame, folder: str) -> tuple[int, list[date]]:
    """Recompute weeks with new observations, append those observations, and return their count and week start dates.

    `df` must come from `dated_observations`. New observations are written directly to the table's data files, and the
    median computation reads only the columns it needs from those files.
    """
    target = observation_table(df.sparkSession, folder)
    series = series_table(df.sparkSession, folder)
    keys = ["week_start", *OBSERVATION_KEYS]
    new_rows = gather(df.select(*keys), keys).distinct().drop("week_start", SALT_COLUMN)
    if target.folders():
        new_rows = find_missing_rows(
            target, materialize_as_parquet(new_rows), OBSERVATION_KEYS
        )
    with target.appending(new_rows, laid_out=not target.folders()) as staged:
        aggregations = (
            F.sum("count"),
            collect_set(week_start("price_date")),
            F.max("price_date").cast("string"),
        )
        added_count, week_starts, max_date = (
            staged.groupBy("price_date").count().agg(*aggregations).first()
        )
        if added_count:
            dates = days_of_weeks(week_starts)
            affected_rows = filter_by_dates(
                target.read(target.partitions_on(dates)), dates
            ).unionByName(staged)
            last_data_date = max(max_date, series.notes.get("last_data_date", max_date))
            upsert(
                series,
                weekly_medians(affected_rows),
                CELL_KEYS,
                last_data_date=last_data_date,
                is_reported=False,
            )
    return added_count or 0, week_starts


def _finalize_run(
    spark: SparkSession, results: Iterable[_MergeResult], folder: str, run_date: date
) -> LosslessSummary:
    """Rewrite the report if it is stale or missing, and return the run summary."""
    series = series_table(spark, folder)
    if not (
        series.notes.get("is_reported")
        and FileSystem(spark).exists(f"{folder}/{REPORT_FILE}")
    ):
        last_data_date = series.notes.get("last_data_date")
        with working_copies(spark):
            write_series_report(
                series,
                last_data_date and date.fromisoformat(last_data_date),
                run_date,
                folder,
            )
        series.annotate(is_reported=True)
    file_counts, observation_counts, week_starts = zip(_MergeResult(0, 0, []), *results)
    summary = LosslessSummary(
        sum(file_counts), sum(observation_counts), len(set().union(*week_starts))
    )
    log.info("Lossless refresh: %s", summary)
    return summary
