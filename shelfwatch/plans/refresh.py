"""Light refresh: incrementally update the report from new daily files, retaining raw rows only for the active week.

The state folder holds the report, the weekly series and the active week's rows. Progress is stored as metadata on the
active week table, which is written last. All earlier steps are idempotent, so an interrupted run is safe to rerun.

This refresh drops rows outside a file's dominant week and skips files that contain no new date. If that data loss is
unacceptable, use `shelfwatch.plans.lossless`.
"""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfwatch.operators.active_week import (
    collect_dated_files,
    final_medians,
    final_active_rows,
    plan_steps,
    running_medians,
    skip_covered_files,
)
from shelfwatch.operators.daily import filter_new_arrivals, valid_rows
from shelfwatch.operators.observations import (
    OBSERVATION_KEYS,
    STORAGE_ORDER,
    latest_date,
)
from shelfwatch.operators.series import (
    WeeklySeries,
    monthly_median_of_weeks,
    weekly_medians,
)
from shelfwatch.plans.history import CELL_KEYS, quarantine_bad_dates, series_table
from shelfwatch.plans.table_updates import upsert
from shelfwatch.session import run_concurrently, materialize, working_copies
from shelfwatch.sources.filesystem import FileSystem
from shelfwatch.sources.report_document import (
    REPORT_FILE,
    read_report,
    extract_report_series,
    write_report,
)
from shelfwatch.sources.store import Table
from shelfwatch.sources.tables import OBSERVATION_SCHEMA

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Progress:
    """The refresh state persisted between runs. `mark` is the high-water mark: the latest data date.

    Files that were applied or skipped are not read again unless they are redelivered after the `seen_until` timestamp.
    """

    mark: date | None
    active_week: date | None = None
    seen_files: tuple[str, ...] = ()
    seen_until: str | None = None

    @classmethod
    def from_notes(cls, metadata: dict) -> "Progress":
        """Load the progress from a table's metadata."""
        watermark, active_week = (
            metadata[key] and date.fromisoformat(metadata[key])
            for key in ("mark", "active_week")
        )
        return cls(
            watermark,
            active_week,
            tuple(metadata.get("seen_files", ())),
            metadata.get("seen_until"),
        )

    def unseen_files(self, daily: DataFrame) -> dict[str, str]:
        """Return the latest arrival time of each unprocessed file, keyed by file name."""
        by_file = filter_new_arrivals(daily, self.seen_files, self.seen_until).groupBy(
            "file_name"
        )
        return dict(by_file.agg(F.max("landed_at").cast("string")).collect())

    def having_seen(self, arrivals: dict[str, str]) -> "Progress":
        """Return a copy with `arrivals`, the result of `unseen_files`, marked as processed."""
        seen_until = max(
            filter(None, (self.seen_until, *arrivals.values())), default=None
        )
        return replace(
            self,
            seen_files=tuple(sorted({*self.seen_files, *arrivals})),
            seen_until=seen_until,
        )


class RefreshSummary(NamedTuple):
    """The action taken by a refresh and its results."""

    action: Literal["skipped", "updated", "bootstrapped"]
    last_data_date: date | None
    files_applied: int = 0
    duplicates_removed: int = 0


def active_week_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of deduplicated rows for the active week."""
    return Table(
        spark, f"{folder}/active_week", OBSERVATION_SCHEMA, order_by=STORAGE_ORDER
    )


def write_series_report(
    table: Table, last_data_date: date | None, run_date: date, folder: str
) -> None:
    """Recompute all statistics, including trends, from the weekly series table alone and rewrite the report."""
    series = WeeklySeries.from_cells(table.read().select(*CELL_KEYS, "median_price"))
    write_report(
        series,
        monthly_median_of_weeks(series),
        last_data_date,
        run_date,
        f"{folder}/{REPORT_FILE}",
    )


def start_from_history(history: DataFrame, folder: str) -> None:
    """Initialise a state folder from the merged price table. Does nothing if it is already initialised."""
    active_table = active_week_table(history.sparkSession, folder)
    if not active_table.version:
        series_table(history.sparkSession, folder).overwrite(weekly_medians(history))
        active_table.annotate(**asdict(Progress(latest_date(history))))


def refresh_report(daily: DataFrame, folder: str, run_date: date) -> RefreshSummary:
    """Refresh the report in `folder` from the daily files: skip, update or bootstrap, depending on the stored state.

    If the folder contains only a report, the series is first restored from it. If a report exists and there is
    nothing new to apply, nothing is written.
    """
    active_table = active_week_table(daily.sparkSession, folder)
    with working_copies(daily.sparkSession):
        if not active_table.version and not _restore_from_report(folder, active_table):
            return _bootstrap(daily, folder, active_table, run_date)
        return _update(daily, folder, active_table, run_date)


def _update(
    daily: DataFrame, folder: str, active_table: Table, run_date: date
) -> RefreshSummary:
    progress = Progress.from_notes(active_table.notes)
    arrivals = progress.unseen_files(daily)
    pending_files = (
        collect_dated_files(daily.filter(col("file_name").isin(list(arrivals))))
        if arrivals
        else []
    )
    files, watermark = skip_covered_files(
        pending_files, progress.mark, progress.active_week
    )
    if not files:
        log.info(
            "The stored series already covers the daily files, up to %s", watermark
        )
        if not FileSystem(active_table.spark).exists(f"{folder}/{REPORT_FILE}"):
            write_series_report(
                series_table(active_table.spark, folder), watermark, run_date, folder
            )
        return RefreshSummary("skipped", watermark)

    steps = plan_steps(files, progress.active_week)
    stored_rows = active_table.read()

    def update_series_and_report() -> None:
        series = series_table(daily.sparkSession, folder)
        upsert(series, final_medians(daily, steps, stored_rows), CELL_KEYS)
        write_series_report(series, watermark, run_date, folder)

    active_rows = final_active_rows(daily, steps, stored_rows)
    rows, _ = run_concurrently(
        daily.sparkSession, lambda: materialize(active_rows), update_series_and_report
    )
    new_progress = replace(
        progress.having_seen(arrivals), mark=watermark, active_week=files[-1].week_start
    )
    active_table.overwrite(rows, **asdict(new_progress))
    summary = RefreshSummary(
        "updated",
        watermark,
        len(files),
        rows.selectExpr("sum(copy_count - 1)").first()[0],
    )
    log.info("Refreshed the report: %s", summary)
    return summary


def _bootstrap(
    daily: DataFrame, folder: str, active_table: Table, run_date: date
) -> RefreshSummary:
    """Build the initial series and report from the distinct observations in all files, regardless of file name.

    If there are no valid rows, the report is empty and no progress is recorded, so the next run bootstraps again.
    """
    observations, arrivals, _ = run_concurrently(
        daily.sparkSession,
        lambda: materialize(valid_rows(daily).groupBy(*OBSERVATION_KEYS).count()),
        lambda: Progress(None).unseen_files(daily),
        lambda: quarantine_bad_dates(daily, folder),
    )
    watermark, duplicate_count = observations.selectExpr(
        "max(price_date)", "coalesce(sum(count - 1), 0)"
    ).first()

    series = series_table(daily.sparkSession, folder)
    series.overwrite(weekly_medians(observations))
    write_series_report(series, watermark, run_date, folder)
    if watermark:
        active_table.annotate(**asdict(Progress(watermark).having_seen(arrivals)))
    summary = RefreshSummary("bootstrapped", watermark, len(arrivals), duplicate_count)
    log.info("Built the first report: %s", summary)
    return summary


def _restore_from_report(folder: str, active_table: Table) -> bool:
    """Restore the series and high-water mark from the report in `folder`. Return False if it is missing or empty."""
    spark = active_table.spark
    path = f"{folder}/{REPORT_FILE}"
    if not FileSystem(spark).exists(path):
        return False
    report = read_report(spark, path)
    watermark = report.header.get("last_data_date")
    if watermark is None:
        return False
    series = series_table(spark, folder)
    if not series.version:
        series.overwrite(
            extract_report_series(report).withColumn(
                "observation_count", lit(None).cast("bigint")
            )
        )
    active_table.annotate(**asdict(Progress(date.fromisoformat(watermark))))
    return True


def accumulate_week(daily: DataFrame, folder: str) -> DataFrame:
    """Apply all dated files without a freshness check, write the final active week, and return `running_medians`."""
    steps = plan_steps(collect_dated_files(daily))
    active_week_table(daily.sparkSession, folder).overwrite(
        final_active_rows(daily, steps)
    )
    return running_medians(daily, steps)
