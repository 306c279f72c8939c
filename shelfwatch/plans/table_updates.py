"""Row-level updates to stored tables, implemented as Spark joins over the affected partitions."""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, to_date

from shelfwatch.operators.frames import fits_broadcast, filter_by_keys
from shelfwatch.session import (
    run_concurrently,
    materialize,
    materialize_as_parquet,
    working_copies,
)
from shelfwatch.sources.store import Table

# Compact a partition once appends have spread it across more than this many folders.
MAX_FOLDERS = 16


def find_missing_rows(table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` are not in the table, using null-safe equality. `rows` must be materialized.

    Only stored rows for the incoming dates are read. If the incoming keys fit in a broadcast, the stored rows are
    filtered without a shuffle. Otherwise, if the date is a key, incoming rows for new dates skip the shuffle.
    """
    return _find_missing(table, rows, keys)[0] if table.folders() else rows


def insert_missing(table: Table, rows: DataFrame, keys: Sequence[str], **notes) -> None:
    """Insert the rows whose `keys` are not in the table. Idempotent, and never rewrites existing files."""
    with working_copies(table.spark):
        matches_layout = False
        if table.folders():
            incoming_df = materialize_as_parquet(rows.select(*table.schema.names))
            rows, can_broadcast = _find_missing(table, incoming_df, keys)
            matches_layout = not can_broadcast and table.is_laid_out(incoming_df)
        table.append(rows, laid_out=matches_layout, **notes)


def _find_missing(
    table: Table, rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return the rows missing from the table and whether the incoming keys are small enough to broadcast."""
    day = to_date(table.date_column) if table.date_column else lit(None).cast("date")
    incoming_keys = rows.select(*keys)
    days, can_broadcast = run_concurrently(
        table.spark,
        lambda: _collect_distinct_dates(rows, day),
        lambda: fits_broadcast(incoming_keys),
    )
    existing_keys = (
        table.read(table.partitions_on(days))
        .filter(_is_null_or_in_dates(day, days))
        .select(*keys)
    )
    if can_broadcast:
        existing_keys = filter_by_keys(
            existing_keys, broadcast(incoming_keys), "left_semi"
        )
    if can_broadcast or table.date_column not in keys:
        return (
            filter_by_keys(rows, existing_keys.distinct(), "left_anti"),
            can_broadcast,
        )
    may_exist = _is_null_or_in_dates(day, _collect_distinct_dates(existing_keys, day))
    unmatched_df = filter_by_keys(
        rows.filter(may_exist), existing_keys.distinct(), "left_anti"
    )
    return unmatched_df.unionByName(rows.filter(~may_exist)), can_broadcast


def _collect_distinct_dates(rows: DataFrame, day: Column) -> list[date | None]:
    return [value for (value,) in rows.select(day).distinct().collect()]


def _is_null_or_in_dates(day: Column, days: Sequence[date | None]) -> Column:
    return day.isin([*filter(None, days)]) | day.isNull()


def replace_rows(
    table: Table, delete_keys_df: DataFrame, rows: DataFrame, **notes
) -> None:
    """Replace the stored rows matching `delete_keys_df` with `rows`, rewriting only the affected partitions."""
    affected_partitions = (
        sorted(
            set(table.partitions()).intersection(table.partitions_of(delete_keys_df))
        )
        if table.folders()
        else []
    )
    if affected_partitions:
        rows = filter_by_keys(
            table.read(affected_partitions), delete_keys_df, "left_anti"
        ).unionByName(rows.select(*table.schema.names))
    table.append(rows, affected_partitions, **notes)


def upsert(table: Table, rows: DataFrame, keys: Sequence[str], **notes) -> None:
    """Insert rows, replacing existing rows with the same `keys`. Idempotent."""
    with working_copies(table.spark):
        rows = materialize(rows) if table.folders() else rows
        replace_rows(table, rows.select(*keys), rows, **notes)


def compact_partitions(
    table: Table, reduce_fn: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Compact partitions with more than `MAX_FOLDERS` folders, applying `reduce_fn` to their rows if provided."""
    if fragmented_partitions := [
        partition
        for partition, folder_count in Counter(table.partitions()).items()
        if folder_count > MAX_FOLDERS
    ]:
        rows = table.read(fragmented_partitions)
        table.append(reduce_fn(rows) if reduce_fn else rows, fragmented_partitions)
