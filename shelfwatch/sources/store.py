"""Table storage: plain partitioned Parquet or CSV, with a commit marker that lists the active data folders.

Overwriting in place loses rows if a job fails midway, so Spark writes each change to a new folder, which is then
committed by writing a new marker. Each table supports a single writer.

A run deletes the folders it created once they are superseded. It never deletes folders created by other runs:
`list_unused_paths` lists those for cleanup by the storage retention policy.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from shelfwatch.functions.dates import to_utc_timestamp_ntz
from shelfwatch.operators.frames import input_bytes
from shelfwatch.session import with_isolated_settings
from shelfwatch.settings import (
    SMALL_INPUT_BYTES_PER_CORE,
    TABLE_BUCKETS,
    TABLE_FILE_ROWS,
)
from shelfwatch.sources import csv_files
from shelfwatch.sources.filesystem import FileSystem

# Partition column names, and the length of the ISO date prefix used as the partition value for each period.
WRITE = "stored_write"
PERIOD = "stored_period"
BUCKET = "stored_bucket"
PERIOD_LENGTHS = {"year": 4, "month": 7, "day": 10}
UNDATED_PARTITION = "undated"

# Maximum open files per task in a shuffle-free write. Concurrent writers avoid sorting the rows by partition.
MAX_OPEN_FILES = 64

# Folders and commit markers created by this run, keyed by table path. Only these paths are ever deleted.
_own_paths: defaultdict[str, set[str]] = defaultdict(set)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


class Table:
    """A table, optionally partitioned by `date_column` period and `bucket_by` hash, and sorted by `order_by`.

    Each commit can include `notes`: small JSON metadata values, such as a batch ID, that are committed with the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        date_column: str | None = None,
        period: Literal["year", "month", "day"] = "month",
        bucket_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
        file_format: Literal["parquet", "csv"] = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.date_column = date_column
        self.period = period
        self.bucket_by = tuple(bucket_by)
        self.order_by = tuple(order_by)
        self.file_format = file_format
        self._levels = [
            name
            for name, is_used in ((PERIOD, date_column), (BUCKET, bucket_by))
            if is_used
        ]
        self._files = FileSystem(spark)
        initial_marker = {
            "version": 0,
            "buckets": TABLE_BUCKETS.value(spark),
            "folders": [],
            "notes": {},
        }
        self._marker = _read_latest_commit(self._files, path) or initial_marker

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table has never been written."""
        return self._marker["version"]

    @property
    def notes(self) -> dict:
        """The commit metadata, with the latest value for each key."""
        return dict(self._marker["notes"])

    def folders(self) -> list[str]:
        """Return the data folder paths in date order."""
        return _get_data_folders(self.path, self._marker)

    def partitions(self) -> list[str]:
        """Return each data folder's partition as a path relative to its write folder, e.g. `/stored_period=2025`."""
        return [partition for partition, _ in self._marker["folders"]]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partitions that `rows` map to."""
        return [
            name
            for (name,) in self._placed(rows)
            .selectExpr(self._partition_name)
            .distinct()
            .collect()
        ]

    def is_laid_out(self, rows: DataFrame) -> bool:
        """Check whether a shuffle-free write would produce a few large files. Reads only the partitioning columns."""
        files = (
            self._placed(rows)
            .groupBy(spark_partition_id().alias("task"), *self._levels)
            .count()
        )
        task_stats = files.groupBy("task").agg(
            count("*").alias("files"), F.sum("count").alias("size")
        )
        check = f"max(files) <= {MAX_OPEN_FILES} AND sum(size) >= sum(files) * {TABLE_FILE_ROWS.value(self.spark)}"
        return bool(task_stats.selectExpr(check).first()[0])

    def partitions_on(self, dates: Iterable[date | None]) -> list[str]:
        """Return the existing partitions that may contain rows for the given dates."""
        periods = {
            day.isoformat()[: PERIOD_LENGTHS[self.period]] if day else UNDATED_PARTITION
            for day in dates
        }
        prefixes = (
            tuple(f"/{PERIOD}={period}" for period in periods)
            if self.date_column
            else ""
        )
        return sorted({name for name in self.partitions() if name.startswith(prefixes)})

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given `partitions` using partition pruning."""
        rows = self.read_with_origin()
        if partitions is not None:
            partition_literals = ", ".join(f"'{name}'" for name in partitions)
            rows = rows.filter(
                f"{self._partition_name} IN ({partition_literals})"
                if partitions
                else "false"
            )
        return rows.select(*map(quoted, self.schema.names))

    def read_with_origin(self) -> DataFrame:
        """Read all rows with their partition columns and `written_at` (UTC). Filters on these columns prune files."""
        return self._scan(self.folders())

    def annotate(self, **notes) -> None:
        """Commit metadata without changing the data."""
        self._commit(self._marker["folders"], notes)

    def append(
        self,
        rows: DataFrame,
        dropping: Iterable[str] = (),
        *,
        laid_out: bool = False,
        **notes,
    ) -> None:
        """Append rows and, in the same commit, drop the existing data in the `dropping` partitions.

        Set `laid_out` if each task holds many rows for only a few partitions. Unsorted tables then skip the shuffle.
        """
        dropped_partitions = set(dropping)
        retained_folders = [
            folder
            for folder in self._marker["folders"]
            if folder[0] not in dropped_partitions
        ]
        self._commit(retained_folders + self._write(rows, laid_out), notes)

    @contextmanager
    def appending(
        self, rows: DataFrame, *, laid_out: bool = False
    ) -> Iterator[DataFrame]:
        """Stage rows and yield a DataFrame that reads them back. Commit them only if the `with` block succeeds."""
        staged = self._write(rows, laid_out)
        yield self._scan(_get_data_folders(self.path, {"folders": staged})).select(
            *map(quoted, self.schema.names)
        )
        if staged:
            self._commit(self._marker["folders"] + staged, {})

    def overwrite(self, rows: DataFrame, **notes) -> None:
        """Replace the table's contents with `rows`."""
        self.append(rows, self.partitions(), **notes)

    def remove_superseded(self, *retained_markers: dict) -> None:
        """Delete paths created by this run that neither the latest commit nor `retained_markers` reference.

        Every commit calls this and retains the previous marker so that in-flight reads can finish.
        """
        markers = (
            _read_latest_commit(self._files, self.path) or self._marker,
            *retained_markers,
        )
        referenced_paths = set().union(
            *(_get_referenced_paths(self.path, marker) for marker in markers)
        )
        for path in sorted(_own_paths[self.path] - referenced_paths):
            self._files.remove(path)
            _own_paths[self.path].remove(path)

    @property
    def _partition_name(self) -> str:
        return " || ".join(f"'/{name}=' || {name}" for name in self._levels) or "''"

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                *(StructField(name, StringType()) for name in (WRITE, *self._levels)),
            ]
        )
        if not folders:
            empty_df = self.spark.range(0).select(lit(None).cast(schema).alias("row"))
            return empty_df.selectExpr(
                "row.*", "CAST(NULL AS timestamp_ntz) AS written_at"
            ).limit(0)
        reader = self.spark.read.option("basePath", f"{self.path}/data")
        if self.file_format == "csv":
            rows = csv_files.read_csv(reader, folders, schema)
        else:
            rows = reader.load(folders, "parquet", schema)
        return rows.withColumn(
            "written_at", to_utc_timestamp_ntz("_metadata.file_modification_time")
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        columns: dict[str, Column] = {}
        if self.date_column:
            period = substring(
                col(self.date_column).cast("string"), 1, PERIOD_LENGTHS[self.period]
            )
            columns[PERIOD] = coalesce(period, lit(UNDATED_PARTITION))
        if self.bucket_by:
            columns[BUCKET] = pmod(
                xxhash64(*self.bucket_by), lit(self._marker["buckets"])
            ).cast("string")
        return rows.withColumns(columns)

    def _write(self, rows: DataFrame, laid_out: bool) -> list[list[str]]:
        """Write rows to a new folder. Rebalancing or hashing spreads skewed partitions and sort keys across tasks."""
        columns = [quoted(name) for name in self.schema.names]
        rows = self._placed(rows.select(*columns))
        if self.order_by:
            rows = rows.orderBy(*self._levels, *self.order_by, xxhash64(*columns))
        elif laid_out:
            # Isolate this setting: another write planned with it would fail if it then ran without it.
            rows = with_isolated_settings(
                rows, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
            )
        elif self.bucket_by and input_bytes(rows) <= SMALL_INPUT_BYTES_PER_CORE.value(
            self.spark
        ):
            # Rebalancing would coalesce a small input into one task, which would write many files sequentially.
            rows = rows.repartition(self._marker["buckets"], *self._levels)
        else:
            rows = rows.hint("rebalance", *self._levels)
        write_id = f"{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/data/{WRITE}={write_id}"
        _own_paths[self.path].add(folder)
        writer = (
            csv_files.csv_writer(rows)
            if self.file_format == "csv"
            else rows.write.format("parquet")
        )
        writer.save(folder, partitionBy=self._levels or None)

        partitions = [""]
        for _ in self._levels:
            partitions = [
                f"{parent}/{name}"
                for parent in partitions
                for name in self._files.names(folder + parent)
            ]
        if not partitions:
            self._files.remove(folder)
            _own_paths[self.path].remove(folder)
        _own_paths[self.path].update(folder + partition for partition in partitions)
        return [[partition, write_id] for partition in partitions]

    def _commit(self, folders: list[list[str]], notes: dict) -> None:
        marker = {
            **self._marker,
            "version": self.version + 1,
            "folders": sorted(folders),
            "notes": self.notes | notes,
        }
        marker_json = json.dumps(marker, default=date.isoformat, ensure_ascii=False)
        previous_marker = self._marker
        if (_read_latest_commit(self._files, self.path) or self._marker)[
            "version"
        ] != self.version:
            raise FileExistsError(f"Another writer has changed {self.path}")
        with self._files.create(_get_commit_path(self.path, marker)) as file:
            file.write(marker_json)
        _own_paths[self.path].add(_get_commit_path(self.path, marker))
        self._marker = json.loads(marker_json)
        self.remove_superseded(previous_marker)


def list_unused_paths(spark: SparkSession, table_path: str) -> list[str]:
    """List folders and markers not referenced by the latest commit, including a running job's uncommitted writes."""
    fs = FileSystem(spark)
    if (marker := _read_latest_commit(fs, table_path)) is None:
        raise FileNotFoundError(f"{table_path} holds no table")
    referenced_paths = _get_referenced_paths(table_path, marker)
    leaf_paths = {
        _get_commit_path(table_path, marker),
        *_get_data_folders(table_path, marker),
    }
    parent_paths = {f"{table_path}/commits", *referenced_paths} - leaf_paths
    return sorted(
        {f"{parent}/{name}" for parent in parent_paths for name in fs.names(parent)}
        - referenced_paths
    )


def _read_latest_commit(fs: FileSystem, table_path: str) -> dict | None:
    commit_files = fs.names(f"{table_path}/commits")
    return (
        json.loads(fs.read_text(f"{table_path}/commits/{commit_files[-1]}"))
        if commit_files
        else None
    )


def _get_commit_path(table_path: str, marker: dict) -> str:
    return f"{table_path}/commits/{marker['version']:010d}.json"


def _get_data_folders(table_path: str, marker: dict) -> list[str]:
    return [
        f"{table_path}/data/{WRITE}={write_id}{partition}"
        for partition, write_id in marker["folders"]
    ]


def _get_referenced_paths(table_path: str, marker: dict) -> set[str]:
    """Return the paths of a commit marker, its data folders and their ancestors up to the data root."""
    referenced_paths = {f"{table_path}/data", _get_commit_path(table_path, marker)}
    for folder in _get_data_folders(table_path, marker):
        while folder not in referenced_paths:
            referenced_paths.add(folder)
            folder = folder.rpartition("/")[0]
    return referenced_paths
