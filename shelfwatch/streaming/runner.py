"""Helpers for starting streaming jobs and replaying stored tables through them.

A job is a function that takes a streaming DataFrame, an output folder and a trigger interval, and returns its running
queries. The folder holds the job's tables and checkpoints, so restarting with the same folder resumes the job.
"""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_size, col, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfwatch.operators.frames import input_bytes
from shelfwatch.plans.table_updates import compact_partitions
from shelfwatch.session import new_scratch_path, temporary_settings, working_copies
from shelfwatch.sources.filesystem import FileSystem
from shelfwatch.sources.landed import build_stream_reader
from shelfwatch.sources.store import Table

StreamingJob = Callable[[DataFrame, str], list[StreamingQuery]]

# Target input size of each delivery (one time range of the source table) during a replay.
INPUT_BYTES_PER_DELIVERY = 256 << 30
MIN_DELIVERIES, MAX_DELIVERIES = 2, 500


def read_inbox(
    spark: SparkSession, inbox: str, schema: str | StructType, **options: str
) -> DataFrame:
    """Read the Parquet files under `inbox` as a stream. Accepts reader options such as `maxFilesPerTrigger`."""
    return build_stream_reader(spark, **options).schema(schema).parquet(inbox)


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Run `batch_handler` on each micro-batch, triggering every `interval` or with `availableNow` if it is not set."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with working_copies(batch.sparkSession):
            batch_handler(batch, batch_id)

    writer = stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_with_cleanup)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Check whether the batch is already committed to the table, as can happen when it is retried after a restart."""
    return table.notes.get("batch_id", -1) >= batch_id


def append_idempotently(
    table: Table, rows: DataFrame, batch_id: int, reducer: Callable | None = None
) -> None:
    """Append a batch unless it is already committed, then compact partitions as needed."""
    if not is_batch_committed(table, batch_id):
        table.append(rows, batch_id=batch_id)
    compact_partitions(table, reducer)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = list(queries)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def replay(
    rows: DataFrame,
    time_column: str,
    job: StreamingJob,
    folder: str,
    deliveries: int | None = None,
) -> None:
    """Backfill a new streaming job from a stored table, resuming from its checkpoint after each delivery."""
    for stream in replay_deliveries(rows, time_column, deliveries):
        await_all(job(stream, folder))


def replay_deliveries(
    rows: DataFrame, time_column: str, deliveries: int | None = None
) -> Iterator[DataFrame]:
    """Copy rows to a new inbox in chronological deliveries, yielding a stream over the inbox after each one."""
    spark = rows.sparkSession
    size_bytes = input_bytes(rows)
    deliveries = deliveries or min(
        max(size_bytes // INPUT_BYTES_PER_DELIVERY, MIN_DELIVERIES), MAX_DELIVERIES
    )
    fs = FileSystem(spark)
    inbox = new_scratch_path(spark, "inbox")
    for index, staged_path in enumerate(
        _stage_deliveries(rows, time_column, deliveries), start=1
    ):
        fs.rename(staged_path, f"{inbox}/{index}")
        yield read_inbox(spark, inbox, rows.schema)


def _stage_deliveries(rows: DataFrame, time_column: str, deliveries: int) -> list[str]:
    """Stage rows partitioned by approximate quantiles of `time_column`, and return the folders in time order."""
    spark = rows.sparkSession
    quantiles = [index / deliveries for index in range(1, deliveries + 1)]
    upper_bounds = rows.select(
        array_distinct(percentile_approx(time_column, quantiles))
    ).scalar()
    binned_rows = rows.withColumn("delivery", upper_bounds).withColumn(
        "delivery",
        array_size(F.filter("delivery", lambda bound: bound < col(time_column))),
    )
    staging_path = new_scratch_path(spark, "deliveries")
    # Allow a few concurrent file writers so that tasks can avoid sorting their rows by delivery.
    with temporary_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"}):
        binned_rows.write.partitionBy("delivery").parquet(staging_path)
    partition_names = sorted(
        FileSystem(spark).names(staging_path),
        key=lambda name: int(name.partition("=")[2]),
    )
    return [f"{staging_path}/{name}" for name in partition_names]
