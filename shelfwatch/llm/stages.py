"""Runs corpus pipeline stages with checkpointing, so an interrupted run loses only the stage in progress.

Each stage attempt writes to a new Parquet directory. Once the write succeeds, a completion marker records the directory
and the input it was built from. Nothing is deleted, and an output directory supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

from shelfwatch.llm.frames import write_table
from shelfwatch.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def file_fingerprint(*tables: DataFrame) -> str:
    """Return a checksum of the paths, sizes and modification times of the files containing these tables' rows."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    file_hashes = reduce(
        DataFrame.union, (table.select(file_hash) for table in tables)
    ).distinct()
    return file_hashes.agg(F.hex(coalesce(bit_xor("file"), lit(0)))).first()[0]


def run_stages(
    stages: Sequence[Stage],
    docs: DataFrame,
    tables_dir: str,
    output_dir: str,
    fingerprint: str,
) -> DataFrame:
    """Run each stage on the checkpointed output of the previous one and return the final result.

    Every stage also receives `tables_dir`. A stage is skipped if `output_dir` already has its result for the same
    input, which for the first stage means the same `fingerprint`. Code changes do not invalidate checkpoints.
    """
    spark = docs.sparkSession
    fs = FileSystem(docs.sparkSession)
    input_id = fingerprint
    for stage_number, (name, stage) in enumerate(stages, 1):
        marker = _read_completion_marker(fs, output_dir, stage_number)
        if marker and (marker["stage"], marker["source"]) == (name, input_id):
            log.info("Stage %s is done already", name)
            docs = spark.read.parquet(f"{output_dir}/{marker['folder']}")
        else:
            marker = {
                "stage": name,
                "source": input_id,
                "folder": f"{name}/{uuid.uuid4().hex}",
            }
            docs = write_table(
                stage(spark, docs, tables_dir), f"{output_dir}/{marker['folder']}"
            )
            with fs.create(
                _completion_marker_path(output_dir, stage_number), replace=True
            ) as file:
                file.write(json.dumps(marker))
        input_id = marker["folder"]
    return docs


def read_stage_results(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the output of each completed stage of the latest run in `output_dir`, in stage order."""
    fs, markers = FileSystem(spark), []
    while marker := _read_completion_marker(fs, output_dir, len(markers) + 1):
        if markers and marker["source"] != markers[-1]["folder"]:
            break
        markers.append(marker)
    return {
        marker["stage"]: spark.read.parquet(f"{output_dir}/{marker['folder']}")
        for marker in markers
    }


def _completion_marker_path(output_dir: str, stage_number: int) -> str:
    return f"{output_dir}/receipts/{stage_number}.json"


def _read_completion_marker(
    fs: FileSystem, output_dir: str, stage_number: int
) -> dict[str, str] | None:
    path = _completion_marker_path(output_dir, stage_number)
    return json.loads(fs.read_text(path)) if fs.exists(path) else None
