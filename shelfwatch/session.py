"""Spark session helpers and shared scratch storage for truncating DataFrame lineage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Results do not depend on these settings; the library works in any session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run the same small plans for every batch and report; these four settings reduce the per-query overhead.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Scratch paths created within the innermost `working_copies` block.
_block_paths: ContextVar[list[str]] = ContextVar("block_paths")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("shelfwatch").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings to the session and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_isolated_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return `df` in a cloned session with the given SQL settings, so they do not affect concurrent steps."""
    spark = df.sparkSession
    view_name = f"shelfwatch_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        for name, value in settings.items():
            cloned_session.conf.set(name, value)
        return cloned_session.table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so that their Spark jobs share the cluster, and return their results.

    If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory (`spark.checkpoint.dir`). Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="shelfwatch-")
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    path = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    _block_paths.get([]).append(path)
    return path


@contextmanager
def working_copies(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit. DataFrames backed by those files must not be used afterwards."""
    scratch_paths: list[str] = []
    token = _block_paths.set(scratch_paths)
    try:
        yield
    finally:
        _block_paths.reset(token)
        fs = FileSystem(spark)
        for path in scratch_paths:
            fs.remove(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared scratch directory, so the result survives executor loss."""
    get_scratch_root(df.sparkSession)
    checkpointed = df.checkpoint()
    if (scratch_paths := _block_paths.get(None)) is not None:
        scratch_paths.append(
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so downstream reads of wide rows benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
