"""Streaming ingestion of price documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.operators.observations import OBSERVATION_KEYS
from shelfwatch.plans.history import observation_table
from shelfwatch.plans.ingest import PRICE_FEED
from shelfwatch.plans.table_updates import insert_missing, compact_partitions
from shelfwatch.session import run_concurrently, materialize
from shelfwatch.sources.fetches import unreadable
from shelfwatch.sources.store import Table
from shelfwatch.sources.tables import OBSERVATION_SCHEMA
from shelfwatch.streaming.runner import append_idempotently, start_foreach_batch


def undated_row_table(spark: SparkSession, folder: str) -> Table:
    """Return the quarantine table for price entries whose product has no valid date."""
    schema = f"source_id bigint, run_date date, {OBSERVATION_SCHEMA}"
    return Table(spark, f"{folder}/undated_rows", schema, date_column="run_date")


def start_price_ingest(
    fetches: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append each observation to `observation_table` exactly once, regardless of its age or how often it is refetched.

    Duplicates can arrive later than any watermark, so each batch is deduplicated against the stored months it covers.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (documents, _), target_table = PRICE_FEED.documents(batch), observation_table(
            spark, folder
        )
        failures = unreadable(documents)
        rows = materialize(PRICE_FEED.flatten(documents))
        observations = (
            rows.filter("price_date IS NOT NULL").select(*OBSERVATION_KEYS).distinct()
        )
        run_concurrently(
            spark,
            lambda: insert_missing(
                target_table, observations, OBSERVATION_KEYS, batch_id=batch_id
            ),
            lambda: append_idempotently(
                PRICE_FEED.quarantine(spark, folder), failures, batch_id
            ),
            lambda: append_idempotently(
                undated_row_table(spark, folder),
                rows.filter("price_date IS NULL"),
                batch_id,
            ),
        )
        compact_partitions(target_table)

    return [
        start_foreach_batch(
            fetches, ingest_batch, f"{folder}/checkpoints/price_ingest", interval
        )
    ]
