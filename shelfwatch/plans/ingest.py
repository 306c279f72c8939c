"""Daily ingestion of fetched feed documents into snapshot tables.

For each feed, the output folder holds `snapshots`, a `quarantine` of unreadable fetches, and a `ledger` of processed
fetches. The ledger is written last and every earlier step is idempotent, so an interrupted run is safe to rerun.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    to_date,
    when,
    xxhash64,
)

from shelfwatch.functions.dates import (
    basket_file_name,
    date_literal,
    format_day_first,
    price_file_name,
    to_utc_timestamp_ntz,
)
from shelfwatch.operators.frames import broadcast_if_small, join_lookup
from shelfwatch.plans.table_updates import (
    insert_missing,
    replace_rows,
    compact_partitions,
)
from shelfwatch.session import (
    run_concurrently,
    materialize,
    materialize_as_parquet,
    working_copies,
)
from shelfwatch.sources.basket_feed import basket_rows, parse_basket_documents
from shelfwatch.sources.csv_files import read_csv
from shelfwatch.sources.fetches import latest_fetches, unreadable
from shelfwatch.sources.landed import build_stream_reader
from shelfwatch.sources.price_feed import parse_price_documents, price_observations
from shelfwatch.sources.store import PERIOD, Table
from shelfwatch.sources.tables import (
    FETCH_SCHEMA,
    OBSERVATION_COLUMNS,
    OBSERVATION_SCHEMA,
)

log = logging.getLogger(__name__)


class IngestSummary(NamedTuple):
    """The number of new fetches in a run and how many of them were quarantined."""

    new_fetches: int
    quarantined: int


@dataclass(frozen=True)
class Feed:
    """A feed definition. `parse` adds each fetch's status, `snapshot_dates` and content; `flatten` produces its rows."""

    name: str
    parse: Callable[[DataFrame], DataFrame]
    flatten: Callable[[DataFrame], DataFrame]
    snapshot_dates: tuple[str, ...]
    row_schema: str
    file_format: Literal["parquet", "csv"]

    @property
    def _snapshot_schema(self) -> str:
        return ", ".join(
            ["source_id bigint", *(f"{name} date" for name in self.snapshot_dates)]
        )

    def documents(self, fetches: DataFrame) -> tuple[DataFrame, IngestSummary]:
        """Parse, count and materialize the fetches once for downstream reuse. Only unreadable ones retain `body`."""
        parsed = self.parse(fetches).withColumn(
            "body", expr("IF(status = 'ok', NULL, body)")
        )
        counts = Observation()
        metrics = ("count(*) AS new_fetches", "count_if(status <> 'ok') AS quarantined")
        return materialize_as_parquet(
            parsed.observe(counts, *map(expr, metrics))
        ), IngestSummary(**counts.get)

    def snapshots(self, spark: SparkSession, folder: str) -> Table:
        """Return the snapshot table, partitioned by snapshot date and bucketed by source."""
        return Table(
            spark,
            f"{folder}/{self.name}/snapshots",
            f"{self._snapshot_schema}, {self.row_schema}",
            date_column=self.snapshot_dates[0],
            period="day",
            bucket_by=["source_id"],
            file_format=self.file_format,
        )

    def quarantine(self, spark: SparkSession, folder: str) -> Table:
        """Return the table of unreadable fetches and their rejection reasons."""
        schema = f"{FETCH_SCHEMA}, reason string"
        return Table(
            spark, f"{folder}/{self.name}/quarantine", schema, date_column="fetched_at"
        )

    def ledger(self, spark: SparkSession, folder: str) -> Table:
        """Return the table that records each processed fetch and the snapshot it belongs to."""
        schema = f"fetch_id bigint, fetched_at timestamp_ntz, status string, {self._snapshot_schema}"
        return Table(spark, f"{folder}/{self.name}/ledger", schema)


PRICE_FEED = Feed(
    name="prices",
    parse=parse_price_documents,
    flatten=price_observations,
    snapshot_dates=("run_date",),
    row_schema=OBSERVATION_SCHEMA,
    file_format="csv",
)
BASKET_FEED = Feed(
    name="basket",
    parse=parse_basket_documents,
    flatten=basket_rows,
    snapshot_dates=("valid_from", "valid_to"),
    row_schema="retailer string, position int, attributes map<string, string>",
    file_format="parquet",
)


def ingest_feed(
    feed: Feed, fetches: DataFrame, folder: str, run_date: date | None = None
) -> IngestSummary:
    """Ingest the unprocessed fetches up to and including `run_date`.

    The latest readable fetch per source and snapshot replaces only that source's rows in the snapshot, so only the
    source's bucket is read and rewritten. Unreadable or stale fetches leave the snapshot unchanged.
    """
    with working_copies(fetches.sparkSession):
        return _ingest(feed, fetches, folder, run_date)


def _ingest(
    feed: Feed, fetches: DataFrame, folder: str, run_date: date | None
) -> IngestSummary:
    spark = fetches.sparkSession
    ledger = feed.ledger(spark, folder)
    documents, summary = feed.documents(_pending_fetches(fetches, ledger, run_date))
    ledger_entries = documents.select(*ledger.schema.names)
    log.info("%s feed: %d new fetches, %d quarantined", feed.name, *summary)
    if not summary.new_fetches:
        return summary

    def write_snapshots() -> None:
        latest = latest_fetches(
            ledger.read().unionByName(ledger_entries), feed.snapshot_dates
        )
        fetches_to_apply = broadcast_if_small(
            latest.join(ledger.read(), "fetch_id", "left_anti")
        )
        rows = feed.flatten(documents.join(fetches_to_apply, "fetch_id", "left_semi"))
        replace_rows(
            feed.snapshots(spark, folder), fetches_to_apply.drop("fetch_id"), rows
        )

    def quarantine_failures() -> None:
        insert_missing(
            feed.quarantine(spark, folder), unreadable(documents), ["fetch_id"]
        )

    run_concurrently(spark, write_snapshots, quarantine_failures)
    ledger.append(ledger_entries)
    compact_partitions(ledger)
    return summary


def _pending_fetches(
    fetches: DataFrame, ledger: Table, run_date: date | None
) -> DataFrame:
    """Return fetches up to `run_date` that are not in the ledger. An anti join on ID avoids reading older bodies."""
    fetch_date = to_date("fetched_at")
    eligible = (
        fetches.filter(fetch_date <= date_literal(run_date)) if run_date else fetches
    )
    if not ledger.version:
        return eligible
    pending = materialize(
        eligible.select("fetch_id", "fetched_at").join(
            ledger.read(), "fetch_id", "left_anti"
        )
    )
    (min_date,) = pending.agg(F.min(fetch_date)).first()
    return join_lookup(
        eligible.filter(fetch_date >= date_literal(min_date)),
        pending.select("fetch_id"),
        ["fetch_id"],
        "left_semi",
    )


def run_daily_ingest(
    price_fetches: DataFrame,
    basket_fetches: DataFrame,
    folder: str,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest both feeds up to `run_date`, or for all dates if omitted, and return `list_stored_snapshots`."""
    spark = price_fetches.sparkSession
    run_concurrently(
        spark,
        lambda: ingest_feed(PRICE_FEED, price_fetches, folder, run_date),
        lambda: ingest_feed(BASKET_FEED, basket_fetches, folder, run_date),
    )
    return list_stored_snapshots(spark, folder)


def list_stored_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """List both feeds' snapshots with their date range, conventional file name, source count and row count."""
    prices = PRICE_FEED.snapshots(spark, folder).read()
    baskets = BASKET_FEED.snapshots(spark, folder).read()
    rows = prices.selectExpr(
        f"'{PRICE_FEED.name}' AS feed",
        "run_date AS first_day",
        "run_date AS last_day",
        "source_id",
    )
    rows = rows.union(
        baskets.selectExpr(
            f"'{BASKET_FEED.name}'", "valid_from", "valid_to", "source_id"
        )
    )
    file_name = when(
        col("feed") == PRICE_FEED.name, price_file_name("first_day")
    ).otherwise(basket_file_name("first_day", "last_day"))
    return (
        rows.groupBy("feed", "first_day", "last_day")
        .agg(
            count_distinct("source_id").alias("source_count"),
            count("*").alias("row_count"),
        )
        .select(
            "feed",
            "first_day",
            "last_day",
            file_name.alias("file_name"),
            "source_count",
            "row_count",
        )
    )


def snapshots_as_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the price snapshots in the schema that the refresh jobs expect, as one daily file per run date.

    `landed_at` is the snapshot's write time. Snapshot rows are unordered, so `row_id` is a hash of the row.
    """
    snapshots = PRICE_FEED.snapshots(spark, folder)
    return _as_daily_files(
        snapshots, snapshots.read_with_origin(), to_date(PERIOD), col("written_at")
    )


def stream_snapshots(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the ingested snapshot files for the lossless refresh, in the schema of `snapshots_as_daily_files`.

    Snapshots superseded by a rerun are included while still on disk, as if they had been read before the rerun.
    """
    snapshots = PRICE_FEED.snapshots(spark, folder)
    reader = build_stream_reader(spark, ignoreMissingFiles="true", **options)
    rows = read_csv(reader, f"{snapshots.path}/data/*", snapshots.schema)
    return _as_daily_files(
        snapshots,
        rows,
        col("run_date"),
        to_utc_timestamp_ntz("_metadata.file_modification_time"),
    )


def _as_daily_files(
    snapshots: Table, df: DataFrame, run_date: Column, landed_at: Column
) -> DataFrame:
    row_id = xxhash64(*snapshots.schema.names)
    metadata_cols = {
        "row_id": row_id,
        "file_name": price_file_name(run_date),
        "landed_at": landed_at,
    }
    formatted_cols = {"price_date": format_day_first("price_date")}
    return df.withColumns(metadata_cols | formatted_cols).select(
        *metadata_cols, *OBSERVATION_COLUMNS
    )
