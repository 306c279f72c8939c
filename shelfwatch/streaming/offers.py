"""Streaming jobs that track the current price of each offer and emit price change events.

An offer's latest row is the maximum by price date, landing time and row ID. Max is associative, commutative and
idempotent, so arrival order, batch boundaries and retries do not affect the result. State is kept in a table instead of
a per-key state store, so batches are partially aggregated before the shuffle and hot keys do not cause skew. Each batch
appends only its latest row per offer, and reads at most the buckets that contain its offers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.numbers import pct_change, round_half_even
from shelfwatch.operators.daily import ARRIVAL_ORDER, valid_rows
from shelfwatch.operators.frames import join_lookup
from shelfwatch.operators.observations import OFFER_KEYS, filter_positive_prices
from shelfwatch.operators.scans import running_max_before
from shelfwatch.session import materialize
from shelfwatch.sources.store import Table
from shelfwatch.streaming.runner import append_idempotently, start_foreach_batch

# An offer's rows are ordered by these columns; the greatest row is the latest.
RECENCY_COLUMNS = ("price_date", *ARRIVAL_ORDER)
DETAIL_COLUMNS = ("price", "promo", "category_name")

CURRENT_SCHEMA = """
    product_id string, merchant string, price_date date, landed_at timestamp_ntz, row_id bigint,
    price double, promo string, category_name string"""
EVENT_SCHEMA = """
    row_id bigint, product_id string, merchant string, price_date date,
    old_price double, new_price double, pct_change double"""


def offer_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of each batch's latest row per offer, hash-partitioned by offer key."""
    return Table(
        spark, f"{folder}/current_prices", CURRENT_SCHEMA, bucket_by=OFFER_KEYS
    )


def current_prices(
    spark: SparkSession, folder: str, of: DataFrame | None = None
) -> DataFrame:
    """Return the latest row for each offer. If `of` is given, return only its offers and read only their buckets."""
    table = offer_table(spark, folder)
    if of is None or not table.folders():
        return most_current(table.read())
    bucket_rows = table.read(table.partitions_of(of))
    return most_current(
        join_lookup(
            bucket_rows, of.select(*OFFER_KEYS).distinct(), OFFER_KEYS, "left_semi"
        )
    )


def price_change_table(spark: SparkSession, folder: str) -> Table:
    """Return the event table, with one row per change in an offer's known price."""
    return Table(
        spark, f"{folder}/price_changes", EVENT_SCHEMA, date_column="price_date"
    )


def filter_valid_offers(daily: DataFrame) -> DataFrame:
    """Keep daily rows with a positive price, non-null offer keys and a valid date."""
    return valid_rows(filter_positive_prices(daily, OFFER_KEYS)).select(
        *OFFER_KEYS, *RECENCY_COLUMNS, *DETAIL_COLUMNS
    )


def most_current(rows: DataFrame) -> DataFrame:
    """Return the latest row for each offer."""
    return (
        rows.groupBy(*OFFER_KEYS)
        .agg(F.max(struct(*RECENCY_COLUMNS, *DETAIL_COLUMNS)).alias("current"))
        .select(*OFFER_KEYS, "current.*")
    )


def price_changes(rows: DataFrame, previous_rows: DataFrame) -> DataFrame:
    """Return an event for each row that, in arrival order, supersedes its offer's latest row with a different price.

    `previous_rows` holds each offer's latest row from earlier batches.
    """
    state = struct(*RECENCY_COLUMNS, "price").alias("state")
    combined_rows = (
        previous_rows.withColumn("is_new", lit(False))
        .unionByName(rows.withColumn("is_new", lit(True)))
        .select(*OFFER_KEYS, "is_new", *ARRIVAL_ORDER, state)
    )
    return (
        running_max_before(
            combined_rows, OFFER_KEYS, ["is_new", *ARRIVAL_ORDER], "state", "before"
        )
        .filter("is_new AND state > before AND state.price <> before.price")
        .selectExpr(
            "row_id",
            *OFFER_KEYS,
            "state.price_date",
            "before.price AS old_price",
            "state.price AS new_price",
        )
        .withColumn(
            "pct_change", round_half_even(pct_change("new_price", "old_price"), 1)
        )
    )


def start_current_prices(
    daily: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Keep `current_prices` up to date. Same-date corrections replace the price; late rows with older dates do not."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_idempotently(
            offer_table(batch.sparkSession, folder),
            most_current(batch),
            batch_id,
            most_current,
        )

    return [
        start_foreach_batch(
            filter_valid_offers(daily),
            upsert,
            f"{folder}/checkpoints/current_prices",
            interval,
        )
    ]


def start_price_changes(
    daily: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append each price change to `price_change_table` exactly once, using `offer_table` as the state table."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = materialize(batch)
        events = price_changes(rows, current_prices(spark, folder, of=rows))
        append_idempotently(price_change_table(spark, folder), events, batch_id)
        append_idempotently(
            offer_table(spark, folder), most_current(rows), batch_id, most_current
        )

    return [
        start_foreach_batch(
            filter_valid_offers(daily),
            emit,
            f"{folder}/checkpoints/price_changes",
            interval,
        )
    ]
