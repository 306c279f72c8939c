"""Incremental updates of category medians from the daily price stream."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    greatest,
    isnotnull,
    isnull,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.dates import date_literal, parse_day_first, week_start
from shelfwatch.functions.numbers import finite_or_null, pct_change, round_half_even
from shelfwatch.operators.daily import valid_rows
from shelfwatch.operators.frames import derive_once
from shelfwatch.operators.medians import median_from_counts
from shelfwatch.operators.observations import (
    OBSERVATION_KEYS,
    filter_by_dates,
    count_prices,
)
from shelfwatch.operators.series import weekly_medians
from shelfwatch.plans.history import (
    CELL_KEYS,
    observation_table,
    quarantine_table,
    series_table,
)
from shelfwatch.plans.table_updates import find_missing_rows, compact_partitions, upsert
from shelfwatch.session import run_concurrently, materialize
from shelfwatch.sources.store import Table
from shelfwatch.sources.tables import IDENTITY_SCHEMA
from shelfwatch.streaming.runner import (
    append_idempotently,
    is_batch_committed,
    start_foreach_batch,
)

# Allowed lateness: the number of days a week keeps accepting rows after it ends on Sunday.
GRACE_DAYS = 7

CATEGORY_DAY_KEY = ("category", "price_date")
DAILY_CHANGE_SCHEMA = "category string, price_date date, median_price double, baseline double, pct_from_baseline double"


def open_week_table(spark: SparkSession, folder: str) -> Table:
    """Return the state table for `start_weekly_medians`: distinct observations in open weeks, partitioned by week."""
    schema = f"week_start date, {IDENTITY_SCHEMA}"
    return Table(
        spark, f"{folder}/open_weeks", schema, date_column="week_start", period="day"
    )


def classify_daily_rows(
    daily: DataFrame, as_of_date: date | None, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Deduplicate observations and capture rejected rows in `aside` in one pass, keeping the latest `landing_day`.

    The rejection reason is `bad_date` if the date is invalid, `late` if the row landed after its week closed, or
    `closed` if it landed on time but earlier batches have already advanced to `as_of_date` and evicted its week's state.
    """

    def is_closed_on(day: Column) -> Column:
        return datediff(day, "week_start") >= 7 + grace_days

    rejection_reason = (
        when(isnull("day"), "bad_date")
        .when(is_closed_on(to_date("landed_at")), "late")
        .when(is_closed_on(date_literal(as_of_date)), "closed")
    )
    return (
        derive_once(daily, "day", parse_day_first("price_date"))
        .withColumn("week_start", week_start("day"))
        .withColumn("reason", rejection_reason)
        .withColumn(
            "aside", when(isnotnull("reason"), struct(*daily.columns, "reason"))
        )
        .withColumns({"price_date": col("day"), "price": finite_or_null("price")})
        .groupBy("week_start", *OBSERVATION_KEYS, "aside")
        .agg(F.max(to_date("landed_at")).alias("landing_day"))
    )


def start_weekly_medians(
    daily: DataFrame,
    folder: str,
    interval: str | None = None,
    grace_days: int = GRACE_DAYS,
) -> list[StreamingQuery]:
    """Upsert weekly medians into `series_table`, and append the rows that cannot count to `quarantine_table`.

    Each batch is read once. It appends to the state only the observations that are new, and recomputes only the weeks
    that gain one. Time follows the landing of rows, so a far-off price date closes nothing. A week that closes leaves
    the state, and its files go at once if this run wrote them. The state is committed last, and the steps before it
    can be repeated.
    """

    def update_medians(batch: DataFrame, batch_id: int) -> None:
        state = open_week_table(batch.sparkSession, folder)
        if not is_batch_committed(state, batch_id):
            _process_batch(batch, batch_id, state, folder, grace_days)
        compact_partitions(state)
        state.remove_superseded()

    return [
        start_foreach_batch(
            daily, update_medians, f"{folder}/checkpoints/open_weeks", interval
        )
    ]


def _process_batch(
    batch: DataFrame, batch_id: int, state: Table, folder: str, grace_days: int
) -> None:
    spark = batch.sparkSession
    previous_as_of_date = state.notes.get("today") and date.fromisoformat(
        state.notes["today"]
    )
    classified_rows = materialize(
        classify_daily_rows(batch, previous_as_of_date, grace_days)
    )

    def update_series() -> tuple[DataFrame, list[date]]:
        new = classified_rows.filter("aside IS NULL").select(*state.schema.names)
        if state.folders():
            new = materialize(find_missing_rows(state, new, OBSERVATION_KEYS))
        (affected_weeks,) = new.agg(collect_set("week_start")).first()
        if affected_weeks:
            observations = state.read(state.partitions_on(affected_weeks)).unionByName(
                new
            )
            upsert(
                series_table(spark, folder),
                weekly_medians(observations),
                CELL_KEYS,
                batch_id=batch_id,
            )
        return new, affected_weeks

    rejected_rows = classified_rows.filter("aside IS NOT NULL").select("aside.*")
    (new, affected_weeks), (as_of_date,), _ = run_concurrently(
        spark,
        update_series,
        classified_rows.agg(
            greatest(F.max("landing_day"), date_literal(previous_as_of_date))
        ).first,
        lambda: append_idempotently(
            quarantine_table(spark, folder), rejected_rows, batch_id
        ),
    )
    weeks = {*affected_weeks, *map(date.fromisoformat, state.notes.get("weeks", ()))}
    open_weeks = sorted(
        week for week in weeks if (as_of_date - week).days < 7 + grace_days
    )
    active = new.filter(col("week_start").isin(open_weeks))
    expired = state.partitions_on(weeks.difference(open_weeks))
    state.append(
        active, dropping=expired, batch_id=batch_id, today=as_of_date, weeks=open_weeks
    )


def daily_change_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of daily category medians and their percentage change from baseline."""
    return Table(
        spark,
        f"{folder}/daily_changes",
        DAILY_CHANGE_SCHEMA,
        date_column="price_date",
        period="year",
    )


def start_baseline_changes(
    daily: DataFrame, folder: str, interval: str | None = None, *, baselines: DataFrame
) -> list[StreamingQuery]:
    """Incrementally update `daily_change_table`. `baselines` has one `baseline` per category.

    Arbitrarily late rows are accepted, so distinct observations are stored in a table instead of streaming state.
    Each batch recomputes only the dates it contains.
    """

    def upsert_changes(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch.distinct())
        observations = observation_table(rows.sparkSession, folder)
        observations.append(find_missing_rows(observations, rows, OBSERVATION_KEYS))
        (affected_dates,) = rows.agg(collect_set("price_date")).first()
        affected_rows = filter_by_dates(
            observations.read(observations.partitions_on(affected_dates)),
            affected_dates,
        )
        medians = median_from_counts(
            count_prices(affected_rows, CATEGORY_DAY_KEY), CATEGORY_DAY_KEY
        )
        changes = medians.join(baselines, "category", "left").withColumn(
            "pct_from_baseline",
            round_half_even(pct_change("median_price", "baseline"), 1),
        )
        upsert(
            daily_change_table(rows.sparkSession, folder),
            changes,
            CATEGORY_DAY_KEY,
            batch_id=batch_id,
        )
        compact_partitions(observations)

    prices = (
        valid_rows(daily)
        .filter("price IS NOT NULL AND category_name IS NOT NULL")
        .select(*OBSERVATION_KEYS)
    )
    return [
        start_foreach_batch(
            prices, upsert_changes, f"{folder}/checkpoints/baseline_changes", interval
        )
    ]
