"""Tests for streaming jobs across micro-batches, restarts and batch retries."""

import os
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfwatch.operators.frames import create_local_df
from shelfwatch.plans import table_updates
from shelfwatch.plans.history import observation_table, quarantine_table, series_table
from shelfwatch.plans.ingest import PRICE_FEED
from shelfwatch.queries import streams_sql
from shelfwatch.sources.store import list_unused_paths
from shelfwatch.sources.tables import DAILY_SCHEMA, FETCH_SCHEMA, daily_prices
from shelfwatch.streaming import ingest, medians, monitor, offers
from shelfwatch.streaming.runner import await_all, read_inbox, replay
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    make_fetch,
    make_observation,
    make_price_document,
    product,
    collect_sorted_rows,
    write_parquet,
    write_tables,
)
from tests.comparison import assert_same_table, run_sql


class Feed:
    """Test harness that writes files to an inbox and restarts the streaming job for each run."""

    def __init__(self, spark, folder, job, schema=DAILY_SCHEMA):
        self.spark = spark
        self.job = job
        self.schema = schema
        self.inbox = folder / "inbox"
        self.output = str(folder / "output")
        self.row_count = 0

    def land(self, *rows: dict) -> "Feed":
        write_parquet(rows, self.schema, self.inbox / f"{self.row_count}.parquet")
        self.row_count += len(rows)
        return self

    def land_prices(self, january_day: int, *entries: tuple) -> "Feed":
        landed_at = datetime(2025, 1, january_day, 23, 59)
        rows = (
            make_observation(
                day,
                price,
                product_id=product_id,
                row_id=self.row_count + n,
                file_name="f",
                landed_at=landed_at,
            )
            for n, (product_id, day, price) in enumerate(entries)
        )
        return self.land(*rows)

    def run(self) -> list:
        queries = self.job(
            read_inbox(self.spark, str(self.inbox), self.schema), self.output
        )
        await_all(queries)
        return queries

    def run_into_a_stop(self) -> None:
        with pytest.raises(StreamingQueryException, match="Stopped"):
            self.run()

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit so Spark retries a fully written batch, as after a pre-commit crash."""
        for commits_dir in (self.inbox.parent / "output" / "checkpoints").glob(
            "*/commits"
        ):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (medians.start_weekly_medians, series_table, streams_sql.STREAM_WEEKLY_MEDIAN),
        (
            offers.start_price_changes,
            offers.price_change_table,
            streams_sql.STREAM_PRICE_CHANGES,
        ),
    ],
    ids=["weekly medians", "price changes"],
)
def test_results_are_independent_of_batch_boundaries(spark, tmp_path, job, table, sql):
    tables_dir = write_tables(
        tmp_path / "tables",
        daily_prices=generate_edge_case_tables(seed=1)["daily_prices"],
    )
    replay(
        daily_prices(spark, str(tables_dir)),
        "landed_at",
        job,
        str(tmp_path / "output"),
        deliveries=5,
    )
    result = table(spark, str(tmp_path / "output"))
    assert result.notes["batch_id"] >= 4
    assert_same_table(
        result.read().toArrow(), run_sql(sql, tables_dir).select(result.schema.names)
    )


def test_weekly_window_closes_seven_days_after_week_end(spark, tmp_path):
    feed = Feed(spark, tmp_path, medians.start_weekly_medians)
    feed.land_prices(
        6, ("a", "6-1-2025", 1.0), ("far ahead", "1-6-2026", 9.0), ("a", "never", 1.0)
    ).run()
    feed.land_prices(19, ("a", "06-01-2025", 1.0), ("b", "12-1-2025", 2.0)).run()
    assert collect_sorted_rows(
        medians.open_week_table(spark, feed.output).read(), "price"
    ) == [(1.0,), (2.0,), (9.0,)]
    feed.land_prices(20, ("c", "12-1-2025", 50.0), ("a", "20-1-2025", None)).run()
    assert collect_sorted_rows(
        medians.open_week_table(spark, feed.output).read(), "price"
    ) == [(None,), (9.0,)]

    assert collect_sorted_rows(
        series_table(spark, feed.output).read(),
        "week_start",
        "observation_count",
        "median_price",
    ) == [
        (date(2025, 1, 6), 2, 1.5),
        (date(2025, 1, 20), 0, None),
        (date(2026, 6, 1), 1, 9.0),
    ]
    quarantined_df = quarantine_table(spark, feed.output).read()
    assert collect_sorted_rows(quarantined_df, "reason", "price") == [
        ("bad_date", 1.0),
        ("late", 50.0),
    ]


def test_out_of_order_rows_are_counted_or_quarantined_exactly_once(
    spark, tmp_path, stop_before_write
):
    feed = Feed(spark, tmp_path, medians.start_weekly_medians)
    feed.land_prices(7, ("a", "6-1-2025", 1.0)).land_prices(
        21, ("a", "14-1-2025", 2.0)
    ).run()
    feed.land_prices(15, ("b", "7-1-2025", 3.0), ("b", "15-1-2025", 4.0))
    stop_before_write("open_weeks/commits")
    feed.run_into_a_stop()
    (query,) = feed.run()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2
    feed.forget_last_commit()
    feed.run()
    assert collect_sorted_rows(
        series_table(spark, feed.output).read(), "observation_count", "median_price"
    ) == [(1, 1.0), (2, 3.0)]
    assert collect_sorted_rows(
        quarantine_table(spark, feed.output).read(), "reason", "price"
    ) == [("closed", 3.0)]


def test_monitor_counts_file_arriving_weeks_late(spark, tmp_path):
    feed = Feed(spark, tmp_path, monitor.start_load_monitor)
    for day in (1, 30, 31, 1):
        feed.land_prices(day, ("a", f"{day}-1-2025", 1.0)).run()
    counts = dict(
        collect_sorted_rows(
            monitor.read_load_health(spark, feed.output), "window_start", "row_count"
        )
    )
    assert (counts[date(2025, 1, 1)], sum(counts.values())) == (2, 4 * 7)


def count_rows_per_file(folder) -> dict[Path, int]:
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(folder).rglob("*.parquet")
    }


def test_batch_writes_only_new_observations_and_deletes_closed_week_state(
    spark, tmp_path
):
    feed = Feed(spark, tmp_path, medians.start_weekly_medians)
    state_dir = tmp_path / "output" / "open_weeks"
    initial_prices = [(str(i), "6-1-2025", 1.0) for i in range(3000)]
    feed.land_prices(6, *initial_prices).run()
    counts_before = count_rows_per_file(state_dir)
    feed.land_prices(7, *initial_prices, ("new", "7-1-2025", 2.0)).run()
    assert counts_before.items() <= count_rows_per_file(state_dir).items() and sorted(
        count_rows_per_file(state_dir).values()
    ) == [1, 3000]

    counts_before = count_rows_per_file(state_dir)
    series_version = series_table(spark, feed.output).version
    feed.land_prices(8, *initial_prices).run()
    assert (
        count_rows_per_file(state_dir),
        series_table(spark, feed.output).version,
    ) == (counts_before, series_version)

    feed.land_prices(20, ("a", "20-1-2025", 3.0)).run()
    assert [path.parent.name for path in count_rows_per_file(state_dir)] == [
        "stored_period=2025-01-20"
    ]
    assert collect_sorted_rows(
        series_table(spark, feed.output).read(), "observation_count"
    ) == [(1,), (3001,)]


def test_week_from_previous_run_closes_and_its_files_are_listed_as_unused(
    spark, tmp_path, start_new_run
):
    feed = Feed(spark, tmp_path, medians.start_weekly_medians)
    feed.land_prices(6, ("a", "6-1-2025", 1.0)).run()
    (week_dir,) = medians.open_week_table(spark, feed.output).folders()
    start_new_run()
    feed.land_prices(20, ("a", "never", 3.0)).run()
    assert medians.open_week_table(spark, feed.output).read().isEmpty()
    assert str(Path(week_dir).parent) in list_unused_paths(
        spark, f"{feed.output}/open_weeks"
    )


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    feed = Feed(spark, tmp_path, offers.start_current_prices)
    feed.land_prices(7, ("a", "7-1-2025", 1.0)).run()
    feed.land_prices(8, ("b", "7-1-2025", 1.0))
    os.utime(feed.inbox / "1.parquet", (1e9, 1e9))
    feed.run()
    assert offers.current_prices(spark, feed.output).count() == 2


@pytest.mark.parametrize(
    "job", [offers.start_current_prices, offers.start_price_changes]
)
def test_small_batch_does_not_read_or_rewrite_unaffected_buckets(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(table_updates, "MAX_FOLDERS", 2)
    feed = Feed(spark, tmp_path, job)
    feed.land_prices(1, *((str(i), "1-1-2025", 1.0) for i in range(3000))).run()
    counts_before = count_rows_per_file(tmp_path / "output" / "current_prices")
    feed.land_prices(2, ("7", "2-1-2025", 2.0)).run()
    ((new_file, row_count),) = (
        count_rows_per_file(tmp_path / "output" / "current_prices").items()
        - counts_before.items()
    )
    assert row_count == 1

    # Temporarily corrupt the other buckets so that reading any of them fails.
    other_bucket_files = {
        path: path.read_bytes()
        for path in counts_before
        if path.parent.name != new_file.parent.name
    }
    for path, content in other_bucket_files.items():
        path.write_bytes(bytes(len(content)))
    for day in (3, 4):
        feed.land_prices(day, ("7", f"{day}-1-2025", float(day))).run()
    for path, content in other_bucket_files.items():
        path.write_bytes(content)
    assert (
        len(offers.offer_table(spark, feed.output).folders())
        == len(other_bucket_files) + 2
    )
    assert collect_sorted_rows(
        offers.current_prices(spark, feed.output).groupBy("price").count()
    ) == [(1.0, 2999), (4.0, 1)]


def test_stale_row_does_not_overwrite_current_price(spark, tmp_path):
    feed = Feed(spark, tmp_path, offers.start_current_prices)
    feed.land_prices(
        7, ("a", "7-1-2025", 1.0), ("b", "7-1-2025", 1.0), ("c", "7-1-2025", 1.0)
    ).run()
    feed.land_prices(
        8, ("a", "7-1-2025", 2.0), ("b", "6-1-2025", 2.0), ("c", "8-1-2025", 0.0)
    ).run()
    feed.forget_last_commit()
    feed.run()
    current_df = offers.current_prices(spark, feed.output)
    assert collect_sorted_rows(current_df, "product_id", "price") == [
        ("a", 2.0),
        ("b", 1.0),
        ("c", 1.0),
    ]


def test_price_changes_are_emitted_exactly_once(spark, tmp_path, stop_before_write):
    feed = Feed(spark, tmp_path, offers.start_price_changes)
    feed.land_prices(7, ("a", "7-1-2025", 1.0), ("a", "7-1-2025", 1.0)).run()
    stop_before_write("current_prices/commits")
    feed.land_prices(
        8, ("a", "6-1-2025", 9.0), ("a", "8-1-2025", 2.0), ("a", "8-1-2025", 1.0)
    ).run_into_a_stop()
    feed.run()
    feed.forget_last_commit()
    feed.land_prices(9, ("a", "9-1-2025", 1.0), ("a", "9-1-2025", 1.5)).run()
    events_df = offers.price_change_table(spark, feed.output).read()
    assert collect_sorted_rows(
        events_df, "row_id", "old_price", "new_price", "pct_change"
    ) == [
        (3, 1.0, 2.0, 100.0),
        (4, 2.0, 1.0, -50.0),
        (6, 1.0, 1.5, 50.0),
    ]


def test_very_late_row_updates_daily_median(spark, tmp_path, stop_before_write):
    baselines_df = create_local_df(
        spark,
        [{"category": "milk", "baseline": 2.0}],
        "category string, baseline double",
    )
    feed = Feed(
        spark, tmp_path, partial(medians.start_baseline_changes, baselines=baselines_df)
    )
    feed.land_prices(2, ("a", "1-1-2025", 2.0), ("a", "2-1-2025", 1.0)).run()
    stop_before_write("daily_changes")
    feed.land_prices(
        31, ("a", "1-1-2025", 2.0), ("b", "1-1-2025", 4.0)
    ).run_into_a_stop()
    feed.run()
    changes_df = medians.daily_change_table(spark, feed.output).read()
    assert collect_sorted_rows(changes_df, "median_price", "pct_from_baseline") == [
        (1.0, -50.0),
        (3.0, 50.0),
    ]


def test_monitor_does_not_double_count_on_retry(spark, tmp_path, stop_before_write):
    feed = Feed(spark, tmp_path, monitor.start_load_monitor)
    feed.land_prices(10, ("a", "3-1-2025", 1.0), ("a", "2-1-2025", None)).run()
    stop_before_write("load_health")
    feed.land_prices(16, ("a", None, 1.0)).run_into_a_stop()
    feed.run()
    counts = {
        row[0].day: row[2:]
        for row in collect_sorted_rows(monitor.read_load_health(spark, feed.output))
    }
    assert sorted(counts) == list(range(4, 17))
    assert (counts[9], counts[10], counts[11]) == (
        (2, 0, 1, 1),
        (3, 1, 1, 1),
        (1, 1, 0, 0),
    )


def test_ingest_deduplicates_refetched_observations(spark, tmp_path, stop_before_write):
    feed = Feed(spark, tmp_path, ingest.start_price_ingest, FETCH_SCHEMA)
    feed.land(
        make_fetch(1, make_price_document([product("001", [1.0, 1.0], "1-1-2020")]))
    ).run()
    refetched_document = make_price_document(
        [product("001", [1.0, 2.0], "01-01-2020"), product("002", [3.0], "soon")]
    )
    stop_before_write("observations/commits")
    feed.land(
        make_fetch(2, refetched_document, source_id=2), make_fetch(3, "")
    ).run_into_a_stop()
    feed.run()
    assert collect_sorted_rows(
        observation_table(spark, feed.output).read(), "price"
    ) == [(1.0,), (2.0,)]
    assert collect_sorted_rows(
        ingest.undated_row_table(spark, feed.output).read(), "product_id"
    ) == [("002",)]
    assert collect_sorted_rows(
        PRICE_FEED.quarantine(spark, feed.output).read(), "fetch_id", "reason"
    ) == [(3, "empty")]
