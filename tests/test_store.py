"""Tests for table storage: atomic commits, partition pruning, cleanup of superseded files and CSV round trips."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from shelfwatch.operators.frames import create_local_df
from shelfwatch.plans import table_updates
from shelfwatch.plans.history import history_table, store_history
from shelfwatch.plans.table_updates import insert_missing, compact_partitions, upsert
from shelfwatch.session import get_scratch_root, temporary_settings
from shelfwatch.settings import (
    BROADCAST_BYTES,
    SMALL_INPUT_BYTES_PER_CORE,
    TABLE_BUCKETS,
    TABLE_FILE_ROWS,
)
from shelfwatch.sources.store import Table, list_unused_paths
from tests.builders import (
    get_file_mtimes,
    history,
    make_observation,
    collect_sorted_rows,
)
from tests.conftest import Stopped

SCHEMA = "name string, day date, price double"
JANUARY = date(2025, 1, 9)
FEBRUARY = date(2025, 2, 9)


@pytest.fixture
def open_table(spark, tmp_path):
    return partial(Table, spark, str(tmp_path), SCHEMA, date_column="day")


def make_df(spark, *rows):
    return create_local_df(
        spark, (dict(zip(("name", "day", "price"), row)) for row in rows), SCHEMA
    )


def test_unwritten_table_is_empty_and_creates_no_files(open_table, tmp_path):
    assert open_table().read().collect() == []
    assert open_table().read().columns == ["name", "day", "price"]
    assert not get_file_mtimes(tmp_path)


def test_upsert_rewrites_only_affected_partitions_and_preserves_reader_snapshot(
    spark, open_table, tmp_path
):
    open_table().append(
        make_df(
            spark,
            ("a", JANUARY, 1.0),
            ("a", FEBRUARY, 2.0),
            ("b", FEBRUARY, 3.0),
            ("a", None, 4.0),
        )
    )
    table_before = open_table()
    mtimes_before = get_file_mtimes(tmp_path / "data")
    upsert(
        open_table(),
        make_df(spark, ("a", FEBRUARY, None), ("c", FEBRUARY, 5.0)),
        ["name", "day"],
    )

    table_after = open_table()
    february_df = table_after.read(table_after.partitions_on([FEBRUARY]))
    assert collect_sorted_rows(february_df) == [
        ("a", FEBRUARY, None),
        ("b", FEBRUARY, 3.0),
        ("c", FEBRUARY, 5.0),
    ]
    assert (
        "PartitionFilters: [(concat(/stored_period="
        in february_df._jdf.queryExecution().executedPlan().toString()
    )
    assert [
        old == new for old, new in zip(table_before.folders(), table_after.folders())
    ] == [True, False, True]
    assert (table_before.read().count(), table_after.read().count()) == (4, 5)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_repeated_upserts_keep_disk_usage_stable_and_lose_no_data_on_failure(
    spark, open_table, tmp_path, stop_before_write
):
    open_table().append(
        make_df(spark, ("a", JANUARY, 0.0), ("b", JANUARY, 0.0), ("a", FEBRUARY, 0.0))
    )
    get_scratch_root(spark)
    scratch_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    scratch_mtimes_before = get_file_mtimes(scratch_dir)
    file_counts = []
    for price in map(float, range(1, 7)):
        if price == 4:
            stop_before_write("commits")
            with pytest.raises(Stopped):
                upsert(
                    open_table(), make_df(spark, ("b", JANUARY, 99.0)), ["name", "day"]
                )
            assert collect_sorted_rows(open_table().read(), "price") == [
                (0.0,),
                (0.0,),
                (3.0,),
            ]
        upsert(open_table(), make_df(spark, ("a", JANUARY, price)), ["name", "day"])
        file_counts.append(len(get_file_mtimes(tmp_path)))
    assert (
        len(set(file_counts[1:])) == 1 and len(list(tmp_path.rglob("*.parquet"))) == 3
    )
    assert get_file_mtimes(scratch_dir).keys() <= scratch_mtimes_before.keys()
    assert collect_sorted_rows(open_table().read()) == [
        ("a", JANUARY, 6.0),
        ("a", FEBRUARY, 0.0),
        ("b", JANUARY, 0.0),
    ]


def test_superseded_files_from_other_runs_are_listed_but_not_deleted(
    spark, open_table, tmp_path, start_new_run
):
    open_table().append(make_df(spark, ("a", JANUARY, 1.0), ("a", FEBRUARY, 1.0)))
    (january_dir, _), mtimes_before = open_table().folders(), get_file_mtimes(tmp_path)
    start_new_run()
    for price in (2.0, 3.0):
        upsert(open_table(), make_df(spark, ("a", JANUARY, price)), ["name", "day"])
    open_table().remove_superseded()
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert list_unused_paths(spark, str(tmp_path)) == [
        f"{tmp_path}/commits/0000000001.json",
        january_dir,
    ]
    with pytest.raises(FileNotFoundError):
        list_unused_paths(spark, str(tmp_path / "data"))


def test_table_keeps_initial_bucket_count(spark, open_table):
    rows = [(str(i), JANUARY, 1.0) for i in range(40)]
    with temporary_settings(spark, {TABLE_BUCKETS.name: "3"}):
        open_table(bucket_by=["name"]).append(make_df(spark, *rows))
    upsert(open_table(bucket_by=["name"]), make_df(spark, *rows), ["name", "day"])
    assert len(open_table(bucket_by=["name"]).folders()) == 3
    assert collect_sorted_rows(open_table(bucket_by=["name"]).read()) == sorted(rows)


def test_insert_missing_is_idempotent_and_null_safe(spark, open_table):
    table = open_table()
    table.append(make_df(spark, (None, JANUARY, None), (None, JANUARY, None)))
    for _ in range(2):
        insert_missing(
            table,
            make_df(spark, (None, JANUARY, None), ("", JANUARY, 0.0)),
            ["name", "day", "price"],
        )
    assert collect_sorted_rows(table.read()) == [
        (None, JANUARY, None),
        (None, JANUARY, None),
        ("", JANUARY, 0.0),
    ]


def test_compaction_limits_folder_count_and_skips_unchanged_partitions(
    spark, open_table, monkeypatch
):
    monkeypatch.setattr(table_updates, "MAX_FOLDERS", 3)
    rows = [("a", FEBRUARY, 0.0), *((str(i), JANUARY, 0.5 + i) for i in range(5000))]
    open_table().append(make_df(spark, *rows))
    _, february_dir = open_table().folders()
    for price in range(8):
        rows.append(("b", JANUARY, float(price)))
        table = open_table()
        table.append(make_df(spark, rows[-1]))
        compact_partitions(table)
        assert len(table.folders()) <= 4 and open_table().version == table.version
    assert february_dir in table.folders()
    assert collect_sorted_rows(table.read()) == sorted(rows)


def test_shuffled_history_writes_one_file_per_month_even_when_treated_as_large(
    spark, tmp_path
):
    shuffled_df = history(
        spark, (make_observation(date(2025, 1 + n % 6, 1), 1.0) for n in range(600))
    ).repartition(12)
    with temporary_settings(spark, {SMALL_INPUT_BYTES_PER_CORE.name: "0"}):
        store_history(shuffled_df, str(tmp_path))
    assert len(list(tmp_path.rglob("*.parquet"))) == 6


def test_store_history_skips_shuffle_when_input_partitioning_yields_large_files(
    spark, tmp_path, saved_plans
):
    seed_df = history(
        spark, (make_observation(day, 1.0) for day in (JANUARY, FEBRUARY, None))
    ).coalesce(1)
    store_history(
        seed_df.withColumn("supplier_code", expr("explode(sequence(1L, 60000L))")),
        str(tmp_path),
    )
    (plan,) = saved_plans.values()
    assert "Exchange" not in plan and len(list(tmp_path.rglob("*.parquet"))) == 3
    daily_counts_df = (
        history_table(spark, str(tmp_path)).read().groupBy("price_date").count()
    )
    assert collect_sorted_rows(daily_counts_df) == [
        (None, 60_000),
        (JANUARY, 60_000),
        (FEBRUARY, 60_000),
    ]


def test_rows_and_metadata_are_committed_atomically(
    spark, open_table, stop_before_write
):
    open_table().append(make_df(spark, ("a", JANUARY, 1.0)), mark=JANUARY)
    stop_before_write("commits")
    with pytest.raises(Stopped):
        open_table().overwrite(make_df(spark, ("b", JANUARY, 2.0)), mark=FEBRUARY)
    assert collect_sorted_rows(open_table().read()) == [("a", JANUARY, 1.0)]
    assert open_table().notes == {"mark": "2025-01-09"}


def test_writer_can_read_staged_rows_before_commit(spark, open_table, tmp_path):
    with pytest.raises(Stopped), open_table().appending(
        make_df(spark, ("a", JANUARY, 1.0))
    ):
        raise Stopped
    with open_table().appending(make_df(spark, ("b", JANUARY, 2.0))) as staged_df:
        assert (
            collect_sorted_rows(staged_df),
            collect_sorted_rows(open_table().read()),
        ) == ([("b", JANUARY, 2.0)], [])
    assert collect_sorted_rows(open_table().read()) == [("b", JANUARY, 2.0)]

    mtimes_before = get_file_mtimes(tmp_path)
    with open_table().appending(make_df(spark)) as staged_df:
        assert staged_df.isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_concurrent_writer_cannot_overwrite_earlier_commit(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(make_df(spark, ("a", JANUARY, 1.0)))
    with pytest.raises(FileExistsError):
        second_writer.append(make_df(spark, ("b", JANUARY, 1.0)))
    assert collect_sorted_rows(open_table().read(), "name") == [("a",)]


@given(
    st.lists(
        st.none() | st.text(alphabet="a ,\"'\\\n\r\t#\0γ🧼", max_size=6),
        min_size=300,
        max_size=300,
    )
)
def test_csv_table_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    schema = "first string, middle string, last string"
    records = [
        dict(zip(("first", "middle", "last"), texts[start : start + 3]))
        for start in range(0, len(texts), 3)
    ]
    df = create_local_df(spark, [*records, {}], schema)
    table = Table(spark, str(tmp_path_factory.mktemp("csv")), schema, file_format="csv")
    table.append(df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_large_insert_joins_only_existing_dates_and_writes_without_repartitioning(
    spark, open_table, saved_plans
):
    existing_rows = [("a", None, 1.0), ("b", JANUARY, None)]
    new_rows = [
        ("c", None, 1.0),
        ("d", JANUARY, None),
        ("e", date(2025, 1, 10), 1.0),
        ("f", FEBRUARY, 1.0),
    ]
    open_table().append(make_df(spark, *existing_rows))
    with temporary_settings(
        spark, {BROADCAST_BYTES.name: "0", TABLE_FILE_ROWS.name: "1"}
    ):
        for _ in range(2):
            insert_missing(
                open_table(),
                make_df(spark, *existing_rows, *new_rows),
                ["name", "day", "price"],
            )
    assert collect_sorted_rows(open_table().read()) == existing_rows + new_rows
    (plan,) = (
        plan for path, plan in saved_plans.items() if "stored_write=000002" in path
    )
    assert "Exchange" not in plan.partition("Union")[0]


def test_unshuffled_write_isolates_its_config_from_concurrent_writes(
    spark, open_table, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_save = DataFrameWriter.save
    conf_values = []

    def spy_save(self, path, **options):
        conf_values.append(
            (self._df.sparkSession.conf.get(conf_key), spark.conf.get(conf_key))
        )
        original_save(self, path, **options)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    rows = [("a", JANUARY, 1.0), ("b", FEBRUARY, 2.0), ("c", JANUARY, 3.0)]
    open_table().append(make_df(spark, *rows).coalesce(1), laid_out=True)
    assert (conf_values, collect_sorted_rows(open_table().read())) == (
        [("64", "0")],
        rows,
    )
