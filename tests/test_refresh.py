"""Tests for light refresh, lossless refresh and history merge: incremental and bulk loads, replays and recovery."""

import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from shelfwatch.operators.frames import create_local_df
from shelfwatch.plans import history as stored
from shelfwatch.plans import lossless, refresh
from shelfwatch.plans.rebuild import rebuild_report
from shelfwatch.session import temporary_settings
from shelfwatch.sources.landed import read_daily_files
from shelfwatch.sources.tables import DAILY_SCHEMA
from shelfwatch.streaming.runner import read_inbox
from tests.builders import (
    daily,
    make_daily_rows,
    get_file_mtimes,
    history,
    make_observation,
    collect_sorted_rows,
    write_parquet,
)
from tests.conftest import Stopped

TODAY = date(2025, 2, 1)
HISTORY = [make_observation(date(2025, 1, 5), 1.125)]

# The second file contains a duplicate, the third a backdated price correction, and the last a late-arriving row.
FILES = {
    "data_6_1_2025.csv": [
        ("a", "6-1-2025", 1.0),
        ("b", "6-1-2025", 3.0),
        ("c", "someday", 1.0),
    ],
    "data_7_1_2025.csv": [("a", "06-01-2025", 1.0), ("b", "7-1-2025", 5.0)],
    "data_8_1_2025.csv": [("b", "7-1-2025", 7.0)],
    "data_20_1_2025.csv": [
        ("a", "20-1-2025", 2.0),
        ("b", "20-1-2025", 4.0),
        ("c", "12-1-2025", 9.0),
    ],
}


def load_first_files(spark, num_files: int = len(FILES)):
    return daily(spark, make_daily_rows(dict(list(FILES.items())[:num_files])))


def read_report_medians(folder) -> list[float | None]:
    (category,) = json.loads((folder / "report.json").read_text())["categories"]
    return category["weekly_median"]


def test_light_refresh_applies_files_incrementally(spark, tmp_path):
    refresh.start_from_history(history(spark, HISTORY), str(tmp_path))
    outcomes = []
    for num_files in range(5):
        mtimes_before = get_file_mtimes(tmp_path)
        summary = refresh.refresh_report(
            load_first_files(spark, num_files), str(tmp_path), TODAY
        )
        outcomes.append(
            (
                summary.action,
                get_file_mtimes(tmp_path) != mtimes_before,
                read_report_medians(tmp_path),
            )
        )
    assert outcomes == [
        ("skipped", True, [1.12]),
        ("updated", True, [1.12, 2.0]),
        ("updated", True, [1.12, 3.0]),
        ("skipped", False, [1.12, 3.0]),
        ("updated", True, [1.12, 3.0, None, 3.0]),
    ]
    active_df = refresh.active_week_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(active_df, "product_id", "price") == [
        ("a", 2.0),
        ("b", 4.0),
    ]
    assert (1.125,) in collect_sorted_rows(
        stored.read_stored_series(spark, str(tmp_path)), "median_price"
    )


@pytest.mark.parametrize("stage", ["report.json", "active_week"])
def test_light_refresh_resumes_after_failure(spark, tmp_path, stop_before_write, stage):
    refresh.start_from_history(history(spark, HISTORY), str(tmp_path))
    stop_before_write(stage)
    with pytest.raises(Stopped):
        refresh.refresh_report(load_first_files(spark), str(tmp_path), TODAY)
    assert (
        refresh.refresh_report(
            load_first_files(spark), str(tmp_path), TODAY
        ).files_applied
        == 3
    )
    assert read_report_medians(tmp_path) == [1.12, 3.0, None, 3.0]


def test_mostly_stale_file_is_applied_once_despite_rewinding_watermark(spark, tmp_path):
    stale_file = {
        "data_21_1_2025.csv": [
            ("a", "7-1-2025", 8.0),
            ("b", "7-1-2025", 6.0),
            ("c", "21-1-2025", 1.0),
        ]
    }
    daily_df = daily(spark, make_daily_rows(FILES | stale_file))
    refresh.start_from_history(history(spark, HISTORY), str(tmp_path))
    assert refresh.refresh_report(
        daily_df, str(tmp_path), TODAY
    ).last_data_date == date(2025, 1, 7)
    assert read_report_medians(tmp_path) == [1.12, 7.0, None, 3.0]
    assert refresh.refresh_report(daily_df, str(tmp_path), TODAY).action == "skipped"


@pytest.mark.parametrize("first_name", ["data_8_1_2025.csv", "data_6_1_2052.csv"])
def test_new_date_is_applied_when_file_sorts_before_last_processed_file(
    spark, tmp_path, first_name
):
    first, second = make_daily_rows(
        {
            first_name: [("a", "6-1-2025", 1.0)],
            "data_7_1_2025.csv": [("b", "9-1-2025", 3.0)],
        }
    )
    refresh.start_from_history(history(spark, HISTORY), str(tmp_path))
    refresh.refresh_report(daily(spark, [first]), str(tmp_path), TODAY)
    assert (
        refresh.refresh_report(
            daily(spark, [first, second]), str(tmp_path), TODAY
        ).files_applied
        == 1
    )
    assert read_report_medians(tmp_path) == [1.12, 2.0]


def refresh_lightly(spark, inbox, folder, run_date):
    return refresh.refresh_report(read_daily_files(spark, inbox), folder, run_date)


@pytest.mark.parametrize("run", [refresh_lightly, lossless.refresh_from_csv])
def test_file_is_reread_only_when_modified(spark, tmp_path, run):
    def refresh_from_files():
        run(spark, str(tmp_path / "daily"), str(tmp_path), TODAY)
        return read_report_medians(tmp_path)

    csv_path = tmp_path / "daily" / "data_6_1_2025.csv"
    csv_path.parent.mkdir()
    csv_path.write_text("date,category_name,price\n6-1-2025,milk,1\n")
    assert refresh_from_files() == [1.0]
    # With this limit, opening any file raises an error.
    with temporary_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        assert refresh_from_files() == [1.0]
    csv_path.write_text("date,category_name,price\n6-1-2025,milk,1\n7-1-2025,milk,2\n")
    assert refresh_from_files() == [1.5]


def test_bootstraps_only_when_directory_has_no_data(spark, tmp_path):
    assert (
        refresh.refresh_report(
            load_first_files(spark, 0), str(tmp_path), TODAY
        ).last_data_date
        is None
    )
    summary = refresh.refresh_report(load_first_files(spark, 3), str(tmp_path), TODAY)
    assert summary == refresh.RefreshSummary(
        "bootstrapped", date(2025, 1, 7), files_applied=3, duplicates_removed=1
    )
    quarantined_df = stored.quarantine_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(quarantined_df, "price_date", "reason") == [
        ("someday", "bad_date")
    ]
    assert (
        refresh.refresh_report(load_first_files(spark), str(tmp_path), TODAY).action
        == "updated"
    )
    assert read_report_medians(tmp_path) == [4.0, None, 3.0]


def test_refresh_uses_existing_report_as_history(spark, tmp_path):
    rebuild_report(history(spark, HISTORY), str(tmp_path / "report.json"), TODAY)
    assert (
        refresh.refresh_report(load_first_files(spark), str(tmp_path), TODAY).action
        == "updated"
    )
    assert read_report_medians(tmp_path) == [1.12, 3.0, None, 3.0]


def test_accumulate_week_keeps_first_occurrences_in_storage_order(spark, tmp_path):
    rows = make_daily_rows(dict(list(FILES.items())[:3]))
    rows[0]["promo"], rows[3]["promo"] = "first copy", "second copy"
    medians_df = refresh.accumulate_week(daily(spark, reversed(rows)), str(tmp_path))
    assert [
        median
        for _, median in collect_sorted_rows(medians_df, "file_name", "median_price")
    ] == [2.0, 3.0, 4.0]
    active_df = (
        refresh.active_week_table(spark, str(tmp_path))
        .read()
        .selectExpr("day(price_date)", "product_id", "promo")
    )
    assert active_df.collect() == [
        (6, "a", "first copy"),
        (6, "b", None),
        (7, "b", None),
        (7, "b", None),
    ]


def run_lossless_refresh(spark, folder, *file_names, files=FILES, **options):
    """Write the named files to the inbox, then run the lossless refresh on the whole inbox."""
    for file_name in file_names:
        rows = [row for row in make_daily_rows(files) if row["file_name"] == file_name]
        write_parquet(rows, DAILY_SCHEMA, folder / "inbox" / f"{file_name}.parquet")
    inbox = read_inbox(spark, str(folder / "inbox"), DAILY_SCHEMA, **options)
    return lossless.refresh_lossless(inbox, str(folder), TODAY)


def test_lossless_refresh_keeps_corrections_and_late_rows(spark, tmp_path):
    lossless.add_history(history(spark, HISTORY), str(tmp_path))
    *initial_files, correction_file, last_file = FILES
    outcomes = [
        (
            run_lossless_refresh(spark, tmp_path, *file_names),
            read_report_medians(tmp_path),
        )
        for file_names in (initial_files, [correction_file], [last_file])
    ]
    assert outcomes == [
        ((2, 3, 1), [1.12, 3.0]),
        ((1, 1, 1), [1.12, 4.0]),
        ((1, 3, 2), [1.12, 5.0, None, 3.0]),
    ]
    assert {
        name for name, _ in lossless.file_ledger(spark, str(tmp_path)).read().collect()
    } == FILES.keys()

    mtimes_before = get_file_mtimes(tmp_path)
    lossless.add_history(history(spark, HISTORY), str(tmp_path))
    assert run_lossless_refresh(spark, tmp_path) == (0, 0, 0)
    assert get_file_mtimes(tmp_path) == mtimes_before

    assert run_lossless_refresh(
        spark, tmp_path, "copy.csv", files={"copy.csv": FILES[last_file]}
    ) == (1, 0, 0)
    assert read_report_medians(tmp_path) == [1.12, 5.0, None, 3.0]


def test_lossless_refresh_recovers_from_failure_at_every_stage(
    spark, tmp_path, stop_before_write, start_new_run
):
    for stage in (
        "/quarantine/",
        "/ledger/",
        "/weekly_series/",
        "/observations/",
        "report.json",
        "/weekly_series/",
    ):
        new_files = {"/quarantine/": list(FILES)[:1], "/ledger/": list(FILES)[1:]}.get(
            stage, ()
        )
        stop_before_write(stage)
        with pytest.raises((Stopped, StreamingQueryException), match=stage):
            run_lossless_refresh(spark, tmp_path, *new_files)
        start_new_run()
    run_lossless_refresh(spark, tmp_path)
    series = collect_sorted_rows(
        stored.read_stored_series(spark, str(tmp_path)),
        "week_start",
        "observation_count",
        "median_price",
    )
    assert [row[1:] for row in series] == [(5, 5.0), (0, None), (2, 3.0)]
    assert read_report_medians(tmp_path) == [5.0, None, 3.0]
    assert stored.quarantine_table(spark, str(tmp_path)).read().count() == 1
    assert lossless.file_ledger(spark, str(tmp_path)).read().count() == len(FILES)


def test_lossless_refresh_is_independent_of_file_and_history_load_order(
    spark, tmp_path
):
    assert run_lossless_refresh(
        spark, tmp_path, *reversed(FILES), maxFilesPerTrigger="2"
    ) == (4, 7, 2)
    lossless.add_history(history(spark, HISTORY), str(tmp_path))
    run_lossless_refresh(spark, tmp_path)
    assert read_report_medians(tmp_path) == [1.12, 5.0, None, 3.0]
    assert (
        json.loads((tmp_path / "report.json").read_text())["last_data_date"]
        == "2025-01-20"
    )


def test_lossless_refresh_does_not_checkpoint_observations_or_cache_full_rows(
    spark, tmp_path, monkeypatch
):
    df_class = type(spark.range(1))
    columns_by_method = {"checkpoint": set(), "persist": set()}

    def make_column_spy(columns, method):
        return lambda df: columns.update(df.columns) or method(df)

    for method_name, columns in columns_by_method.items():
        monkeypatch.setattr(
            df_class,
            method_name,
            make_column_spy(columns, getattr(df_class, method_name)),
        )
    lossless.add_history(history(spark, HISTORY * 2), str(tmp_path))
    assert run_lossless_refresh(spark, tmp_path, *FILES) == (4, 7, 2)
    assert read_report_medians(tmp_path) == [1.12, 5.0, None, 3.0]
    assert (
        "product_id" not in columns_by_method["checkpoint"]
        and "product_name" not in columns_by_method["persist"]
    )
    assert stored.observation_table(spark, str(tmp_path)).read().count() == 8
    quarantined_df = stored.quarantine_table(spark, str(tmp_path)).read().drop("reason")
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        load_first_files(spark).filter("price_date = 'someday'")
    )


def test_truncated_file_is_ingested_once_complete(spark, tmp_path):
    csv_path = tmp_path / "daily" / "data_6_1_2025.csv"
    csv_path.parent.mkdir()
    # The first version is deliberately truncated inside a quoted field.
    for text, num_added in (
        ('date,price,category_name\n6-1-2025,1,"mi', 0),
        ("date,price,category_name\n6-1-2025,1,a", 1),
    ):
        csv_path.write_text(text)
        assert lossless.refresh_from_csv(
            spark, str(csv_path.parent), str(tmp_path), TODAY
        ) == (1, num_added, num_added)
    assert read_report_medians(tmp_path) == [1.0]


def test_merge_daily_files_is_idempotent(spark, tmp_path, stop_before_write):
    existing_row = make_observation(date(2025, 1, 6), 1.0, product_id="a")
    stored.store_history(
        history(spark, [existing_row, existing_row, make_observation(None, 1.0)]),
        str(tmp_path),
    )
    original_folders = stored.history_table(spark, str(tmp_path)).folders()

    stop_before_write("price_history")
    with pytest.raises(Stopped):
        stored.merge_daily_files(load_first_files(spark), str(tmp_path))
    for _ in range(2):
        stored.merge_daily_files(load_first_files(spark), str(tmp_path))
    table = stored.history_table(spark, str(tmp_path))
    assert [price for (price,) in collect_sorted_rows(table.read(), "price")] == [
        1.0,
        1.0,
        1.0,
        2.0,
        3.0,
        4.0,
        5.0,
        7.0,
        9.0,
    ]
    assert set(original_folders) < set(table.folders())


def test_upsert_weekly_cells_is_idempotent(spark, tmp_path):
    def make_series_df(*rows):
        records = (
            {"category": name, "week_start": date(2025, 1, day), "median_price": price}
            for name, day, price in rows
        )
        return create_local_df(spark, records, stored.SERIES_SCHEMA)

    stored.series_table(spark, str(tmp_path)).overwrite(
        make_series_df(("milk", 6, 1.0), ("milk", 13, 2.0))
    )
    updates_df = make_series_df(("milk", 13, None), ("tea", 13, 3.0))
    first, second = (
        collect_sorted_rows(stored.upsert_weekly_cells(updates_df, str(tmp_path)))
        for _ in range(2)
    )
    assert [row[2:] for row in first] == [
        (1.0, "kept"),
        (None, "updated"),
        (None, "gap"),
        (3.0, "inserted"),
    ]
    assert [row[:3] for row in second] == [row[:3] for row in first]
