"""Tests for report reconciliation against a large price history."""

from datetime import date

from shelfwatch.queries.updates import reconcile_report
from shelfwatch.session import temporary_settings
from shelfwatch.settings import BROADCAST_BYTES, GATHER_UNCHECKED_BYTES, TABLE_FILE_ROWS
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    make_daily_rows,
    make_observation,
    collect_sorted_rows,
    write_tables,
)


def test_reconcile_counts_all_stored_rows_without_full_history_shuffle(
    spark, tmp_path, saved_plans
):
    prices = [
        make_observation(date(2025, 1, 2), price) for price in (1.0, 2.0)
    ] * 30_000
    files = {
        "data_6_1_2025.csv": [
            ("a", "6-1-2025", 3.0),
            ("b", "6-1-2025", 5.0),
            ("late", "3-1-2025", 9.0),
        ]
    }
    audit_df = reconcile_report(
        spark,
        str(
            write_tables(
                tmp_path, price_history=prices, daily_prices=make_daily_rows(files)
            )
        ),
    )
    assert collect_sorted_rows(audit_df) == [
        ("milk", date(2024, 12, 30), 60_001, 1.5, 2.0, 33.3, "revised"),
        ("milk", date(2025, 1, 6), 2, 4.0, 4.0, 0.0, "same"),
    ]
    (write_plan,) = (
        plan
        for path, plan in saved_plans.items()
        if "price_history/data/stored_write=000001" in path
    )
    assert "Exchange" not in write_plan


def test_large_input_strategies_produce_same_reconciliation(spark, tmp_path):
    tables_dir = str(write_tables(tmp_path, **generate_edge_case_tables()))
    expected = collect_sorted_rows(reconcile_report(spark, tables_dir))
    limits = {
        limit.name: "0"
        for limit in (BROADCAST_BYTES, GATHER_UNCHECKED_BYTES, TABLE_FILE_ROWS)
    }
    with temporary_settings(spark, limits):
        assert (
            collect_sorted_rows(reconcile_report(spark, tables_dir)) == expected != []
        )
