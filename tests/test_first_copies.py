"""Tests for deduplicating observations when the input is too large to sort in one task."""

from datetime import date

import pytest

from shelfwatch.operators.daily import deduplicate_observations, valid_rows
from shelfwatch.session import temporary_settings
from shelfwatch.settings import GATHER_UNCHECKED_BYTES, TASK_ROWS
from tests.builders import daily, make_daily_rows, collect_sorted_rows


@pytest.mark.parametrize("repeats", [1, 500])
def test_deduplicates_without_sorting_in_scan_stage(spark, repeats):
    entries = [
        *((str(i), "6-1-2025", 1.0) for i in range(300)),
        *[(None, "06-01-2025", None)] * repeats,
    ]
    valid_df = valid_rows(
        daily(
            spark,
            reversed(make_daily_rows({"first.csv": entries, "second.csv": entries})),
        )
    )
    with temporary_settings(
        spark, {GATHER_UNCHECKED_BYTES.name: "0", TASK_ROWS.name: "100"}
    ):
        deduplicated_df = deduplicate_observations(valid_df)
    scan_stage = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("Exchange ")[2]
    )
    assert "Sort" not in scan_stage
    assert deduplicated_df.columns == [*valid_df.columns, "copy_count"]
    assert collect_sorted_rows(
        deduplicated_df, "row_id", "file_name", "price_date", "copy_count"
    ) == [
        (row_id, "first.csv", date(2025, 1, 6), 2 if row_id < 300 else 2 * repeats)
        for row_id in range(301)
    ]
