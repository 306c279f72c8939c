"""Tests for unit prices when the input is too large to aggregate in one task."""

import pytest

from shelfwatch.operators.packs import unit_price_medians
from shelfwatch.session import temporary_settings
from shelfwatch.settings import GATHER_UNCHECKED_BYTES, TASK_ROWS
from tests.builders import history, nth_monday, make_observation, collect_sorted_rows


@pytest.mark.parametrize("unnamed", [1, 300])
def test_resolves_pack_sizes_across_partitions_without_aggregating_in_scan_stage(
    spark, unnamed
):
    listings = [
        *(("Rice 500g", float(price)) for price in range(1, 402)),
        ("Oil 2L", 5.0),
        *[(None, 9.0)] * unnamed,
    ]
    history_df = history(
        spark,
        (
            make_observation(nth_monday(0), price, product_name=name)
            for name, price in listings
        ),
    )
    with temporary_settings(
        spark, {GATHER_UNCHECKED_BYTES.name: "0", TASK_ROWS.name: "100"}
    ):
        medians_df = unit_price_medians(history_df)
    scan_stage = (
        medians_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("Exchange ")[2]
    )
    assert "Aggregate" not in scan_stage
    assert collect_sorted_rows(medians_df) == [
        ("milk", nth_monday(0), None, unnamed, None, None),
        ("milk", nth_monday(0), "kg", 401, 402.0, 0.5),
        ("milk", nth_monday(0), "l", 1, 2.5, 2.0),
    ]
