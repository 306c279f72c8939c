"""Tests for feed flattening and for daily ingest reruns and failure recovery."""

import time
from datetime import date

import pytest
from shelfwatch.plans.ingest import (
    BASKET_FEED,
    PRICE_FEED,
    ingest_feed,
    run_daily_ingest,
)
from tests.builders import (
    make_basket_document,
    make_fetch,
    fetches,
    get_file_mtimes,
    make_price_document,
    product,
    collect_sorted_rows,
)
from tests.conftest import Stopped


def make_single_price_document(price: float) -> str:
    return make_price_document([product("001", [price])])


def read_stored_prices(spark, root_dir) -> list[tuple]:
    snapshots_df = PRICE_FEED.snapshots(spark, str(root_dir)).read()
    return collect_sorted_rows(
        snapshots_df.selectExpr("source_id", "day(run_date)", "price")
    )


def test_rerun_overwrites_only_matching_source_and_date(spark, tmp_path):
    initial_fetches = [
        make_fetch(1, make_single_price_document(1.0), "2025-01-06T12:00"),
        make_fetch(2, make_single_price_document(2.0), "2025-01-07T12:00"),
        make_fetch(3, make_single_price_document(3.0), "2025-01-07T12:00", source_id=2),
        make_fetch(4, make_single_price_document(4.0), "2025-01-07T12:00", source_id=3),
    ]
    assert ingest_feed(PRICE_FEED, fetches(spark, *initial_fetches), str(tmp_path)) == (
        4,
        0,
    )
    rerun_fetches = [
        make_fetch(5, make_single_price_document(2.5), "2025-01-07T13:00"),
        make_fetch(
            6, "<html>Made-up error page</html>", "2025-01-07T13:00", source_id=2
        ),
        make_fetch(7, make_single_price_document(9.0), "2025-01-07T11:00", source_id=2),
        make_fetch(8, make_price_document([]), "2025-01-07T13:00", source_id=3),
    ]
    assert ingest_feed(PRICE_FEED, fetches(spark, *rerun_fetches), str(tmp_path)) == (
        4,
        1,
    )
    assert read_stored_prices(spark, tmp_path) == [
        (1, 6, 1.0),
        (1, 7, 2.5),
        (2, 7, 3.0),
    ]
    assert collect_sorted_rows(
        PRICE_FEED.quarantine(spark, str(tmp_path)).read(), "fetch_id", "reason"
    ) == [(6, "malformed")]

    mtimes_before = get_file_mtimes(tmp_path)
    assert ingest_feed(
        PRICE_FEED, fetches(spark, *initial_fetches, *rerun_fetches), str(tmp_path)
    ) == (0, 0)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rerun_rewrites_only_affected_bucket(spark, tmp_path):
    initial_fetches = [
        make_fetch(source_id, make_single_price_document(1.0), source_id=source_id)
        for source_id in range(40)
    ]
    ingest_feed(PRICE_FEED, fetches(spark, *initial_fetches), str(tmp_path))
    dirs_before = set(PRICE_FEED.snapshots(spark, str(tmp_path)).folders())
    ingest_feed(
        PRICE_FEED,
        fetches(spark, make_fetch(99, make_single_price_document(2.0), source_id=7)),
        str(tmp_path),
    )
    dirs_after = set(PRICE_FEED.snapshots(spark, str(tmp_path)).folders())
    assert (
        len(dirs_before),
        len(dirs_before - dirs_after),
        len(dirs_after - dirs_before),
    ) == (8, 1, 1)
    assert read_stored_prices(spark, tmp_path) == [
        (source_id, 6, 2.0 if source_id == 7 else 1.0) for source_id in range(40)
    ]


def test_refetch_overwrites_only_matching_period(spark, tmp_path):
    one_week_doc, two_week_doc = (
        make_basket_document({"north": [{"v": 1}]}, last=end_date)
        for end_date in ("5-1-2025", "12-1-2025")
    )
    ingest_feed(
        BASKET_FEED,
        fetches(spark, make_fetch(1, one_week_doc), make_fetch(2, two_week_doc)),
        str(tmp_path),
    )
    revised_fetch = make_fetch(
        3, make_basket_document({"south": [{"v": 2}]}), "2025-01-09T12:00"
    )
    ingest_feed(BASKET_FEED, fetches(spark, revised_fetch), str(tmp_path))
    snapshots_df = BASKET_FEED.snapshots(spark, str(tmp_path)).read()
    assert collect_sorted_rows(snapshots_df, "valid_to", "retailer") == [
        (date(2025, 1, 5), "south"),
        (date(2025, 1, 12), "north"),
    ]


@pytest.mark.parametrize("stage", ["prices/snapshots", "prices/ledger"])
def test_interrupted_ingest_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, stop_before_write, stage
):
    price_fetches_df = fetches(
        spark,
        make_fetch(1, make_single_price_document(1.0)),
        make_fetch(2, make_single_price_document(2.0), "2025-01-07T12:00"),
        make_fetch(3, None, "2025-01-07T13:00"),
    )
    basket_fetches_df = fetches(spark)
    file_listing_df = run_daily_ingest(
        price_fetches_df, basket_fetches_df, str(tmp_path), date(2025, 1, 6)
    )
    assert collect_sorted_rows(file_listing_df, "file_name", "row_count") == [
        ("data_6_1_2025.csv", 1)
    ]

    stop_before_write(stage)
    with pytest.raises(Stopped):
        run_daily_ingest(
            price_fetches_df, basket_fetches_df, str(tmp_path), date(2025, 1, 7)
        )
    run_daily_ingest(
        price_fetches_df, basket_fetches_df, str(tmp_path), date(2025, 1, 7)
    )
    assert read_stored_prices(spark, tmp_path) == [(1, 6, 1.0), (1, 7, 2.0)]
    assert PRICE_FEED.quarantine(spark, str(tmp_path)).read().count() == 1
