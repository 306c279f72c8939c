"""Tests for single inputs too large for one task: a CSV file, price document or report. Corruption is synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from shelfwatch.plans.ingest import PRICE_FEED
from shelfwatch.plans.rebuild import rebuild_report
from shelfwatch.session import temporary_settings
from shelfwatch.settings import SLICE_PRODUCTS, SMALL_INPUT_BYTES_PER_CORE
from shelfwatch.sources.landed import read_archive
from shelfwatch.sources.report_document import (
    read_report,
    extract_report_series,
    extract_report_statistics,
)
from tests.builders import (
    make_fetch,
    fetches,
    history,
    nth_monday,
    make_price_document,
    product,
    collect_sorted_rows,
    make_weekly_observations,
)

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "20000",
    "spark.sql.files.openCostInBytes": "1",
}


def count_nonempty_partitions(df) -> int:
    return df.select(spark_partition_id()).distinct().count()


def land(landing_dir, files) -> str:
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes((text or "").encode())
    return str(landing_dir)


def test_large_price_document_is_flattened_in_parallel_with_same_result(spark):
    suppliers = [{"id": i, "name": f"Farm {i}"} for i in range(900)]
    products = [product(str(i), [1.0, 2.0], supplier=i) for i in range(1001)]
    body = make_price_document(
        [*products, None, product("unpriced", [])], suppliers=suppliers
    )
    documents_df, _ = PRICE_FEED.documents(fetches(spark, make_fetch(1, body)))
    with temporary_settings(spark, {SLICE_PRODUCTS.name: "50"}):
        sliced_df = PRICE_FEED.flatten(documents_df)
    unsliced_df = PRICE_FEED.flatten(documents_df)
    assert (count_nonempty_partitions(unsliced_df), unsliced_df.count()) == (1, 2002)
    assert count_nonempty_partitions(sliced_df) > 2 and collect_sorted_rows(
        sliced_df
    ) == collect_sorted_rows(unsliced_df)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return the path and expected weekly prices of a large report. Some category names contain JSON syntax."""
    names = [
        *(f"kind {i}" for i in range(400)),
        '"categories": [',
        "]}",
        "two\nlines \r}",
    ]
    prices = {name: [1 + i / 4, None, 2.0] for i, name in enumerate(names)}
    path = tmp_path_factory.mktemp("report") / "report.json"
    rebuild_report(
        history(spark, make_weekly_observations(prices)), str(path), date(2025, 1, 1)
    )
    return path, sorted(
        (name, nth_monday(week), price)
        for name in prices
        for week, price in enumerate(prices[name])
    )


def test_report_is_parsed_in_parallel(spark, report):
    path, expected = report
    with temporary_settings(spark, SMALL_SPLIT_SETTINGS):
        series_df = extract_report_series(read_report(spark, str(path)))
        assert (
            count_nonempty_partitions(series_df) > 2
            and collect_sorted_rows(series_df, "category", "week_start", "median_price")
            == expected
        )


@pytest.mark.parametrize("indent", [None, 0, 2])
def test_report_parsing_is_independent_of_json_formatting(
    spark, report, tmp_path, indent
):
    path, expected = report
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(path.read_bytes()), indent=indent)
    )
    original = read_report(spark, str(path))
    reformatted = read_report(spark, str(tmp_path / "other.json"))
    assert reformatted.header == original.header and collect_sorted_rows(
        extract_report_statistics(reformatted)
    ) == collect_sorted_rows(extract_report_statistics(original))
    assert (
        collect_sorted_rows(
            extract_report_series(reformatted), "category", "week_start", "median_price"
        )
        == expected
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda content: content[: content.rindex(b"\n,")],
        lambda content: content[: len(content) // 2],
        lambda content: content.replace(b'"kind 7"', b'"kind 7'),
        lambda content: b"",
    ],
    ids=["cut at a line", "cut within a line", "broken entry", "empty"],
)
def test_corrupt_report_raises(spark, report, tmp_path, damage):
    (tmp_path / "damaged.json").write_bytes(damage(report[0].read_bytes()))
    with pytest.raises(
        Exception, match="MALFORMED_RECORD|FAILED_READ_FILE|holds no report"
    ):
        extract_report_series(
            read_report(spark, str(tmp_path / "damaged.json"))
        ).collect()
