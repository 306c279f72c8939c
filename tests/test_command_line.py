"""End-to-end CLI tests on raw JSON and CSV files as written by the collectors."""

import json
import shutil
import subprocess
import sys
from datetime import date
from itertools import chain

import pytest

import shelfwatch
from shelfwatch.cli import main
from shelfwatch.plans import chains
from shelfwatch.sources import landed
from shelfwatch.sources.csv_files import read_merged_prices
from shelfwatch.sources.tables import DAILY_SCHEMA
from shelfwatch.streaming.offers import current_prices
from tests.builders import (
    make_basket_document,
    make_daily_rows,
    make_price_document,
    product,
    collect_sorted_rows,
    write_parquet,
)
from tests.conftest import Stopped

pytestmark = pytest.mark.usefixtures("spark")

DAILY_FILE = 'product_id,date,category_name,merchant,price\n001,9-1-2025,"Food, Γάλα",North,1.5\n'


def land(landing_dir, files: dict[str, str]) -> str:
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(text, encoding="utf-8")
    return str(landing_dir)


def read_report_medians(path) -> dict[str, list]:
    report = json.loads(path.read_text(encoding="utf-8"))
    return {entry["name"]: entry["weekly_median"] for entry in report["categories"]}


def test_lists_empty_files_and_special_character_names_once(spark, tmp_path):
    files = {
        "data_1 (50%+).csv": "a",
        "deep/δεδομένα.csv": "b",
        "data_empty 1.csv": "",
        "notes.txt": "c",
    }
    rows = collect_sorted_rows(
        landed.read_archive(spark, land(tmp_path, files)), "file_name", "body"
    )
    assert rows == [
        ("data_1 (50%+).csv", "a"),
        ("data_empty 1.csv", None),
        ("δεδομένα.csv", "b"),
    ]


def test_ingest_then_refresh_from_snapshots(tmp_path, capsys):
    document = make_price_document([product("001", [1.0, 2.0])])
    prices_dir = land(
        tmp_path / "prices",
        {"east/a.json": document, "west/a.json": document, "west/b.json": ""},
    )
    baskets_dir = land(
        tmp_path / "baskets",
        {"a.json": make_basket_document({"north": [{"item": "leeks"}]})},
    )
    output_dir = str(tmp_path / "out")
    main(
        [
            "ingest",
            "--prices",
            prices_dir,
            "--baskets",
            baskets_dir,
            "--output",
            output_dir,
            "--run-date",
            "9999-01-01",
        ]
    )
    printed_rows = [
        line.replace(" ", "").split("|")[1:-1]
        for line in capsys.readouterr().out.splitlines()
        if ".csv" in line
    ]
    assert [(row[0], *row[-2:]) for row in printed_rows] == [
        ("prices", "2", "4"),
        ("basket", "1", "1"),
    ]

    main(
        [
            "refresh",
            "--lossless",
            "--ingested",
            output_dir,
            "--state",
            str(tmp_path / "state"),
        ]
    )
    assert read_report_medians(tmp_path / "state" / "report.json") == {"Food": [1.5]}


@pytest.fixture
def collected(tmp_path) -> dict[str, str]:
    """Create input directories for both feeds and an archive that duplicates one row from each."""
    feed_product = product(
        "001",
        [1.5, 3.5],
        "9-1-2025",
        name="",
        supplier=None,
        monimi_meiosi=None,
        promo=None,
    )
    basket_entries = [
        {"item": "leeks", "price": 2.5, "origin": ""},
        {"item": "pears", "price": "n/a", "Grade": 1},
    ]
    archive_files = {
        "data_1.csv": "product_id,date,unit,category_name,category_codes,supplier_name,merchant,price\n"
        "001,09-01-2025,l,Food,[1],not found,North,1.50\n001,2-1-2025,l,Food,[1],not found,North,1\n",
        "fresh_basket_1.csv": "price,item,retailer,from,to\n2.50,leeks,north,30-12-2024,5-1-2025\n3,leeks,,,\n",
    }
    return {
        "--prices": land(
            tmp_path / "prices", {"a.json": make_price_document([feed_product])}
        ),
        "--baskets": land(
            tmp_path / "baskets",
            {"a.json": make_basket_document({"north": basket_entries})},
        ),
        "--archive": land(tmp_path / "archive", archive_files),
    }


def test_interrupted_chain_writes_no_report_and_resumes(
    spark, tmp_path, collected, stop_before_write
):
    output_dir = tmp_path / "out"
    command = ["chain", *chain(*collected.items()), "--output", str(output_dir)]
    stop_before_write("merged_parquet")
    with pytest.raises(Stopped):
        main(command)
    assert not (output_dir / "report.json").exists()
    main(command)
    assert read_report_medians(output_dir / "report.json") == {"Food": [1.0, 2.5]}
    assert collect_sorted_rows(
        chains.read_analysis(spark, str(output_dir), chains.YEARLY_STUDY), "median_2025"
    ) == [(1.5,)]
    assert collect_sorted_rows(
        chains.read_analysis(spark, str(output_dir), chains.BASKET_RETAILER_COST),
        "basket_cost",
    ) == [(2.5,)]
    assert collect_sorted_rows(
        chains.read_analysis(spark, str(output_dir), chains.BASKET_WEEKLY_PRICES),
        "median_price",
    ) == [(2.5,)]


@pytest.mark.parametrize("day", ["09-01-2025", "2025", "2025-01-09 junk", "2025-02-30"])
def test_rebuild_rejects_invalid_date_and_leaves_report_unchanged(tmp_path, day):
    land(
        tmp_path,
        {
            "merged.csv": f"price,date,category_name\n1,2025-01-02,milk\n1,{day},milk\n",
            "report.json": "{}",
        },
    )
    with pytest.raises(Exception, match=f"Not a date of the form yyyy-mm-dd: {day}"):
        main(
            [
                "rebuild",
                "--history",
                str(tmp_path / "merged.csv"),
                "--report",
                str(tmp_path / "report.json"),
            ]
        )
    assert (tmp_path / "report.json").read_text() == "{}"


def test_publish(tmp_path, capsys):
    archive_dir = land(
        tmp_path / "archive", {"data_9_1_2025.csv": DAILY_FILE, "data_8_1_2025.csv": ""}
    )
    main(
        [
            "publish",
            "--archive",
            archive_dir,
            "--output",
            str(tmp_path / "out"),
            "--publish-to",
            str(tmp_path / "site"),
        ]
    )
    assert "files_found=2, files_skipped=1" in capsys.readouterr().out
    assert read_report_medians(tmp_path / "site" / "report.json") == {"Γάλα": [1.5]}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("header", ["price,date,name", '"price","date","name"'])
def test_merged_files_are_read_by_header_name(spark, tmp_path, line_end, header):
    lines = [header, '1.25,2025-01-02,"a ""b""\nc"', "n/a,,d", ""]
    (tmp_path / "merged.csv").write_bytes(line_end.join(lines).encode())
    prices_df = read_merged_prices(spark, str(tmp_path / "merged.csv"))
    assert collect_sorted_rows(
        prices_df, "product_name", "price_date", "price", "merchant"
    ) == [
        ('a "b"\nc', date(2025, 1, 2), 1.25, None),
        ("d", None, None, None),
    ]


def test_rebuild_from_merged_file_then_refresh(tmp_path):
    land(
        tmp_path,
        {
            "merged.csv": 'price,name,date,category_name\n1.25,"Milk ""fresh""\n1L",2025-01-02,"Food, Γάλα"\n'
        },
    )
    report_path = tmp_path / "state" / "report.json"
    main(
        [
            "rebuild",
            "--history",
            str(tmp_path / "merged.csv"),
            "--report",
            str(report_path),
        ]
    )
    daily_dir = land(tmp_path / "daily", {"data_9_1_2025.csv": DAILY_FILE})
    main(["refresh", "--daily", daily_dir, "--state", str(report_path.parent)])
    assert read_report_medians(report_path) == {"Γάλα": [1.25, 1.5]}


def test_lossless_refresh_from_parquet_then_reconcile(tmp_path, capsys):
    write_parquet(
        make_daily_rows({"a.csv": [("001", "6-1-2025", 1.5)]}),
        DAILY_SCHEMA,
        tmp_path / "daily.parquet",
    )
    main(
        [
            "refresh",
            "--lossless",
            "--daily",
            str(tmp_path / "daily.parquet"),
            "--state",
            str(tmp_path / "state"),
        ]
    )
    land(tmp_path, {"merged.csv": "price,date,category_name\n1.8,2025-01-06,milk\n"})
    main(
        [
            "reconcile",
            "--report",
            str(tmp_path / "state" / "report.json"),
            "--history",
            str(tmp_path / "merged.csv"),
        ]
    )
    assert "|revised|1|20.0|" in capsys.readouterr().out.replace(" ", "")
    main(["unused", "--table", str(tmp_path / "state" / "observations")])
    assert capsys.readouterr().out == ""


def test_stream(spark, tmp_path):
    write_parquet(
        make_daily_rows({"a.csv": [("001", "6-1-2025", 1.5)]}),
        DAILY_SCHEMA,
        tmp_path / "inbox" / "a.parquet",
    )
    inbox_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    main(
        [
            "stream",
            "current-prices",
            "--inbox",
            inbox_dir,
            "--output",
            output_dir,
            "--batch-files",
            "1",
        ]
    )
    assert collect_sorted_rows(current_prices(spark, output_dir), "price") == [(1.5,)]


def test_query(spark, data_root, tmp_path):
    main(
        [
            "query",
            "top_wow",
            "--tables",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5


def test_package_runs_standalone(tmp_path):
    shutil.copytree(shelfwatch.__path__[0], tmp_path / "shelfwatch")
    stdout = subprocess.check_output(
        [sys.executable, "-m", "shelfwatch", "list"], cwd=tmp_path, text=True
    )
    assert "top_wow: The five categories that rose most in the latest week." in stdout
