"""Tests for merging the CSV archive and publishing a report from it. The malformed files are synthetic."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from shelfwatch.plans.rebuild import rebuild_from_archive
from tests.builders import archive
from tests.conftest import Stopped

QUOTED_NAME = '"Milk ""fresh"",\n1L"'
PRICE_ARCHIVE = {
    "data_10_1_2025.csv": f"price,name,date,product_id\r\n1.50,{QUOTED_NAME},9-1-2025,001\r\n2,Oil,1-12-2024\r\n",
    "data_9_1_2025.csv": f'product_id,name,date,price\n001,{QUOTED_NAME},09-01-2025,1.5\n\n002,12" pizza,2-1-2025,n/a',
    "data_backup.csv": "product_id,date\n003,31-2-2025\n004,\n",
    "data_empty.csv": "",
    "data_header.csv": "product_id,date\n",
    "data_cut.csv": 'product_id,name\n005,fine\n006,"cut o',
    "data_wide.csv": "product_id\n007\n008,extra\n",
    "notes.txt": "product_id\n009\n",
}


def read_csv_records(directories) -> list[list[str]]:
    part_files = [
        part_file
        for directory in directories
        for part_file in sorted(Path(directory).glob("*.csv"))
    ]
    return [
        record
        for part_file in part_files
        for record in csv.reader(part_file.read_text().splitlines(keepends=True))
    ]


def test_failed_rebuild_preserves_published_report(spark, tmp_path, stop_before_write):
    published_path = tmp_path / "site" / "report.json"
    published_path.parent.mkdir()
    published_path.write_text("{}")
    archive_df = archive(
        spark, {"data_1.csv": "date,category_name,price\n9-1-2025,milk,1.5\n"}
    )
    args = (
        archive_df,
        str(tmp_path / "work"),
        str(published_path.parent),
        date(2025, 1, 10),
    )

    stop_before_write("work/report.json")
    with pytest.raises(Stopped):
        rebuild_from_archive(*args)
    assert published_path.read_text() == "{}"

    assert rebuild_from_archive(*args).prices.rows_written == 1
    assert json.loads(published_path.read_text())["categories"][0]["weekly_median"] == [
        1.5
    ]
    assert (
        published_path.read_bytes() == (tmp_path / "work" / "report.json").read_bytes()
    )
