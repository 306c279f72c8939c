"""Tests for the price CSV export: ordering across files, file size, and reading it back."""

import csv
import gzip
import math

from shelfwatch.plans.exports import export_price_csv
from shelfwatch.session import temporary_settings
from shelfwatch.settings import TASK_ROWS
from tests.builders import history, nth_monday, make_observation

NAMES = ['Milk "fresh", 1L', "Γάλα\nφρέσκο", "", None]
ROWS = [
    make_observation(
        nth_monday(n % 97) if n % 50 else None, n / 4, product_name=NAMES[n % 4]
    )
    for n in range(2000)
]


def test_large_export_writes_bounded_files_in_date_order(spark, tmp_path):
    task_rows = math.ceil(len(ROWS) / (2 * spark.sparkContext.defaultParallelism + 8))
    with temporary_settings(spark, {TASK_ROWS.name: str(task_rows)}):
        export_price_csv(history(spark, ROWS), str(tmp_path / "export"))
    texts = (
        file.read_text("utf-8") for file in sorted((tmp_path / "export").glob("*.csv"))
    )
    records_per_file = [
        list(csv.DictReader(text.splitlines(keepends=True))) for text in texts
    ]
    assert max(map(len, records_per_file)) <= 2 * task_rows
    dates = [
        record["date"] or "undated"
        for records in records_per_file
        for record in records
    ]
    assert dates == sorted(str(row["price_date"] or "undated") for row in ROWS)
