"""Builders for small test input tables. All products, merchants and prices in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.operators.frames import create_local_df
from shelfwatch.sources import tables

FIRST_MONDAY = date(2024, 10, 28)

SCHEMAS = {
    "price_history": tables.OBSERVATION_SCHEMA,
    "daily_prices": tables.DAILY_SCHEMA,
    "price_feeds": tables.FETCH_SCHEMA,
    "basket_feeds": tables.FETCH_SCHEMA,
    "archive_files": tables.ARCHIVE_SCHEMA,
    "basket_history": tables.BASKET_SCHEMA,
    "pack_history": tables.OBSERVATION_SCHEMA,
}


def nth_monday(index: int) -> date:
    return FIRST_MONDAY + timedelta(weeks=index)


def make_observation(
    day: date | None, price: float | None, category: str | None = "milk", **fields
) -> dict:
    defaults = {
        "product_id": "001",
        "product_name": "Milk 1L",
        "merchant": "North",
        "category_name": category,
    }
    return {**defaults, "price_date": day, "price": price, **fields}


def make_weekly_observations(
    prices: Mapping[str, Sequence[float | None]],
) -> list[dict]:
    """Build one observation per category and week starting at `FIRST_MONDAY`, skipping None prices."""
    return [
        make_observation(nth_monday(index), price, category)
        for category, series in prices.items()
        for index, price in enumerate(series)
        if price is not None
    ]


def history(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_local_df(spark, rows, tables.OBSERVATION_SCHEMA)


def make_daily_rows(
    files: Mapping[str, Sequence[tuple]],
    first_landed_at: datetime = datetime(2025, 1, 6, 12),
) -> list[dict]:
    """Build rows from (product ID, date string, price) tuples keyed by file name. Files land on consecutive days."""
    rows = []
    for index, (file_name, entries) in enumerate(files.items()):
        file_metadata = {
            "file_name": file_name,
            "landed_at": first_landed_at + timedelta(days=index),
        }
        for product_id, day, price in entries:
            rows.append(
                make_observation(
                    day, price, product_id=product_id, row_id=len(rows), **file_metadata
                )
            )
    return rows


def daily(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_local_df(spark, rows, tables.DAILY_SCHEMA)


def make_fetch(
    fetch_id: int,
    body: str | None,
    fetched_at: str = "2025-01-06T12:00",
    source_id: int = 1,
) -> dict:
    return {
        "fetch_id": fetch_id,
        "source_id": source_id,
        "fetched_at": datetime.fromisoformat(fetched_at),
        "body": body,
    }


def fetches(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_local_df(spark, rows, tables.FETCH_SCHEMA)


def product(barcode: str | None, prices, day: str = "30-12-2024", **fields) -> dict:
    """Build a price feed product entry. Bare floats in `prices` are assigned to merchant 1."""
    entries = prices and [
        {"merchant_uuid": 1, "price": item} if isinstance(item, float) else item
        for item in prices
    ]
    defaults = {
        "name": "Milk 1L",
        "category": [1],
        "supplier": 7,
        "monimi_meiosi": 0,
        "promo": False,
    }
    extra_fields = json.dumps({"date": day, "unit": "l"})
    return {
        "barcode": barcode,
        **defaults,
        "extra_fields": extra_fields,
        "prices": entries,
        **fields,
    }


def make_price_document(products, **overrides) -> str:
    defaults = {
        "merchants": [{"merchant_uuid": 1, "name": "North"}],
        "suppliers": [{"id": 7, "name": "Hill Farm"}],
        "categories": [{"uuid": 1, "name": "Food"}],
    }
    return json.dumps(
        {
            "context": {
                "MAPP_PRODUCTS": {
                    "result": {"products": products, **defaults, **overrides}
                }
            }
        }
    )


def make_basket_document(
    retailers: Mapping[str, list | None],
    first: str = "30-12-2024",
    last: str = "5-1-2025",
) -> str:
    baskets = {name: {"basket": entries} for name, entries in retailers.items()}
    return json.dumps({"from": first, "to": last, "retailers": baskets})


def make_archive_rows(files: Mapping[str, str | None]) -> list[dict]:
    return [
        {"file_id": file_id, "folder": "main", "file_name": name, "body": body}
        for file_id, (name, body) in enumerate(files.items())
    ]


def archive(spark: SparkSession, files: Mapping[str, str | None]) -> DataFrame:
    return create_local_df(spark, make_archive_rows(files), tables.ARCHIVE_SCHEMA)


def write_parquet(rows: Iterable[Mapping], schema: str, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema))),
        path,
    )


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> Path:
    """Write all input tables as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(rows.get(name, ()), schema, folder / f"{name}.parquet")
    return folder


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return each file's modification time, for asserting that a job wrote nothing."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
