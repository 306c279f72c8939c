"""Readers that load the input tables from `<data_dir>/<name>.parquet` with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

OBSERVATION_TYPES = {
    "product_id": "string",
    "product_name": "string",
    "price_date": "date",
    "unit": "string",
    "category_name": "string",
    "category_codes": "string",
    "monimi_meiosi": "string",
    "promo": "string",
    "supplier_name": "string",
    "supplier_code": "bigint",
    "merchant": "string",
    "price": "double",
}
OBSERVATION_COLUMNS = tuple(OBSERVATION_TYPES)
OBSERVATION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in OBSERVATION_TYPES.items()
)
IDENTITY_SCHEMA = "product_id string, merchant string, price_date date, category_name string, price double"

DAILY_SCHEMA = (
    "row_id bigint, file_name string, landed_at timestamp_ntz, "
    + OBSERVATION_SCHEMA.replace("price_date date", "price_date string")
)
FETCH_SCHEMA = (
    "fetch_id bigint, source_id bigint, fetched_at timestamp_ntz, body string"
)
ARCHIVE_SCHEMA = "file_id bigint, folder string, file_name string, body string"
BASKET_SCHEMA = "retailer string, valid_from date, valid_to date, item string, price double, unit string, origin string"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the merged price table: one row per product, merchant, date and observed price."""
    return _read_table(spark, data_dir, "price_history", OBSERVATION_SCHEMA)


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily price rows that have not been merged yet. Dates are unparsed day-first strings."""
    return _read_table(spark, data_dir, "daily_prices", DAILY_SCHEMA)


def price_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched price documents, one response body per row."""
    return _read_table(spark, data_dir, "price_feeds", FETCH_SCHEMA)


def basket_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched fresh-produce documents, one response body per row."""
    return _read_table(spark, data_dir, "basket_feeds", FETCH_SCHEMA)


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV archive, with the contents of one file per row."""
    return _read_table(spark, data_dir, "archive_files", ARCHIVE_SCHEMA)


def basket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the merged basket table: one row per retailer, period and produce item."""
    return _read_table(spark, data_dir, "basket_history", BASKET_SCHEMA)


def pack_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations of additional products whose names and pack sizes change over time."""
    return _read_table(spark, data_dir, "pack_history", OBSERVATION_SCHEMA)
