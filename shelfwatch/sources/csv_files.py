"""CSV readers and writers using a dialect that round-trips arbitrary strings."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from shelfwatch.functions.dates import require_iso_date
from shelfwatch.functions.text import parse_integer, parse_number
from shelfwatch.sources.tables import OBSERVATION_COLUMNS

# Maps observation columns to their price file header names, where the two differ.
HEADER_ALIASES = {"product_name": "name", "price_date": "date"}

_COMMON_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Nulls are written as empty fields, and empty strings as a pair of quotes.
WRITE_OPTIONS = {
    **_COMMON_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads an empty field as `nullValue` and `nullValue` as null, so a non-empty sentinel preserves empty strings.
READ_OPTIONS = {
    **_COMMON_OPTIONS,
    "lineSep": "\n",
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "\0null\0",
}


def _get_header_names(columns: list[str]) -> list[str]:
    has_observation_columns = set(OBSERVATION_COLUMNS) <= set(columns)
    return (
        [HEADER_ALIASES.get(name, name) for name in columns]
        if has_observation_columns
        else columns
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that uses ISO dates and, for observations, the price file header names."""
    return (
        df.toDF(*_get_header_names(df.columns))
        .write.format("csv")
        .options(**WRITE_OPTIONS)
    )


def read_csv(
    reader: DataFrameReader | DataStreamReader,
    folders: list[str] | str,
    schema: StructType,
) -> DataFrame:
    """Read files written by `csv_writer` with the given schema."""
    file_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(_get_header_names(schema.names), schema)
        ]
    )
    return reader.load(folders, "csv", file_schema, **READ_OPTIONS).toDF(*schema.names)


def read_merged_prices(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read observations from a merged price CSV, matching columns by name and filling missing ones with null.

    Non-ISO dates raise an error. Only the columns that a query uses are parsed. `options` are passed to Spark's CSV
    reader: a file without quoted line breaks can be split across tasks with `multiLine="false"`.
    """
    first_line = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if first_line and first_line.value.endswith("\r") else "\n"
    raw_df = spark.read.options(
        **READ_OPTIONS | {"lineSep": line_sep, "enforceSchema": "false"} | options
    ).csv(path)
    renamed_df = raw_df.withColumnsRenamed(
        {header: name for name, header in HEADER_ALIASES.items()}
    )
    missing_columns = {
        name: lit(None).cast("string")
        for name in OBSERVATION_COLUMNS
        if name not in renamed_df.columns
    }
    parsed_columns = {
        "price_date": require_iso_date("price_date"),
        "supplier_code": parse_integer("supplier_code"),
        "price": parse_number("price"),
    }
    return (
        renamed_df.withColumns(missing_columns)
        .withColumns(parsed_columns)
        .select(*OBSERVATION_COLUMNS)
    )
