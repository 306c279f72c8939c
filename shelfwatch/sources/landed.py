"""Read files landed by collectors into DataFrames that match the input table schemas.

This lets any job that takes an input table also run directly on folders of JSON and CSV files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    regexp_replace,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from shelfwatch.functions.dates import to_utc_timestamp_ntz
from shelfwatch.operators.frames import join_lookup
from shelfwatch.sources.archive import price_records
from shelfwatch.sources.tables import OBSERVATION_COLUMNS

DAILY_FILES = "data_*.csv"

# An overwritten daily file keeps its name but gets a new landing time.
FILE_VERSION_KEY = ("file_name", "landed_at")

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def build_stream_reader(spark: SparkSession, **options: str) -> DataStreamReader:
    """Build a recursive stream reader. Overrides `maxFileAge`, whose default skips files a week older than the newest."""
    return spark.readStream.options(
        recursiveFileLookup="true", maxFileAge="36500d", **options
    )


def _scan(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )


def parse_file_uri(uri_column: str) -> list[Column]:
    """Parse a file URI column into `path`, `folder` and `file_name` columns."""
    path = expr(
        f"url_decode(replace(regexp_replace({uri_column}, ':/+', ':/'), '+', '%2B'))"
    )
    folder = regexp_replace(path, "/[^/]*$", "")
    file_name = substring_index(path, "/", -1)
    return [path.alias("path"), folder.alias("folder"), file_name.alias("file_name")]


def _extract_file_contents(scan: DataFrame) -> DataFrame:
    """Return `path`, `folder`, `file_name`, `size`, `landed_at` (UTC) and `body` for each non-empty file.

    Files excluded by a filter on any column other than `body` are pruned without being opened.
    """
    landed_at = to_utc_timestamp_ntz("_metadata.file_modification_time").alias(
        "landed_at"
    )
    size = col("_metadata.file_size").alias("size")
    body = make_valid_utf8(col("content").cast("string")).alias("body")
    return scan.select(*parse_file_uri("_metadata.file_path"), size, landed_at, body)


def _read_whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read matching files under `folder` with `_extract_file_contents`, adding a null-body row for each empty file."""
    scan = _scan(spark, folder, pattern)
    jvm = spark._jvm
    files = _extract_file_contents(scan)
    # The scan returns no rows for zero-byte files, but they must still be reported. Recover them from the file
    # listing that Spark has already built for the scan.
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uris_jdf = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    listed_files = DataFrame(uris_jdf, spark).select(*parse_file_uri("value"))
    empty_files = listed_files.join(files, "path", "left_anti").selectExpr(
        "*", "0L AS size", "TIMESTAMP_NTZ '1970' AS landed_at"
    )
    return files.unionByName(empty_files, allowMissingColumns=True)


def read_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Read `*.json` feed documents. Each subfolder is one source, and an overwritten file counts as a new fetch."""
    return _read_whole_files(spark, folder, "*.json").selectExpr(
        "xxhash64(path, landed_at) AS fetch_id",
        "xxhash64(folder) AS source_id",
        "landed_at AS fetched_at",
        "body",
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read an archive folder's `*.csv` files, returning one row per file with its `size` in bytes."""
    files = _read_whole_files(spark, folder, "*.csv")
    return files.selectExpr(
        "xxhash64(path) AS file_id", "folder", "file_name", "size", "body"
    )


def read_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the parseable `data_*.csv` files. `row_id` combines a hash of path and landing time with the record number."""
    return _parse_daily_rows(_extract_file_contents(_scan(spark, folder, DAILY_FILES)))


def stream_daily_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the same rows as `read_daily_files`, reading each path only once."""
    reader = build_stream_reader(spark, pathGlobFilter=DAILY_FILES, **options)
    return _parse_daily_rows(
        _extract_file_contents(reader.load(folder, "binaryFile", BINARY_FILE_SCHEMA))
    )


def list_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct `FILE_VERSION_KEY` values of the daily files without opening them."""
    return (
        _extract_file_contents(_scan(spark, folder, DAILY_FILES))
        .select(*FILE_VERSION_KEY)
        .distinct()
    )


def read_file_versions(versions: DataFrame, folder: str) -> DataFrame:
    """Read daily rows for a subset of `list_daily_files`. Files outside its `landed_at` range are not opened."""
    min_landed_at, max_landed_at = versions.selectExpr(
        "string(min(landed_at))", "string(max(landed_at))"
    ).first()
    in_time_range = col("landed_at").between(
        lit(min_landed_at).cast("timestamp_ntz"),
        lit(max_landed_at).cast("timestamp_ntz"),
    )
    files = _extract_file_contents(
        _scan(versions.sparkSession, folder, DAILY_FILES)
    ).filter(in_time_range)
    return _parse_daily_rows(
        join_lookup(files, versions, FILE_VERSION_KEY, "left_semi")
    )


def _parse_daily_rows(files: DataFrame) -> DataFrame:
    records = price_records(
        files.withColumn("file_id", xxhash64("path", "landed_at"))
    ).filter("record IS NOT NULL")
    return records.selectExpr(
        "shiftleft(file_id, 28) | record_number AS row_id",
        "file_name",
        "landed_at",
        *OBSERVATION_COLUMNS,
    )
