"""Read archive folders containing CSV files that are too large for a single task.

Spark's text source splits these files at line boundaries. Lines are parsed into fields within their partition, and
only one summary per split is shuffled, to locate each file's header and validate the file as a whole. The result is
the same as reading the file in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from shelfwatch.functions.csv import is_unclosed, split_records
from shelfwatch.operators.frames import join_lookup, derive_once
from shelfwatch.session import materialize, materialize_as_parquet
from shelfwatch.settings import WHOLE_FILE_BYTES
from shelfwatch.sources.archive import BASKET_FILES, PRICE_FILES
from shelfwatch.sources.landed import parse_file_uri, read_archive

FILE_COLUMNS = ("file_id", "folder", "file_name")
SPLIT_KEY = ("uri", "split_start")


def scan_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive folder for merging. Files larger than `WHOLE_FILE_BYTES` yield one row per record.

    Instead of a `body`, these rows have `lines` (header and record as field arrays) and `first_record` (record number).
    A large file with too many fields in any record yields one placeholder row that reproduces the error, so the whole
    file is skipped. If a line ends inside quotes, line breaks do not delimit records, so that file falls back to a
    single-task read. Only the IDs of those files are collected to the driver.
    """
    is_large = col("size") > WHOLE_FILE_BYTES.value(spark)
    lines = _read_large_file_lines(spark, folder, is_large)
    splits = materialize(_summarise_splits(lines))
    (unsplittable_ids,) = (
        splits.filter("ends_in_quotes").agg(collect_set("file_id")).first()
    )
    whole_files = (
        read_archive(spark, folder)
        .filter(~is_large | col("file_id").isin(unsplittable_ids))
        .drop("size")
    )

    flagged_splits = splits.filter("NOT ends_in_quotes").withColumn(
        "is_usable", expr("file_lines > 1 AND NOT is_too_wide")
    )
    placeholder_expr = "array_compact(array(header, IF(is_too_wide, array_repeat('', widest), NULL))) AS lines"
    placeholder_rows = (
        flagged_splits.filter("NOT is_usable")
        .selectExpr(*FILE_COLUMNS, placeholder_expr)
        .distinct()
    )
    usable_splits = flagged_splits.filter("is_usable").select(
        *SPLIT_KEY, *FILE_COLUMNS, "header", "shift"
    )
    records = join_lookup(
        lines.filter("fields IS NOT NULL"), usable_splits, SPLIT_KEY
    ).selectExpr(
        *FILE_COLUMNS,
        "array(header, fields) AS lines",
        "serial + shift AS first_record",
    )
    large_file_rows = records.filter("first_record >= 0").unionByName(
        placeholder_rows, allowMissingColumns=True
    )
    return whole_files.unionByName(large_file_rows, allowMissingColumns=True)


def _read_large_file_lines(
    spark: SparkSession, folder: str, is_large: Column
) -> DataFrame:
    """Materialize the lines of the large files. Non-blank lines get `fields` and a consecutive `serial` per split."""
    glob_pattern = f"{{{PRICE_FILES.prefix},{BASKET_FILES.prefix}}}*.csv"
    scan = spark.read.text(
        folder, pathGlobFilter=glob_pattern, recursiveFileLookup=True
    ).select("value", "_metadata.*")
    raw_lines = scan.selectExpr(
        "value",
        "file_path AS uri",
        "file_block_start AS split_start",
        "file_size AS size",
    )
    # The reader already stripped the file's BOM. Prepend a newline so any other BOM is treated as data.
    fields = get(split_records(concat(lit("\n"), make_valid_utf8("value"))), 0)
    serial = when(isnotnull("fields"), monotonically_increasing_id()).alias("serial")
    return materialize_as_parquet(
        derive_once(raw_lines.filter(is_large), "fields", fields).select(
            *SPLIT_KEY, "fields", serial
        )
    )


def _summarise_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split with file-level metadata and the offset (`shift`) from `serial` to record number."""
    splits = lines.groupBy(*SPLIT_KEY).agg(
        count("serial").alias("line_count"),
        F.min("serial").alias("serial"),
        F.max(array_size("fields")).alias("widest"),
        count_if(is_unclosed(expr("try_element_at(fields, -1)"))).alias("open_lines"),
    )
    file_window = Window.partitionBy("uri")
    lines_before = F.sum("line_count").over(file_window.orderBy("split_start")) - col(
        "line_count"
    )
    summaries = splits.select(
        *SPLIT_KEY,
        *parse_file_uri("uri"),
        when(lines_before == 0, col("serial")).alias("header_serial"),
        (lines_before - col("serial") - 1).alias("shift"),
        F.sum("line_count").over(file_window).alias("file_lines"),
        F.max("widest").over(file_window).alias("widest"),
        (F.sum("open_lines").over(file_window) > 0).alias("ends_in_quotes"),
    )
    summaries = materialize(summaries.withColumn("file_id", xxhash64("path")))
    headers = join_lookup(
        lines, summaries.selectExpr("header_serial AS serial"), ["serial"], "left_semi"
    )
    with_headers = summaries.join(
        headers.selectExpr("uri", "fields AS header"), "uri", "left"
    )
    return with_headers.withColumn("is_too_wide", col("widest") > array_size("header"))
