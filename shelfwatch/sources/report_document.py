"""Read and write the dashboard report as a single UTF-8 JSON document with explicit nulls."""

import json
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    from_json,
    inline,
    lit,
    ltrim,
    struct,
    to_json,
    when,
)

from shelfwatch.functions.numbers import round_half_even
from shelfwatch.operators.calendar import Calendar, week_label
from shelfwatch.operators.report import (
    category_statistics,
    header_fields,
    weekly_highlights,
)
from shelfwatch.operators.series import (
    WeeklySeries,
    fill_week_gaps,
    collect_in_week_order,
)
from shelfwatch.session import materialize, new_scratch_path
from shelfwatch.sources.filesystem import FileSystem

REPORT_FILE = "report.json"

# Layout: the first line holds the header and opens the categories array, followed by one line per category.
HEADER_END = '"categories": ['
ENTRY_SEPARATOR = ","
DOCUMENT_END = "]}"

HEADER_SCHEMA = """
    weeks array<string>, week_start_dates array<date>, all_weeks array<string>, all_week_start_dates array<date>,
    last_updated date, last_data_date date, last_week string, prev_week string, last_year_week string,
    baseline_period string, baseline_weeks_count int,
    weekly_highlights struct<
        top5_wow array<struct<name string, pct_change double, current_median double, prev_median double>>,
        top5_yoy array<struct<name string, pct_change double, current_median double, last_year_median double>>,
        wow_summary struct<increase bigint, decrease bigint, unchanged bigint>,
        top5_zscore array<struct<name string, zscore double, wow_pct double, current_median double,
            prev_median double>>>"""
ENTRY_SCHEMA = """
    name string, weekly_median array<double>, pct_from_baseline array<double>,
    stats struct<cagr double, slope_per_month double, r_squared double, direction string,
        pct_from_baseline double, pct_typical double, zscore double, wow_latest double>"""


class Report(NamedTuple):
    """A parsed report: a `header` dict of JSON values and a DataFrame with one row per category."""

    header: dict
    categories: DataFrame


def write_report(
    series: WeeklySeries,
    monthly_prices: DataFrame,
    last_data_date: date | None,
    run_date: date,
    path: str,
) -> None:
    """Compute all statistics for a category series, with trends from `monthly_prices`, and write the report to `path`."""
    calendar = series.calendar
    statistics = materialize(category_statistics(series, monthly_prices))
    post_baseline_weeks = calendar.mondays[calendar.baseline_weeks :]
    header = {
        "weeks": [week_label(week_start) for week_start in post_baseline_weeks],
        "week_start_dates": post_baseline_weeks,
        **_build_week_axis(calendar),
        "last_updated": run_date,
        **header_fields(calendar, last_data_date),
        "weekly_highlights": weekly_highlights(statistics),
    }
    _write_document(header, statistics.select("entry.*"), path)


def write_series_document(series: WeeklySeries, path: str) -> None:
    """Write only the report fields that `extract_report_series` reads: the week axis and medians rounded to cents."""
    weekly_medians = (
        fill_week_gaps(series)
        .groupBy("category")
        .agg(collect_in_week_order(round_half_even("median_price", 2)))
    )
    _write_document(
        _build_week_axis(series.calendar),
        materialize(weekly_medians.toDF("name", "weekly_median")),
        path,
    )


def _build_week_axis(calendar: Calendar) -> dict:
    return {
        "all_weeks": [week_label(week_start) for week_start in calendar.mondays],
        "all_week_start_dates": calendar.mondays,
    }


def _write_document(header: dict, categories: DataFrame, path: str) -> None:
    """Write the header fields and the `categories` array, sorted by name, as one JSON object.

    Executors write the entries as sorted text files, which are then streamed into the document after the header, so
    no task or row holds the whole report. An existing document is replaced only once the new one is complete.
    """
    spark = categories.sparkSession
    fs = FileSystem(spark)
    staging_dir = new_scratch_path(spark, "report-entries")
    entry = concat(
        lit(ENTRY_SEPARATOR), to_json(struct("*"), {"ignoreNullFields": "false"})
    )
    categories.orderBy("name").select(entry).write.text(staging_dir, compression="none")

    header_json = json.dumps(
        header, default=date.isoformat, ensure_ascii=False
    ).removesuffix("}")
    with fs.create(path, replace=True) as document:
        document.write(f"{header_json}, {HEADER_END}\n")
        bytes_copied = 0
        for name in fs.names(staging_dir):
            bytes_copied += document.copy_from(
                f"{staging_dir}/{name}",
                skip_bytes=0 if bytes_copied else len(ENTRY_SEPARATOR),
            )
        document.write(f"{DOCUMENT_END}\n")


def read_report(spark: SparkSession, path: str) -> Report:
    """Read the report at `path`. A malformed document raises an error.

    Reports in the `write_report` layout are parsed line by line in parallel, so no task has to hold all categories.
    Any other layout, such as pretty-printed JSON, must be parsed as a single document.
    """
    lines = spark.read.text(path, lineSep="\n")
    line = col("value")
    is_header = line.startswith('{"') & line.endswith(HEADER_END)
    is_entry = line.rlike(rf'\A{ENTRY_SEPARATOR}?\{{"name":') & line.endswith("}")
    count_exprs = (
        count_if(is_header),
        count_if(line == DOCUMENT_END),
        count_if(~is_entry),
    )
    *line_counts, header_line = lines.agg(
        *count_exprs, F.max(when(is_header, line))
    ).first()
    if line_counts == [1, 1, 2]:
        header = json.loads(header_line + DOCUMENT_END)
        entry = from_json(
            ltrim(line, lit(ENTRY_SEPARATOR)), ENTRY_SCHEMA, {"mode": "FAILFAST"}
        )
        del header["categories"]
        return Report(header, lines.filter(is_entry).select(inline(array(entry))))

    schema = f"{HEADER_SCHEMA}, categories array<struct<{ENTRY_SCHEMA}>>"
    report_df = spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
    header = (
        report_df.drop("categories")
        .select(to_json(struct("*"), {"ignoreNullFields": "false"}))
        .first()
    )
    if header is None:
        raise ValueError(f"{path} holds no report")
    return Report(json.loads(header[0]), report_df.selectExpr("inline(categories)"))


def extract_report_statistics(report: Report) -> DataFrame:
    """Return one row per report category with its count of priced weeks and its eight statistics."""
    return report.categories.selectExpr(
        "name AS category",
        "CAST(array_size(array_compact(weekly_median)) AS bigint) AS weeks_priced",
        "stats.*",
    )


def extract_report_series(report: Report) -> DataFrame:
    """Extract the gap-filled weekly series from a report, with medians rounded to cents."""
    week_columns = {
        name: from_json(
            lit(json.dumps(report.header.get(name, []))), f"array<{element_type}>"
        )
        for name, element_type in (
            ("all_week_start_dates", "date"),
            ("all_weeks", "string"),
        )
    }
    zip_expr = "arrays_zip(all_week_start_dates, all_weeks, weekly_median)"
    return report.categories.withColumns(week_columns).selectExpr(
        "name AS category",
        f"inline({zip_expr}) AS (week_start, year_week, median_price)",
    )
