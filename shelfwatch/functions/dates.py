"""Column expressions for day-first dates, ISO weeks, month indices and dates in snapshot file names."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_part,
    date_sub,
    expr,
    isnotnull,
    isnull,
    lit,
    lpad,
    month,
    nullif,
    raise_error,
    regexp_extract,
    timestamp_add,
    translate,
    trunc,
    try_to_date,
    unix_micros,
    weekofyear,
    when,
    year,
)

from shelfwatch.functions.columns import ColumnOrName, as_column

DAY_FIRST_PATTERN = r"\A\d{1,2}-\d{1,2}-(?!0000)\d{4}\z"
ISO_PATTERN = r"\A(?:\d{4}|[+-]\d{4,7})-\d\d-\d\d\z"
FILE_STAMP_PATTERN = r"data_(\d{1,2}_\d{1,2}_\d{4})\.csv\z"


def date_literal(value: date | None) -> Column:
    """Return a date literal, or a null of type DATE for None."""
    return expr(f"DATE '{value.isoformat()}'" if value else "CAST(NULL AS DATE)")


def parse_day_first(text: ColumnOrName) -> Column:
    """Parse a `d-m-yyyy` date with optional zero padding. Invalid dates or surrounding characters yield null."""
    return when(as_column(text).rlike(DAY_FIRST_PATTERN), try_to_date(text, "d-M-yyyy"))


def require_iso_date(text: ColumnOrName) -> Column:
    """Parse a `yyyy-mm-dd` date. Null or empty strings yield null; any other invalid value fails the job."""
    text = nullif(as_column(text), lit(""))
    parse_error = raise_error(concat(lit("Not a date of the form yyyy-mm-dd: "), text))
    return when(
        text.isNotNull(),
        coalesce(when(text.rlike(ISO_PATTERN), text.try_cast("date")), parse_error),
    )


def format_day_first(date_col: ColumnOrName) -> Column:
    """Format a date as `dd-mm-yyyy`, the format used by the feeds."""
    return date_format(date_col, "dd-MM-yyyy")


def is_invalid_date(text: ColumnOrName) -> Column:
    """Return true for non-null strings that cannot be parsed as a day-first date."""
    return isnotnull(text) & isnull(parse_day_first(text))


def week_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its ISO week."""
    return trunc(date_col, "week")


def year_week(date_col: ColumnOrName) -> Column:
    """Return the ISO week label, such as `2025-W01`. Uses the ISO year, which can differ from the calendar year."""
    iso_year = date_part(lit("YEAROFWEEK"), date_col).cast("string")
    return concat(
        iso_year, lit("-W"), lpad(weekofyear(date_col).cast("string"), 2, "0")
    )


def same_week_last_year(monday: ColumnOrName) -> Column:
    """Return the Monday of the same week in the previous ISO year (52 or 53 weeks back), or null for week 53."""
    week_number = weekofyear(monday)
    candidates = (date_sub(monday, 52 * 7), date_sub(monday, 53 * 7))
    return coalesce(
        *(
            when(weekofyear(candidate) == week_number, candidate)
            for candidate in candidates
        )
    )


def months_since_epoch(date_col: ColumnOrName) -> Column:
    """Return the number of months since January 1970, an index that preserves gaps for missing months."""
    return (year(date_col) - 1970) * 12 + month(date_col) - 1


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def file_date(file_name: ColumnOrName) -> Column:
    """Extract the run date from a file name ending in `data_D_M_YYYY.csv`. Other names yield null."""
    return parse_day_first(
        translate(regexp_extract(file_name, FILE_STAMP_PATTERN, 1), "_", "-")
    )


def price_file_name(run_date: ColumnOrName) -> Column:
    """Build the file name of a daily price snapshot: `data_D_M_YYYY.csv`."""
    return concat(lit("data_"), date_format(run_date, "d_M_yyyy"), lit(".csv"))


def basket_file_name(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Build the file name of a period's basket snapshot: `fresh_basket_D_M_to_D_M_YYYY.csv`."""
    start_str = date_format(start_date, "d_M")
    end_str = date_format(end_date, "d_M_yyyy")
    return concat(lit("fresh_basket_"), start_str, lit("_to_"), end_str, lit(".csv"))
