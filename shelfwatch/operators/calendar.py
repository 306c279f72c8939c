"""The ISO week calendar shared by all series."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from shelfwatch.functions.dates import same_week_last_year, year_week
from shelfwatch.operators.observations import CATEGORY_KEYS, pre_aggregate
from shelfwatch.session import materialize

BASELINE_WEEKS = 8


def week_label(monday: date | None) -> str | None:
    """Return the ISO week label, such as `2025-W01`."""
    if monday is None:
        return None
    year, week, _ = monday.isocalendar()
    return f"{year}-W{week:02d}"


@dataclass(frozen=True)
class Calendar:
    """Reference dates for a contiguous range of ISO weeks. Each is a Monday, or None if there is no such week.

    `current` and `previous` are the last two weeks with price data; they need not be adjacent.
    `year_ago` is the same week number as `current` in the previous ISO year, if it falls within the calendar.
    """

    first: date | None
    last: date | None
    current: date | None
    previous: date | None
    year_ago: date | None
    baseline_weeks: int = BASELINE_WEEKS

    @property
    def week_count(self) -> int:
        """The number of weeks, including weeks without data."""
        return (self.last - self.first).days // 7 + 1 if self.first else 0

    @property
    def mondays(self) -> list[date]:
        """The start date of every week, in chronological order."""
        return [self.first + timedelta(weeks=index) for index in range(self.week_count)]

    @property
    def baseline_mondays(self) -> list[date]:
        """The start dates of the weeks used for the baseline price, including weeks without data."""
        return self.mondays[: self.baseline_weeks]

    @property
    def baseline_end(self) -> date | None:
        """The start date of the last baseline week."""
        return max(self.baseline_mondays, default=None)

    @property
    def baseline_period(self) -> str | None:
        """The baseline date range, formatted for the dashboard."""
        return f"{self.first} — {self.baseline_end}" if self.first else None

    def extended(self, weeks: int) -> "Calendar":
        """Return this calendar extended by the given number of weeks."""
        return (
            replace(self, last=self.last + timedelta(weeks=weeks))
            if self.first
            else self
        )


def infer_calendar(
    df: DataFrame, price_col: str, baseline_weeks: int = BASELINE_WEEKS
) -> Calendar:
    """Infer the calendar spanning all `week_start` values, using one aggregation that collects a single row."""
    if baseline_weeks < 1:
        raise ValueError("The baseline needs at least one week")
    bounds = df.selectExpr(
        "min(week_start) AS first_week",
        "max(week_start) AS last_week",
        f"sort_array(collect_set(IF({price_col} IS NULL, NULL, week_start)), false) AS priced",
    ).selectExpr(
        "first_week",
        "last_week",
        "get(priced, 0) AS current_week",
        "get(priced, 1) AS previous_week",
    )
    first, last, current, previous, year_ago = bounds.select(
        "*", same_week_last_year("current_week")
    ).first()
    is_in_range = year_ago is not None and year_ago >= first
    return Calendar(
        first,
        last,
        current,
        previous,
        year_ago if is_in_range else None,
        baseline_weeks,
    )


def observed_calendar(
    observations: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    baseline_weeks: int = BASELINE_WEEKS,
) -> Calendar:
    """Infer the calendar from dated observations with non-null `keys`, without computing medians."""
    return infer_calendar(
        pre_aggregate(observations, keys, "week_start", price=F.max("price")),
        "price",
        baseline_weeks,
    )


def week_coverage(
    observations: DataFrame, baseline_weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Count categorised observations per calendar week and flag weeks without data."""
    aggregations = {"row_count": count("*"), "last_date": F.max("price_date")}
    category_stats = pre_aggregate(
        observations, CATEGORY_KEYS, "week_start", **aggregations
    )
    weekly_stats = materialize(
        category_stats.groupBy("week_start").agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("category").alias("category_count"),
            F.max("last_date").alias("last_date"),
        )
    )
    week_spine = (
        weekly_stats.selectExpr(
            "min(week_start) AS first_week",
            "datediff(max(week_start), min(week_start)) AS days",
        )
        .selectExpr(
            "first_week", "posexplode(sequence(0, days, 7)) AS (week_index, day)"
        )
        .selectExpr("date_add(first_week, day) AS week_start", "week_index")
    )
    return (
        week_spine.withColumn("year_week", year_week("week_start"))
        .join(weekly_stats, "week_start", "left")
        .selectExpr(
            "week_start",
            "year_week",
            "week_index",
            f"week_index < {baseline_weeks} AS in_baseline",
            "coalesce(row_count, 0) AS row_count",
            "coalesce(category_count, 0) AS category_count",
            "last_date",
            "row_count IS NULL AS is_missing",
        )
    )
