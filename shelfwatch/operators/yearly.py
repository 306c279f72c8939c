"""Yearly price analysis: calendar-year medians, year-over-year changes, and filters for steadily rising prices."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, expr

from shelfwatch.functions.numbers import (
    compound_growth,
    direction,
    pct_change,
    round_half_even,
)
from shelfwatch.operators.growth import MIN_MEAN_MONTHS, linear_trend
from shelfwatch.operators.medians import median_and_mean_prices, median_from_counts
from shelfwatch.operators.observations import CATEGORY_KEYS, pre_aggregate, count_prices
from shelfwatch.operators.ranking import rank_all, top


@dataclass(frozen=True)
class StudyYears:
    """The range of calendar years to analyse. The last year is compared with the previous year and the first year."""

    first: int = 2024
    last: int = 2026

    def __post_init__(self) -> None:
        if self.last <= self.first:
            raise ValueError("A yearly study needs at least two years")

    @property
    def all(self) -> range:
        """All years from `first` to `last`, inclusive."""
        return range(self.first, self.last + 1)

    @property
    def compared(self) -> list[int]:
        """The base years that the last year is compared with, in descending order."""
        return sorted({self.first, self.last - 1}, reverse=True)

    def change_column(self, year: int) -> str:
        """Return the column name for the change from `year` to the last year, such as `pct_change_24_26`."""
        return f"pct_change_{year % 100:02d}_{self.last % 100:02d}"

    def direction_column(self, year: int) -> str:
        """Return the column name for the direction of the change since `year`, such as `direction_24_26`."""
        return self.change_column(year).replace("pct_change", "direction")


DEFAULT_YEARS = StudyYears()


def yearly_prices(
    observations: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Compute the count, mean and exact median of prices per key and calendar year."""
    return median_and_mean_prices(
        count_prices(observations, keys, "year"), [*keys, "year"]
    )


def year_on_year(yearly: DataFrame, keys: Sequence[str] = CATEGORY_KEYS) -> DataFrame:
    """Add `pct_change`, the percentage change in the median from the immediately preceding calendar year."""
    prev_year_window = Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)
    with_previous = yearly.withColumn(
        "before", F.max("median_price").over(prev_year_window)
    )
    return with_previous.withColumn(
        "pct_change", round_half_even(pct_change("median_price", "before"), 1)
    ).drop("before")


def mean_median_gap(
    yearly: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Rank each key and year by the percentage by which the mean price exceeds the median."""
    diff_pct = round_half_even(pct_change("mean_price", "median_price"), 1).alias(
        "diff_pct"
    )
    differences = yearly.select("year", *keys, "mean_price", "median_price", diff_pct)
    return rank_all(differences, [desc_nulls_last("diff_pct"), "year", *keys])


def compare_years(
    yearly: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    years: StudyYears = DEFAULT_YEARS,
) -> DataFrame:
    """Pivot yearly medians to one row per key and add the last year's changes, their directions and the CAGR."""
    medians = (
        expr(f"max(IF(year = {year}, median_price, NULL)) AS median_{year}")
        for year in years.all
    )
    last_col = f"median_{years.last}"
    changes = {
        years.change_column(year): round_half_even(
            pct_change(last_col, f"median_{year}"), 1
        )
        for year in years.compared
    }
    directions = {
        years.direction_column(year): direction(years.change_column(year))
        for year in years.compared
    }
    cagr = round_half_even(
        compound_growth(last_col, f"median_{years.first}", years.last - years.first), 2
    )
    return (
        yearly.groupBy(*keys)
        .agg(*medians)
        .withColumns(changes)
        .withColumns({**directions, "cagr": cagr})
    )


def direction_counts(
    comparison: DataFrame, years: StudyYears = DEFAULT_YEARS
) -> DataFrame:
    """Count the keys whose median increased, decreased or was unchanged for each pair of compared years."""
    stack_args = ", ".join(
        f"{year}, {years.last}, {years.direction_column(year)}"
        for year in years.compared
    )
    return (
        comparison.selectExpr(
            f"stack({len(years.compared)}, {stack_args}) AS (from_year, to_year, direction)"
        )
        .filter("direction IS NOT NULL")
        .groupBy("from_year", "to_year", "direction")
        .agg(count("*").alias("category_count"))
    )


def top_yearly_change(
    comparison: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    years: StudyYears = DEFAULT_YEARS,
    limit: int = 15,
) -> DataFrame:
    """Return the top `limit` keys by change in median over the whole study. May include negative and null changes."""
    top_rows = top(
        comparison, [desc_nulls_last(years.change_column(years.first)), *keys], limit
    )
    median_cols = (f"median_{year}" for year in years.all)
    return top_rows.select(
        "rank", *keys, *median_cols, *map(years.change_column, years.compared)
    )


def _trend_of_means(partial_aggs: DataFrame, keys: Sequence[str]) -> DataFrame:
    means = partial_aggs.groupBy(*keys, "month_start").agg(
        expr("try_divide(sum(total), sum(weight)) AS price")
    )
    return linear_trend(means, keys, MIN_MEAN_MONTHS).drop("month_count")


def mean_price_trend(
    observations: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Fit a linear trend to each key's monthly mean price."""
    partial_aggs = pre_aggregate(
        observations, keys, "month_start", total=F.sum("price"), weight=count("price")
    )
    return _trend_of_means(partial_aggs, keys)


def yearly_study(
    observations: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    years: StudyYears = DEFAULT_YEARS,
) -> DataFrame:
    """Join `compare_years` with `mean_price_trend`, deriving both from monthly price counts to scan the input once."""
    monthly_counts = count_prices(observations, keys, "month_start")
    yearly = median_from_counts(
        monthly_counts.withColumn("year", F.year("month_start")), [*keys, "year"]
    )
    trend = _trend_of_means(
        monthly_counts.withColumn("total", expr("price * weight")), keys
    )
    return compare_years(yearly, keys, years).join(trend, list(keys))


def filter_rising_trends(
    trend: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    min_slope: float = 0.1,
    min_r_squared: float = 0.5,
) -> DataFrame:
    """Return keys with a slope above `min_slope` euros a month and R-squared above `min_r_squared`, steepest first."""
    filtered = trend.filter(
        (col("slope_per_month") > min_slope) & (col("r_squared") > min_r_squared)
    )
    return rank_all(filtered, [desc("slope_per_month"), *keys]).select(
        "rank", *keys, "slope_per_month", "r_squared"
    )


def filter_steady_growth(
    study: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    min_cagr: float = 5.0,
    min_r_squared: float = 0.7,
) -> DataFrame:
    """Return keys with a CAGR above `min_cagr` percent and R-squared above `min_r_squared`, highest CAGR first."""
    output_cols = [*keys, "cagr", "slope_per_month", "r_squared"]
    filtered = study.select(*output_cols).filter(
        (col("cagr") > min_cagr) & (col("r_squared") > min_r_squared)
    )
    return rank_all(filtered, [desc("cagr"), *keys]).select("rank", *output_cols)


def rank_by_metrics(
    study: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    metrics: Sequence[str] = ("cagr", "slope_per_month"),
) -> DataFrame:
    """Rank all keys by each metric in descending order, with nulls last."""
    unpivoted = study.unpivot(list(keys), list(metrics), "metric", "value").select(
        "metric", *keys, "value"
    )
    return rank_all(unpivoted, [desc_nulls_last("value"), *keys], per="metric")
