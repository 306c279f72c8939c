"""Weekly price forecasts based on a robust recent level and a damped long-term trend.

The level and trend are fitted per key on its historical log prices. The level window size and damping factor are
shared across keys and selected by backtesting on every period before the forecast.
"""

from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    desc,
    exp,
    explode,
    expr,
    lit,
    log,
    min_by,
    nullif,
    regr_slope,
    row_number,
)

from shelfwatch.functions.numbers import SIGNIFICANT_DECIMALS, finite_or_null
from shelfwatch.operators.series import WeeklySeries, fill_week_gaps
from shelfwatch.session import materialize

HORIZON_WEEKS = 8
MIN_HISTORY_WEEKS = 8


class ForecastParams(NamedTuple):
    """Hyperparameters: the level is the median of the last `level_weeks` priced weeks; `damping` scales the trend."""

    level_weeks: int
    damping: float

    @property
    def log_forecast(self) -> Column:
        """The log-price forecast for `week_index`, computed from the output columns of `_fit`."""
        drift = f"{self.damping}D * slope * (week_index - centre_{self.level_weeks})"
        return expr(f"level_{self.level_weeks} + {drift}")


# The first entry stays close to the latest price. It wins ties and is the default when history is too short to backtest.
PARAM_GRID = [
    ForecastParams(*values) for values in product((1, 3, 5, 9), (0.1, 0.5, 1.0))
]


def forecast_prices(
    series: WeeklySeries, held_out_weeks: int = 0, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Predict `forecast_median` over `horizon` weeks for each key with enough history.

    The last `held_out_weeks` of the calendar are excluded from training. The forecast starts at the first held-out
    week, or after the calendar ends if there is no holdout. `actual_median` is the observed value where available.
    `naive_median` is the last training value, and is also the fallback if the forecast overflows or underflows a double.
    """
    calendar = series.calendar
    keys = list(series.keys)
    start = calendar.week_count - held_out_weeks
    weekly_prices = fill_week_gaps(
        replace(series, calendar=calendar.extended(max(horizon - held_out_weeks, 0)))
    )
    training = weekly_prices.filter(f"median_price > 0 AND week_index < {start}")
    fits = materialize(
        _fit(training, keys, [start, *range(start - horizon, 0, -horizon)])
    )

    # Evaluate each training week against the fit whose origin is the start of that week's backtest period.
    actuals = training.withColumn(
        "origin", expr(f"week_index - pmod(week_index - {start}, {horizon})")
    )
    best_params = _select_best_params(actuals.join(fits, [*keys, "origin"]))
    forecast = coalesce(
        nullif(finite_or_null(exp(best_params.log_forecast)), lit(0.0)), "naive_median"
    )

    return (
        weekly_prices.filter(f"week_index BETWEEN {start} AND {start + horizon - 1}")
        .join(fits.filter(f"origin = {start}"), keys)
        .withColumn("forecast_median", forecast)
        .selectExpr(
            *keys,
            "week_start",
            "median_price AS actual_median",
            "naive_median",
            "forecast_median",
        )
    )


def _fit(training: DataFrame, keys: list[str], origins: list[int]) -> DataFrame:
    """Fit the trend, plus each window size's level and mean week index, per key and origin using only earlier weeks."""
    recency_window = Window.partitionBy(*keys, "origin").orderBy(desc("week_index"))
    history = (
        training.select(
            "*",
            log("median_price").alias("level"),
            explode(lit(origins)).alias("origin"),
        )
        .filter("week_index < origin")
        .withColumn("age", row_number().over(recency_window))
    )
    window_sizes = sorted({params.level_weeks for params in PARAM_GRID})
    return (
        history.groupBy(*keys, "origin")
        .agg(
            count("*").alias("weeks_seen"),
            min_by("median_price", "age").alias("naive_median"),
            regr_slope("level", "week_index").alias("slope"),
            *(
                expr(f"median(IF(age <= {size}, level, NULL)) AS level_{size}")
                for size in window_sizes
            ),
            *(
                expr(f"avg(IF(age <= {size}, week_index, NULL)) AS centre_{size}")
                for size in window_sizes
            ),
        )
        .filter(f"weeks_seen >= {MIN_HISTORY_WEEKS}")
    )


def _select_best_params(backtests: DataFrame) -> ForecastParams:
    """Return the parameters with the lowest mean absolute error on log prices."""
    actual = log("median_price")
    errors = backtests.agg(
        *(avg(F.abs(params.log_forecast - actual)) for params in PARAM_GRID)
    ).first()
    return min(
        zip((round(error or 0.0, SIGNIFICANT_DECIMALS) for error in errors), PARAM_GRID)
    )[1]
