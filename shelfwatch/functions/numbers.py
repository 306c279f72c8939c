"""Price arithmetic. Undefined results are null, never an error, NaN or infinity."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, try_divide, try_subtract, when

from shelfwatch.functions.columns import ColumnOrName, as_column

# Differences beyond nine decimals are floating-point noise, not price movements.
SIGNIFICANT_DECIMALS = 9
FLOAT_TOLERANCE = 1e-9

# Scales a median absolute deviation (MAD) to an estimate of the standard deviation, assuming a normal distribution.
MAD_TO_SIGMA = 1.4826


class DirectionLabels(NamedTuple):
    """Labels for an increase, a decrease and no change."""

    increase: str
    decrease: str
    unchanged: str


# Labels displayed on the dashboard.
GREEK_LABELS = DirectionLabels(
    increase="Αύξηση", decrease="Μείωση", unchanged="Αμετάβλητη"
)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to nine decimal places so that mathematically equal results compare equal."""
    return bround(value, SIGNIFICANT_DECIMALS)


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even, ignoring floating-point error: 2.675 and 2.6749999999999994 both round to 2.68."""
    return bround(round_for_comparison(value), decimals)


def snap_to_zero(value: ColumnOrName) -> Column:
    """Replace values within `FLOAT_TOLERANCE` of zero with exactly zero."""
    value = as_column(value)
    return when(F.abs(value) < FLOAT_TOLERANCE, 0.0).otherwise(value)


def pct_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the percentage change from `old` to `new`, or null if `old` is zero."""
    return try_divide(try_subtract(new, old), old) * 100


def compound_growth(new: ColumnOrName, old: ColumnOrName, years: float) -> Column:
    """Return the compound annual growth rate (CAGR) from `old` to `new` over `years`, as a percentage."""
    ratio = try_divide(new, old)
    return when(ratio >= 0, finite_or_null((F.pow(ratio, 1 / years) - 1) * 100))


def robust_scale(mad: ColumnOrName, min_scale: float) -> Column:
    """Estimate the standard deviation from a median absolute deviation, floored at `min_scale`. Preserves nulls."""
    scale = as_column(mad) * MAD_TO_SIGMA
    return when(scale < min_scale, min_scale).otherwise(scale)


def direction(
    change: ColumnOrName,
    labels: DirectionLabels = GREEK_LABELS,
    null_label: str | None = None,
) -> Column:
    """Return the label for the sign of `change`, or `null_label` if it is null."""
    change = as_column(change)
    return (
        when(change > 0, labels.increase)
        .when(change < 0, labels.decrease)
        .when(change == 0, labels.unchanged)
        .otherwise(null_label)
    )
