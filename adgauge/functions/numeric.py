"""Numeric column functions that have no Spark built-in equivalent."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, log, pmod

ColumnOrName = Column | str

# Stirling's series for log-gamma: the coefficients of 1/x, 1/x^3, 1/x^5, 1/x^7 and 1/x^9.
_STIRLING_TERMS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)
# Minimum argument for which the truncated series is accurate to 1e-12.
_STIRLING_MIN_ARG = 8


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and +/-infinity, null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def log_gamma(value: ColumnOrName) -> Column:
    """Compute the natural logarithm of the gamma function for positive arguments."""
    value = as_column(value)
    shifted = value + _STIRLING_MIN_ARG
    series = sum(
        coeff * F.pow(shifted, -1 - 2 * k) for k, coeff in enumerate(_STIRLING_TERMS)
    )
    rising_factorial = math.prod(value + i for i in range(_STIRLING_MIN_ARG))
    leading_terms = (shifted - 0.5) * log(shifted) - shifted + math.log(math.tau) / 2
    return leading_terms + series - log(rising_factorial)
