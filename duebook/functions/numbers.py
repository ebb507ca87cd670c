"""Column expressions for monetary totals and exactly rounded ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when

MONEY = "decimal(25,2)"
WIDE_MONEY = "decimal(35,2)"
_EXACT_DECIMAL = "decimal(38,2)"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum a group's non-null amounts, optionally filtered by ``where``; 0 if there are none."""
    values = as_column(amount) if where is None else when(where, as_column(amount))
    return coalesce(F.sum(values), lit(0)).cast(MONEY)


def sum_counts(count: Column | str, where: Column | None = None) -> Column:
    """Sum a group's partial counts, optionally filtered by ``where``; 0 if there are none."""
    values = as_column(count) if where is None else when(where, as_column(count))
    return coalesce(F.sum(values), lit(0))


def apply_rate(amount: Column | str, rate: Decimal) -> Column:
    """Multiply ``amount`` by ``rate`` and round to cents.

    The rate is a decimal because a float would round some half cents down.
    """
    return F.round(as_column(amount) * lit(Decimal(str(rate))), 2).cast(MONEY)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Divide counts or amounts, rounding half away from zero; null if the denominator is 0.

    The quotient is truncated exactly, one digit past ``places``, to avoid double rounding. Plain
    division followed by rounding could round up a quotient that is just below the midpoint.
    """
    scale_factor = 10 ** (places + 1)
    scaled_numerator = as_column(numerator).cast(_EXACT_DECIMAL) * scale_factor
    divisor = as_column(denominator).cast(_EXACT_DECIMAL)
    truncated = try_divide(
        scaled_numerator - try_mod(scaled_numerator, divisor), divisor
    )
    return F.round(truncated / scale_factor, places)


def percent(
    numerator: Column | str, denominator: Column | str, places: int = 1
) -> Column:
    """Return the ratio as an exactly rounded percentage; null if the denominator is 0."""
    return rounded_ratio(
        as_column(numerator).cast(_EXACT_DECIMAL) * 100, denominator, places
    ).cast("double")


def rounded_mean(values: Column | str, places: int = 1) -> Column:
    """Compute the exactly rounded mean of a group's non-null integer values."""
    return rounded_ratio(F.sum(values), F.count(values), places).cast("double")


def fraction(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a double; null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the range [``lower``, ``upper``], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
