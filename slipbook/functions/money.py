"""Exact monetary sums, ratios, and currency and percentage formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,4)"


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero and cast to `TOTAL_TYPE`."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Compute the exact sum over rows matching `where`, or zero if there are no non-null values."""
    amount = _column(amount)
    return coalesce_zero(F.sum(amount if where is None else F.when(where, amount)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid decimal precision loss. Returns null if `denominator` is zero."""
    return F.try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute a percentage to two decimals by scaling it by 100 and rounding half to even."""
    return F.rint(safe_divide(numerator, denominator) * 100 * 100) / 100


def format_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Format a ratio as a percentage such as `7.50%`, or null if `denominator` is zero."""
    return F.concat(
        F.format_number(safe_divide(numerator, denominator) * 100, 2), F.lit("%")
    )


def format_currency(amount: Column | str) -> Column:
    """Format an amount as currency such as `R$ 12,345.60`, rounding half to even."""
    return F.concat(F.lit("R$ "), F.format_number(F.bround(amount, 2), 2))
