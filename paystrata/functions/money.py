"""Monetary amounts, stored as doubles but summed as decimals so row order cannot affect totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystrata.functions.columns import ColumnOrName, column

MONEY_TYPE = "decimal(38,2)"

# A cast alone would also accept "40d", "0x1p4" and "NaN".
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def parse_amount(value: ColumnOrName) -> Column:
    """Cast a number or decimal string to double, returning null for anything else."""
    value = column(value)
    is_number = (F.typeof(value) != "string") | value.cast("string").rlike(
        _DECIMAL_PATTERN
    )
    return F.when(is_number, value.try_cast("double"))


def round_amount(value: ColumnOrName) -> Column:
    """Round an amount's decimal representation half-up to two places, e.g. 1.005 to 1.01."""
    return F.round(parse_amount(value), 2)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def to_decimal_amount(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal with two places, returning null if it is not finite."""
    return column(amount).try_cast(MONEY_TYPE)


def decimal_sum(amount: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Sum finite amounts as decimals, optionally filtered by ``where``; return 0 if none match."""
    decimal_amount = (
        to_decimal_amount(amount)
        if where is None
        else F.when(column(where), to_decimal_amount(amount))
    )
    return F.coalesce(F.sum(decimal_amount), F.lit(0).cast(MONEY_TYPE))


def total(amount: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Return ``decimal_sum`` as a double, for totals that are not aggregated further."""
    return decimal_sum(amount, where).cast("double")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if ``denominator`` is zero or null."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )
