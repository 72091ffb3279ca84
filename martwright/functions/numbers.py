"""Strict numeric parsing and exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, signum, when, zeroifnull
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

# Accepted formats per type. Spark's casts alone would also accept ' 7', '1d', 'Infinity' or 'yes'.
_NUMBER_PATTERNS = {
    IntegralType: r"\A[+-]?\d+\z",
    FractionalType: r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?\z",
    BooleanType: r"\A(?i:true|false)\z",
}
# Amounts are clamped to this magnitude. It far exceeds a bigint, yet a decimal can hold the sum of 1e12 of them.
_MAX_AMOUNT = 1e23


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as the given type, returning null for invalid input."""
    if isinstance(data_type, StringType):
        return text
    for base_type, pattern in _NUMBER_PATTERNS.items():
        if isinstance(data_type, base_type):
            return when(text.rlike(pattern), text.try_cast(data_type))
    return text.try_cast(data_type)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def cents(amount: Column) -> Column:
    """Convert to whole cents as a double, rounding half away from zero. Non-finite amounts become null."""
    return F.round(finite_or_null(amount) * 100)


def sum_cents(amount: Column) -> Column:
    """Sum amounts in cents as a decimal, treating null and non-finite amounts as 0.

    The sum is exact, so it doesn't depend on the order in which partitions are aggregated.
    """
    clamped = when(
        F.abs(finite_or_null(amount)) > _MAX_AMOUNT, signum(amount) * _MAX_AMOUNT
    ).otherwise(amount)
    return zeroifnull(F.sum(cents(clamped).cast("decimal(28, 0)")))


def as_bigint(value: Column) -> Column:
    """Cast a whole number to bigint for output, clamping to the bigint range on overflow."""
    limit = when(value > 0, 2**63 - 1).when(value < 0, -(2**63))
    return coalesce(value.try_cast("bigint"), limit)
