"""Monetary arithmetic. Rankings sum decimals because floating-point sums depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import DecimalType

from fundtally.functions.columns import ColumnOrName, as_column

EXACT_AMOUNT = DecimalType(38, 10)


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum the values as decimals with scale 10. Return null if all values are null."""
    return F.sum(as_column(amount).cast(EXACT_AMOUNT))


def exact_difference(left: Column, right: Column) -> Column:
    """Return ``left - right`` for exact sums. At full precision Spark would cut the scale to 9."""
    narrow_type = DecimalType(EXACT_AMOUNT.precision - 1, EXACT_AMOUNT.scale)
    return left.cast(narrow_type) - right.cast(narrow_type)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round a decimal amount to two places (half away from zero) and cast it to double."""
    return F.round(amount, 2).cast("double")


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum a double column, treating nulls as zero."""
    return coalesce(F.sum(amount), lit(0.0))
