"""Counts and ratios of counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sums(*columns: str) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum ``count_col`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Return a sort key that ties only for equal fractions. Requires ``numerator <= denominator``.

    Doubles cannot distinguish close fractions once the counts exceed about a hundred million. This key holds the first
    36 decimal places of the quotient, which distinguishes any two fractions with denominators below 10**18.
    """
    scale = F.lit(10**18).cast("decimal(19,0)")
    scaled = F.col(numerator).cast("decimal(18,0)") * scale
    remainder = (scaled % F.col(denominator)).cast("decimal(18,0)") * scale
    return F.struct(
        F.call_function("div", scaled, F.col(denominator)),
        F.call_function("div", remainder, F.col(denominator)),
    )
