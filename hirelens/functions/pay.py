"""Column expressions that derive a single pay value from a posting's salary range."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.vocabulary import HOME_CURRENCY


def midpoint() -> Column:
    """Return the salary range midpoint in the posting's currency, or null if either bound is null."""
    return (F.col("salary_from") + F.col("salary_to")) / 2


def in_home_currency() -> Column:
    """Return whether the currency code exactly matches the home currency, or null if the code is null."""
    return F.col("salary_currency") == HOME_CURRENCY


def has_pay() -> Column:
    """Return whether pay is comparable across postings: both bounds are positive and in the home currency."""
    return in_home_currency() & (F.col("salary_from") > 0) & (F.col("salary_to") > 0)


def pay() -> Column:
    """Return the salary midpoint if it is comparable, otherwise null."""
    return F.when(has_pay(), midpoint())


def pay_totals() -> list[Column]:
    """Return the ``pay_sum`` and ``pay_cnt`` aggregates, which, unlike a mean, are additive across groups."""
    return [F.sum(pay()).alias("pay_sum"), F.count(pay()).alias("pay_cnt")]


def pooled_mean_pay() -> Column:
    """Return the mean pay across groups aggregated with :func:`pay_totals`, or null if no group has pay data."""
    return F.try_divide(F.sum("pay_sum"), F.sum("pay_cnt"))
