"""Order-independent aggregates.

Double sums depend on the order Spark happens to add partial results, so two
runs of one job can differ in the last bit. Money and energy are summed as
scaled integers instead, held as decimals so that no sum overflows: exact and
associative. The scale covers every measure the feeds carry (at most 4
decimals) with two digits to spare.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantledger.functions.cleaning import col

SCALE = 1_000_000


def scaled(c: str | Column) -> Column:
    whole = F.rint(col(c) * F.lit(float(SCALE)))
    # A double becomes a decimal by way of its text; up to 2^53 the same number comes out through a long, much faster.
    return F.when(F.abs(whole) < float(1 << 53), whole.cast("long").cast("decimal(20,0)")).otherwise(whole.cast("decimal(20,0)"))


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column, NULLs skipped, NULL when all are NULL."""
    return F.sum(scaled(c)).cast("double") / F.lit(float(SCALE))


def exact_avg(c: str | Column) -> Column:
    """Mean of the non-NULL values, NULL when there are none."""
    return F.try_divide(F.sum(scaled(c)).cast("double"), F.count(col(c)) * F.lit(float(SCALE)))
