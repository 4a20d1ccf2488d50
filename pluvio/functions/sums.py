"""Exact decimal sums.

Readings are ``decimal(18,6)``; Spark widens their sum to ``decimal(28,6)``.
Decimal arithmetic makes totals independent of partitioning and of the order
in which partial aggregates are merged, so reruns give identical answers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MEASUREMENT_TYPE = DecimalType(18, 6)
SUM_TYPE = DecimalType(28, 6)


def zero_sum() -> Column:
    """A zero of the sum type, used to fill empty buckets."""
    return F.lit(0).cast(SUM_TYPE)


def exact_sum(col: str | Column = "measurement") -> Column:
    """Sum that reads 0 for no rows or only NULL values (never NULL)."""
    return F.coalesce(F.sum(col).cast(SUM_TYPE), zero_sum())


def fill_zero(col: str | Column) -> Column:
    """Replace a missing sum with zero and fix the result type."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, zero_sum()).cast(SUM_TYPE)
