"""Aggregation and arithmetic helpers that keep null handling consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, xxhash64

ALARM_THRESHOLD_PERCENT = 5


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division, rounding down. Exact for all 64-bit values, including negative ones."""
    divisor_col = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor_col), divisor_col)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def exceeds_alarm_threshold(
    error_count: Column | str, total_count: Column | str
) -> Column:
    """Check whether the error rate exceeds ``ALARM_THRESHOLD_PERCENT``.

    Integer arithmetic keeps the comparison exact at the boundary.
    """
    return (
        as_column(error_count) * 100 > as_column(total_count) * ALARM_THRESHOLD_PERCENT
    )


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket in ``[0, num_buckets)``. Deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")
