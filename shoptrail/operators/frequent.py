"""Approximate top-k values per group, using Spark's mergeable frequent-items sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Merge sketches in two stages, so that even with a million scan tasks no task receives much over a thousand.
_MERGE_GROUPS = 1024


def approx_frequent_values(
    df: DataFrame, key: str, value_col: str, listed: int, counters: int
) -> DataFrame:
    """Return up to ``listed`` most frequent non-null values per ``key``, with ``approx_count`` and ``total_rows``.

    The total is exact. Counts are never underestimated, and are overestimated by less than ``3 * total_rows / counters``;
    values with a count within twice that error may be omitted. Only sketches of at most ``2 * counters`` values are shuffled.
    """
    sketch = call_function("approx_top_k_accumulate", col(value_col), lit(counters))
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), lit(counters))
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(listed))
    return (
        df.dropna(subset=value_col)
        .select(
            key, value_col, (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy(key, "merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("total_rows"))
        .groupBy(key)
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(key, inline(top_k).alias(value_col, "approx_count"), "total_rows")
    )
