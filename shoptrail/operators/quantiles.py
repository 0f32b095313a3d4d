"""Exact order statistics for groups that are too large for a single task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log1p, signum, when

# Each bucket has a relative width of 0.4%, so about 22,000 buckets cover all 64-bit numbers.
_BUCKETS_PER_LOG_UNIT = 256


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fn: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return the non-null value count (``total``) and the values at the given ranks per group of non-null ``keys``.

    ``rank_fn`` maps a group's total to named ranks, where rank 1 is the smallest value. Spark's built-in exact
    percentile holds a whole group in one task's memory. This function instead uses a log-scale histogram to
    locate the bucket containing each rank, and sorts only the distinct values in that bucket.
    """
    # A non-nullable bucket avoids an inferred null filter on the join key, so both sides reuse one shuffle.
    bucket = coalesce(
        floor(signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT),
        lit(0),
    )
    counts = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .count()
        .withColumn("bucket", bucket)
    )
    ranks = rank_fn(col("total"))

    window = Window.partitionBy(*keys)
    histogram = (
        counts.groupBy(*keys, "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "total": F.sum("size").over(window),
                "through": F.sum("size").over(window.orderBy("bucket")),
            }
        )
        .withColumn("before", col("through") - col("size"))
    )
    contains_rank = reduce(
        or_,
        ((col("before") < rank) & (rank <= col("through")) for rank in ranks.values()),
    )
    target_buckets = histogram.filter(contains_rank).select(
        *keys, "bucket", "before", "total"
    )

    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(value_col)
    return (
        counts.join(target_buckets, [*keys, "bucket"])
        .withColumn("through", col("before") + F.sum("count").over(bucket_window))
        .groupBy(*keys, "total")
        .agg(
            *(
                F.min(when(col("through") >= rank, col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
