"""Consecutive global row numbers without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from shoptrail.functions.numbers import hash_bucket
from shoptrail.operators.hot_keys import NUM_SALTS
from shoptrail.operators.ordered import running_sum, with_running_aggregates


def with_row_number(
    df: DataFrame, output_col: str, key: str, order_by: Column | None = None
) -> DataFrame:
    """Add a 1-based row number ordered by the integer ``order_by``, breaking ties by a hash of the unique ``key``.

    The hash splits ties into small buckets, even when most rows are tied. Each bucket is numbered independently
    and then offset by the total size of the preceding buckets.
    """
    bucket = hash_bucket(NUM_SALTS, key) + (
        0 if order_by is None else order_by * NUM_SALTS
    )
    bucketed = df.withColumn("_tier", bucket)
    bucket_sizes = bucketed.groupBy("_tier").agg(count("*").alias("_size"))
    offset_aggregates = {"_ahead": running_sum("_size")}
    offsets = with_running_aggregates(
        bucket_sizes, [], col("_tier"), offset_aggregates, inclusive=False
    )
    row_number = coalesce("_ahead", lit(0)) + F.row_number().over(
        Window.partitionBy("_tier").orderBy(key)
    )
    return bucketed.join(offsets, "_tier").select(
        *df.columns, row_number.alias(output_col)
    )
