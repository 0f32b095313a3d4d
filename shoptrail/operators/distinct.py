"""Exact distinct counts for wide, high-cardinality values such as IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when, xxhash64

from shoptrail.operators.screen import with_bloom_filter_flag


def count_distinct_ids(
    df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return each group's ``row_count`` and ``distinct_ids``, the exact count of distinct non-null ``id_col`` values.

    ``count_distinct`` would shuffle every value, so this shuffles a short hash instead. A value whose hash occurs
    once is unique and is counted map-side; only possible duplicates are shuffled and compared in full.
    """
    hashed = df.select(
        *group_cols,
        id_col,
        shiftright(xxhash64(*group_cols, id_col), 24).alias("_hash")
    )
    duplicate_hashes = hashed.groupBy("_hash").count().filter(col("count") > 1)
    return (
        with_bloom_filter_flag(hashed, duplicate_hashes, "_hash", "_may_repeat")
        .groupBy(*group_cols, when(col("_may_repeat"), col(id_col)).alias("_compared"))
        .agg(count("*").alias("_rows"), count(id_col).alias("_values"))
        .groupBy(*group_cols)
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum(when(col("_compared").isNull(), col("_values")).otherwise(1)).alias(
                "distinct_ids"
            ),
        )
    )
