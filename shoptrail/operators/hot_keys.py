"""Salting and sharding helpers that spread the rows of a hot key across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
)

from shoptrail.functions.numbers import ceil_div, hash_bucket

NUM_SALTS = 1024
# Split a hot key into buckets well below the target size, so a few hashing to the same task do not cause skew.
_BUCKETS_PER_SHARD = 8
_MIN_ROWS_PER_SHARD = 64


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Column | str,
    sizes: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``rows`` (many per key) to ``lookup`` (few per key), salting hot keys to avoid skew.

    A key is hot if it has more than half the rows of an average partition, so there are at most two per shuffle
    partition. The hot keys are broadcast, their rows are salted by ``salt_by``, which must vary within a key, and
    their lookup rows are replicated per salt. ``sizes`` optionally gives precomputed counts: the key columns, then
    the row count. ``how`` may be inner, left, semi or anti. A lookup that Spark knows to be below its broadcast threshold
    is joined directly, since ``rows`` is then not shuffled. Set ``may_broadcast=False`` to use the salted plan at any size.
    """
    if may_broadcast and is_broadcastable(lookup):
        return rows.join(lookup, list(keys), how)
    sizes = (rows.groupBy(*keys).count() if sizes is None else sizes).toDF(
        *keys, "_rows"
    )
    skew_threshold = greatest(
        F.sum("_rows") / (2 * get_shuffle_parallelism(rows.sparkSession)),
        lit(_MIN_ROWS_PER_SHARD),
    )
    num_salts = ceil(
        _BUCKETS_PER_SHARD * col("_rows") / sizes.select(skew_threshold).scalar()
    ).cast("int")
    hot_keys = broadcast(
        sizes.select(*keys, num_salts.alias("_salts")).filter(
            col("_salts") > _BUCKETS_PER_SHARD
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .fillna(1, ["_salts"])
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # A non-nullable salt avoids an inferred null filter, so different join types can reuse one shuffle of the rows.
    row_salt = coalesce(hash_bucket(col("_salts"), salt_by), lit(0))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), col("_salts") - 1)))
    return (
        add_salt(rows, row_salt)
        .join(replicated_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    *,
    salt_by: Column | str,
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` grouped by the non-null ``keys``, to each row.

    Equivalent to a window aggregate partitioned by the keys, but only a group's partial aggregates are sent to
    a single task. ``salt_by`` must vary within a group.
    """
    aggregated = rows.groupBy(*keys).agg(agg_func(value).alias(output_col))
    return salted_join(rows, aggregated, keys, salt_by=salt_by)


def with_shards(
    rows: DataFrame, key: str, rows_per_shard: int, *, spread_by: str
) -> DataFrame:
    """Split each key into shards of about ``rows_per_shard`` rows, adding the count ``shards`` and the index ``shard``.

    Only keys that need more than one shard are joined back, and Spark broadcasts them if they are small enough.
    """
    shard_counts = rows.groupBy(key).agg(
        ceil_div(count("*"), rows_per_shard).cast("int").alias("shards")
    )
    return (
        rows.join(shard_counts.filter(col("shards") > 1), key, "left")
        .fillna(1, ["shards"])
        .withColumn("shard", hash_bucket(col("shards"), spread_by))
    )


def repartition_for_fanout(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ahead of a fan-out, with an explicit count so that Spark does not coalesce the small partitions."""
    return rows.repartition(get_shuffle_parallelism(rows.sparkSession), *keys)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
