"""Item co-occurrence counts, for results that list every pair of items sharing a group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from shoptrail.operators.hot_keys import repartition_for_fanout, with_shards

TILE_SIZE = 256


def count_cooccurrences(
    memberships: DataFrame, group_col: str, item_col: str, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Count the ``groups`` containing each pair ``item_a < item_b``, given distinct (group, item) rows.

    This is a tiled sparse matrix multiplication. Large groups are split into chunks of about ``tile_side``
    items, and each pair of chunks is processed as a separate tile. Only chunks (with identical ones merged)
    and each task's partial counts are shuffled, never individual occurrences of a pair.
    """
    chunks = (
        with_shards(memberships, group_col, tile_side, spread_by=item_col)
        .groupBy(group_col, "shards", "shard")
        .agg(sort_array(collect_list(item_col)).alias("items"))
    )
    return (
        _pairs_within_chunks(chunks)
        .unionByName(_pairs_across_chunks(chunks, group_col))
        .groupBy("item_a", "item_b")
        .agg(F.sum("groups").alias("groups"))
    )


def _pairs_within_chunks(chunks: DataFrame) -> DataFrame:
    distinct_chunks = (
        chunks.filter(size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("groups"))
    )
    exploded = repartition_for_fanout(distinct_chunks, xxhash64("items")).select(
        "*", posexplode("items").alias("index", "item_a")
    )
    remaining_items = F.slice("items", col("index") + 2, size("items"))
    return exploded.select("item_a", explode(remaining_items).alias("item_b"), "groups")


def _pairs_across_chunks(chunks: DataFrame, group_col: str) -> DataFrame:
    replicated = chunks.filter(col("shards") > 1).withColumn(
        "other", explode(sequence(lit(0), col("shards") - 1))
    )
    tile_keys = [
        group_col,
        least("shard", "other").alias("low"),
        greatest("shard", "other").alias("high"),
    ]
    row_chunks = replicated.filter(col("shard") < col("other")).select(
        *tile_keys, col("items").alias("rows")
    )
    column_chunks = replicated.filter(col("shard") > col("other")).select(
        *tile_keys, col("items").alias("columns")
    )
    tiles = repartition_for_fanout(row_chunks, group_col, "low", "high").join(
        column_chunks, [group_col, "low", "high"]
    )
    pairs = tiles.select(explode("rows").alias("row"), "columns").select(
        "row", explode("columns").alias("column")
    )
    return pairs.select(
        least("row", "column").alias("item_a"),
        greatest("row", "column").alias("item_b"),
        lit(1).cast("long").alias("groups"),
    )
