"""Shuffle rows uniformly at random into shards of exact sizes, using a single exchange.

Based on Gustedt, "Efficient Sampling of Random Permutations" (2008). A transfer matrix holds the number of rows that
each input partition sends to each output segment, sampled from the hypergeometric distribution induced by a uniform
permutation. Each partition randomly assigns its rows to segments according to its row of the matrix, and each
segment permutes the rows it receives.

A shard consists of consecutive segments, each about the size of an input partition, so no task has to hold a whole
shard. Only one count per partition is collected to the driver, and the full matrix is never materialized: each task
derives its own row from the seed.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from shoptrail.llm.arrays import lengths_to_offsets
from shoptrail.llm.columns import unpack_row, pack_row
from shoptrail.operators.hot_keys import get_shuffle_parallelism
from shoptrail.sources.scratch import materialize_and_free_shuffle

# ``monotonically_increasing_id`` stores the row position in this many low bits, and the partition id above them.
_POSITION_BITS = 33


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, *, stored: bool = False
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in it. Shard sizes differ by at most one row.

    The input is scanned twice, so its partitioning and row order must be deterministic, including after executor
    loss. It is therefore materialized to shared storage first, unless ``stored`` indicates that it is read directly
    from files. The result is reproducible given the same files, settings and seed.

    Column values are never inspected, so nulls, duplicate rows and long texts need no special handling. Empty input
    gives empty output. Input columns named ``shard`` or ``slot`` are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = df.select(pack_row())
    packed = packed if stored else materialize_and_free_shuffle(packed, "unshuffled")
    partition_counts = dict(packed.groupBy(spark_partition_id()).count().collect())
    partition_sizes = np.array(
        [
            partition_counts.get(index, 0)
            for index in range(max(partition_counts, default=0) + 1)
        ],
        np.int64,
    )

    segments_per_shard = -(
        -max(len(partition_counts), get_shuffle_parallelism(df.sparkSession))
        // num_shards
    )
    segment_sizes = np.array(
        [
            _split_evenly(size, segments_per_shard)
            for size in _split_evenly(partition_sizes.sum(), num_shards)
        ]
    )
    first_slots = (segment_sizes.cumsum(axis=1) - segment_sizes).ravel()

    @arrow_udf("segment int, first_slot long")
    def assign_destination(row_id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_assignments = cache(
            lambda partition: _assign_targets(
                partition_sizes, segment_sizes.ravel(), partition, seed
            )
        )
        for batch in row_id_batches:
            partitions, positions = np.divmod(batch.to_numpy(), 1 << _POSITION_BITS)
            segments = get_assignments(int(partitions[0]))[positions]
            yield pa.StructArray.from_arrays(
                [segments, first_slots[segments]], ["segment", "first_slot"]
            )

    segment_window = Window.partitionBy("segment").orderBy(
        xxhash64(lit(seed), "origin"), "origin"
    )
    return (
        packed.withColumn("origin", monotonically_increasing_id())
        .withColumn("destination", assign_destination("origin"))
        .select("row", "origin", "destination.*")
        .repartitionById(segment_sizes.size, "segment")
        .select(
            *unpack_row(df, ["shard", "slot"]),
            floor(col("segment") / segments_per_shard).cast("int").alias("shard"),
            (col("first_slot") + row_number().over(segment_window) - 1).alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files by name gives slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_transfer_counts(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Sample how many rows ``source`` sends to each target, as one row of a random matrix with the given marginals.

    The range of sources is bisected until one remains. At each split, the first half samples its rows from the
    targets' remaining capacity. Each sample is seeded by the range being split, so all sources in it agree.
    """
    offsets = lengths_to_offsets(source_sizes)
    low, high = 0, len(source_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = sample_hypergeometric(
            np.random.default_rng([seed, low, high]),
            target_sizes,
            offsets[middle] - offsets[low],
        )
        low, high, target_sizes = (
            (low, middle, left_counts)
            if source < middle
            else (middle, high, target_sizes - left_counts)
        )
    return target_sizes


def sample_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. This selects each item with equal
    probability, then adds or removes items the same way until the total matches. Every step treats all items
    symmetrically, so all subsets of that size are equally likely.
    """
    counts = np.zeros_like(category_sizes)
    while deficit := sample_size - counts.sum():
        pool = category_sizes - counts if deficit > 0 else counts
        counts = counts + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return counts


def _assign_targets(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Return the target of each row in ``source`` by expanding its transfer counts and permuting the result."""
    targets = np.repeat(
        np.arange(len(target_sizes), dtype=np.int32),
        sample_transfer_counts(source_sizes, target_sizes, source, seed),
    )
    return np.random.default_rng([seed, source, source + 1]).permutation(targets)


def _split_evenly(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)
