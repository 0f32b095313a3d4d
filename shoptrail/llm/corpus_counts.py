"""Look up corpus-wide counts for each document's hashed features.

One row per occurrence would shuffle several times the corpus size, so documents are hash-partitioned into chunks.
Each chunk pre-aggregates its feature counts and sends them, packed, to hash-range buckets. Each bucket sums the
counts and returns to each chunk the totals for those of its features that occur more than once. Even a feature
present in every document reaches its bucket only once per chunk, and no counts are collected or broadcast.

Only 32 bits of each hash are shuffled with the bucket number, so about one feature in a thousand collides with
another and shares its count. Counts are never underestimated and are consistent across chunks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.functions.numbers import hash_bucket, sum_or_zero
from shoptrail.llm.arrays import lengths_to_offsets, iter_equal_runs
from shoptrail.llm.shingles import hash_shingle_sets

CHUNK_BYTES = 2 << 20
_CHUNKS_PER_BUCKET = 4
_CHUNKS_PER_TASK = 12
_PACKET_SCHEMA = pa.schema(
    {
        "chunk": pa.int32(),
        "bucket": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)

CountLookup = Callable[[np.ndarray], np.ndarray]


def map_with_counts(
    docs: DataFrame,
    hash_features: Callable[[pa.Array], np.ndarray],
    func: Callable[[pa.Table, CountLookup], pa.Table],
    schema: pa.Schema,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Call ``func`` with each chunk of ``docs`` and a lookup function from feature hashes to corpus counts.

    ``hash_features`` maps an array of texts to a 64-bit hash for every occurrence to be counted. ``docs`` has an
    id as its first column, ``text`` and any other columns that ``func`` needs. ``func`` returns a table of ``schema``.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_chunks = max(
        docs.select(sum_or_zero(octet_length("text") + 64)).first()[0] // chunk_bytes,
        parallelism,
    )
    num_buckets = num_chunks // _CHUNKS_PER_BUCKET + 1
    hashes_per_key = np.uint64(-(-(1 << 32) // num_buckets))

    def count_features(chunk: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            hash_features(chunk["text"].combine_chunks()) // hashes_per_key,
            return_counts=True,
        )
        return _pack_counts(np.full(len(keys), chunk["chunk"][0].as_py()), keys, counts)

    def process_chunk(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        _, keys, counts = _unpack_counts(totals.sort_by("bucket"))
        keys, counts = np.append(keys, ~np.uint64(0)), np.append(counts, 1)

        def lookup_counts(hashes: np.ndarray) -> np.ndarray:
            lookup_keys = hashes // hashes_per_key
            indices = np.searchsorted(keys, lookup_keys)
            return np.where(keys[indices] == lookup_keys, counts[indices], 1)

        return func(chunk, lookup_counts)

    chunked = docs.withColumn("chunk", hash_bucket(num_chunks, docs.columns[0], "text"))
    # The counting pass and the cogroup both reuse this shuffle.
    chunked = chunked.repartition(
        max(num_chunks // _CHUNKS_PER_TASK, parallelism), "chunk"
    ).groupBy("chunk")
    packet_schema = from_arrow_schema(_PACKET_SCHEMA)
    totals = (
        chunked.applyInArrow(count_features, packet_schema)
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket_counts, packet_schema)
    )
    return chunked.cogroup(totals.groupBy("chunk")).applyInArrow(
        process_chunk, from_arrow_schema(schema)
    )


def map_with_shingle_counts(
    docs: DataFrame,
    width: int,
    func: Callable[[pa.Table, list[np.ndarray], list[np.ndarray]], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``func`` with each chunk, the hashed shingle sets of its texts, and each shingle's document frequency."""

    def process_chunk(chunk: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        sets = hash_shingle_sets(chunk["text"].combine_chunks(), width)
        return func(
            chunk,
            sets,
            np.split(
                lookup_counts(np.concatenate(sets)),
                lengths_to_offsets(list(map(len, sets)))[1:-1],
            ),
        )

    return map_with_counts(
        docs,
        lambda texts: np.concatenate(hash_shingle_sets(texts, width)),
        process_chunk,
        schema,
    )


def _aggregate_bucket_counts(questions: pa.Table) -> pa.Table:
    chunk_ids, keys, counts = _unpack_counts(questions)
    # Keys in a bucket differ only in their low 32 bits, so each key and its position fit in one 64-bit sort key.
    packed = np.sort(keys << 32 | np.arange(len(keys), dtype=np.uint64))
    positions = packed.astype(np.uint32)
    sorted_keys = packed >> 32
    group_starts = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
    sums = np.add.reduceat(counts[positions], group_starts, dtype=np.int64)
    totals = np.empty(len(keys), np.uint32)
    totals[positions] = np.repeat(
        np.minimum(sums, 2**32 - 1), np.diff(group_starts, append=len(keys))
    )
    is_repeated = totals > 1
    return _pack_counts(chunk_ids[is_repeated], keys[is_repeated], totals[is_repeated])


def _pack_counts(
    chunk_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack each run of entries with the same chunk and bucket into one packet row."""
    buckets, low_bits, counts = (
        (keys >> 32).view(np.int64),
        keys.astype(np.uint32),
        counts.astype(np.uint32),
    )

    def iter_packets() -> Iterator[tuple]:
        for run in iter_equal_runs(chunk_ids.astype(np.int64) << 32 | buckets):
            yield chunk_ids[run.start], buckets[run.start], low_bits[
                run
            ].tobytes(), counts[run].tobytes()

    return pa.Table.from_pylist(
        [dict(zip(_PACKET_SCHEMA.names, packet)) for packet in iter_packets()],
        _PACKET_SCHEMA,
    )


def _unpack_counts(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack packet rows into parallel arrays of chunk ids, keys and counts."""
    keys = packets["keys"].to_pylist()
    counts = packets["counts"].to_pylist()
    sizes = np.array([len(key_bytes) // 4 for key_bytes in keys], np.int64)
    high_bits = np.repeat(packets["bucket"].to_numpy().astype(np.uint64) << 32, sizes)
    return (
        np.repeat(packets["chunk"].to_numpy(), sizes),
        high_bits | np.frombuffer(b"".join(keys), np.uint32),
        np.frombuffer(b"".join(counts), np.uint32),
    )
