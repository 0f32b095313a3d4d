"""Turn signatures into verified links and connected components without enumerating all pairs in a bucket.

Two texts are candidates if they share a signature and neither exceeds the other's size limit for it.
Texts with the same shingles form one *node*. Signature buckets with the same smallest node form a *region*,
so a text is shuffled once per region rather than once per signature or pair. A region is split into blocks
of bounded size, and a task verifies the candidates in one or two blocks, a *tile*, against their actual words.

Most regions fit in one block. In an oversized region, each block is first verified together with the region's
most central node, which connects a cluster of near-duplicates in linear time. Only the nodes left outside the
centre's component are then compared with the other blocks, and only if the size filter allows them a match. A
candidate pair is skipped only if it is already connected or cannot be similar.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
)

from shoptrail.functions.numbers import ceil_div, hash_bucket, sum_or_zero
from shoptrail.llm.arrays import slice_batches
from shoptrail.llm.corpus_counts import map_with_shingle_counts
from shoptrail.llm.shingles import SimilarityConfig
from shoptrail.operators.graph import connected_components
from shoptrail.operators.hot_keys import (
    salted_join,
    get_shuffle_parallelism,
    repartition_for_fanout,
)
from shoptrail.sources.scratch import materialize, materialize_and_free_shuffle

BLOCK_SHINGLES = 250_000
# Fixed cost per node, measured in shingles. It caps the number of nodes in a block of short texts.
_NODE_OVERHEAD = 200

# Fields that callers provide for each text that may have a link. ``size`` is its number of shingles.
SIGNATURE_FIELDS = {
    "digest": pa.binary(),
    "text": pa.string(),
    "size": pa.int64(),
    "signatures": pa.list_(pa.int64()),
    "limits": pa.list_(pa.int64()),
}
_CEILING_SCHEMA = pa.schema({"node": pa.int64(), "ceiling": pa.int64()})


def build_distinct_nodes(signatures_df: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct digest, with its ``copies`` and their ``first_id`` and ``last_id``."""
    nodes = signatures_df.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        *(first(name).alias(name) for name in SIGNATURE_FIELDS if name != "digest"),
    )
    return materialize_and_free_shuffle(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def components(
    nodes: DataFrame, similarity: SimilarityConfig, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return each ``digest`` with its ``copies`` and the ``first_id`` and ``last_id`` of its connected component."""
    members = _region_members(nodes)
    block_shingles = _balanced_block_size(members, block_shingles)
    regions = members.groupBy("region").agg(
        F.count("*").alias("members"),
        _block_count(block_shingles).alias("blocks"),
        max_by("node", "popularity").alias("centre"),
    )
    oversized_regions = materialize(regions.filter(col("blocks") > 1), "crowded")

    assigned_block = array(hash_bucket(col("blocks"), "node"))
    blocks = when(col("node") == col("centre"), _index_range(col("blocks"))).otherwise(
        assigned_block
    )
    members_with_blocks = (
        _join_regions(members, oversized_regions, "left")
        .fillna(1, ["blocks"])
        .withColumn("root", col("node"))
    )
    tiles = transform(blocks, lambda block: _tile_id(block, block))
    roots = connected_components(
        _verify_candidates(members_with_blocks, tiles, nodes, similarity, spanning=True)
    )

    if not oversized_regions.isEmpty():
        unresolved = _find_unresolved_members(
            _with_root(members, roots), oversized_regions, nodes, similarity
        )
        cross_block_links = _links_across_blocks(
            unresolved, nodes, similarity, block_shingles
        )
        roots = (
            roots
            if cross_block_links.isEmpty()
            else connected_components(roots.union(cross_block_links))
        )

    labelled = _with_root(
        nodes.select("node", "digest", "copies", "first_id", "last_id"), roots
    )
    id_ranges = labelled.groupBy("root").agg(
        F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
    )
    result = salted_join(
        labelled.select("root", "digest", "copies"),
        id_ranges,
        ["root"],
        salt_by="digest",
    )
    return materialize_and_free_shuffle(result.drop("root"), "components")


def find_similar_pairs(
    nodes: DataFrame, similarity: SimilarityConfig, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return all similar pairs as ``node`` and a smaller ``partner``. The output may be quadratic in cluster size."""
    members = _region_members(nodes)
    regions = members.groupBy("region").agg(
        F.count("*").alias("members"), _block_count(block_shingles).alias("blocks")
    )
    members_with_blocks = _join_regions(members, regions).withColumn(
        "root", col("node")
    )
    tiles = transform(
        _index_range(col("blocks")),
        lambda other_block: _tile_id(hash_bucket(col("blocks"), "node"), other_block),
    )
    return _verify_candidates(
        members_with_blocks, tiles, nodes, similarity, spanning=False
    ).distinct()


def _region_members(nodes: DataFrame) -> DataFrame:
    """Return one row per ``region`` and ``node``, with its shared signatures and the total size of their buckets."""
    postings = nodes.select(
        "node",
        "size",
        inline(arrays_zip("signatures", "limits")).alias("signature", "limit"),
    )
    buckets = postings.groupBy("signature").agg(
        F.count("*").alias("nodes"),
        F.min("node").alias("region"),
        F.min("size").alias("least_size"),
        F.max("limit").alias("greatest_limit"),
    )
    buckets = materialize_and_free_shuffle(
        buckets.filter("nodes > 1 AND least_size <= greatest_limit"), "buckets"
    )
    members = (
        salted_join(
            postings,
            buckets,
            ["signature"],
            salt_by="node",
            sizes=buckets.select("signature", "nodes"),
        )
        .filter(
            (col("limit") >= col("least_size")) & (col("size") <= col("greatest_limit"))
        )
        .groupBy("region", "node", "size")
        .agg(
            F.sum("nodes").alias("popularity"),
            collect_list(struct("signature", "limit")).alias("shared"),
        )
        .withColumns(
            {"signatures": col("shared.signature"), "limits": col("shared.limit")}
        )
    )
    return materialize_and_free_shuffle(members.drop("shared"), "members")


def _find_unresolved_members(
    members: DataFrame,
    oversized_regions: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the members of oversized regions that may still link to another component.

    ``outside`` flags those that are not in the centre's component.

    A shingle that no other member has cannot contribute to an overlap. That alone prunes templated documents,
    which share signatures by the thousand but all fall below the threshold.
    """

    def compute_max_partner_sizes(
        chunk: pa.Table, shingle_sets: list[np.ndarray], counts: list[np.ndarray]
    ) -> pa.Table:
        max_sizes = [
            similarity.largest_partner(
                len(doc_counts), np.count_nonzero(doc_counts > 1)
            )
            for doc_counts in counts
        ]
        return pa.table([chunk["node"], max_sizes], schema=_CEILING_SCHEMA)

    centres = oversized_regions.join(
        members.selectExpr("region", "node AS centre", "root AS main"),
        ["region", "centre"],
    )
    candidates = materialize(
        _join_regions(members, materialize(centres, "centres")), "crowd"
    )
    texts = materialize(
        nodes.select("node", "text").join(candidates, "node", "semi"), "crowd-texts"
    )
    size_bounds = materialize(
        map_with_shingle_counts(
            texts, similarity.width, compute_max_partner_sizes, _CEILING_SCHEMA
        ),
        "ceilings",
    )
    candidates = candidates.join(size_bounds, "node")

    size_limit = least(array_max("limits"), "ceiling")
    is_outside = col("root") != col("main")
    size_stats = candidates.groupBy("region", "size").agg(
        F.count("*").alias("members"),
        F.max(size_limit).alias("any"),
        F.max(when(is_outside, size_limit)).alias("outer"),
    )
    limits_by_size = collect_list(struct("size", "any", "outer")).alias("by_size")
    regions = materialize(
        size_stats.groupBy("region").agg(
            F.sum("members").alias("members"), limits_by_size
        ),
        "limits",
    )

    def is_size_compatible(partners: Column) -> Column:
        partner_limit = when(is_outside, partners["any"]).otherwise(partners["outer"])
        return (partners["size"] <= size_limit) & (col("size") <= partner_limit)

    unresolved = (
        _join_regions(candidates, regions)
        .filter(exists("by_size", is_size_compatible))
        .drop("by_size")
    )
    return materialize(unresolved.withColumn("outside", is_outside), "unsettled")


def _links_across_blocks(
    members: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Compare each block of nodes outside the centre's component with all blocks of its region."""
    is_outside = col("outside")
    block_counts = members.groupBy("region").agg(
        F.count("*").alias("members"),
        _block_count(block_shingles, is_outside).alias("outer"),
        _block_count(block_shingles, ~is_outside).alias("inner"),
    )
    num_outer = col("outer")
    num_inner = col("inner")
    block = when(is_outside, hash_bucket(num_outer, "node")).otherwise(
        num_outer + hash_bucket(num_inner, "node")
    )
    tiles = transform(
        _index_range(when(is_outside, num_outer + num_inner).otherwise(num_outer)),
        lambda other_block: _tile_id(block, other_block),
    )
    return _verify_candidates(
        _join_regions(members, block_counts.filter(num_outer > 0)),
        tiles,
        nodes,
        similarity,
        spanning=True,
    )


def _balanced_block_size(members: DataFrame, max_block_size: int) -> int:
    """Shrink the block size towards one task's share of all members, so oversized regions scale with parallelism."""
    total_cost = members.select(sum_or_zero(col("size") + _NODE_OVERHEAD)).first()[0]
    return min(
        max_block_size,
        max(
            total_cost // get_shuffle_parallelism(members.sparkSession),
            max_block_size // 10,
            1,
        ),
    )


def _block_count(block_shingles: int, condition: Column | None = None) -> Column:
    size = col("size") if condition is None else when(condition, col("size"))
    return least(
        ceil_div(F.sum(size + _NODE_OVERHEAD), block_shingles), F.count(size)
    ).cast("int")


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _tile_id(block: Column, other_block: Column) -> Column:
    return shiftleft(least(block, other_block).cast("long"), 32) + greatest(
        block, other_block
    )


def _join_regions(
    members: DataFrame, regions: DataFrame, how: str = "inner"
) -> DataFrame:
    sizes = regions.select("region", "members")
    return salted_join(
        members, regions.drop("members"), ["region"], how, salt_by="node", sizes=sizes
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _verify_candidates(
    members: DataFrame,
    tiles: Column,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Shuffle each member and its text to its tiles, and return the links verified in each tile."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "text", 1 << 20)
            for row in _rows(batch)
        )
        links = []
        for _, tile_rows in groupby(rows, itemgetter("region", "tile")):
            links += _find_tile_links(list(tile_rows), similarity, spanning)
            if len(links) >= 10_000:
                yield _links_to_record_batch(links)
                links = []
        yield _links_to_record_batch(links)

    tiled_df = members.join(nodes.select("node", "text"), "node").withColumn(
        "tile", explode(tiles)
    )
    tiled_df = tiled_df.select(
        "region",
        "tile",
        "node",
        "root",
        "size",
        "popularity",
        "signatures",
        "limits",
        "text",
    )
    sorted_df = repartition_for_fanout(tiled_df, "region", "tile").sortWithinPartitions(
        "region", "tile"
    )
    return materialize_and_free_shuffle(
        sorted_df.mapInArrow(verify_partition, "node long, partner long"), "links"
    )


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    columns = (
        column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
    )
    return (dict(zip(batch.schema.names, values)) for values in zip(*columns))


def _links_to_record_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.record_batch(
        {"node": endpoints.max(axis=1), "partner": endpoints.min(axis=1)}
    )


def _find_tile_links(
    members: list[dict], similarity: SimilarityConfig, spanning: bool
) -> list[tuple[int, int]]:
    """Return all similar pairs in a tile or, if ``spanning``, a star graph for each group of roots they connect.

    Sets of members and sets of shingles are represented as integer bitsets.
    """
    members.sort(key=itemgetter("size"))
    sizes = [member["size"] for member in members]
    candidate_masks = _find_candidates(members, sizes)
    shingle_ids: dict[tuple, int] = {}

    @cache
    def get_shingle_bitset(index: int) -> int:
        ids = [
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in similarity.shingles(members[index]["text"])
        ]
        flags = np.zeros(len(shingle_ids), bool)
        flags[ids] = True
        return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")

    roots = [member["root"] for member in members]
    component_masks: dict[int, int] = defaultdict(int)
    for index, root in enumerate(roots):
        component_masks[root] |= 1 << index

    pairs, visited = [], 0
    for left in sorted(
        range(len(members)), key=lambda index: -members[index]["popularity"]
    ):
        visited |= 1 << left
        remaining = candidate_masks[left] & ~visited
        while remaining := remaining & ~component_masks[roots[left]]:
            right = remaining.bit_length() - 1
            remaining ^= 1 << right
            if not candidate_masks[right] >> left & 1:
                continue
            if similarity.holds(
                sizes[left],
                sizes[right],
                (get_shingle_bitset(left) & get_shingle_bitset(right)).bit_count(),
            ):
                pairs.append((members[left]["node"], members[right]["node"]))
                if spanning:
                    _merge(roots, component_masks, *sorted((roots[left], roots[right])))
    star_links = {
        (member["root"], root)
        for member, root in zip(members, roots)
        if member["root"] != root
    }
    return list(star_links) if spanning else pairs


def _find_candidates(members: list[dict], sizes: list[int]) -> list[int]:
    """For each member, return a bitset of the members that share one of its signatures and are within its size limit.

    ``members`` must be sorted by size.
    """
    members_by_signature: dict[int, int] = defaultdict(int)
    for index, member in enumerate(members):
        bit = 1 << index
        for signature in member["signatures"].tolist():
            members_by_signature[signature] |= bit
    candidate_masks = [0] * len(members)
    for index, member in enumerate(members):
        for signature, size_limit in zip(
            member["signatures"].tolist(), member["limits"].tolist()
        ):
            candidate_masks[index] |= (
                members_by_signature[signature]
                & (1 << bisect_right(sizes, size_limit)) - 1
            )
    return candidate_masks


def _merge(
    roots: list[int], component_masks: dict[int, int], kept: int, merged_root: int
) -> None:
    merged_members = component_masks.pop(merged_root)
    component_masks[kept] |= merged_members
    while merged_members:
        index = merged_members.bit_length() - 1
        merged_members ^= 1 << index
        roots[index] = kept
