"""An exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Shingles are ordered by document
frequency and split into frequency classes. A document is indexed by single shingles from the rare class, pairs
from the middle class and triples from the frequent class, so boilerplate alone generates no candidates. Its
prefix is extended until any document that shares none of these signatures must be missing too many of its
shingles to reach the threshold. Candidates are then verified against their actual words.

A null text has no shingles, and a document without shingles matches nothing. Rows with the same ``doc_id``
are compared like any others, and rows with a null ``doc_id`` are not compared. Other columns are ignored.
Texts are never truncated.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from shoptrail.llm import linking
from shoptrail.llm.columns import null_to_empty
from shoptrail.llm.corpus_counts import map_with_shingle_counts
from shoptrail.llm.shingles import SimilarityConfig, shingle_set_digest
from shoptrail.operators.hot_keys import salted_join
from shoptrail.sources.scratch import materialize_and_free_shuffle

# A shingle whose document frequency exceeds the k-th bound is indexed in combinations of k + 1 shingles.
FREQUENCY_CLASS_BOUNDS = (32, 1024)
_SIGNATURE_SCHEMA = pa.schema({"doc_id": pa.int64(), **linking.SIGNATURE_FIELDS})


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    class_bounds: Sequence[int] = FREQUENCY_CLASS_BOUNDS,
    block_shingles: int = linking.BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
    signatures_df = _compute_signatures(docs, similarity, class_bounds)
    has_signature = col("digest").isNotNull()
    components = linking.components(
        linking.build_distinct_nodes(signatures_df.filter(has_signature)),
        similarity,
        block_shingles,
    )
    return _with_first_id(signatures_df, components).toDF(
        "doc_id", "n_shingles", "component_id"
    )


def jaccard_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    class_bounds: Sequence[int] = FREQUENCY_CLASS_BOUNDS,
    block_shingles: int = linking.BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from each document to its set.

    A set is identified by its smallest ``doc_id``. The pairs have ``left_id`` and ``right_id``, smaller id first,
    and the mapping has ``doc_id``, ``n_shingles`` and ``class_id``.
    """
    signatures_df = _compute_signatures(docs, similarity, class_bounds)
    nodes = linking.build_distinct_nodes(
        signatures_df.filter(col("digest").isNotNull())
    )
    pairs = (
        linking.find_similar_pairs(nodes, similarity, block_shingles)
        .transform(
            salted_join,
            nodes.selectExpr("node", "first_id AS one"),
            ["node"],
            salt_by="partner",
        )
        .transform(
            salted_join,
            nodes.selectExpr("node AS partner", "first_id AS other"),
            ["partner"],
            salt_by="node",
        )
        .select(
            least("one", "other").alias("left_id"),
            greatest("one", "other").alias("right_id"),
        )
    )
    return pairs, _with_first_id(signatures_df, nodes).toDF(
        "doc_id", "n_shingles", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is in the same connected component as a smaller one."""
    duplicates = jaccard_components(docs, similarity).filter(
        col("component_id") < col("doc_id")
    )
    return docs.join(duplicates.select("doc_id"), "doc_id", "anti").to(docs.schema)


def prefix_signatures(
    shingles: np.ndarray,
    counts: np.ndarray,
    similarity: SimilarityConfig,
    class_bounds: Sequence[int],
) -> dict[int, int]:
    """Map each prefix signature of a shingle set to the maximum size of a partner that can match on it.

    ``shingles`` must be sorted and distinct, and ``counts`` holds their document frequencies.

    Combinations are formed only within hash groups of a class, which keeps their number linear in the text length.
    The number of groups depends on the size of the smaller set of a pair, rounded down to a power of two, so
    signatures are generated for every such power that a partner may have.

    A set that shares no signature so far is missing all but k - 1 shingles of each group. That count,
    ``num_missing``, determines where the prefix ends and bounds the overlap of a pair whose first common
    signature is the current one.
    """
    size = len(shingles)
    min_overlap = similarity.least_overlap(size)
    num_unique = int(np.count_nonzero(counts == 1))
    if not size or num_unique > size - min_overlap:
        return {}
    order = np.argsort(counts, kind="stable")[num_unique:]
    tokens = shingles[order].tolist()
    token_classes = np.searchsorted(class_bounds, counts[order]).tolist()
    slack_per_group = max(sum(range(len(class_bounds) + 1)), 1)

    size_limits: dict[int, int] = {}
    for exponent in range(min_overlap.bit_length() - 1, size.bit_length()):
        required_overlap = similarity.least_overlap(1 << exponent)
        # With more groups than this, even the whole set might not be a long enough prefix.
        max_groups = (required_overlap - 1) // slack_per_group
        num_groups = min(max((1 << exponent) - required_overlap, 1), max_groups)
        tokens_by_group = defaultdict(list)
        num_missing = num_unique
        for token, token_class in zip(
            tokens, token_classes if num_groups else [0] * size
        ):
            group_tokens = (
                tokens_by_group[token_class, token % num_groups] if token_class else []
            )
            if len(group_tokens) >= token_class:
                size_limit = similarity.largest_partner(size, size - num_missing)
                for other_tokens in combinations(group_tokens, token_class):
                    signature = sum(other_tokens, token) % 2**63
                    size_limits[signature] = max(
                        size_limit, size_limits.get(signature, 0)
                    )
                num_missing += 1
                if num_missing > size - min_overlap:
                    break
            group_tokens.append(token)
    return size_limits


def _compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig, class_bounds: Sequence[int]
) -> DataFrame:
    """Return each row's ``doc_id`` and ``size``, plus the other ``linking.SIGNATURE_FIELDS`` if it has a signature."""

    def compute_chunk_signatures(
        chunk: pa.Table, shingle_sets: list[np.ndarray], counts: list[np.ndarray]
    ) -> pa.Table:
        rows = [
            {"doc_id": doc_id, "size": len(shingles)}
            for doc_id, shingles in zip(chunk["doc_id"].to_pylist(), shingle_sets)
        ]
        for index, row in enumerate(rows):
            size_limits = prefix_signatures(
                shingle_sets[index], counts[index], similarity, class_bounds
            )
            if size_limits and row["doc_id"] is not None:
                row.update(
                    digest=shingle_set_digest(shingle_sets[index]),
                    text=chunk["text"][index].as_py(),
                )
                row.update(
                    signatures=list(size_limits), limits=list(size_limits.values())
                )
        return pa.Table.from_pylist(rows, _SIGNATURE_SCHEMA)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), null_to_empty("text").alias("text")
    )
    return materialize_and_free_shuffle(
        map_with_shingle_counts(
            texts, similarity.width, compute_chunk_signatures, _SIGNATURE_SCHEMA
        ),
        "signed",
    )


def _with_first_id(signatures_df: DataFrame, digest_groups: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``size`` with the ``first_id`` for its digest, or its own id if it has no digest."""
    rows = signatures_df.select("doc_id", "size", "digest")
    has_signature = col("digest").isNotNull()
    first_ids = digest_groups.select("digest", "first_id")
    sizes = digest_groups.select("digest", "copies")
    matched = salted_join(
        rows.filter(has_signature), first_ids, ["digest"], salt_by="doc_id", sizes=sizes
    )
    return matched.select("doc_id", "size", "first_id").union(
        rows.filter(~has_signature).select("doc_id", "size", "doc_id")
    )
