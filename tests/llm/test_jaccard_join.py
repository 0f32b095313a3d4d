import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.arrays import lengths_to_offsets
from shoptrail.llm.corpus_counts import map_with_counts
from shoptrail.llm.definitions import JACCARD_COMPONENTS_SQL
from shoptrail.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
    prefix_signatures,
)
from shoptrail.llm.shingles import SimilarityConfig, hash_shingles, hash_words
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    random_text,
    run_sql,
    shingles,
    similar_pairs,
    connected_component_labels,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def families():
    """Return near-duplicates above and below the threshold, a transitive chain, a shared passage and edge cases."""
    base_text = random_text("base", 120)
    chain_words = random_text("chain", 400).split()
    texts = [apply_random_edits(base_text, seed, 1 + seed % 6) for seed in range(150)]
    texts += [
        apply_random_edits(apply_random_edits(base_text, "cousin", 8), seed, seed % 3)
        for seed in range(30)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{random_text('passage', 60)} {random_text(seed, seed % 20)}"
        for seed in range(60)
    ]
    texts += [
        random_text("tie", 8),
        random_text("tie", 9),
        random_text("miss", 7),
        random_text("miss", 8),
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_components_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.jaccard_components(spark, sample_dir),
        run_sql(sample_dir, JACCARD_COMPONENTS_SQL),
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=2, percent=93)]
)
def test_components_match_brute_force_with_dense_clusters_and_composite_signatures(
    spark, families, no_broadcasts, similarity
):
    shingle_sets = [shingles(text, similarity.width) for text in families]
    expected = connected_component_labels(
        len(shingle_sets), similar_pairs(shingle_sets, similarity.percent)
    )
    actual = jaccard_components(
        make_df(spark, families), similarity, class_bounds=(3, 20), block_shingles=3_000
    )
    assert sorted(actual.collect()) == [
        (index, len(shingle_sets[index]), label) for index, label in enumerate(expected)
    ]


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark, families):
    shingle_sets = [shingles(text) for text in families]
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else index
        for index, shingle_set in enumerate(shingle_sets)
    ]
    pairs_df, members_df = jaccard_pairs(
        make_df(spark, families), class_bounds=(3, 20), block_shingles=10_000
    )
    assert sorted(pairs_df.collect()) == sorted(
        pair for pair in similar_pairs(shingle_sets) if set(pair) <= set(class_ids)
    )
    assert [row.class_id for row in sorted(members_df.collect())] == class_ids


def test_handles_long_texts_edge_case_ids_and_conflicting_columns(spark):
    long_text = random_text("long", 200_000)
    short_text = random_text("short", 30)
    rows = [
        (-5, long_text),
        (9, apply_random_edits(long_text, 0, 500)),
        (3, short_text),
        (3, short_text),
        (4, short_text.upper()),
        (None, short_text),
        (7, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "chunk", "size", "digest", "component_id"
    )
    actual = [
        (row.doc_id, row.component_id)
        for row in jaccard_components(docs_df).orderBy("doc_id").collect()
    ]
    assert actual == [(None, None), (-5, -5), (3, 3), (3, 3), (4, 3), (7, 7), (9, -5)]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        -5,
        3,
        3,
        7,
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_df(spark, [])).collect() == []


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 300),
    st.integers(40, 100),
    st.sampled_from([2, 6, 50]),
    st.integers(0, 2**32),
)
def test_similar_sets_share_a_signature_within_both_size_bounds(
    num_shared, percent, max_count, seed
):
    rng = np.random.default_rng(seed)
    similarity = SimilarityConfig(percent=percent)
    num_unshared = num_shared * 100 // percent - num_shared
    tokens = rng.integers(0, 2**64, num_shared + num_unshared, np.uint64)
    counts = np.append(
        rng.integers(2, max_count + 1, num_shared),
        rng.integers(1, max_count + 1, num_unshared),
    )
    side = np.append(
        np.zeros(num_shared),
        np.where(np.arange(num_unshared) < rng.integers(num_unshared + 1), 1, 2),
    )
    sets = [
        sorted(np.flatnonzero(side != excluded_side), key=tokens.__getitem__)
        for excluded_side in (1, 2)
    ]
    left, right = (
        prefix_signatures(tokens[indices], counts[indices], similarity, (1, 4))
        for indices in sets
    )
    assert any(
        left[key] >= len(sets[1]) and right[key] >= len(sets[0])
        for key in left.keys() & right.keys()
    )


def test_frequent_shingles_are_not_used_as_standalone_signatures():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**63, 500, np.uint64))
    rare, frequent = (
        prefix_signatures(tokens, np.full(500, count), SimilarityConfig(), (32, 1024))
        for count in (2, 5_000)
    )
    assert rare.keys() == set(tokens[:101].tolist())
    assert 101 <= len(frequent) < 2_000 and not frequent.keys() & set(tokens.tolist())


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAé\x00\x1c \n\t", max_size=40) | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=1,
    ),
    st.integers(1, 5),
)
def test_distinct_hash_counts_match_distinct_shingle_counts(texts, width):
    words = hash_words(pa.array(texts, pa.string()))
    hashes, counts = hash_shingles(words.hashes, words.counts, width)
    shingle_sets = [shingles(text, width) for text in texts]
    assert [
        len(set(doc_hashes))
        for doc_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1])
    ] == list(map(len, shingle_sets))
    assert len(set(hashes)) == len(frozenset().union(*shingle_sets))


def test_counts_are_aggregated_across_chunks_and_buckets(spark):
    def count_words(chunk, lookup_counts):
        counts = lookup_counts(
            hash_words(chunk["text"].combine_chunks()).hashes
        ).reshape(-1, 3)
        return pa.table([counts.tolist()], schema=schema)

    schema = pa.schema({"counts": pa.list_(pa.int64())})
    docs_df = make_df(
        spark, [f"everywhere group{index % 100} own{index}" for index in range(400)]
    )
    actual = map_with_counts(
        docs_df,
        lambda texts: hash_words(texts).hashes,
        count_words,
        schema,
        chunk_bytes=1_000,
    )
    assert [row.counts for row in actual.collect()] == [[400, 4, 1]] * 400
