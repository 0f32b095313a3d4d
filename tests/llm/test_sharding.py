import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import queries
from shoptrail.llm.sharding import (
    sample_hypergeometric,
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)
from tests.compare import read_input_records, get_physical_plan, to_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    write_documents,
    with_conflicting_columns,
)


def assert_exact_layout(rows, num_shards):
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_assigns_each_document_one_slot_and_preserves_text(
    spark, sample_dir, tmp_path, kind
):
    input_dir = (
        sample_dir
        if kind == "sample"
        else write_documents(
            tmp_path, [*EDGE_CASE_TEXTS, "é" * 2_000_000] * (kind == "odd")
        )
    )
    rows = to_records(queries.shuffled_shards(spark, input_dir))
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_input_records(input_dir, "documents")
    }
    assert_exact_layout(rows, 16)
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )


def test_preserves_duplicate_rows_nulls_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, [(None, None)] * 4 + [(1, "same")] * 40),
        "Shard",
        "slot",
        "segment",
        "origin",
    )
    rows = to_records(shuffle_into_shards(docs_df, 3))
    assert_exact_layout(rows, 3)
    assert Counter(
        (row["doc_id"], row["segment"], row["odd.name"]) for row in rows
    ) == {
        (None, "clash", "clash"): 4,
        (1, "clash", "clash"): 40,
    }


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(spark):
    def get_shuffled_ids(seed):
        shuffled_df = shuffle_into_shards(
            spark.range(0, 20_000, 1, 7), 4, seed, stored=True
        )
        return (
            shuffled_df.toArrow()
            .sort_by([("shard", "ascending"), ("slot", "ascending")])["id"]
            .to_numpy()
        )

    ids = get_shuffled_ids(1)
    assert (ids == get_shuffled_ids(1)).all() and (
        ids == get_shuffled_ids(2)
    ).mean() < 0.01
    assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.03
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.03


def test_plan_has_single_exchange(spark, sample_dir):
    assert (
        get_physical_plan(queries.shuffled_shards(spark, sample_dir)).count("Exchange")
        == 1
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(101), 2), str(tmp_path / "shards"))
    for shard, size in enumerate([51, 50]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_separately_sampled_rows_form_matrix_with_exact_marginals():
    source_sizes = np.array([5, 0, 40_000_000_000, 17, 3_000_000_000, 1, 0])
    target_sizes = np.array([source_sizes.sum() - 9_000_000_002, 0, 9_000_000_000, 2])
    matrix = np.array(
        [
            sample_transfer_counts(source_sizes, target_sizes, source, seed=3)
            for source in range(len(source_sizes))
        ]
    )
    assert (
        (matrix >= 0).all()
        and (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
    )


def test_transfer_matrix_distribution_matches_uniform_permutations():
    source_sizes = np.array([2, 1, 2])
    target_sizes = np.array([3, 2])
    num_trials = 4_000
    sources = np.repeat(range(3), source_sizes)
    exact_counts = Counter(
        tuple(np.bincount(permutation[:3], minlength=3))
        for permutation in itertools.permutations(sources)
    )
    sampled_counts = Counter(
        tuple(
            sample_transfer_counts(source_sizes, target_sizes, source, seed)[0]
            for source in range(3)
        )
        for seed in range(num_trials)
    )
    assert sampled_counts.keys() == exact_counts.keys()
    assert all(
        abs(sampled_counts[matrix] / num_trials - count / math.factorial(5)) < 0.025
        for matrix, count in exact_counts.items()
    )


def test_samples_have_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(0)
    samples = np.array(
        [sample_hypergeometric(rng, np.array([300, 700]), 400)[0] for _ in range(4_000)]
    )
    assert samples.mean() == pytest.approx(120, abs=0.4)
    assert samples.var() == pytest.approx(400 * 0.3 * 0.7 * 600 / 999, rel=0.08)
