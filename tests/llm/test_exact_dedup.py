import numpy as np
import pytest
from pyspark.sql.functions import length

from shoptrail.llm import exact_dedup, queries
from shoptrail.llm.definitions import EXACT_DUPLICATES_SQL
from shoptrail.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_batch_snapshots,
)
from shoptrail.llm.fuse_filter import FuseFilter
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    run_sql,
    write_documents,
    with_conflicting_columns,
)

LONG = "Été long " * 300_000


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_duplicate_groups_match_reference_sql(
    spark, sample_dir, tmp_path, no_broadcasts, kind
):
    edge_cases = [
        LONG,
        *EDGE_CASE_TEXTS,
        *["hot"] * 500,
        *EDGE_CASE_TEXTS[:6],
        LONG.replace("long", "LONG"),
        LONG + ".",
    ]
    input_dir = (
        sample_dir
        if kind == "sample"
        else write_documents(tmp_path, edge_cases * (kind == "odd"))
    )
    assert_same_rows(
        queries.exact_duplicates(spark, input_dir),
        run_sql(input_dir, EXACT_DUPLICATES_SQL),
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda: length("text").cast("string").cast("binary")
    )
    input_dir = write_documents(
        tmp_path, [f"text {index % 130}" for index in range(300)]
    )
    actual = find_exact_duplicates(
        build_batch_snapshots(queries.documents(spark, input_dir), batches=3)
    )
    assert_same_rows(
        actual.drop("text_sha256"),
        run_sql(input_dir, EXACT_DUPLICATES_SQL).drop_columns("text_sha256"),
    )


def test_finds_duplicates_when_filter_count_exceeds_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_FILTER", 20)
    monkeypatch.setattr(exact_dedup, "MAX_SHIPPED_FILTERS", 2)
    input_dir = write_documents(
        tmp_path, [f"text {index % 200}" for index in range(300)]
    )
    assert_same_rows(
        queries.exact_duplicates(spark, input_dir),
        run_sql(input_dir, EXACT_DUPLICATES_SQL),
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, no_broadcasts):
    rows = [
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (1, "A"),
        (2, "c"),
        (2, "c"),
        (2, "d"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "digest", "bytes", "copies", "kept"
    )
    actual = find_exact_duplicates(build_batch_snapshots(docs_df)).drop("text_sha256")
    assert actual.orderBy(*actual.columns).collect() == [
        (None, None, 2, True),
        (None, None, 2, True),
        (None, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (2, 2, 2, True),
        (2, 2, 2, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[:2] for row in deduped_df.orderBy("text").collect()] == [
        (4, ""),
        (1, "A"),
        (None, "b"),
        (2, "c"),
        (2, "d"),
    ]


def test_deduplicates_new_batch_against_stored_snapshot(spark, tmp_path):
    existing_df = make_df(spark, [f"text {index}" for index in range(50)])
    Snapshot.seal(existing_df, str(tmp_path / "snapshot"), keys_per_filter=20)
    batch_df = make_df(
        spark, [(100 + index, f"TEXT {40 + index % 15}") for index in range(30)]
    )
    deduped_df = drop_exact_duplicates(
        batch_df, [Snapshot.open(existing_df, str(tmp_path / "snapshot"))], batches=1
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(125, 130))


def test_snapshot_filters_match_all_known_digests_with_few_false_positives(spark):
    existing = Snapshot.seal(make_df(spark, map(str, range(300))), keys_per_filter=110)
    incoming = Snapshot.seal(
        make_df(spark, map(str, range(200, 3_200))), keys_per_filter=110
    )
    assert 100 <= existing.screen(incoming).count() < 140
    assert existing.shared_digests(incoming).count() == 100


@pytest.mark.parametrize("size", [0, 1, 2, 3, 11, 1_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_expected_false_positive_rate(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000), [size]
    )
    fuse_filter = FuseFilter.of(np.tile(keys, 2))
    assert fuse_filter.may_hold(keys).all()
    assert fuse_filter.may_hold(absent_keys).mean() == pytest.approx(1 / 256, rel=0.25)
    assert len(fuse_filter.fingerprints) <= 1.2 * size + 500
