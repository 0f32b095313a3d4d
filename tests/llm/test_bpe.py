import hashlib
import json
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from shoptrail.llm import bpe, queries
from tests.compare import assert_same_rows, read_input_records, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(queries.VOCABULARY_FILE)


@pytest.fixture
def profiled_codec(vocabulary, tmp_path):
    """Yield a per-task codec and a function that returns its last query's output row counts by operator type."""
    profile_path = tmp_path / "profile.json"
    byte_ids = np.array(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], np.int32
    )
    with duckdb.connect(config={"threads": 1}) as connection:
        for name, table in vocabulary.tables().items():
            connection.from_arrow(table).create(name)
        connection.execute(
            f"SET enable_profiling = 'json'; SET profiling_output = '{profile_path}'"
        )
        codec = bpe._Codec(connection, vocabulary.pattern, byte_ids)
        yield codec, lambda: rows_by_operator(
            json.loads(profile_path.read_text())["operator"]
        )


def rows_by_operator(operators):
    row_counts = Counter()
    for operator in operators:
        row_counts[operator["type"]] += operator["intermediate_rows"]
        row_counts.update(rows_by_operator(operator.get("children", [])))
    return row_counts


def make_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_digests_match_tiktoken(spark, sample_dir, vocabulary):
    encode = make_reference_encoder(vocabulary)
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(encode(doc["text"])),
            "ids_sha256": hashlib.sha256(
                " ".join(map(str, encode(doc["text"]))).encode()
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
        for doc in read_input_records(sample_dir, "documents")
    ]
    actual = queries.token_round_trip(spark, sample_dir)
    assert_same_rows(actual, expected)
    assert "Exchange" not in get_physical_plan(actual)


@pytest.mark.parametrize(
    "name", [queries.VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_for_edge_cases_and_full_vocabulary(spark, name):
    vocabulary = bpe.Vocabulary.read(name)
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore") for token in vocabulary.ranks]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "I'll've   it's\n\n\n 12345 \r\n",
        "a" * 20_001,
        "=" * 777,
        "ab" * 5_000,
    ]
    texts += [random_text("word", 200).replace(" ", ""), "\n".join(tokens)]
    texts += ["".join(rng.choices(tokens, k=12)) for _ in range(500)]
    texts += ["".join(rng.choices("aaalle 0.-\n\x1c\x85é日", k=60)) for _ in range(500)]
    texts += ["".join(chr(rng.randrange(0x800)) for _ in range(40)) for _ in range(200)]
    actual = bpe.round_trip(make_df(spark, texts).coalesce(2), vocabulary).collect()
    assert [row.token_ids for row in actual] == list(
        map(make_reference_encoder(vocabulary), texts)
    )
    assert [row.decoded for row in actual] == [(text or "").encode() for text in texts]


def test_encoding_is_independent_of_batch_and_cache_sizes(
    spark, vocabulary, monkeypatch
):
    for limit_name in ("_SLICE_SIZE", "_QUERY_BYTES", "_REMEMBERED_BYTES"):
        monkeypatch.setattr(bpe, limit_name, getattr(bpe, limit_name) >> 10)
    texts = [random_text(index % 25, 60) for index in range(40)]
    actual = bpe.encode(make_df(spark, texts).coalesce(1), vocabulary).collect()
    assert [row.token_ids for row in actual] == list(
        map(make_reference_encoder(vocabulary), texts)
    )


def test_round_trip_handles_long_text_edge_case_ids_and_conflicting_columns(
    spark, vocabulary
):
    rows = [
        (None, "a b"),
        (1, "same"),
        (1, "same"),
        (2, f"{random_text('long', 500)} " * 600),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(make_df(spark, rows), "value", "token_ids"), vocabulary
    )
    assert bpe.decode(encoded_df, vocabulary).collect() == [
        (doc_id, text.encode()) for doc_id, text in rows
    ]
    assert bpe.round_trip(make_df(spark, []), vocabulary).collect() == []


def test_decode_preserves_invalid_utf8_and_returns_null_for_unknown_ids(
    spark, vocabulary
):
    id_lists = [None, [], [vocabulary.ranks[b"\xc3"]], [0, 999_999], [0, None]]
    decoded_df = bpe.decode(
        spark.createDataFrame(
            enumerate(id_lists), "doc_id long, token_ids array<long>"
        ),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"",
        b"",
        b"\xc3",
        None,
        None,
    ]


def test_token_ids_match_tiktoken_across_word_lengths(spark, vocabulary):
    words = [
        "a" * 140,
        "ab" * 70,
        "aab" * 50,
        "=" * 140,
        "é" * 140,
        random_text("stem", 50).replace(" ", ""),
    ]
    texts = [" ".join(word[:length] for word in words) for length in range(1, 141)]
    actual = bpe.encode(make_df(spark, texts).coalesce(1), vocabulary).collect()
    assert [row.token_ids for row in actual] == list(
        map(make_reference_encoder(vocabulary), texts)
    )


def test_merge_step_on_typical_words_joins_each_token_at_most_twice_without_sorting(
    profiled_codec, vocabulary
):
    codec, get_row_counts = profiled_codec
    texts = [random_text(index, 1_000) for index in range(25)]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(vocabulary), texts)
    )
    row_counts = get_row_counts()
    assert 0 < row_counts["HASH_JOIN"] <= 2 * row_counts["RECURSIVE_CTE"]
    assert row_counts["WINDOW"] == 0


def test_repeated_character_run_needs_few_merge_steps(profiled_codec):
    codec, get_row_counts = profiled_codec
    codec.encode(pa.array(["a" * 2_000]))
    assert 2_000 <= get_row_counts()["RECURSIVE_CTE"] <= 3 * 2_000


def test_decode_row_count_scales_with_texts_not_tokens(profiled_codec, vocabulary):
    codec, get_row_counts = profiled_codec
    texts = [random_text(index, 1_000) for index in range(25)]
    token_ids = pa.array(
        map(make_reference_encoder(vocabulary), texts), pa.list_(pa.int32())
    )
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]
    assert max(get_row_counts().values()) <= 10 * len(texts)
