from collections import defaultdict

import numpy as np

from shoptrail.llm import linking, queries
from shoptrail.llm.paragraph_dedup import Banding, remove_repeated_paragraphs
from shoptrail.llm.shingles import SimilarityConfig
from tests.compare import read_input_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    shingles,
    with_conflicting_columns,
)


def run_paragraph_dedup(spark, rows):
    return remove_repeated_paragraphs(make_df(spark, rows)).orderBy("doc_id").collect()


def replace_word(text, index, word):
    words = text.split()
    return " ".join([*words[:index], word, *words[index + 1 :]])


def test_removes_long_duplicate_passages_and_leaves_other_documents_unchanged(
    spark, sample_dir
):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_input_records(sample_dir, "documents")
    }
    actual = queries.paragraph_removals(spark, sample_dir).collect()

    def find_docs_repeating_earlier_ngrams(corpus, ngram_size):
        doc_ids_by_ngram = defaultdict(list)
        for doc_id in sorted(corpus):
            for ngram in shingles(corpus[doc_id], ngram_size):
                if len(ngram) == ngram_size:
                    doc_ids_by_ngram[hash(ngram)].append(doc_id)
        return {doc_id for ids in doc_ids_by_ngram.values() for doc_id in ids[1:]}

    assert sorted(row.doc_id for row in actual) == sorted(texts)
    assert (
        find_docs_repeating_earlier_ngrams(texts, 50)
        <= {row.doc_id for row in actual if row.removed_bytes}
        <= find_docs_repeating_earlier_ngrams(texts, 20)
    )
    assert not find_docs_repeating_earlier_ngrams(
        {row.doc_id: row.text for row in actual}, 50
    )
    for row in actual:
        text_bytes = bytearray(texts[row.doc_id].encode())
        for span in reversed(row.removed_spans):
            del text_bytes[span.start : span.end]
        assert text_bytes.decode() == row.text


def test_removes_entire_near_duplicate_lines_including_transitive_matches(spark):
    first = random_text("line", 70)
    second = replace_word(first, 35, "é")
    third = replace_word(second, 20, "other")
    below_threshold = replace_word(replace_word(first, 25, "x"), 50, "y")
    actual = run_paragraph_dedup(
        spark, [f"één\n{first}\ntail", f"één\n{third}\ntail", second, below_threshold]
    )
    assert [row.text for row in actual] == [
        f"één\n{first}\ntail",
        "één\n\ntail",
        "",
        below_threshold,
    ]
    assert [row.n_repeated > 0 for row in actual] == [True, True, True, False]


def test_removes_near_duplicates_regardless_of_line_wrapping(spark):
    def wrap_text(text, width):
        words = text.split()
        return "\n".join(
            " ".join(words[start : start + width])
            for start in range(0, len(words), width)
        )

    passage = random_text("wrapped", 70)
    prefix = random_text("above", 60)
    suffix = random_text("below", 60)
    short_text = random_text("short", 35)
    cases = {
        wrap_text(passage, 10): wrap_text(passage, 10),
        wrap_text(replace_word(passage, 35, "é"), 7): "",
        replace_word(passage, 35, "one"): "",
        f"head\n\n{wrap_text(replace_word(passage, 35, 'two'), 12)}\n \r\ntail": "head\n\n\n \r\ntail",
        f"{prefix}\n{wrap_text(replace_word(passage, 35, 'three'), 49)}\n{suffix}": f"{prefix}\n\n{suffix}",
    }
    below_threshold = replace_word(replace_word(passage, 25, "x"), 50, "y")
    cases |= {
        text: text
        for text in [
            wrap_text(below_threshold, 10),
            *(wrap_text(short_text, width) for width in (5, 6, 7, 8)),
        ]
    }
    actual = run_paragraph_dedup(spark, cases)
    assert [row.text for row in actual] == list(cases.values())
    assert [row.n_repeated for row in actual] == [1] * 5 + [0] * 5


def test_detects_embedded_duplicate_passage_at_any_offset(spark):
    def make_texts_with_passage(size):
        return [
            " ".join(
                [
                    random_text(f"{size}<{index}", index % 90),
                    random_text(f"{size}={index // 2}", size),
                    random_text(f"{size}>{index}", 60),
                ]
            )
            for index in range(200)
        ]

    texts = make_texts_with_passage(50) + make_texts_with_passage(39)
    removed_counts = [
        len(text.split()) - len(row.text.split())
        for text, row in zip(texts, run_paragraph_dedup(spark, texts))
    ]
    assert all(40 <= num_words <= 50 for num_words in removed_counts[1:200:2])
    assert not any(removed_counts[0:200:2]) and not any(removed_counts[200:])


def test_removes_overlapping_excerpts_regardless_of_copy_count(spark, no_broadcasts):
    sources, excerpt_docs = [], []
    for case, (overlap, num_copies) in enumerate(
        [(35, 1), (39, 1), (45, 1), (39, 2)] * 10
    ):
        sources.append(random_text(f"source{case}", 300))
        for start in [50, 150 - overlap] * num_copies:
            excerpt = " ".join(sources[-1].split()[start : start + 100])
            excerpt = excerpt.upper().replace(" ", " \t") if case % 3 == 0 else excerpt
            excerpt_docs.append(
                (
                    "é " + random_text(f"<{len(excerpt_docs)}", 60),
                    excerpt,
                    random_text(f">{len(excerpt_docs)}", 60),
                )
            )
    actual = run_paragraph_dedup(
        spark, sources + [" ".join(parts) for parts in excerpt_docs]
    )

    assert [row.text for row in actual[: len(sources)]] == sources
    for (prefix, _, suffix), row in zip(
        excerpt_docs, actual[len(sources) :], strict=True
    ):
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
        assert len(row.text[len(prefix) : -len(suffix)].split()) <= 20
    assert all(row.n_repeated > 0 for row in actual)


def test_handles_edge_case_rows_skew_and_conflicting_columns(spark, no_broadcasts):
    hot_text = random_text("hot", 60)
    single_doc_text = random_text("own", 60)
    long_text = random_text("long", 200_000)
    rows = [
        (None, hot_text),
        (1, f"{single_doc_text}\n{single_doc_text}"),
        (1, single_doc_text),
        (2, long_text),
        (3, long_text),
        (4, "la " * 50_000),
        (5, hot_text),
        (5, hot_text),
    ]
    rows += [
        (6, hot_text),
        (6, hot_text),
        (6, "short"),
        *((doc_id, hot_text) for doc_id in range(100, 600)),
    ]
    rows += list(enumerate(EDGE_CASE_TEXTS, 20))
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "text_hash", "start", "removed_spans", "n_repeated"
    )
    actual = remove_repeated_paragraphs(docs_df).collect()
    expected = [
        (doc_id, "" if doc_id == 3 or text == hot_text and (doc_id or 0) > 5 else text)
        for doc_id, text in rows
    ]
    assert sorted(((row.doc_id, row.text) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert {(row.start, row.text_hash) for row in actual} == {("clash", "clash")}


def test_keeps_templated_texts_without_cross_block_comparisons(spark, monkeypatch):
    member_counts = []
    original_fn = linking._links_across_blocks

    def counting_spy(members_df, *args):
        member_counts.append(members_df.count())
        return original_fn(members_df, *args)

    monkeypatch.setattr(linking, "_links_across_blocks", counting_spy)
    texts = [
        replace_word(
            replace_word(random_text("form", 70), 20, f"a{index}"), 45, f"b{index}"
        )
        for index in range(6_000)
    ]
    assert [
        row.text for row in run_paragraph_dedup(spark, texts)
    ] == texts and member_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert run_paragraph_dedup(spark, []) == []


def test_tuned_lsh_bands_meet_recall_at_threshold_with_few_false_positives():
    banding = Banding.tuned(SimilarityConfig(), recall=0.99)
    num_pairs = 5_000
    hashes = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 100), np.uint64)

    def collision_rate(size):
        sides = hashes[:, :size], hashes[:, -size:]
        left_keys, right_keys = (
            banding.keys(side.ravel(), np.full(num_pairs, size)) for side in sides
        )
        return (left_keys == right_keys).any(axis=1).mean()

    assert collision_rate(90) >= 0.985 and collision_rate(60) < 0.01
