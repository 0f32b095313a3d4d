import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from shoptrail.llm import queries
from shoptrail.llm.language_id import build_codebook, predict_language, train
from tests.llm.corpus import make_df, with_conflicting_columns

# Syllables used to generate words in each synthetic language.
SYLLABLES = {
    "aa": ["ka", "ro", "mi", "tu"],
    "bb": ["sch", "ung", "ei", "ro"],
    "cc": ["eau", "é", "ou", "mi"],
    "dd": ["ción", "ña", "ll", "tu"],
    "ee": ["жи", "ло", "ва", "ть"],
    "ff": ["の", "は", "です", "日本"],
    "gg": ["th", "ing", "wh", "ou"],
}


def random_language_text(lang, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_language_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(200 if lang == "aa" else 12)
    ]
    return train(
        make_df(
            spark,
            [*rows, *rows[:5], (0, None, "zz"), (0, "123", "zz"), (0, "text", None)],
        ),
        30,
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_predictions(spark, sample_dir).join(
        queries.documents(spark, sample_dir), "doc_id"
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    total, accuracy, min_score, max_score = predictions_df.agg(
        count("*"),
        avg(when(col("held_out"), is_correct)),
        F.min("score"),
        F.max("score"),
    ).first()
    assert total == 1_000 and accuracy >= 0.97 and 0 <= min_score <= max_score <= 1


def test_classifies_unseen_texts_and_flags_mixed_language_as_ambiguous(spark, model):
    texts = [random_language_text(lang, "new") for lang in SYLLABLES] + [
        f"{random_language_text('aa', 1)} {random_language_text('gg', 1, 36)}"
    ]
    *monolingual, mixed = predict_language(make_df(spark, texts), model).collect()
    assert [(row.lang_pred, row.ambiguous) for row in monolingual] == [
        (lang, False) for lang in SYLLABLES
    ]
    assert mixed.ambiguous and mixed.lang_pred in ("aa", "gg")


def test_decode_corrects_bit_errors(model):
    min_distance = (
        (model.code[:, None] != model.code).sum(axis=2) + 99 * np.eye(len(model.code))
    ).min()
    for lang, codeword in zip(model.languages, model.code):
        corrupted = np.where(
            np.arange(len(codeword)) < (min_distance - 1) // 2, -codeword, codeword
        )
        assert model.decode(4.0 * corrupted)[0] == lang


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    long_text = f"{random_language_text('aa', 1, 20_000)} {random_language_text('bb', 1, 200_000)}"
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "12 – 34 😀"),
        (3, long_text),
        (4, random_language_text("ee", 1).upper(), "aa"),
    ]
    actual = predict_language(
        with_conflicting_columns(make_df(spark, rows), "score", "lang_pred"), model
    ).collect()
    assert [row.lang_pred for row in actual] == ["und"] * 4 + ["bb", "ee"]
    assert [row.score for row in actual[:4]] == [0.0] * 4


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "some words", "aa")], ("aa", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = train(make_df(spark, rows))
    assert predict_language(make_df(spark, ["text"]), model).select(
        "lang_pred", "score"
    ).collect() == [expected]
    assert predict_language(make_df(spark, []), model).collect() == []


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 40, 256])
def test_codebook_meets_min_hamming_distance_and_has_no_constant_bits(languages):
    codebook = build_codebook(languages)
    distances = (codebook[:, None] != codebook).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert (
        distances.min() >= codebook.shape[1] / 4
        and (abs(codebook.sum(axis=0)) < languages).all()
    )
