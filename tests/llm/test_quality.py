import pytest
from pyspark.sql.functions import aggregate, lit, raise_error, sequence, when

from shoptrail.llm import queries
from shoptrail.llm.definitions import QUALITY_VERDICTS_SQL
from shoptrail.llm.quality import (
    RULES,
    QualityRule,
    CascadeStep,
    apply_cascade,
    drop_low_quality,
    plan_cascade,
)
from tests.compare import assert_same_rows, read_input_records, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    run_sql,
    write_documents,
    with_conflicting_columns,
)

CLEAN_TEXT = random_text("clean", 60)
# Synthetic low-quality texts, keyed by the first rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": random_text("clean", 49),
    "repeated_phrases": f"{random_text('twice', 16)} {random_text('once', 30)} {random_text('twice', 16)}",
    "many_symbols": CLEAN_TEXT + " # | <>&*$%",
    "repeated_lines": CLEAN_TEXT + "\nmenu" * 3,
    "odd_word_length": " ".join(word * 3 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(
        f"{word[:3]}{index:04}" for index, word in enumerate(CLEAN_TEXT.split())
    ),
    "mostly_capitals": CLEAN_TEXT.upper(),
}


def make_steps(rules):
    return [CascadeStep(rule, 1.0, 0.0) for rule in rules]


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_verdicts_match_sql_definition(spark, sample_dir, tmp_path, kind):
    half_repeated = f"{random_text('twice', 15)} {random_text('once', 30)} {random_text('twice', 15)}"
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        random_text("clean", 50),
        half_repeated,
        "a a a",
        "a a a a",
        "a b c a b c",
    ]
    input_dir = (
        sample_dir
        if kind == "sample"
        else write_documents(tmp_path, edge_cases * (kind == "odd"))
    )
    verdicts_df = queries.quality_verdicts(spark, input_dir)
    assert_same_rows(verdicts_df, run_sql(input_dir, QUALITY_VERDICTS_SQL))
    assert not any(
        node in get_physical_plan(verdicts_df)
        for node in ("Python", "Arrow", "Exchange")
    )


def test_low_quality_texts_are_rejected_regardless_of_rule_order(spark):
    docs_df = make_df(spark, [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT])
    assert [
        row.broken_rule for row in apply_cascade(docs_df, make_steps(RULES)).collect()
    ] == [*LOW_QUALITY_TEXTS, None]
    assert [
        row.kept for row in apply_cascade(docs_df, make_steps(RULES[::-1])).collect()
    ] == [False] * len(LOW_QUALITY_TEXTS) + [True]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "trap",
        lambda metrics: when(
            metrics["n_words"] < 50, raise_error("evaluated")
        ).otherwise(False),
    )
    verdicts_df = apply_cascade(
        make_df(spark, ["short", CLEAN_TEXT]), make_steps([RULES[0], raising_rule])
    )
    assert [row.kept for row in verdicts_df.collect()] == [False, True]


def test_cheap_and_selective_rules_come_first(spark):
    def count_words_slowly(metrics):
        return (
            aggregate(
                sequence(lit(1), metrics["n_words"] + 200_000),
                lit(0),
                lambda acc, _: acc + 1,
            )
            - 200_000
        )

    rules = [
        QualityRule("slow_twin", lambda metrics: count_words_slowly(metrics) < 50),
        QualityRule("rare", lambda metrics: metrics["n_words"] == 99),
        QualityRule("short", lambda metrics: metrics["n_words"] < 50),
    ]
    steps = plan_cascade(
        make_df(spark, [random_text(num_words, num_words) for num_words in range(100)]),
        rules,
    )
    assert [step.rule.name for step in steps] == ["short", "rare", "slow_twin"]
    assert [step.rejected_share for step in steps] == [0.5, 0.02, 0]


def test_handles_long_texts_duplicate_rows_and_conflicting_columns(spark):
    long_text = random_text("long", 150_000)
    rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, long_text),
        (2, f"{long_text} {long_text}"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "kept", "broken_rule", "n_words"
    )
    verdicts_df = apply_cascade(docs_df, make_steps(RULES), ["n_repeat_words"]).select(
        "n_repeat_words", "kept"
    )
    assert verdicts_df.collect() == [
        (0, True),
        (0, True),
        (0, True),
        (300_000, False),
        (0, False),
    ]
    assert drop_low_quality(docs_df).collect() == docs_df.take(3)


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # Among 500,000 distinct n-grams, about 15 pairs collide on a 33-bit hash.
    text = " ".join(map(str, range(500_000))) + " 7 8 9"
    assert (
        apply_cascade(make_df(spark, [text]), [], ["n_repeat_words"])
        .first()
        .n_repeat_words
        == 6
    )


def test_rules_agree_with_quality_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_dir)
        .filter("n_words >= 50")
        .collect()
    }
    labels = [
        label
        for label in read_input_records(sample_dir, "labels")
        if label["doc_id"] in verdicts
    ]
    good_kept, bad_kept = (
        [
            verdicts[label["doc_id"]].kept
            for label in labels
            if label["quality"] == quality
        ]
        for quality in (1, 0)
    )
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.1 * len(
        bad_kept
    )
