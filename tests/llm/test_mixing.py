from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from shoptrail.llm import queries
from shoptrail.llm.mixing import MixtureConfig, build_mixture, plan_budget
from tests.llm.corpus import make_df, with_conflicting_columns

RECIPE = MixtureConfig(
    {"wiki": "encyclopedia"}, {"web": 3, "reference": 1}, max_epochs=2, tokens=800
)
# Token counts by (language, source).
AVAILABLE_TOKENS = {
    ("en", "crawl"): 1_000,
    ("en", "blog"): 20,
    ("de", "crawl"): 200,
    ("en", "wiki"): 1_000,
}


@pytest.fixture(scope="module")
def docs(spark):
    leaves = [
        leaf
        for leaf, num_tokens in AVAILABLE_TOKENS.items()
        for _ in range(num_tokens // 10)
    ]
    return make_df(
        spark, [(index, "word " * 10, *leaf) for index, leaf in enumerate(leaves)]
    )


@pytest.mark.parametrize(
    ("changes", "quotas"),
    [
        pytest.param(
            {"tokens": 160}, [30, 30, 60, 40], id="weights multiply down the tree"
        ),
        pytest.param({}, [260, 40, 300, 200], id="a sibling covers a shortage"),
        pytest.param(
            {"tokens": 2_000}, [1_060, 40, 400, 500], id="then the parent's sibling"
        ),
        pytest.param(
            {"tokens": 4_000}, [2_000, 40, 400, 1_560], id="then another domain"
        ),
        pytest.param(
            {"tokens": None, "corpus_share": 9},
            [2_000, 40, 400, 2_000],
            id="epochs limit the budget",
        ),
        pytest.param(
            {"source_weights": {"crawl": 0}},
            [0, 40, 0, 760],
            id="weight 0 leaves a source out",
        ),
    ],
)
def test_plan_budget_allocates_quotas(docs, changes, quotas):
    actual = {
        tuple(row.leaf[1:]): row.quota
        for row in plan_budget(docs, replace(RECIPE, **changes)).collect()
    }
    assert actual == dict(zip(AVAILABLE_TOKENS, quotas))


def test_each_leaf_samples_in_epoch_order_until_quota_is_met(spark, sample_dir):
    docs_df = queries.documents(spark, sample_dir)
    config = queries.DEFAULT_MIXTURE
    plan = plan_budget(docs_df, config).collect()
    assert sum(leaf.quota for leaf in plan) == pytest.approx(
        0.8 * sum(leaf.tokens for leaf in plan), abs=len(plan)
    )

    remaining_quota = {tuple(leaf.leaf): leaf.quota for leaf in plan}
    expected = []
    for row in (
        build_mixture(docs_df, replace(config, corpus_share=99))
        .drop("text")
        .orderBy("epoch", "draw")
        .collect()
    ):
        if remaining_quota[row.domain, row.lang, row.source] > 0:
            remaining_quota[row.domain, row.lang, row.source] -= row.n_tokens
            expected.append((row.doc_id, row.epoch))
    assert max(remaining_quota.values()) <= 0
    assert sorted(
        queries.source_mixture(spark, sample_dir).select("doc_id", "epoch").collect()
    ) == sorted(expected)


def test_sampling_order_differs_by_seed_and_epoch(docs):
    orderings = defaultdict(list)
    for seed in (1, 2):
        for row in (
            build_mixture(docs, replace(RECIPE, tokens=2_000, seed=seed))
            .filter("lang = 'de'")
            .orderBy("draw")
            .collect()
        ):
            orderings[seed, row.epoch].append(row.doc_id)
    assert (
        len(set(map(tuple, orderings.values()))) == 4
        and len(set(map(frozenset, orderings.values()))) == 1
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, no_broadcasts):
    rows = [
        (None, "a b", None, None),
        (1, None, "en", "x"),
        (2, "", "en", "y"),
        *[(3, "c", "en", "x")] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [*rows, (4, "long " * 500_000, "de", "x")]),
        "leaf",
        "Epoch",
        "rest",
        "identity",
    )
    mixture_df = build_mixture(docs_df, MixtureConfig(tokens=100, max_epochs=2))
    assert Counter((row.doc_id, row.n_tokens) for row in mixture_df.collect()) == {
        (None, 2): 2,
        (3, 1): 4,
        (4, 500_000): 1,
    }
    assert mixture_df.first().leaf == "clash" and "Epoch" not in mixture_df.columns


def test_handles_custom_token_count_and_empty_input(spark, docs):
    assert build_mixture(docs, replace(RECIPE, tokens=16), lit(1)).count() == 16
    assert build_mixture(make_df(spark, []), RECIPE).collect() == []
