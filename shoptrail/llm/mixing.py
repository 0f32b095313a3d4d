"""Sample a corpus to target mixture weights using hierarchical token budget allocation.

The hierarchy is domain > language > source, with sources as leaves. Each node's budget is split among its children
in proportion to their weights. If a child cannot fill its quota within the epoch limit, the shortfall is
redistributed to its siblings first, and only then to the siblings of its ancestors. Each leaf's documents form a
sequence of epochs, each with its own seeded shuffle, and the shortest prefix that meets the quota is selected.

Prefix cutoffs are computed without sorting the leaves and without the text column. A null language or source is a
separate node with the default weight. Documents with no tokens (e.g. null or empty text) are never selected, and
documents are never truncated. Rows with the same id and text are selected together. Other columns pass through
unless an output column of the same name replaces them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from shoptrail.llm.columns import WORD_PATTERN, unpack_row, pack_row
from shoptrail.operators.hot_keys import salted_join
from shoptrail.sources.scratch import materialize

# Radix selection narrows each prefix cutoff by the top 8, the top 16 and then all 64 bits of the sort key.
_RADIX_SHIFTS = (56, 48, 0)


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture settings. Weights are relative among siblings, and a weight of 0 excludes a node.

    The budget is ``tokens`` if set, otherwise ``corpus_share`` times the corpus token count. Each leaf is capped
    at ``max_epochs`` times its own token count, even if that leaves the budget unmet.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "web"
    default_weight: float = 1.0
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = [weight for level in self.levels for weight in level.values()]
        if (
            min(
                *weights,
                self.default_weight,
                self.tokens or 0,
                self.corpus_share,
                self.max_epochs
            )
            < 0
        ):
            raise ValueError("weights, budgets and epochs cannot be negative")

    @property
    def levels(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.language_weights, self.source_weights


def plan_budget(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return ``documents``, ``tokens`` and ``quota`` for each ``leaf`` (an array of domain, language and source).

    ``token_count`` is an expression for the number of tokens in a document. It defaults to the word count.
    """
    return _allocate_quotas(
        _with_token_counts(docs, config, token_count).drop("row"), config
    )


def build_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return each sampled row once per ``epoch`` it is selected in, with its ``domain`` and ``n_tokens``.

    ``draw`` is the sort key within an epoch. See :func:`plan_budget` for ``token_count``.
    """
    rows = _with_token_counts(docs, config, token_count)
    doc_sizes = materialize(rows.drop("row"), "sizes")
    quotas = _allocate_quotas(doc_sizes, config)
    leaves = quotas.selectExpr(
        "leaf", "documents", "quota div tokens AS epochs", "quota % tokens AS rest"
    )

    def join_on_leaf(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return salted_join(
            df,
            lookup_df,
            ["leaf"],
            salt_by="identity",
            sizes=leaves.select("leaf", "documents"),
        )

    def sort_key(epoch_col: str) -> Column:
        return xxhash64(lit(config.seed), col(epoch_col).cast("long"), "identity")

    cutoffs = _find_prefix_cutoffs(
        join_on_leaf(doc_sizes, leaves).select(
            "leaf", "rest", "n_tokens", sort_key("epochs").alias("draw")
        )
    )
    plan = materialize(
        leaves.join(cutoffs, "leaf", "left").select("leaf", "epochs", "last_draw"),
        "mixture",
    )
    num_copies = (
        col("epochs") + when(sort_key("epochs") <= col("last_draw"), 1).otherwise(0)
    ).cast("int")
    epochs = when(
        (num_copies > 0) & (col("n_tokens") > 0), sequence(lit(0), num_copies - 1)
    )
    sampled = join_on_leaf(rows, plan).withColumn("epoch", explode(epochs))
    output_cols = ["domain", "epoch", "draw", "n_tokens"]
    labelled = sampled.withColumns(
        {"domain": col("leaf")[0], "draw": sort_key("epoch")}
    )
    return labelled.select(*unpack_row(docs, output_cols), *output_cols)


def _with_token_counts(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    token_count = (
        regexp_count("text", lit(WORD_PATTERN)) if token_count is None else token_count
    )
    domain = _lookup_or_default(
        col("source"), config.domain_of_source, config.default_domain
    )
    return docs.select(
        pack_row(),
        array(domain, "lang", "source").alias("leaf"),
        greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
        xxhash64("doc_id", "text").alias("identity"),
    )


def _lookup_or_default(key: Column, mapping: Mapping, default) -> Column:
    if not mapping:
        return lit(default)
    return coalesce(
        create_map(*(lit(item) for pair in mapping.items() for item in pair))[key],
        lit(default),
    )


def _allocate_quotas(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the budget top-down. A node's capacity is the sum over its leaves, so no backtracking is needed."""
    weights = [
        _lookup_or_default(col("leaf")[i], level, config.default_weight)
        for i, level in enumerate(config.levels)
    ]
    leaves = doc_sizes.groupBy("leaf").agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    leaves = materialize(leaves.filter(col("tokens") > 0), "leaves")
    budget = (
        F.sum("tokens") * config.corpus_share
        if config.tokens is None
        else lit(config.tokens)
    )
    quotas = leaves.groupBy(F.slice("leaf", 1, 0).alias("parent")).agg(
        budget.cast("double").alias("budget")
    )

    for depth, weight in enumerate(weights):
        children = (
            leaves.filter(least(*weights) > 0)
            .groupBy(
                F.slice("leaf", 1, depth + 1).alias("node"),
                weight.cast("double").alias("weight"),
            )
            .agg((F.sum("tokens") * config.max_epochs).alias("capacity"))
            .withColumn("parent", F.slice("node", 1, depth))
        )
        quotas = (
            children.join(quotas, "parent")
            .select("node", _water_filling_quota())
            .toDF("parent", "budget")
        )
    quotas = quotas.select(
        col("parent").alias("leaf"), F.round("budget").cast("long").alias("quota")
    )
    return materialize(
        leaves.join(quotas, "leaf", "left").fillna(0, ["quota"]), "quotas"
    )


def _water_filling_quota() -> Column:
    """Compute a child's share of ``budget`` by water-filling: its weight times the water level, capped at capacity.

    Each child gives a candidate level by assuming that only the siblings that saturate before it are at capacity.
    The true level, at which the siblings use the whole budget, is the maximum of these candidates.
    """
    sibling_window = Window.partitionBy("parent")
    order_cols = [col("capacity") / col("weight"), col("node")]
    used_capacity = F.sum("capacity").over(sibling_window.orderBy(*order_cols)) - col(
        "capacity"
    )
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(*(column.desc() for column in order_cols))
    )
    water_level = F.max((col("budget") - used_capacity) / remaining_weight).over(
        sibling_window
    )
    return least("capacity", water_level * col("weight"))


def _find_prefix_cutoffs(rows: DataFrame) -> DataFrame:
    """Find the ``last_draw`` of the shortest prefix with at least ``rest`` tokens, per ``leaf`` with ``rest`` > 0."""
    for shift in _RADIX_SHIFTS:
        rows = rows.withColumn("slice", shiftright("draw", shift))
        buckets = rows.groupBy("leaf", "rest", "slice").agg(
            F.sum("n_tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy("slice")
        ) - col("tokens")
        cutoff_buckets = buckets.withColumn(
            "rest", col("rest") - preceding_tokens
        ).filter("rest > 0 AND rest <= tokens")
        cutoff_buckets = materialize(cutoff_buckets.drop("tokens"), "prefix")
        rows = rows.drop("rest").join(cutoff_buckets, ["leaf", "slice"])
    return cutoff_buckets.select("leaf", col("slice").alias("last_draw"))
