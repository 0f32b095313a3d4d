"""Document quality filters, applied as a short-circuit cascade that runs entirely in the JVM.

A document is kept if it passes every rule. Rule order affects only the cost: each rule's runtime and rejections are
profiled on a sample, and the rules are then ordered by rejections per second. Each text is split into words once,
and a rule's metrics are computed only for the documents that reach it.

Words are delimited by ASCII whitespace. Null and empty texts have no words and are rejected as too short. Texts of
any length are processed in full, in O(n log n) time. Only ``text`` is read, and each row is evaluated independently,
including duplicates. Other columns pass through unless an output column of the same name replaces them.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.llm.columns import WORD_PATTERN, eval_once, null_to_empty
from shoptrail.sources.scratch import cached

SAMPLE_ROWS = 2_000
# Smaller runtime differences between Spark jobs are measurement noise.
_MIN_COST_SECONDS = 0.01
# Enough bits to hold any array index.
_START_BITS = 31

QualityMetrics = Mapping[str, Column]


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate over the metrics from :func:`compute_metrics`."""

    name: str
    broken: Callable[[QualityMetrics], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its runtime on the sample and its rejection rate among the rows that reach it."""

    rule: QualityRule
    seconds: float
    rejected_share: float


BASE_RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 50),
    QualityRule(
        "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 40 * m["n_lines"]),
    QualityRule(
        "odd_word_length",
        lambda m: eval_once(
            try_divide(m["word_chars"], m["n_words"]), lambda n: ~n.between(3, 12)
        ),
    ),
    QualityRule(
        "few_letters", lambda m: 100 * m["n_non_letters"] > 35 * m["word_chars"]
    ),
    QualityRule(
        "mostly_capitals", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]
    ),
)


def compute_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Return the metric expressions available to rules. Evaluation is lazy, so unused metrics cost nothing.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and ``n_dup_lines`` counts lines that
    duplicate an earlier one. ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": eval_once(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> list[CascadeStep]:
    """Order the rules by profiling them on a sample of about ``sample_rows`` documents.

    Each step greedily picks the rule that rejects the most remaining rows per second of runtime, so a rule
    that is redundant with a cheaper one goes to the end.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select(null_to_empty("text").alias("text")).sample(fraction, seed)
    failure_flags = _eval_on_metrics(
        lambda m: array(*(rule.broken(m) for rule in rules))
    )
    with cached(
        sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    ) as sample:
        # Collects only one row per distinct combination of rule results.
        pattern_counts = sample.groupBy(failure_flags.alias("broken")).count().collect()
        overhead = min(
            _measure_runtime(sample, itemgetter("n_words")) for _ in range(2)
        )
        costs = [
            max(_measure_runtime(sample, rule.broken) - overhead, _MIN_COST_SECONDS)
            for rule in rules
        ]

    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejected = {
            index: sum(count for failed, count in pattern_counts if failed[index])
            for index in remaining
        }
        best = max(
            remaining, key=lambda index: (rejected[index] / costs[index], -costs[index])
        )
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                rejected[best] / max(sum(count for _, count in pattern_counts), 1),
            )
        )
        pattern_counts = [
            (failed, count) for failed, count in pattern_counts if not failed[best]
        ]
        remaining.remove(best)
    return steps


def apply_cascade(
    docs: DataFrame, cascade: Sequence[CascadeStep], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Add the metrics in ``metric_names``, the first failed rule as ``broken_rule``, and a ``kept`` flag."""

    def evaluate(lazy_metrics: QualityMetrics) -> Column:
        def build_result(values: Column) -> Column:
            computed_metrics = {
                name: values[index] for index, name in enumerate(metric_names)
            }
            fields = computed_metrics | {
                "broken_rule": _first_failed_rule(
                    cascade, {**lazy_metrics, **computed_metrics}
                )
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return eval_once(
            array(*(lazy_metrics[name] for name in metric_names)), build_result
        )

    # Stage the result struct under an output column name so it cannot collide with a pass-through column.
    result = col("kept")
    output_cols = {name: result[name] for name in (*metric_names, "broken_rule")} | {
        "kept": result["broken_rule"].isNull()
    }
    return docs.withColumn("kept", _eval_on_metrics(evaluate)).withColumns(output_cols)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows of ``docs`` that pass every rule."""
    return docs.filter(
        _eval_on_metrics(
            partial(_first_failed_rule, plan_cascade(docs, rules))
        ).isNull()
    )


def _eval_on_metrics(func: Callable[[QualityMetrics], Column]) -> Column:
    text = null_to_empty("text")
    return eval_once(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: func(compute_metrics(text, words)),
    )


def _first_failed_rule(cascade: Sequence[CascadeStep], known: QualityMetrics) -> Column:
    failed_names = (when(step.rule.broken(known), step.rule.name) for step in cascade)
    return coalesce(*failed_names, lit(None).cast("string"))


def _measure_runtime(
    sample: DataFrame, func: Callable[[QualityMetrics], Column]
) -> float:
    writer = sample.select(_eval_on_metrics(func)).write.format("noop").mode("append")
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Requires at least four words.

    Integers sort faster than strings, so each trigram is first packed into a long, with its hash in the high bits
    and its start index in the low bits. The string is built only for trigrams whose hashes collide.
    """

    def trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(xxhash64(*trigram(start)), _START_BITS) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *trigram(start)).alias("phrase"), start.alias("start")
        )

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = _filter_duplicate_keys(
        packed_trigrams, lambda packed: shiftright(packed, _START_BITS)
    )
    starts = _filter_duplicate_keys(
        transform(candidates, unpack_trigram), itemgetter("phrase")
    )["start"]
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
        )
    )


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *(key(get(sorted_items, i + offset)) for offset in (-1, 1))
            ),
        )

    return eval_once(sort_array(items), keep_adjacent_duplicates)
