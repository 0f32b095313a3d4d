"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit of the code splits the languages into two classes. For each bit, a
linear classifier over hashed byte n-grams separates the two: its weights are their log-likelihood ratios, and a
logistic regression calibrates its output to log-odds. The prediction is the language whose codeword has the lowest
loss, with each bit weighted by its training accuracy for that language (Escalera et al., "Loss-Weighted Decoding
for Error-Correcting Output Coding", 2008).

Predictions depend only on ``text``, which is processed in blocks and never truncated. A text that is null or has no
letters gets ``und`` with score 0, as does every text if there was no usable training data. Ties go to the language
that sorts first. Each input row produces one output row, and result columns replace input columns of the same name.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    create_map,
    lit,
    when,
    xxhash64,
)

from shoptrail.llm.arrays import slice_batches
from shoptrail.operators.hot_keys import repartition_for_fanout
from shoptrail.sources.scratch import spooled

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2_000
# Together with the number of hash buckets, this bounds the counts collected to the driver and the model size.
MAX_LANGUAGES = 256
CONFIDENCE_THRESHOLD = 0.9

_BUCKET_BITS = 17
_BLOCK_BYTES = 1 << 16
# Masks that select the first two, three and four bytes of a window.
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# A text with this many n-grams (about three words) gets half the log-odds of a long text.
_HALF_CONFIDENCE = 50


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``code`` and ``reliability`` have shape (languages, bits), ``weights`` (buckets, bits), and ``bias`` (bits,).
    """

    languages: tuple[str, ...]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def log_odds(self, text: str) -> np.ndarray:
        means, num_ngrams = _mean_weights(text, self.weights)
        return (means + self.bias) * num_ngrams / (num_ngrams + _HALF_CONFIDENCE)

    def decode(self, log_odds: np.ndarray) -> tuple[str, float]:
        """Return the language of the nearest codeword and its likelihood, normalised over all codewords."""
        losses = (self.reliability * np.logaddexp(0, -self.code * log_odds)).sum(axis=1)
        # Two codewords differ in about half their bits, so doubling the mean loss gives the loss per differing bit.
        return self.languages[losses.argmin()], float(
            1 / np.exp(2 * (losses.min() - losses)).sum()
        )


def train(
    labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, seed: int = 0
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, sampling at most ``docs_per_language`` texts per language by hash.

    Rows with a null language or no letters are ignored, and duplicate rows count once.
    """
    with spooled(
        _sample_per_language(labelled, docs_per_language, seed), "language-sample"
    ) as stored_sample:
        languages = tuple(
            sorted(
                row.lang for row in stored_sample.select("lang").distinct().collect()
            )
        )
        language_array = lit(list(languages)).cast("array<string>")
        sample = repartition_for_fanout(
            stored_sample.select(
                (array_position(language_array, col("lang")) - 1).alias("label"), "text"
            ),
            "text",
        )
        codebook = build_codebook(len(languages), seed)
        log_ratios = _log_likelihood_ratios(sample, codebook)
        mean_weights_udf = arrow_udf(
            lambda texts: pa.array(
                [_mean_weights(text, log_ratios)[0] for text in texts.to_pylist()]
            ),
            "array<double>",
        )
        outputs = sample.select(
            "label", mean_weights_udf("text").alias("means")
        ).collect()
    outputs.sort()
    labels = np.array([row.label for row in outputs], np.int64)
    means = np.array([row.means for row in outputs]).reshape(
        len(outputs), codebook.shape[1]
    )
    slope, bias = _fit_logistic_regression(
        means, codebook[labels], 1 / np.bincount(labels)[labels]
    )

    is_correct = (means * slope + bias) * codebook[labels] > 0
    correct_counts = np.ones(codebook.shape)
    np.add.at(correct_counts, labels, is_correct)
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, codebook, reliability, (log_ratios * slope).astype(np.float32), bias
    )


def predict_language(
    docs: DataFrame,
    model: LanguageModel,
    confidence_threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag for scores below the threshold."""

    @arrow_udf("lang string, score double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            (pa.record_batch({"text": texts}) for texts in batches), "text", 1 << 20
        ):
            yield pa.array(
                [
                    (
                        model.decode(model.log_odds(text))
                        if text and model.languages
                        else (UNDETERMINED, 0.0)
                    )
                    for text in batch["text"].to_pylist()
                ],
                pa.struct({"lang": pa.string(), "score": pa.float64()}),
            )

    prediction = predict_udf(when(_has_letter(), col("text")))
    return docs.withColumns(
        {
            "lang_pred": prediction.lang,
            "score": prediction.score,
            "ambiguous": prediction.score < confidence_threshold,
        }
    )


def build_codebook(num_languages: int, seed: int = 0) -> np.ndarray:
    """Return a +1/-1 codeword per language: an exhaustive code for few languages, else the best of many random codes."""
    num_bits = math.ceil(10 * math.log2(max(num_languages, 1)))
    if 2 ** (num_languages - 1) - 1 <= num_bits:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(seed)
    balanced_split = np.resize([1, -1], num_languages)
    candidates = (
        rng.permuted(np.tile(balanced_split, (num_bits, 1)), axis=1).T
        for _ in range(200)
    )
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(num_languages, 1)
        ].max(),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_per_language(labelled: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return the ``sample_size`` texts with the smallest hashes per language, prefiltering to about twice as many."""
    valid_df = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    valid_df = valid_df.withColumn("draw", xxhash64(lit(seed), "text") / 2.0**64 + 0.5)
    counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    fractions = create_map(
        *(
            lit(item)
            for lang, num_texts in counts
            for item in (lang, 2 * sample_size / num_texts)
        )
    )
    prefiltered_df = valid_df.filter(
        col("draw") <= fractions.cast("map<string, double>")[col("lang")]
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return (
        prefiltered_df.withColumn("place", row_number)
        .filter(col("place") <= sample_size)
        .select("lang", "text")
    )


def _iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the byte n-grams of the text's lowercased words, one block at a time."""
    data = (
        b" "
        + b" ".join(text.lower().encode().translate(_LETTERS_ONLY_TABLE).split())
        + b"   "
    )
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    for start in range(0, len(windows), _BLOCK_BYTES):
        yield (
            (windows[start : start + _BLOCK_BYTES] & _NGRAM_MASKS)
            * np.uint32(0x9E3779B1)
            >> 32 - _BUCKET_BITS
        ).ravel()


def _mean_weights(text: str, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each bit's mean weight over the text's n-grams, and the number of n-grams."""
    total, num_ngrams = np.zeros(weights.shape[1]), 0
    for buckets in _iter_ngram_buckets(text):
        total += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
        num_ngrams += len(buckets)
    return total / num_ngrams, num_ngrams


def _log_likelihood_ratios(sample: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """Return the positive-to-negative log-likelihood ratio for each bucket and bit, weighting languages equally."""
    partial_counts = sample.sortWithinPartitions("label").mapInArrow(
        _count_ngrams, "label long, bucket long, count long"
    )
    totals = partial_counts.groupBy("label", "bucket").agg(F.sum("count")).toArrow()
    counts = np.full((len(codebook), 1 << _BUCKET_BITS), 0.0)
    labels, buckets, sums = (column.to_numpy() for column in totals.columns)
    counts[labels, buckets] = sums
    frequencies = counts.T / counts.sum(axis=1) + 0.1 / (1 << _BUCKET_BITS)
    positive, negative = (
        frequencies @ (class_mask / class_mask.sum(axis=0))
        for class_mask in (codebook > 0, codebook < 0)
    )
    return np.log(positive / negative).astype(np.float32)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in slice_batches(batches, "text", 1 << 20)
        for row in batch.to_pylist()
    )
    for label, label_rows in groupby(rows, itemgetter("label")):
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for row in label_rows:
            for buckets in _iter_ngram_buckets(row["text"]):
                np.add.at(counts, buckets, 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "label": np.full(len(nonzero_buckets), label),
                "bucket": nonzero_buckets,
                "count": counts[nonzero_buckets],
            }
        )


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a slope and bias per column by Newton's method. A small L2 penalty keeps them finite on separable data."""
    features = np.stack([inputs, np.ones_like(inputs)], axis=2)
    coefficients = np.zeros((inputs.shape[1], 2))
    l2_penalty = 1e-3
    for _ in range(25):
        probs = 0.5 + 0.5 * np.tanh((features * coefficients).sum(axis=2) / 2)
        gradient = (
            np.einsum("r,rb,rbi->bi", sample_weights, probs - (targets > 0), features)
            + l2_penalty * coefficients
        )
        hessian = np.einsum(
            "r,rb,rbi,rbj->bij", sample_weights, probs * (1 - probs), features, features
        )
        coefficients -= np.linalg.solve(
            hessian + l2_penalty * np.eye(2), gradient[..., None]
        )[..., 0]
    return coefficients[:, 0], coefficients[:, 1]
