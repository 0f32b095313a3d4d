"""Remove exact and near-duplicate paragraphs across documents.

Candidate pairs come from MinHash LSH, with banding tuned to a target recall. They are verified by the exact Jaccard
similarity of their shingles and grouped into connected components. Each component is kept in the document with the
smallest id and removed from all others.

A paragraph has at least ``min_words`` words. It is either one line, or consecutive shorter lines up to a blank line,
a long line or the end of the text. Paragraph comparison alone would miss text copied into the middle of a paragraph
or across paragraph boundaries, so a run of word windows with the same document frequency (above 1) is also treated
as a paragraph. Windows are selected by winnowing (Schleimer et al., 2003), which guarantees that any passage of
``min_words`` contains one, and that they cover the passage except for at most a fifth of ``min_words`` at each end.
Windows must match exactly, so only the long unchanged parts of an edited passage embedded in other text are
detected. Passages shorter than four fifths of ``min_words`` are never removed.

Passages that overlap within a document merge into one run that matches none of their copies. To handle this, windows
in a retained run are still removed if an earlier document has the same words, and the run counts as repeated if any
other document has one of its windows.

Null and empty texts are unchanged, and long texts are not truncated. Duplicates within a document are kept, including
across rows with the same ``doc_id``, and rows with a null id are not compared. Other columns pass through unless an
output column of the same name replaces them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    every,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.llm import linking
from shoptrail.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    sorted_distinct,
)
from shoptrail.llm.columns import (
    WORD_PATTERN,
    ascii_lower,
    eval_once,
    null_to_empty,
    unpack_row,
    pack_row,
)
from shoptrail.llm.corpus_counts import CountLookup, map_with_counts
from shoptrail.llm.shingles import (
    SimilarityConfig,
    hash_shingles,
    hash_words,
    shingle_set_digest,
)
from shoptrail.operators.hot_keys import salted_join
from shoptrail.sources.scratch import materialize_and_free_shuffle

MIN_WORDS = 50
RECALL = 0.99
_TEXT_KEY = ["doc_id", "text_hash"]
_SPAN_COLUMNS = [*_TEXT_KEY, "start", "end"]
_WINDOW_COLUMNS = ["window_key", "window_start", "window_end"]
_SIGNATURE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_SPAN_COLUMNS, pa.int64()),
        **dict.fromkeys(_WINDOW_COLUMNS, pa.list_(pa.int64())),
        **linking.SIGNATURE_FIELDS,
    }
)


@dataclass(frozen=True)
class Banding:
    """MinHash LSH parameters: ``bands`` bands of ``rows`` hashes each."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: SimilarityConfig, recall: float = RECALL, max_hashes: int = 64
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at the similarity threshold."""
        candidates = (
            cls(bands, rows)
            for rows in range(max_hashes, 0, -1)
            for bands in range(1, max_hashes // rows + 1)
        )
        for banding in candidates:
            if banding.collision_chance(similarity.percent / 100) >= recall:
                return banding
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def collision_chance(self, jaccard: float) -> float:
        return 1 - math.pow(1 - jaccard**self.rows, self.bands)

    def keys(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute one row of band keys per paragraph from the paragraphs' concatenated shingle hashes."""
        hashes = shingles.astype(np.uint32)
        offsets = lengths_to_offsets(counts)[:-1]
        multipliers = (
            splitmix64(
                np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        keys = np.zeros((self.bands, len(counts)), np.uint64)
        for index, multiplier in enumerate(multipliers):
            band = index % self.bands
            keys[band] = splitmix64(
                keys[band]
                + np.minimum.reduceat(hashes * multiplier, offsets)
                + np.uint64(band << 32)
            )
        return keys.T


def remove_repeated_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    min_words: int = MIN_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Remove duplicate paragraphs from ``text`` and add ``removed_spans`` and ``n_repeated``.

    Spans are sorted, disjoint UTF-8 byte ranges in the original text, from ``start`` to exclusive ``end``.
    ``n_repeated`` counts the paragraphs that also occur in another document, whether removed or kept.
    """
    if min_words * 4 // 5 < similarity.width:
        raise ValueError("four fifths of a paragraph must hold a whole shingle")
    key_cols = [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]
    texts = docs.select(*key_cols, null_to_empty("text").alias("text")).filter(
        col("doc_id").isNotNull()
    )
    candidates = _find_candidate_paragraphs(
        texts, similarity, min_words, Banding.tuned(similarity, recall)
    )
    components = linking.components(
        linking.build_distinct_nodes(candidates), similarity
    )
    occurrences = candidates.select(*_SPAN_COLUMNS, *_WINDOW_COLUMNS, "digest")
    linked = salted_join(
        occurrences,
        components,
        ["digest"],
        salt_by="doc_id",
        sizes=components.select("digest", "copies"),
    )
    flagged = materialize_and_free_shuffle(
        linked.select(*_SPAN_COLUMNS, *_WINDOW_COLUMNS, *_duplicate_flags()), "judged"
    )
    removals = materialize_and_free_shuffle(
        _merge_removal_spans(
            flagged.filter("repeated"), _find_repeated_windows(flagged, candidates)
        ),
        "removals",
    )

    joined = docs.select(pack_row(), *key_cols).join(removals, _TEXT_KEY, "left")
    spans = coalesce("removed_spans", array())
    cleaned = joined.withColumn(
        "row", col("row").withField("text", _remove_spans(col("row")["text"], spans))
    )
    return cleaned.select(
        *unpack_row(docs, ["removed_spans", "n_repeated"]),
        spans.alias("removed_spans"),
        coalesce("n_repeated", lit(0)).alias("n_repeated"),
    )


class _TokenizedChunk:
    """A batch of tokenized texts with one shared word index. Paragraphs are half-open ranges of word indices."""

    def __init__(self, texts: pa.Array, width: int, min_words: int, banding: Banding):
        self.words = hash_words(texts)
        self.owners = np.repeat(np.arange(len(texts)), self.words.counts)
        self._width = width
        self._banding = banding
        self._window = min_words * 4 // 5
        self._shingles, _ = hash_shingles(
            self.words.hashes, np.array([len(self.owners)]), width
        )
        self.lines = self._unwrap(min_words)
        self._anchors, self._window_keys = self._winnow(min_words - self._window + 1)

    def features(self) -> np.ndarray:
        """Return the keys to count across the corpus: line band keys and each text's distinct window hashes."""
        _, unique_indices = np.unique(
            self._window_keys + self.owners[self._anchors].view(np.uint64),
            return_index=True,
        )
        return np.concatenate(
            [self.band_keys(*self.lines).ravel(), self._window_keys[unique_indices]]
        )

    def stretches(self, lookup_counts: CountLookup) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges of each text's maximal runs of repeated windows with equal document frequency."""
        counts = lookup_counts(self._window_keys).astype(np.int64)
        boundaries = np.flatnonzero(
            np.diff(self.owners[self._anchors] << 32 | counts, prepend=-1, append=-1)
        )
        is_repeated = counts[boundaries[:-1]] > 1
        return (
            self._anchors[boundaries[:-1]][is_repeated],
            self._anchors[boundaries[1:] - 1][is_repeated] + self._window,
        )

    def windows(
        self, start_word: int, end_word: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes of the windows in a word range, and their start and end byte offsets in the text."""
        anchor_slice = slice(
            *self._anchors.searchsorted([start_word, end_word - self._window + 1])
        )
        anchors = self._anchors[anchor_slice]
        keys = self._window_keys[anchor_slice].view(np.int64)
        return (
            keys,
            self.words.starts[anchors],
            self.words.ends[anchors + self._window - 1],
        )

    def band_keys(self, start_words: np.ndarray, end_words: np.ndarray) -> np.ndarray:
        counts = end_words - start_words - self._width + 1
        return self._banding.keys(
            self._shingles[concat_ranges(start_words, counts)], counts
        )

    def shingle_set(self, start_word: int, end_word: int) -> np.ndarray:
        return sorted_distinct(self._shingles[start_word : end_word - self._width + 1])

    def _unwrap(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge consecutive short lines, then return the word ranges of lines with at least ``min_words`` words."""
        counts = self.words.line_counts
        offsets = lengths_to_offsets(self.words.line_counts)
        is_standalone = (counts == 0) | (counts >= min_words)
        boundaries = sorted_distinct(
            np.concatenate(
                [
                    offsets[:-1][is_standalone],
                    offsets[1:][is_standalone],
                    lengths_to_offsets(self.words.counts),
                ]
            )
        )
        is_long = np.diff(boundaries) >= min_words
        return boundaries[:-1][is_long], boundaries[1:][is_long]

    def _winnow(self, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each window with the minimum hash among ``span`` consecutive windows."""
        num_windows = max(len(self.owners) - self._window + 1, 0)
        prefix_sums = np.append(np.uint64(0), self._shingles.cumsum())
        within_text = self.owners[:num_windows] == self.owners[self._window - 1 :]
        hashes = np.where(
            within_text,
            prefix_sums[len(prefix_sums) - num_windows :] - prefix_sums[:num_windows],
            ~np.uint64(0),
        )
        extrema = np.pad(hashes, span - 1, constant_values=~np.uint64(0))
        for op in (np.minimum, np.maximum):
            for _ in range(span - 1):
                extrema = op(extrema[:-1], extrema[1:])
        anchors = np.flatnonzero(within_text & (extrema == hashes))
        return anchors, splitmix64(hashes[anchors])


def _find_candidate_paragraphs(
    texts: DataFrame, similarity: SimilarityConfig, min_words: int, banding: Banding
) -> DataFrame:
    """Return candidate duplicate paragraphs with their byte spans and the band keys on which they may collide."""

    def tokenize(text_array: pa.Array) -> _TokenizedChunk:
        return _TokenizedChunk(text_array, similarity.width, min_words, banding)

    def compute_signatures(table: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        text_array = table["text"].combine_chunks()
        text_keys = table.select(_TEXT_KEY).to_pylist()
        chunk = tokenize(text_array)
        start_words, end_words = map(
            np.concatenate, zip(chunk.lines, chunk.stretches(lookup_counts))
        )
        keys = chunk.band_keys(start_words, end_words)
        collides = lookup_counts(keys) > 1
        collides[len(chunk.lines[0]) :] = True

        rows = []
        for index in np.flatnonzero(collides.any(axis=1)):
            start_word = start_words[index]
            end_word = end_words[index]
            signatures = keys[index][collides[index]].view(np.int64)
            text_index = chunk.owners[start_word]
            start = chunk.words.starts[start_word]
            end = chunk.words.ends[end_word - 1]
            shingles = chunk.shingle_set(start_word, end_word)
            paragraph = {
                "start": start,
                "end": end,
                "digest": shingle_set_digest(shingles),
                "text": text_array[text_index].as_buffer()[start:end].to_pybytes(),
                "size": len(shingles),
                "signatures": signatures,
                "limits": [similarity.largest_partner(len(shingles), len(shingles))]
                * len(signatures),
            }
            if index >= len(chunk.lines[0]):
                paragraph.update(
                    zip(_WINDOW_COLUMNS, chunk.windows(start_word, end_word))
                )
            rows.append(text_keys[text_index] | paragraph)
        return pa.Table.from_pylist(rows, _SIGNATURE_SCHEMA)

    return materialize_and_free_shuffle(
        map_with_counts(
            texts,
            lambda text_array: tokenize(text_array).features(),
            compute_signatures,
            _SIGNATURE_SCHEMA,
        ),
        "paragraphs",
    )


def _doc_id_range_aggs() -> list[Column]:
    return [F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")]


def _duplicate_flags() -> list[Column]:
    first_id = col("first_id")
    return [
        (first_id < col("last_id")).alias("repeated"),
        (first_id < col("doc_id")).alias("goes"),
    ]


def _find_unresolved_windows(flagged: DataFrame) -> DataFrame:
    """Return windows whose hash spans documents but where linking kept a later copy or left an occurrence uncounted."""
    windows = flagged.select(
        *_SPAN_COLUMNS, "repeated", "goes", inline(arrays_zip(*_WINDOW_COLUMNS))
    )
    hashes = windows.groupBy("window_key").agg(
        *_doc_id_range_aggs(),
        count("*").alias("copies"),
        F.max(when(~col("goes"), col("doc_id"))).alias("last_kept"),
        every("repeated").alias("counted"),
    )
    hashes = hashes.filter(
        "first_id < last_id AND (first_id < last_kept OR NOT counted)"
    )
    hashes = materialize_and_free_shuffle(
        hashes.select("window_key", "copies"), "open-hashes"
    )
    return salted_join(
        windows, hashes, ["window_key"], "semi", salt_by="doc_id", sizes=hashes
    )


def _find_repeated_windows(flagged: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return windows in retained runs whose words occur in another document. ``goes`` marks those to remove."""

    def extract_window_words(text_bytes: Column) -> Column:
        def with_words(window: Column) -> Column:
            start = window["window_start"]
            end = window["window_end"]
            text = substring(text_bytes, start - col("start") + 1, end - start).cast(
                "string"
            )
            return window.withField(
                "words",
                array_join(
                    regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0), " "
                ),
            )

        return transform("windows", with_words)

    unresolved = (
        _find_unresolved_windows(flagged)
        .groupBy(*_SPAN_COLUMNS, "goes")
        .agg(collect_set(struct(*_WINDOW_COLUMNS)).alias("windows"))
    )
    runs = (
        candidates.filter(col("window_key").isNotNull())
        .select(*_SPAN_COLUMNS, "text")
        .join(unresolved, _SPAN_COLUMNS)
    )
    window_words = materialize_and_free_shuffle(
        runs.select(
            *_SPAN_COLUMNS,
            "goes",
            inline(eval_once(col("text").cast("binary"), extract_window_words)),
        ),
        "windows",
    )
    doc_id_ranges = window_words.groupBy("words").agg(*_doc_id_range_aggs())
    joined = salted_join(
        window_words.filter(~col("goes")),
        doc_id_ranges,
        ["words"],
        salt_by="doc_id",
        may_broadcast=False,
    )
    return materialize_and_free_shuffle(
        joined.select(*_SPAN_COLUMNS, *_WINDOW_COLUMNS, *_duplicate_flags()).filter(
            "repeated"
        ),
        "repeated-windows",
    )


def _merge_removal_spans(paragraphs: DataFrame, windows: DataFrame) -> DataFrame:
    """For each text, compute ``n_repeated`` and merge the paragraph and window spans seen in earlier documents."""
    repeated_spans = paragraphs.select(*_SPAN_COLUMNS, "goes").union(
        windows.select(*_SPAN_COLUMNS, lit(False))
    )
    removed_windows = windows.filter("goes").select(
        *_TEXT_KEY, "window_start", "window_end", "goes", lit(0)
    )
    all_spans = (
        repeated_spans.withColumn("paragraphs", lit(1))
        .union(removed_windows)
        .distinct()
    )
    window_spec = Window.partitionBy(*_TEXT_KEY, "goes").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    merged_spans = (
        all_spans.repartition(*_TEXT_KEY)
        .withColumn("opening", island_start)
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy(*_TEXT_KEY, "goes", "start")
        .agg(F.max("end").alias("end"), F.sum("paragraphs").alias("paragraphs"))
    )
    return merged_spans.groupBy(*_TEXT_KEY).agg(
        sort_array(collect_list(when(col("goes"), struct("start", "end")))).alias(
            "removed_spans"
        ),
        F.sum("paragraphs").alias("n_repeated"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining(text_bytes: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(text_bytes)))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(segments, "")

    return when(
        size(spans) > 0, eval_once(text.cast("binary"), concat_remaining)
    ).otherwise(text)
