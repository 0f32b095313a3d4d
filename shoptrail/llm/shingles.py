"""Word shingling: hashed shingles for similarity search, and word tuples for exact verification.

Words are delimited by ASCII whitespace, and only A to Z are lowercased. A text's shingles are its distinct n-grams
of ``width`` words. A shorter text yields a single shingle, and a text with no words yields none.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    sorted_distinct,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if the Jaccard similarity of their shingle sets is at least ``percent`` percent."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the similarity must be 1 to 100 percent"
            )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.width, len(words)))))
        )

    def holds(self, size: int, other_size: int, overlap: int) -> bool:
        return overlap > 0 and 100 * overlap >= self.percent * (
            size + other_size - overlap
        )

    def least_overlap(self, size):
        """Return the minimum overlap that a set of ``size`` shingles must have with any similar set."""
        return -(-size * self.percent // 100)

    def largest_partner(self, size, overlap):
        """Return the maximum size of a set that is similar to one of ``size``, given ``overlap`` shared shingles."""
        return overlap * (100 + self.percent) // self.percent - size


@dataclass(frozen=True)
class HashedWords:
    """The 64-bit hashes and UTF-8 byte spans of the words in a batch of texts, with word counts per text and line."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    line_counts: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Tokenize and hash a batch of texts, vectorized over one buffer of newline-terminated texts."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string()).fill_null("")), "", "\n"
    )
    text_offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    data = np.pad(
        np.frombuffer(terminated.buffers()[2] or b"", np.uint8, text_offsets[-1]),
        (0, 8),
        constant_values=32,
    )
    in_word = (data != 32) & ((data < 9) | (data > 13))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]

    # Read each word in 8-byte lanes, and mix each lane with its distance from the end of the word.
    lane_counts = (ends - starts + 7) >> 3
    first_lanes = lengths_to_offsets(lane_counts)[:-1]
    lane_starts = np.repeat(starts - 8 * first_lanes, lane_counts) + np.arange(
        0, 8 * lane_counts.sum(), 8
    )
    remaining_bytes = (np.repeat(ends, lane_counts) - lane_starts).view(np.uint64)
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[lane_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    hashes = np.add.reduceat(
        splitmix64(splitmix64(lanes) + remaining_bytes), first_lanes
    )

    counts = np.diff(np.searchsorted(starts, text_offsets))
    line_counts = np.diff(
        np.searchsorted(starts, np.flatnonzero(data == 10)), prepend=0
    )
    base_offsets = np.repeat(text_offsets[:-1], counts)
    return HashedWords(
        hashes, starts - base_offsets, ends - base_offsets, counts, line_counts
    )


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute shingle hashes (including duplicates) and per-text shingle counts from concatenated word hashes."""
    # Zero-pad each text so that a short text's single shingle does not extend into the next text.
    padded = np.insert(
        word_hashes, np.repeat(lengths_to_offsets(word_counts)[1:], width), 0
    )
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return (
        hashes[concat_ranges(lengths_to_offsets(word_counts + width)[:-1], counts)],
        counts,
    )


def hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = hash_words(texts)
    hashes, counts = hash_shingles(words.hashes, words.counts, width)
    return [
        sorted_distinct(text_hashes)
        for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1])
    ]


def shingle_set_digest(distinct_hashes: np.ndarray) -> bytes:
    """Return a 128-bit digest of sorted, distinct shingle hashes. Texts with the same shingle set share a digest."""
    return xxhash.xxh3_128_digest(distinct_hashes.tobytes())
