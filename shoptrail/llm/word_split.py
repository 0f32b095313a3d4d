"""Pre-tokenization for byte-level BPE: splits texts into words before merging. Runs on the executors."""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shoptrail.llm.arrays import to_list_array, lengths_to_offsets

# The pre-tokenization pattern used by public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION_PATTERN = r"'(?:s|t|re|ve|m|ll|d)"
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def make_splitter(pattern: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that maps an array of non-null texts to the matches of ``pattern`` in each text.

    Regex matching word by word costs as much as BPE merging, so ``SPLIT_PATTERN`` uses a vectorized implementation.
    """
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_char_class, _build_char_class_table())
    find_matches = partial(regex.compile(pattern).findall, concurrent=False)
    return lambda texts: pa.array(
        map(find_matches, texts.to_pylist()), pa.list_(pa.string()), size=len(texts)
    )


def _build_char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    class_table = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _BLANK: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    return class_table


def _split_by_char_class(kinds: np.ndarray, texts: pa.Array) -> pa.ListArray:
    joined_text = pc.binary_join(
        to_list_array(texts.cast(pa.string()), [len(texts)]), ""
    )[0]
    is_boundary = _find_word_boundaries(
        kinds, joined_text.as_py(), lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    )
    utf8_buffer = joined_text.as_buffer()
    is_char_start = np.append(np.frombuffer(utf8_buffer, np.uint8) & 0xC0 != 0x80, True)
    offsets = np.flatnonzero(is_char_start)[is_boundary].astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), utf8_buffer
    )
    return to_list_array(
        words,
        np.diff(
            np.searchsorted(
                offsets, lengths_to_offsets(pc.binary_length(texts).to_numpy())
            )
        ),
    )


def _find_word_boundaries(
    kinds: np.ndarray, joined_text: str, text_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of ``SPLIT_PATTERN`` word boundaries, with an entry before each character and one after the last."""
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    char_classes = kinds[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_boundary = is_text_boundary.copy()
    # A word is a run of one character class, plus an optional leading space.
    is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split before the last character of a whitespace run, unless the run ends the text.
    is_boundary[:-2] |= (
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_text_boundary[1:-1]
    )
    # Keep a contraction suffix as one word if its apostrophe is at a word boundary.
    for match in regex.finditer(_CONTRACTION_PATTERN, joined_text, concurrent=False):
        start, stop = match.span()
        if is_boundary[start] and not (
            is_text_boundary[start + 1] or is_text_boundary[stop - 1]
        ):
            is_boundary[start + 1], is_boundary[stop] = False, True
    return is_boundary
