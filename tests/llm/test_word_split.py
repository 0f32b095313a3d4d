import random
import sys
from itertools import product

import pyarrow as pa
import pytest
import regex

from shoptrail.llm.word_split import SPLIT_PATTERN, make_splitter
from tests.llm.corpus import EDGE_CASE_TEXTS


def assert_split_matches_regex(texts, pattern=SPLIT_PATTERN):
    find_all = regex.compile(pattern).findall
    assert make_splitter(pattern)(texts).to_pylist() == list(
        map(find_all, texts.to_pylist())
    )


def test_split_matches_regex_for_all_short_texts_regardless_of_adjacent_rows():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'sre1. \n", repeat=length)
    ]
    random.Random(0).shuffle(texts)
    assert_split_matches_regex(pa.array(texts))


def test_split_matches_regex_for_contractions_and_multibyte_characters():
    rng = random.Random(0)
    fragments = [
        *"'s 't 're 've 'm 'll 'd 'S 'l 'v".split(),
        *"'’el  \t\r\x00\x1c\x85\xa0\u3000é\u0301日𝒳😀7²Ⅷ-",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(20_000)
    ]
    assert_split_matches_regex(pa.array(texts))


def test_split_matches_regex_for_all_unicode_characters():
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    assert_split_matches_regex(pa.array(["".join(characters)]))


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize(
    "texts", [[], [""], ["", ""], ["a"], [text or "" for text in EDGE_CASE_TEXTS]]
)
def test_split_matches_regex_for_sliced_arrays_of_edge_cases(texts, kind):
    assert_split_matches_regex(pa.array(["before", *texts, "after"], kind)[1:-1])


def test_split_matches_regex_for_custom_pattern():
    assert_split_matches_regex(
        pa.array(["It'S 12345 o'clock", ""]), r"\p{N}{1,3}|\p{L}+"
    )
