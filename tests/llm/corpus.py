"""Synthetic test documents and plain-Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "École",
    "école",
    "one two three four",
    "one  two\nthree\tfour ",
    "one two three four five",
    "no break em\x1cfile\x85next",
    "a \x00 nul\x00 and 😀 𝒳 İ ǅ ß",
    "la la la la la la la la la",
    "same\nsame\n\n \nsame \nsame\r\n \nsame",
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    """Randomly replace, delete or insert words. New words come from a small vocabulary, so the same edits recur."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.sample(
            ["new", "other", "more"], rng.randint(0, 1)
        )
    return " ".join(words)


def table(rows: Iterable) -> pa.Table:
    """Build a documents table from texts (IDs start at 0) or from ``(doc_id, text[, lang[, source]])`` tuples."""
    tuples = (
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    )
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in tuples], SCHEMA
    )


def make_df(spark: SparkSession, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(table(rows))


def write_documents(data_dir, rows: Iterable) -> str:
    pq.write_table(table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's temporary columns, plus one that needs quoting."""
    return df.withColumns(
        {name: lit("clash") for name in ("row", "_salt", "odd.name", *names)}
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def similar_pairs(
    sets: list[frozenset], threshold_percent: int = 80
) -> set[tuple[int, int]]:
    return {
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if sets[left]
        and 100 * len(sets[left] & sets[right])
        >= threshold_percent * len(sets[left] | sets[right])
    }


def connected_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels
