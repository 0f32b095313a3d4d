"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark partition.

A task splits its texts into words and encodes each distinct word once: one row per token position is joined to
the merge table, and a recursive query merges the word's leftmost lowest-ranked pair until no merge applies.
Decoding is an ordered aggregation of the tokens' bytes. There is no shuffle, and a task processes slices of
bounded size, or one whole text if that is larger.

Token ids match tiktoken's ``encode_ordinary``, so special-token strings are treated as ordinary text. A null
text or list is treated as empty. Each input row produces one output row with the same ``doc_id``, even if it is
null or duplicated. Other columns are ignored.
"""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptrail.llm.arrays import (
    to_list_array,
    slice_batches,
    lengths_to_offsets,
    iter_equal_runs,
)
from shoptrail.llm.columns import null_to_empty
from shoptrail.llm.word_split import SPLIT_PATTERN, make_splitter

_SLICE_SIZE = 2 << 20
_QUERY_BYTES = 1 << 18
_REMEMBERED_BYTES = 8 << 20
_SHORT_WORD_BYTES = 64

# Each row holds the token at bytes ``start`` to ``stop`` and the next token in its word. The rank is packed into the
# high 32 bits and the position into the low 32 bits, so the minimum selects the word's leftmost lowest-ranked pair.
MERGE_SHORT_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM short_letters
    UNION ALL (
        WITH best AS (
            SELECT
                word,
                min(merged) AS merged,
                (min(merged * 4294967296 + start) & 4294967295)::INT AS start,
                (min(merged * 4294967296 + stop) & 4294967295)::INT AS stop
            FROM tokens JOIN merges USING (token, following)
            WHERE NOT done
            GROUP BY word
        )
        SELECT
            word,
            if(own.start = best.stop, best.start, own.start),
            own.stop,
            if(own.start = best.stop, best.merged, own.token),
            if(own.stop = best.start, best.merged, own.following),
            best.merged IS NULL
        FROM tokens own
        LEFT JOIN best USING (word)
        WHERE NOT own.done AND own.start IS DISTINCT FROM best.start
    )
)
SELECT word, start, token FROM tokens WHERE done
"""

# BPE training ranks a token after its parts, so once a word's leftmost lowest-ranked pair is merged, the next iterations
# would merge its remaining occurrences from left to right. This query merges them all in one iteration. Each iteration
# is much more expensive, but a million-byte word no longer needs a million iterations.
MERGE_LONG_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM long_letters
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT word, start, stop, merged FROM tokens JOIN merges USING (token, following) WHERE NOT done
        ), best AS MATERIALIZED (
            SELECT word, min(merged) AS merged FROM pairs GROUP BY word
        ), hits AS (
            SELECT start, stop, start = lag(stop) OVER (ORDER BY start) AS overlapping
            FROM pairs SEMI JOIN best USING (word, merged)
        ), chosen AS MATERIALIZED (
            SELECT start, stop FROM hits
            QUALIFY (start - max(if(overlapping, 0, start)) OVER (ORDER BY start)) // (stop - start) % 2 = 0
        )
        SELECT
            own.word,
            coalesce(absorbed.start, own.start),
            own.stop,
            if(absorbed.start IS NULL, own.token, best.merged),
            if(ahead.start IS NULL, own.following, best.merged),
            best.merged IS NULL
        FROM tokens own
        ANTI JOIN chosen ON chosen.start = own.start
        LEFT JOIN chosen absorbed ON absorbed.stop = own.start
        LEFT JOIN chosen ahead ON ahead.start = if(own.following >= 0, own.stop, -1)
        LEFT JOIN best ON best.word = own.word
        WHERE NOT own.done
    )
)
SELECT word, start, token FROM tokens WHERE done
"""

MERGE_TO_FIXPOINT_SQL = f"SELECT word, token FROM (({MERGE_SHORT_WORDS_SQL}) UNION ALL ({MERGE_LONG_WORDS_SQL})) ORDER BY start"

# List aggregation preserves element order, so tokens need no sorting. A null element represents an unknown id.
CONCAT_TOKEN_BYTES_SQL = """
SELECT if(list_count(digits) = len(digits), unhex(coalesce(list_aggr(digits, 'string_agg', ''), '')), NULL) AS decoded
FROM lists
ORDER BY list
"""


@dataclass(frozen=True)
class Vocabulary:
    """A trained byte-level BPE vocabulary that maps each token to its rank, which is also its id."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``.tiktoken`` file from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def tables(self) -> dict[str, pa.Table]:
        """Build the lookup tables: each token's bytes in hex, and every token pair that merges into another token."""
        ranks = self.ranks
        merges = [
            (ranks[piece[:split_at]], ranks[piece[split_at:]], rank)
            for piece, rank in ranks.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in ranks and piece[split_at:] in ranks
        ]
        return {
            "pieces": pa.table(
                {
                    "id": pa.array(ranks.values(), pa.int32()),
                    "digits": list(map(bytes.hex, ranks)),
                }
            ),
            "merges": pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["token", "following", "merged"],
            ),
        }


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document's ``text``, returning ``doc_id`` and ``token_ids``."""
    return _map_with_codec(
        _select_texts(docs),
        vocabulary,
        "token_ids array<int>",
        lambda codec, texts: [codec.encode(texts)],
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes, returning ``doc_id`` and ``decoded``, which is null if any id is unknown."""
    id_lists = encoded.selectExpr(
        "doc_id", "coalesce(cast(token_ids AS array<int>), array()) AS value"
    )
    return _map_with_codec(
        id_lists, vocabulary, "decoded binary", lambda codec, ids: [codec.decode(ids)]
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, returning ``doc_id``, ``token_ids`` and ``decoded``."""

    def encode_and_decode(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return _map_with_codec(
        _select_texts(docs),
        vocabulary,
        "token_ids array<int>, decoded binary",
        encode_and_decode,
    )


class _Codec:
    """Per-task encoder and decoder, with a DuckDB connection and a cache of encoded words."""

    def __init__(
        self, connection: duckdb.DuckDBPyConnection, pattern: str, byte_ids: np.ndarray
    ):
        self._database = connection
        self._byte_ids = byte_ids
        pieces = connection.table("pieces").to_arrow_table()
        self._piece_ids = pieces["id"]
        self._piece_digits = pieces["digits"].combine_chunks().cast(pa.large_string())
        self._split = make_splitter(pattern)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self._split(texts)
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        self._words, new_words = (
            dict_encoded.dictionary,
            dict_encoded.dictionary[num_cached:],
        )
        starts = lengths_to_offsets(pc.binary_length(new_words).to_numpy())[:-1]
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._merge(new_words[run])
                    for run in iter_equal_runs(starts // _QUERY_BYTES)
                ),
            ]
        )
        ids_by_word = self._ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        token_hex = self._piece_digits.take(
            pc.index_in(id_lists.flatten(), self._piece_ids)
        )
        columns = {
            "list": np.arange(len(id_lists)),
            "digits": to_list_array(
                token_hex, pc.list_value_length(id_lists).to_numpy()
            ),
        }
        self._database.register("lists", pa.table(columns))
        return (
            self._database.sql(CONCAT_TOKEN_BYTES_SQL)
            .to_arrow_table()["decoded"]
            .combine_chunks()
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        word_bytes = pc.binary_join(to_list_array(words, [len(words)]), "")[
            0
        ].as_buffer()
        tokens = self._byte_ids[np.frombuffer(word_bytes, np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[lengths.cumsum() - 1] = -1
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "start": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
            "following": next_tokens,
        }
        byte_rows = pa.table(columns)
        is_short = np.repeat(lengths <= _SHORT_WORD_BYTES, lengths)
        self._database.register("short_letters", byte_rows.filter(is_short)).register(
            "long_letters", byte_rows.filter(~is_short)
        )
        merged = self._database.execute(MERGE_TO_FIXPOINT_SQL).fetchnumpy()
        return to_list_array(
            merged["token"], np.bincount(merged["word"], minlength=len(words))
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", null_to_empty("text").alias("value"))


def _map_with_codec(
    rows: DataFrame,
    vocabulary: Vocabulary,
    result_schema: str,
    func: Callable[[_Codec, pa.Array], list[pa.Array]],
) -> DataFrame:
    """Replace ``value`` with the ``result_schema`` columns from ``func``. Only the vocabulary is shipped to tasks."""
    tables = vocabulary.tables()
    pattern = vocabulary.pattern
    byte_ids = np.array(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], np.int32
    )
    column_names = [
        "doc_id",
        *(field_ddl.split()[0] for field_ddl in result_schema.split(", ")),
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with duckdb.connect(config={"threads": 1}) as connection:
            for name, table in tables.items():
                connection.from_arrow(table).create(name)
            codec = _Codec(connection, pattern, byte_ids)
            for batch in slice_batches(batches, "value", _SLICE_SIZE):
                yield pa.record_batch(
                    [batch["doc_id"], *func(codec, batch["value"])], column_names
                )

    return rows.mapInArrow(
        process_partition,
        f"doc_id {rows.schema[0].dataType.simpleString()}, {result_schema}",
    )
