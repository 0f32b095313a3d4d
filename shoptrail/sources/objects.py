"""Fetch and decode raw objects, and parse their object notifications."""

import gzip
import io
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, split

from shoptrail.functions.object_keys import url_decode_key, parse_partition_date
from shoptrail.operators.hot_keys import repartition_for_fanout
from shoptrail.sources.filesystem import Folder

BLOCK_BYTES = 1024 * 1024
_BLOCK_SCHEMA = "object_key string, stored_bytes long, text_bytes long, first_line long, text string"


def fetch_from_folder(path: str, keys: DataFrame) -> DataFrame:
    """Return ``file_bytes`` for each ``object_key`` that matches a file under ``path``; other keys are skipped.

    Tasks open the files directly, so the cost is independent of how many other files the directory contains.
    """
    filesystem, root = Folder(keys.sparkSession, path).for_tasks()

    def fetch_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            if filesystem.get_file_info(f"{root}/{key}").is_file:
                with filesystem.open_input_file(f"{root}/{key}") as file:
                    yield pa.record_batch(
                        {"object_key": [key], "file_bytes": [file.read()]}
                    )

    safe_keys = keys.select("object_key").filter(
        ~col("object_key").rlike(r"(\A|/)\.\.(/|\z)|\x00")
    )
    return repartition_for_fanout(safe_keys, "object_key").mapInArrow(
        fetch_files, "object_key string, file_bytes binary"
    )


def fetch_from_table(objects: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``objects`` that match ``keys``, which must be distinct.

    One key range per partition date is pushed down to the scan, so an old key widens it by only its own date.
    """
    bounds = (
        keys.groupBy(parse_partition_date("object_key"))
        .agg(F.min("object_key"), F.max("object_key"))
        .collect()
    )
    range_filter = _any_of(
        [col("object_key").between(min_key, max_key) for _, min_key, max_key in bounds]
    )
    return keys.select("object_key").join(objects.filter(range_filter), "object_key")


def read_object_lines(objects: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Explode objects into one row per line, with a zero-based ``line_no`` and the ``line_text``.

    Each row also includes the object's ``object_key``, ``stored_bytes`` and ``text_bytes``. Keys ending
    in ``.gz`` are read as gzip. An object with any corrupt gzip or invalid UTF-8 has a null ``text_bytes`` and,
    like an empty object, yields a single blank line, so every object appears in the output.
    """
    # Decompression is limited to one task per object. Repartition to parallelize the far more expensive parsing.
    blocks = repartition_for_fanout(
        read_text_blocks(objects, block_bytes), "object_key", "first_line"
    )
    return blocks.select("*", posexplode(split("text", "\n"))).selectExpr(
        "object_key",
        "stored_bytes",
        "text_bytes",
        "first_line + pos AS line_no",
        "col AS line_text",
    )


def extract_notified_keys(notifications: DataFrame) -> DataFrame:
    """Return the ``notice_id`` and URL-decoded ``object_key`` of each referenced object, including duplicates."""
    encoded_keys = notifications.select(
        "notice_id", explode("object_keys").alias("encoded")
    )
    return encoded_keys.select(
        "notice_id", url_decode_key("encoded").alias("object_key")
    ).dropna(subset="object_key")


def read_text_blocks(
    objects: DataFrame, block_bytes: int = BLOCK_BYTES, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each object into line-aligned text blocks, so a task buffers only about one block at a time.

    Spark has no gzip decompression function, and its text reader cannot report which file is corrupt, strips byte order
    marks and treats a lone carriage return as a line ending. Columns listed in ``keep`` are passed through to each block.
    """

    # Nested so that these functions are pickled by value and executors do not need to import this package.
    def read_chunks(key: str, file_bytes: bytes) -> Iterator[tuple[int, str]]:
        with (
            gzip.open(io.BytesIO(file_bytes))
            if key.endswith(".gz")
            else io.BytesIO(file_bytes)
        ) as file:
            while block := file.read(block_bytes) + file.readline():
                yield len(block), block.decode().replace("\r\n", "\n").removesuffix(
                    "\n"
                )

    def decode_object(
        key: str, file_bytes: bytes
    ) -> Iterator[tuple[int | None, int, str]]:
        block_count, text_bytes, text = 0, 0, ""
        try:
            for size, text in read_chunks(key, file_bytes):
                block_count, text_bytes = block_count + 1, text_bytes + size
        except (OSError, EOFError, zlib.error, UnicodeDecodeError):
            block_count, text_bytes, text = 0, None, ""
        if block_count <= 1:
            yield text_bytes, 0, text
            return
        # A multi-block object is only known to be valid once fully read, so emit its blocks in a second pass.
        first_line = 0
        for _, text in read_chunks(key, file_bytes):
            yield text_bytes, first_line, text
            first_line += text.count("\n") + 1

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numeric_fields = dict.fromkeys(
            ("stored_bytes", "text_bytes", "first_line"), pa.int64()
        )
        for batch in batches:
            passthrough_fields = {name: batch[name].type for name in keep}
            row_type = pa.struct(
                {
                    "object_key": pa.string(),
                    **numeric_fields,
                    "text": pa.string(),
                    **passthrough_fields,
                }
            )
            rows, buffered_size = [], 0
            for key, file_bytes, *passthrough_values in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                for text_bytes, first_line, text in decode_object(key, file_bytes):
                    rows.append(
                        (
                            key,
                            len(file_bytes),
                            text_bytes,
                            first_line,
                            text,
                            *passthrough_values,
                        )
                    )
                    if (
                        buffered_size := buffered_size + len(key) + len(text)
                    ) >= block_bytes:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_size = [], 0
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    schema = ", ".join(
        [
            _BLOCK_SCHEMA,
            *(
                f"{name} {objects.schema[name].dataType.simpleString()}"
                for name in keep
            ),
        ]
    )
    return objects.select("object_key", "file_bytes", *keep).mapInArrow(
        decode_batches, schema
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree, since a linear chain over years of dates is too deep for the planner."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
