"""Tests for listing raw objects and decoding them into lines at any size. All data and corruption are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shoptrail.sources.listings import list_folder
from shoptrail.sources.objects import read_object_lines
from tests.builders import at, make_df

LINES = [f"{number} é" * (number % 7) for number in range(2000)] + ["x" * 500]


def decoded(spark, key, file_bytes):
    objects_df = make_df(
        spark,
        "raw_files",
        [{"object_key": key, "delivered_at": at(), "file_bytes": file_bytes}],
    )
    return read_object_lines(objects_df, block_bytes=100)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("key", "pack"), [("lines.gz", gzip.compress), ("lines.json", bytes)]
)
def test_multi_block_object_preserves_line_order(spark, end, key, pack):
    content = end.join(LINES).encode()
    rows = decoded(spark, key, pack(content)).collect()
    assert sorted((row.line_no, row.line_text) for row in rows) == list(
        enumerate(LINES)
    )
    assert {row.text_bytes for row in rows} == {len(content)}


def test_corrupt_last_block_makes_whole_object_unreadable(spark):
    content = "\n".join(LINES).encode()
    for corrupt_bytes in (
        gzip.compress(content)[:-2],
        gzip.compress(content + b"\xff"),
    ):
        assert [
            (row.text_bytes, row.line_text)
            for row in decoded(spark, "lines.gz", corrupt_bytes).collect()
        ] == [(None, "")]


def test_large_object_lines_are_distributed_across_partitions(spark):
    lines_df = decoded(spark, "lines.gz", gzip.compress("\n".join(LINES).encode()))
    partition_counts_df = lines_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < len(LINES) / 4


def test_list_folder_returns_relative_keys_and_skips_hidden_files(spark, tmp_path):
    root = tmp_path / "raw zone"
    for name in ("day=01/a b+%.gz", "_journal/note", "top"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)
    listing_df = list_folder(spark, str(root)).select("object_key", "size_bytes")
    assert dict(listing_df.collect()) == {"day=01/a b+%.gz": 15, "top": 3}
