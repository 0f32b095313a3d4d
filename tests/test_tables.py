"""Tests that table writes are exactly-once, recover from a crash at any step and delete only their own files."""

import gzip
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from shoptrail.sources.raw_zone import land_lines, read_lines
from shoptrail.sources.results import save_result
from shoptrail.sources.scratch import materialize, spooled
from shoptrail.sources.tables import Table
from tests.awkward import TEXTS
from tests.builders import at, data_files, make_df, make_line_rows
from tests.compare import assert_same_rows
from tests.crashes import Crash, crash_at_move

SCHEMA = "name string, part string"


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table, simulating a separate job run."""
    return lambda: Table(spark, str(tmp_path / "a table"), SCHEMA, ["part"])


def rows(spark, **partition_by_name):
    return make_df(
        spark,
        SCHEMA,
        [
            {"name": name, "part": partition}
            for name, partition in partition_by_name.items()
        ],
    )


def collect_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_append_with_same_write_id_is_idempotent(spark, open_table):
    first_result = open_table().append(rows(spark, a="01", b=None), "batch-1")
    retry_result = open_table().append(rows(spark, c="02"), "batch-1")
    assert retry_result == first_result and first_result.rows == 2
    assert collect_sorted_rows(open_table()) == [("a", "01"), ("b", None)]


def test_upsert_can_empty_a_partition(spark, open_table):
    table = open_table()
    table.append(rows(spark, a="01", b="02"))
    table.upsert(
        rows(spark, a="01", c="02").withColumn("gone", col("name") == "a"),
        ["name"],
        deleted="gone",
    )
    assert collect_sorted_rows(table) == [("b", "02"), ("c", "02")]


@pytest.mark.parametrize("moves", range(6))
def test_interrupted_replace_is_atomic(spark, open_table, moves):
    open_table().append(rows(spark, a="01", b="02", c="03"))
    rows_before = collect_sorted_rows(open_table())
    rows_after = [("c", "03"), ("x", "01"), ("y", "04")]

    def replace_partitions():
        open_table().replace(
            rows(spark, x="01", y="04"), ["part=01", "part=02", "part=04"], "swap"
        )

    with crash_at_move(moves), pytest.raises(Crash):
        replace_partitions()
    assert collect_sorted_rows(open_table()) == (rows_after if moves else rows_before)
    replace_partitions()
    assert collect_sorted_rows(open_table()) == rows_after


def test_replace_deletes_only_files_from_same_writer(spark, open_table, tmp_path):
    open_table().append(rows(spark, earlier_run="01"))
    (previous_run_bytes,) = data_files(tmp_path).values()
    table = open_table()
    table.replace(rows(spark, first="01"))
    table.replace(rows(spark, second="01"))

    archived_contents = [
        path.read_bytes() for path in tmp_path.rglob("replaced/**/*.parquet")
    ]
    assert archived_contents == [previous_run_bytes]
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_materialize_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    stub_df = SimpleNamespace(
        sparkSession=SimpleNamespace(sparkContext=stub_context, conf={})
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize(stub_df, "test")


def test_spooled_files_are_deleted_on_context_exit(spark):
    with spooled(spark.range(3), "test") as df:
        files = [Path(file.removeprefix("file:")) for file in df.inputFiles()]
        assert df.count() == 3 and all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_save_result_round_trips_and_overwrites_previous_result(
    spark, tmp_path, file_format
):
    texts = [text for text in TEXTS if file_format == "parquet" or text != "\\N"]
    records = [
        {"text": text, "at": at(microseconds=1), "amount": 0.1 + 0.2} for text in texts
    ]
    save_result(spark.range(5), str(tmp_path), file_format)
    saved_df = save_result(
        make_df(spark, "text string, at timestamp, amount double", records),
        str(tmp_path),
        file_format,
    )
    assert_same_rows(saved_df, records)


def test_save_result_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="folder of its own"):
        save_result(spark.range(5), str(tmp_path))
    assert data_files(tmp_path) == {"notes.txt": b"keep"}


def test_raw_files_respect_size_limit_and_preserve_all_lines(spark, tmp_path):
    texts = ["é" * (number % 40) for number in range(2000)] + [
        "x" * 900,
        "y" * 5000,
        "",
        "",
    ]
    lines = make_line_rows(texts) + make_line_rows(
        [""], arrived_at=at(microseconds=-1), first_id=9000
    )

    write_result = land_lines(
        make_df(spark, "raw_lines", lines), str(tmp_path), max_file_bytes=2000
    )

    files = {
        name: gzip.decompress(compressed)
        for name, compressed in data_files(tmp_path).items()
    }
    assert all(
        name.endswith(".gz") and text.endswith(b"\n") for name, text in files.items()
    )
    assert all(len(text) <= 2000 or text.count(b"\n") == 1 for text in files.values())
    assert write_result.partitions == [
        "year=2025/month=12/day=31",
        "year=2026/month=01/day=01",
    ]
    assert (
        write_result.rows
        == sum(text.count(b"\n") for text in files.values())
        == len(lines)
    )
    assert Counter(
        row.line_text for row in read_lines(spark, str(tmp_path)).collect()
    ) == Counter([*texts, ""])
