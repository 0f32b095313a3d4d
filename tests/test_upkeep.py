"""Tests for table maintenance: catalog registration, compaction, rebuilds, URL scrubbing, retention and publishing."""

import datetime as dt
import math
import os
from pathlib import Path

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shoptrail.jobs.compaction import compact
from shoptrail.jobs.crawl import crawl, partition_summary, repair_partitions
from shoptrail.jobs.publish import publish_reports, run_sql_report
from shoptrail.jobs.rebuild import rebuild_event_table
from shoptrail.jobs.retention import expire_objects, apply_partition_retention
from shoptrail.jobs.scrub import scrub_page_urls
from shoptrail.operators.transform import enrich_events
from shoptrail.schema import TABLE_COLUMNS, TABLE_SCHEMA
from shoptrail.sources.catalog import create_database, list_tables
from shoptrail.sources.inputs import raw_files, read_input, shop_events
from shoptrail.sources.tables import event_table
from tests.builders import at, data_files, event, make_df
from tests.compare import assert_same_rows, read_input_records, to_records
from tests.crashes import Crash, crash_at_move

TWO_DAY_EVENTS = [
    event(1),
    event(1),
    event(2, event_timestamp=at(days=1)),
    event(3, event_timestamp=None),
]


@pytest.fixture
def table(spark, tmp_path):
    events_table = event_table(spark, str(tmp_path / "events"))
    events_table.append(enrich_events(make_df(spark, "shop_events", TWO_DAY_EVENTS)))
    return events_table


def test_crawl_discovers_schema_and_partitions_without_modifying_files(
    spark, table, entry
):
    original_files = data_files(table.path)
    crawl(table.path, entry)
    summary = to_records(partition_summary(entry))
    for from_scratch in (False, True):
        crawl(table.path, entry, from_scratch=from_scratch)
        assert_same_rows(partition_summary(entry), summary)

    assert sorted(row["row_count"] for row in summary) == [1, 1, 2]
    assert entry.read().schema == TABLE_SCHEMA
    assert entry.read().filter("month = '01'").count() == 3
    assert list_tables(spark, entry.database) == ["events"]
    assert data_files(table.path) == original_files


def test_catalog_accepts_equivalent_paths_and_rejects_different_location(
    spark, entry, tmp_path
):
    table_dir = tmp_path / "événements 100%"
    event_table(spark, str(table_dir)).append(
        enrich_events(make_df(spark, "shop_events", TWO_DAY_EVENTS))
    )
    for path in (os.path.relpath(table_dir), f"{table_dir}/", f"file://{table_dir}"):
        crawl(path, entry)
        assert entry.read().count() == len(TWO_DAY_EVENTS)
    with pytest.raises(ValueError, match="stands for"):
        entry.register(str(tmp_path / "elsewhere"), TABLE_SCHEMA)


def test_repair_partitions_is_idempotent(table, entry):
    entry.define(table.path, table.schema)
    entry.add_partitions(["year=2026/month=01/day=01", "year=2026/month=1/day=2"])
    first_run, second_run = (
        sorted(row.outcome for row in repair_partitions(entry).collect())
        for _ in range(2)
    )
    assert first_run == ["added", "added", "kept", "stale"]
    assert second_run == ["kept", "kept", "kept", "stale"]


def test_define_rejects_column_type_change(table, entry):
    entry.define(table.path, table.schema)
    with pytest.raises(ValueError, match="quantity"):
        entry.define(table.path, StructType.fromDDL("quantity string"))


def test_crawl_does_not_drop_managed_table(spark, table, entry):
    create_database(spark, entry.database)
    spark.range(3).write.saveAsTable(entry.identifier)
    with pytest.raises(ValueError, match="not an external table"):
        crawl(table.path, entry, from_scratch=True)
    assert entry.read().count() == 3


def test_rebuild_swaps_table_only_on_success_and_is_idempotent(
    spark, table, entry, tmp_path
):
    def rebuild(dir_name):
        target_table = event_table(spark, str(tmp_path / dir_name))
        rebuild_event_table(
            entry.read(), target_table, str(tmp_path / f"{dir_name}-rejects"), entry
        )
        return to_records(entry.read())

    entry.register(table.path, table.schema)
    with crash_at_move(2), pytest.raises(Crash):
        rebuild("first")
    assert entry.read().count() == 4

    rebuilt_records = rebuild("first")
    assert len(rebuilt_records) == 2
    assert [
        row.reason
        for row in spark.read.parquet(str(tmp_path / "first-rejects")).collect()
    ] == ["no_timestamp"]
    assert_same_rows(rebuild("second"), rebuilt_records)
    assert table.read().count() == 4


def test_compaction_reaches_target_file_size_after_crash(spark, tmp_path, sample_dir):
    events_df = shop_events(spark, sample_dir).withColumn("event_timestamp", lit(at()))
    enriched_df = enrich_events(events_df, "arrived_at")
    event_table(spark, str(tmp_path)).append(enriched_df.repartition(12), arranged=True)
    target_bytes = math.ceil(sum(map(len, data_files(tmp_path).values())) / 3)

    with crash_at_move(6), pytest.raises(Crash):
        compact(event_table(spark, str(tmp_path)), target_bytes)
    compact(event_table(spark, str(tmp_path)), target_bytes)

    file_sizes = list(map(len, data_files(tmp_path).values()))
    assert len(file_sizes) == 3 and all(
        target_bytes / 2 < size < target_bytes * 1.2 for size in file_sizes
    )
    assert_same_rows(
        event_table(spark, str(tmp_path)).read(added_columns=True), enriched_df
    )


def test_scrub_modifies_only_page_url(spark, tmp_path, awkward_dir):
    events_df = enrich_events(shop_events(spark, awkward_dir))
    scrub_page_urls(events_df, str(tmp_path))
    scrubbed_df = event_table(spark, str(tmp_path)).read()
    assert_same_rows(scrubbed_df.drop("page_url"), events_df.drop("page_url"))
    assert scrubbed_df.filter("page_url RLIKE '@|192[.]0'").isEmpty()


def test_retention_deletes_expired_objects_only_from_working_copy(
    spark, tmp_path, sample_dir
):
    objects_df = raw_files(spark, sample_dir)
    listing_df = read_input(spark, sample_dir, "stored_objects")
    as_of = at(days=32)
    result, working_copy = expire_objects(
        objects_df, listing_df, as_of, str(tmp_path / "first")
    )

    unexpired_files = [
        file
        for file in read_input_records(sample_dir, "raw_files")
        if file["delivered_at"] >= at(days=2)
    ]
    directories = [
        path
        for path in Path(working_copy.path.removeprefix("file:")).rglob("*")
        if path.is_dir()
    ]
    assert sorted(data_files(working_copy.path).values()) == sorted(
        file["file_bytes"] for file in unexpired_files
    )
    assert all(any(directory.iterdir()) for directory in directories)
    assert (
        result.expired.count() + result.remaining.count()
        == objects_df.count() + listing_df.count()
    )

    remaining_dfs = (
        df.join(result.remaining, "object_key", "left_semi")
        for df in (objects_df, listing_df)
    )
    rerun_result, _ = expire_objects(*remaining_dfs, as_of, str(tmp_path / "second"))
    assert rerun_result.expired.isEmpty()


def test_retention_drops_expired_partitions_from_catalog_but_keeps_files(table, entry):
    def run_retention():
        return {
            row.partition_date: row.retired
            for row in apply_partition_retention(
                entry, dt.date(2026, 1, 9), 7
            ).collect()
        }

    entry.register(table.path, table.schema)
    original_files = data_files(table.path)

    assert run_retention() == {
        dt.date(2026, 1, 1): True,
        dt.date(2026, 1, 2): False,
        None: False,
    }
    assert entry.read().count() == 2
    assert run_retention() == {dt.date(2026, 1, 2): False, None: False}
    assert data_files(table.path) == original_files


def test_republishing_overwrites_report_results(spark, table, entry, tmp_path):
    def publish(*report_names):
        entry.register(table.path, table.schema)
        return publish_reports(
            entry, str(tmp_path / "results"), dt.date(2026, 1, 1), report_names
        )

    assert publish()["date_partition_lookup"].columns == list(TABLE_COLUMNS)
    assert len(list((tmp_path / "results").iterdir())) == 12
    table.append(enrich_events(make_df(spark, "shop_events", [event(9)])))
    assert {name: to_records(df) for name, df in publish("events_by_type").items()} == {
        "events_by_type": [{"event_type": "purchase", "event_count": 5}]
    }
    with pytest.raises(ValueError, match="unknown reports"):
        publish("weather")


def test_sql_report_allows_only_read_only_queries(table, entry, tmp_path):
    entry.register(table.path, table.schema)
    statement = "WITH days AS (SELECT day FROM events) SELECT DISTINCT day FROM days ORDER BY day DESC -- newest\n;"
    assert [
        row.day
        for row in run_sql_report(entry, statement, str(tmp_path / "out")).collect()
    ] == ["02", "01", None]
    for statement in (
        f"DROP TABLE {entry.identifier}",
        f"INSERT OVERWRITE {entry.identifier} SELECT * FROM events",
    ):
        with pytest.raises(ParseException):
            run_sql_report(entry, statement, str(tmp_path / "out"))
