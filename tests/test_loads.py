"""Test that batch loads account for every line, exclude PII, and are safe to rerun after a crash.

All input lines, including their addresses and corruption, are synthetic.
"""

import gzip
from collections import Counter

import pytest

from shoptrail.jobs.batch_load import LoadReport, batch_transform, validated_load
from shoptrail.jobs.end_to_end import raw_to_daily_revenue
from shoptrail.jobs.evolution import append_with_columns
from shoptrail.jobs.incremental import Bookmark, incremental_load
from shoptrail.jobs.quarantine import quarantine_lines, quarantine_table
from shoptrail.jobs.reprocess import reprocess_upsert
from shoptrail.operators.transform import enrich_events
from shoptrail.schema import SEARCH_COLUMNS, TABLE_COLUMNS
from shoptrail.sources.raw_zone import land_lines, compute_zone_stats
from shoptrail.sources.tables import event_table
from tests.brute_force import decode_file
from tests.builders import (
    at,
    data_files,
    event,
    event_id,
    event_json,
    make_df,
    make_line_rows,
)
from tests.compare import read_input_records, to_records
from tests.crashes import Crash, crash_at_move, is_journal_step

MIXED_LINES = make_line_rows(
    [
        event_json(1),
        event_json(1),
        event_json(2, timestamp="2026-01-02T10:00:00Z"),
        event_json(2, device_type="tv"),
        event_json(3, timestamp="yesterday"),
        "no answer from 192.0.2.17",
        "no answer from 192.0.2.17",
        " ",
    ]
)


@pytest.fixture
def paths(spark, tmp_path):
    raw_path, table_path, quarantine_path = (
        str(tmp_path / name) for name in ("raw", "events", "quarantine")
    )
    land_lines(make_df(spark, "raw_lines", MIXED_LINES), raw_path)
    return raw_path, table_path, quarantine_path


def create_event_table(spark, path, events):
    event_table(spark, str(path)).append(
        enrich_events(make_df(spark, "shop_events", events), "arrived_at")
    )
    return event_table(spark, str(path))


@pytest.mark.parametrize(
    ("load", "report", "days"),
    [
        (
            validated_load,
            LoadReport(received=8, blank=1, quarantined=4, duplicates=1, loaded=2),
            ["01", "02"],
        ),
        (
            batch_transform,
            LoadReport(received=8, blank=1, quarantined=3, duplicates=2, loaded=2),
            ["01", "01"],
        ),
    ],
)
def test_load_accounts_for_all_lines_and_is_idempotent(
    spark, paths, entry, tmp_path, load, report, days
):
    assert load(spark, *paths, entry) == report
    files_before = data_files(tmp_path)

    assert load(spark, *paths, entry).loaded == 0

    assert data_files(tmp_path) == files_before
    assert (
        sorted(row.day for row in entry.read().filter("month = '01'").collect()) == days
    )
    assert quarantine_table(spark, paths[2]).read().count() == report.quarantined
    assert all(
        name.startswith("year=2026/month=01/day=0") and ".snappy." in name
        for name in data_files(paths[1])
    )


def test_emails_and_ips_are_masked_in_table_and_quarantine(spark, paths):
    validated_load(spark, *paths)
    stored_text = str([spark.read.parquet(path).collect() for path in paths[1:]])
    assert "[ip]" in stored_text and "[email]" in stored_text
    assert "192.0.2" not in stored_text and "someone" not in stored_text


def test_subsequent_load_adds_only_new_records(spark, paths):
    validated_load(spark, *paths)
    land_lines(
        make_df(
            spark,
            "raw_lines",
            make_line_rows([event_json(1, city="Other"), event_json(9), "junk"]),
        ),
        paths[0],
    )
    assert validated_load(spark, *paths).loaded == 1
    assert quarantine_table(spark, paths[2]).read().count() == 5


@pytest.mark.parametrize("position", [0, 1])
def test_byte_order_mark_is_handled_consistently_on_any_line(spark, tmp_path, position):
    texts = [event_json(1)]
    texts.insert(position, "\ufeff" + event_json(2))
    raw_path, table_path, quarantine_path = (
        str(tmp_path / name) for name in ("raw", "events", "quarantine")
    )
    land_lines(make_df(spark, "raw_lines", make_line_rows(texts)).coalesce(1), raw_path)
    (written_bytes,) = map(gzip.decompress, data_files(raw_path).values())
    assert written_bytes.decode().splitlines() == texts and compute_zone_stats(
        spark, raw_path
    ).first().text_bytes == len(written_bytes)
    assert validated_load(spark, raw_path, table_path, quarantine_path) == LoadReport(
        2, 0, quarantined=1, duplicates=0, loaded=1
    )


def test_load_skips_and_quarantines_unreadable_files(spark, awkward_dir, tmp_path):
    (tmp_path / "raw").mkdir()
    files_by_name = {
        file["object_key"].rpartition("/")[2]: file
        for file in read_input_records(awkward_dir, "raw_files")
    }
    for name, file in files_by_name.items():
        (tmp_path / "raw" / name).write_bytes(file["file_bytes"])
    unreadable_names = sorted(
        name for name, file in files_by_name.items() if decode_file(file) is None
    )

    report = validated_load(
        spark, *(str(tmp_path / name) for name in ("raw", "events", "quarantine"))
    )

    quarantined_rows = (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .filter("errors = array('UNREADABLE')")
        .collect()
    )
    assert (
        sorted(row.source_file.rpartition("/")[2] for row in quarantined_rows)
        == unreadable_names
    )
    assert report.unreadable_files == len(unreadable_names) > 0 and report.loaded > 0


def test_quarantine_rerun_adds_only_new_lines(spark, tmp_path):
    for lines in (MIXED_LINES[:6], MIXED_LINES, MIXED_LINES):
        quarantine_lines(
            make_df(spark, "raw_lines", lines), quarantine_table(spark, str(tmp_path))
        )
    assert sorted(
        row.line_id for row in spark.read.parquet(str(tmp_path)).collect()
    ) == [4, 5, 6, 7]


@pytest.mark.parametrize("steps", [1, 2, 4, 7])
def test_end_to_end_pipeline_recovers_from_crash(spark, tmp_path, entry, steps):
    def run_pipeline():
        return to_records(
            raw_to_daily_revenue(
                make_df(spark, "raw_lines", MIXED_LINES), "first", str(tmp_path), entry
            )
        )

    with crash_at_move(steps, is_journal_step), pytest.raises(Crash):
        run_pipeline()
    assert [(row["day"], row["total_revenue"]) for row in run_pipeline()] == [
        ("02", 25.0),
        ("01", 25.0),
    ]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 4


def test_bookmark_advances_only_after_successful_write(spark, tmp_path):
    table = create_event_table(spark, tmp_path / "events", [event(1)])
    bookmark = Bookmark(spark, str(tmp_path / "mark"))
    lines = make_line_rows([event_json(1), event_json(2)]) + make_line_rows(
        [event_json(3)], at(days=1), first_id=3
    )

    def load(until=None):
        return incremental_load(
            make_df(spark, "raw_lines", lines), table, bookmark, until
        ).rows

    with crash_at_move(1), pytest.raises(Crash):
        load(until=at(days=1))
    assert bookmark.position() is None
    load(until=at(days=1))
    assert (table.read().count(), bookmark.position()) == (2, at(days=1))

    # The bookmark is inclusive: earlier lines are skipped, but lines at exactly its timestamp are read.
    lines += make_line_rows([event_json(4)], first_id=4)
    assert (load(), load()) == (1, 0)
    lines += make_line_rows([event_json(5)], at(days=1), first_id=0)
    assert load() == 1
    assert sorted(row.event_id for row in table.read().collect()) == [
        event_id(i) for i in (1, 2, 3, 5)
    ]


@pytest.mark.parametrize("moves", [0, 2, 4])
def test_upsert_rewrites_only_affected_partitions_and_recovers_from_crash(
    spark, tmp_path, moves
):
    duplicates = [
        event(1, event_timestamp=timestamp)
        for timestamp in (None, at(days=3), at(days=3))
    ]
    table = create_event_table(
        spark,
        tmp_path,
        [*duplicates, event(2), event(2), event(3, event_timestamp=at(days=9))],
    )
    unaffected_files = data_files(tmp_path / "year=2026/month=01/day=10")
    lines_df = make_df(
        spark, "raw_lines", make_line_rows([event_json(1, city="New"), event_json(4)])
    )

    with crash_at_move(moves), pytest.raises(Crash):
        reprocess_upsert(lines_df, table)
    reprocess_upsert(lines_df, event_table(spark, str(tmp_path)))

    rows = to_records(table.read(added_columns=True))
    assert Counter(
        (row["event_id"], row["day"], row["city"], row["arrived_at"]) for row in rows
    ) == {
        (event_id(1), "01", "New", None): 1,
        (event_id(2), "01", "Port Town", at()): 2,
        (event_id(3), "10", "Port Town", at()): 1,
        (event_id(4), "01", "Port Town", None): 1,
    }
    assert data_files(tmp_path / "year=2026/month=01/day=10") == unaffected_files


def test_adding_columns_creates_schema_version_without_rewriting_files(
    spark, tmp_path, entry
):
    table = event_table(spark, str(tmp_path))
    lines_df = make_df(
        spark,
        "raw_lines",
        make_line_rows([event_json(search_query="kettle", search_results_count=3)]),
    )
    append_with_columns(lines_df, table, entry, (), "old")
    old_files = data_files(tmp_path)
    for _ in range(2):
        append_with_columns(lines_df, table, entry, SEARCH_COLUMNS, "new")

    assert old_files.items() < data_files(tmp_path).items()
    assert Counter(map(tuple, entry.read().select(*SEARCH_COLUMNS).collect())) == {
        (None, None): 1,
        ("kettle", 3): 1,
    }
    versions = [set(schema.names) for schema in entry.schema_versions()]
    assert versions == [set(TABLE_COLUMNS), {*TABLE_COLUMNS, *SEARCH_COLUMNS}]


def test_schema_evolution_accepts_undeclared_fields_but_rejects_pii(
    spark, tmp_path, entry
):
    table = event_table(spark, str(tmp_path))
    lines_df = make_df(
        spark,
        "raw_lines",
        make_line_rows([event_json(app_version=7, campaign={"id": "spring"})]),
    )
    append_with_columns(lines_df, table, entry, ["app_version", "campaign"], "first")

    assert tuple(entry.read().select("app_version", "campaign").first()) == (
        "7",
        '{"id":"spring"}',
    )
    with pytest.raises(ValueError, match="email"):
        append_with_columns(lines_df, table, entry, ["email"], "second")
