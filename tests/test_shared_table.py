"""Tests that jobs run in sequence on one table keep IDs unique, keep reads consistent and respect retention.

All input lines, including their addresses and corruption, are synthetic.
"""

import datetime as dt
import gzip
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.jobs.batch_load import validated_load
from shoptrail.jobs.compaction import compact
from shoptrail.jobs.conform import conform
from shoptrail.jobs.crawl import crawl
from shoptrail.jobs.erasure import erase_from_raw_zone, erase_from_table
from shoptrail.jobs.incremental import insert_new_events
from shoptrail.jobs.quarantine import quarantine_lines, quarantine_table
from shoptrail.jobs.requeue import replay_quarantine
from shoptrail.jobs.retention import apply_partition_retention
from shoptrail.plans import loads
from shoptrail.sources.inputs import INPUT_SCHEMAS
from shoptrail.sources.lines import Correction
from shoptrail.sources.raw_zone import RawZone, land_lines
from shoptrail.sources.tables import event_table
from shoptrail.streaming.load import stream_load
from shoptrail.streaming.runtime import Schedule, read_arrival_stream
from tests.builders import (
    make_arrow_table,
    at,
    data_files,
    event_id,
    event_json,
    make_df,
    make_line_rows,
)
from tests.compare import to_records
from tests.crashes import Crash, crash_at_move


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table, simulating a separate job run."""
    return lambda: event_table(spark, str(tmp_path / "events"))


@pytest.fixture
def stream(spark, tmp_path, open_table, entry):
    """Return a function that writes a new file of raw lines and runs the streaming load until it catches up."""
    file_ids = count()
    (tmp_path / "in").mkdir()

    def run(rows):
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS["raw_lines"], rows),
            tmp_path / f"in/{next(file_ids)}.parquet",
        )
        stream_df = read_arrival_stream(
            spark, str(tmp_path / "in"), INPUT_SCHEMAS["raw_lines"]
        )
        config = Schedule(str(tmp_path / "checkpoint"), catch_up=True)
        stream_load(
            stream_df, config, open_table(), str(tmp_path / "quarantine"), entry
        ).awaitTermination()

    return run


def event_json_on_day(day):
    return event_json(day, timestamp=f"2026-01-0{day}T00:00:00Z")


def lines(spark, *texts):
    return make_df(spark, "raw_lines", make_line_rows(texts))


def test_table_stays_consistent_across_streaming_merge_compaction_retention_and_batch_load(
    spark, stream, open_table, entry, tmp_path
):
    def get_visible_ids():
        return sorted(
            int(row.event_id[-1]) for row in spark.table(entry.identifier).collect()
        )

    stream(make_line_rows([event_json_on_day(1), event_json_on_day(2)]))
    assert get_visible_ids() == [1, 2]
    insert_new_events(
        lines(spark, event_json_on_day(2), event_json_on_day(3), event_json(9)),
        open_table(),
    )
    entry.recover_partitions()
    assert get_visible_ids() == [1, 2, 3, 9]
    stream(
        make_line_rows(
            [event_json_on_day(3), event_json_on_day(4)], at(days=1), first_id=3
        )
    )
    assert get_visible_ids() == [1, 2, 3, 4, 9]
    compact(open_table())
    assert get_visible_ids() == [1, 2, 3, 4, 9]
    apply_partition_retention(entry, dt.date(2026, 1, 4), 1)
    assert get_visible_ids() == [3, 4]
    land_lines(
        lines(spark, event_json_on_day(1), event_json(8), event_json_on_day(5)),
        str(tmp_path / "raw"),
    )
    assert (
        validated_load(
            spark,
            str(tmp_path / "raw"),
            open_table().path,
            str(tmp_path / "bad"),
            entry,
        ).loaded
        == 2
    )
    assert get_visible_ids() == [3, 4, 5]
    stream(make_line_rows([event_json(7)], at(days=2), first_id=5))
    crawl(open_table().path, entry, from_scratch=True)
    assert get_visible_ids() == [3, 4, 5]


def test_duplicates_with_same_arrival_time_keep_lowest_line_id_across_batches(
    spark, stream, open_table, entry
):
    insert_new_events(lines(spark, event_json(2, city="merged")), open_table())
    for first_id, day in ((20, 3), (10, 2), (30, 4)):
        overrides = {
            "city": f"line {first_id}",
            "timestamp": f"2026-01-0{day}T00:00:00Z",
        }
        stream(
            make_line_rows(
                [event_json(1, **overrides), event_json(2, **overrides)],
                first_id=first_id,
            )
        )
    assert sorted(open_table().read().select("city", "day").collect()) == [
        ("line 10", "02"),
        ("merged", "01"),
    ]


def test_replayed_batch_skips_events_merged_since_crash(spark, stream, open_table):
    with crash_at_move(
        1, lambda target: target.endswith("pending.json")
    ), pytest.raises(StreamingQueryException):
        stream(make_line_rows([event_json(1), event_json(2)]))
    insert_new_events(lines(spark, event_json(1)), open_table())
    stream([])
    assert sorted(row.event_id for row in open_table().read().collect()) == [
        event_id(1),
        event_id(2),
    ]


@pytest.mark.parametrize("moves", [1, 2, 3, 4])
def test_interrupted_compaction_exposes_no_duplicates_and_fails_reads_until_rerun(
    spark, open_table, entry, moves
):
    for event_number in (1, 2):
        insert_new_events(lines(spark, event_json(event_number)), open_table())
    crawl(open_table().path, entry)
    with crash_at_move(moves), pytest.raises(Crash):
        compact(open_table())

    assert spark.table(entry.identifier).count() <= 2
    with pytest.raises(ValueError, match="unfinished"):
        entry.read(patience_seconds=0.3)
    compact(open_table())
    assert entry.read().count() == 2


def test_interrupted_quarantine_replay_can_be_retried_and_leaves_only_invalid_lines(
    spark, open_table, entry, tmp_path
):
    def run_replay():
        quarantine = quarantine_table(spark, str(tmp_path / "bad"))
        return replay_quarantine(
            quarantine,
            open_table(),
            entry,
            Correction("device_type", "phone", "mobile"),
        )

    lines_df = lines(
        spark,
        event_json(1, device_type="phone"),
        event_json(2, device_type="phone", quantity=0),
        "junk",
    )
    quarantine_lines(lines_df, quarantine_table(spark, str(tmp_path / "bad")))
    with crash_at_move(3), pytest.raises(Crash):
        run_replay()
    run_replay()
    assert sorted(run_replay().select("line_id", "errors").collect()) == [
        (2, ["V4"]),
        (3, ["CORRUPT"]),
    ]
    assert entry.read().select("event_id", "device_type").collect() == [
        (event_id(1), "mobile")
    ]


def test_erasure_removes_all_user_data_and_rewrites_only_affected_partitions(
    spark, open_table, tmp_path
):
    table = open_table()
    raw_zone = RawZone(spark, str(tmp_path / "raw"))
    retained_lines = [
        event_json(2),
        "",
        "cut gone_1 xa.b+c",
        "aXb+c",
        event_json(3, city="gone"),
    ]
    erased_lines = [
        event_json(1, user_id="gone"),
        event_json(user_id="gone", quantity=0),
        '{"user_id": "gone',
        "é a.b+c.",
    ]
    later_rows = make_line_rows([event_json_on_day(4)], at(days=3))
    lines_df = make_df(
        spark, "raw_lines", make_line_rows(retained_lines + erased_lines) + later_rows
    )
    raw_zone.land(lines_df)
    insert_new_events(lines_df, table)
    unaffected_files = {
        name: content
        for name, content in data_files(tmp_path).items()
        if "day=04" in name
    }
    users_df = make_df(
        spark,
        "user_id string",
        [{"user_id": name} for name in ("gone", "gone", "a.b+c", "absent")],
    )

    with crash_at_move(1), pytest.raises(Crash):
        erase_from_raw_zone(raw_zone, users_df)
    erase_from_raw_zone(raw_zone, users_df)
    assert erase_from_table(table, users_df) == ["year=2026/month=01/day=01"]

    raw_lines = (
        b"".join(gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.gz"))
        .decode()
        .splitlines()
    )
    rows = [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert (
        sorted(raw_lines) == sorted([*retained_lines, event_json_on_day(4)])
        and [row["user_id"] for row in rows] == ["user_7"] * 3
    )
    assert unaffected_files.items() <= data_files(tmp_path).items()
    assert (
        erase_from_table(table, users_df)
        == erase_from_raw_zone(raw_zone, users_df)
        == []
    )


def test_conform_reports_schema_drift_and_is_idempotent(
    spark, open_table, entry, tmp_path
):
    legacy_specs = {
        "year=2026/month=1/day=1": ("int", "int", 0),
        "year=2026/month=01/day=02": ("bigint", "string", "00"),
    }
    for folder, (quantity_type, hour_type, hour_value) in legacy_specs.items():
        (tmp_path / "old" / folder).mkdir(parents=True)
        rows = [
            {
                "event_timestamp": "2026-01-01T00:00:00.000001Z",
                "quantity": 0,
                "hour": hour_value,
            }
        ]
        schema = f"event_timestamp string, quantity {quantity_type}, hour {hour_type}"
        pq.write_table(
            make_arrow_table(schema, rows), tmp_path / "old" / folder / "a.parquet"
        )

    conform(str(tmp_path / "old"), open_table(), entry)
    drift_df = conform(str(tmp_path / "old"), open_table(), entry)

    assert sorted(row[:3] for row in drift_df.collect()) == [
        ("year=2026/month=01/day=02", "event_timestamp", "string"),
        ("year=2026/month=01/day=02", "quantity", "bigint"),
        ("year=2026/month=1/day=1", "event_timestamp", "string"),
        ("year=2026/month=1/day=1", "folder", "year=NNNN/month=N/day=N"),
        ("year=2026/month=1/day=1", "hour", "int"),
    ]
    expected_row = {
        "event_timestamp": at(microseconds=1),
        "quantity": 0,
        "hour": "00",
        "day": "01",
    }
    assert to_records(entry.read().select(*expected_row)) == [
        expected_row,
        expected_row,
    ]
