"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and crashes."""

import gzip
import random
import threading
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.cli.commands import LIVE_TABLES
from shoptrail.plans import streams
from shoptrail.plans.catalogue import PLANS
from shoptrail.plans.definitions import load_sql_definitions
from shoptrail.sources.inputs import INPUT_SCHEMAS
from shoptrail.sources.objects import fetch_from_folder, fetch_from_table
from shoptrail.sources.tables import Table
from shoptrail.streaming import carts, dedup, delivery, files, visits
from shoptrail.streaming.replay import replay
from shoptrail.streaming.runtime import Schedule, read_arrival_stream
from tests.builders import (
    make_arrow_table,
    at,
    data_files,
    event,
    event_id,
    event_json,
    make_df,
    make_line_rows,
)
from tests.compare import assert_same_rows, to_records, run_sql
from tests.crashes import Crash, crash_at_move, is_journal_step

STREAMING_JOB_NAMES = [
    name for name, plan in PLANS.items() if plan.__module__ == streams.__name__
]


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes a new input file and runs a streaming job until it catches up."""
    file_ids = count()

    def run(job, source, rows):
        (tmp_path / "in").mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[source], rows),
            tmp_path / f"in/{next(file_ids)}.parquet",
        )
        stream_df = read_arrival_stream(
            spark, str(tmp_path / "in"), INPUT_SCHEMAS[source]
        )
        job(
            stream_df, Schedule(str(tmp_path / "checkpoint"), catch_up=True)
        ).awaitTermination()

    return run


@pytest.mark.parametrize("name", STREAMING_JOB_NAMES)
def test_output_is_unaffected_by_batch_count_and_crashes(
    spark, awkward_dir, monkeypatch, name
):
    crash_points, crash_messages = count(), []

    def with_crash(job):
        def crash_and_restart(stream_df, config):
            # Crash each run one commit step later than the previous run, either at startup or during its batch.
            try:
                with crash_at_move(next(crash_points), is_journal_step):
                    job(stream_df, config).awaitTermination()
            except (Crash, StreamingQueryException) as error:
                crash_messages.append(str(error))
            return job(stream_df, config)

        return crash_and_restart

    sql = load_sql_definitions().get(name)
    expected = (
        run_sql(awkward_dir, sql)
        if sql
        else PLANS[name](spark, awkward_dir).drop("file_count")
    )
    monkeypatch.setattr(
        streams,
        "replay",
        lambda df, job, **options: replay(df, with_crash(job), parts=5, **options),
    )

    assert_same_rows(PLANS[name](spark, awkward_dir).drop("file_count"), expected)
    assert crash_messages and all(
        "stopped before moving" in message for message in crash_messages
    )


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_JOB_NAMES if name in load_sql_definitions()]
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_dir, monkeypatch, name
):
    def with_lost_commit(job):
        def drop_commit_and_restart(stream_df, config):
            job(stream_df, config).awaitTermination()
            # Delete the last entry in Spark's commit log to simulate a crash right after the batch's writes.
            commits_dir = Path(config.checkpoint.removeprefix("file:"), "commits")
            for file in list(
                commits_dir.glob(f"*{max(commits_dir.glob('[0-9]')).name}*")
            ):
                file.unlink()
            return job(stream_df, config)

        return drop_commit_and_restart

    monkeypatch.setattr(
        streams, "replay", lambda df, job: replay(df, with_lost_commit(job))
    )
    assert_same_rows(
        PLANS[name](spark, awkward_dir),
        run_sql(awkward_dir, load_sql_definitions()[name]),
    )


def test_delivery_flushes_on_trigger_interval(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines_df = read_arrival_stream(
        spark, str(tmp_path / "in"), INPUT_SCHEMAS["raw_lines"]
    )
    config = Schedule(str(tmp_path / "checkpoint"), interval_seconds=1)
    query = delivery.deliver_raw_zone(lines_df, config, str(tmp_path / "raw"))
    try:
        make_df(spark, "raw_lines", make_line_rows(["one"])).write.parquet(
            str(tmp_path / "in/first")
        )
        deadline = time.monotonic() + 60
        while not list(tmp_path.glob("raw/year=*")) and time.monotonic() < deadline:
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert list(map(gzip.decompress, data_files(tmp_path / "raw").values())) == [
        b"one\n"
    ]


def test_delivery_flushes_burst_before_interval_elapses(spark, tmp_path):
    def write_input_file(name, texts):
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS["raw_lines"], make_line_rows(texts)),
            tmp_path / name,
        )
        (tmp_path / name).rename(tmp_path / "in" / name)

    def wait_for_files(timeout_seconds, file_count):
        deadline = time.monotonic() + timeout_seconds
        while (
            len(list(tmp_path.glob("raw/year=*/*/*/*.gz"))) < file_count
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        return len(list(tmp_path.glob("raw/year=*/*/*/*.gz"))) >= file_count

    (tmp_path / "in").mkdir()
    write_input_file("first", ["one"])
    lines_df = read_arrival_stream(
        spark, str(tmp_path / "in"), INPUT_SCHEMAS["raw_lines"]
    )
    stop_event = threading.Event()
    config = Schedule(str(tmp_path / "checkpoint"), interval_seconds=3600)
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            delivery.deliver_when_due,
            lines_df,
            str(tmp_path / "in"),
            config,
            str(tmp_path / "raw"),
            stop_event,
        )
        try:
            assert wait_for_files(60, 1)
            write_input_file("trickle", ["two"])
            assert not wait_for_files(4, 2)
            write_input_file(
                "burst", [random.randbytes(100).hex() for _ in range(30_000)]
            )
            assert wait_for_files(60, 2)
        finally:
            stop_event.set()


def test_file_notification_prunes_partitions_and_row_groups_by_key_date(
    spark, tmp_path
):
    keys = [
        f"year=2026/month=01/day={day:02}/{name}.gz"
        for day in range(1, 10)
        for name in "ab"
    ]
    ledger = files.file_ledger(spark, str(tmp_path / "ledger"))
    processed_rows = [
        {"object_key": key, "key_date": at(days=index).date()}
        for index, key in enumerate(keys[::2])
    ]
    ledger.append(
        spark.createDataFrame(make_arrow_table(ledger.schema, processed_rows))
    )
    objects_table = make_arrow_table(
        INPUT_SCHEMAS["raw_files"],
        [{"object_key": key, "file_bytes": b"x" * 99} for key in keys],
    )
    pq.write_table(objects_table, tmp_path / "objects", row_group_size=2)
    # Deliberately corrupt the row groups for all but the first and last day, so reading any of them would fail.
    metadata = pq.read_metadata(tmp_path / "objects")
    start, end = (
        metadata.row_group(index).column(0).dictionary_page_offset for index in (1, 8)
    )
    with open(tmp_path / "objects", "r+b") as file:
        file.seek(start)
        file.write(b"\xff" * (end - start))

    notified_keys_df = make_df(
        spark,
        "object_key string",
        [{"object_key": key} for key in (keys[0], keys[1], keys[-1])],
    )
    new_keys_df = files.filter_unprocessed_keys(notified_keys_df, ledger)
    fetched_df = fetch_from_table(
        spark.read.parquet(str(tmp_path / "objects")), new_keys_df
    )
    assert {Path(file).parent.name for file in new_keys_df.inputFiles()} == {
        "key_date=2026-01-01",
        "key_date=2026-01-09",
    }
    assert sorted(row.object_key for row in fetched_df.collect()) == [keys[1], keys[-1]]


@pytest.mark.parametrize(
    "name", ["cart-conversion", "dedup", "open-carts", "products", "visits"]
)
def test_small_batch_writes_only_its_rows_without_reading_target_table(
    spark, feed, tmp_path, monkeypatch, name
):
    def make_add_to_cart_events(event_numbers):
        return [
            event(
                number, event_type="add_to_cart", event_timestamp=at(minutes=7 * number)
            )
            | dict.fromkeys(
                ("user_id", "session_id", "product_id"), f"key_{number % 20_000}"
            )
            for number in event_numbers
        ]

    job, source, open_table = LIVE_TABLES[name]
    job = partial(job, root=str(tmp_path / "out"))
    feed(job, source, make_add_to_cart_events(range(20_000)))
    files_before = set(tmp_path.glob("out/**/*.parquet"))

    with monkeypatch.context() as patched:
        patched.delattr(Table, "read")
        feed(job, source, make_add_to_cart_events(range(20_000, 20_200)))

    files_after = set(tmp_path.glob("out/**/*.parquet"))
    assert (
        files_before <= files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 200
    )
    updated_count = 200 if name in ("open-carts", "products") else 0
    assert (
        open_table(spark, str(tmp_path / "out")).read().count()
        == 20_200 - updated_count
    )


def test_notified_files_are_loaded_from_folder_exactly_once(
    spark, feed, entry, tmp_path
):
    # The corrupt content is synthetic test data.
    raw_dir = tmp_path / "raw zone"
    raw_dir.mkdir()
    text = f"{event_json(city=None)}\r\njunk\n{event_json(timestamp='')}"
    (raw_dir / "a b.gz").write_bytes(gzip.compress(text.encode()))
    (raw_dir / "broken.gz").write_bytes(b"not gzip")
    (raw_dir / "empty.gz").write_bytes(b"")
    (tmp_path / "outside.json").write_text(event_json())
    paths = {
        "table_path": str(tmp_path / "events"),
        "ledger_path": str(tmp_path / "ledger"),
    }
    job = partial(
        files.file_transform,
        fetch=partial(fetch_from_folder, str(raw_dir)),
        entry=entry,
        **paths,
    )
    keys = [
        "a+b.gz",
        "a%20b.gz",
        "broken.gz",
        "empty.gz",
        "missing.gz",
        "../outside.json",
    ]

    for notice_id in (1, 2):
        feed(
            job,
            "file_notices",
            [{"notice_id": notice_id, "sent_at": at(), "object_keys": keys}],
        )

    assert [row.city for row in entry.read().collect()] == [""]
    assert sorted(
        map(tuple, files.file_ledger(spark, paths["ledger_path"]).read().collect())
    ) == [
        ("a b.gz", True, 1, 1, 1, None),
        ("broken.gz", False, 0, 0, 0, None),
        ("empty.gz", True, 0, 0, 0, None),
    ]


def test_dedup_evicts_inactive_ids_and_quarantines_invalid_rows(spark, feed, tmp_path):
    root = str(tmp_path / "out")
    job = partial(dedup.stream_dedup, root=root)
    feed(job, "shop_events", [event(1), event(2), event(event_id="")])
    feed(job, "shop_events", [event(2, arrived_at=at(hours=24))])
    feed(job, "shop_events", [event(2, arrived_at=at(hours=48))])

    state_df = spark.read.format("statestore").load(str(tmp_path / "checkpoint"))
    assert {row.key.event_id for row in state_df.collect()} == {event_id(2)}
    assert dedup.passed_table(spark, root).read().count() == 2
    assert [
        row.reason for row in spark.read.parquet(f"{root}/quarantine").collect()
    ] == ["no_event_id"]


def test_dedup_keeps_events_arriving_far_out_of_order(spark, feed, tmp_path):
    root = str(tmp_path / "out")
    for event_number, days in enumerate((30, 31, 0)):
        feed(
            partial(dedup.stream_dedup, root=root),
            "shop_events",
            [event(event_number, arrived_at=at(days=days))],
        )
    assert dedup.passed_table(spark, root).read().count() == 3


def test_duplicates_with_same_arrival_time_keep_earliest_event_time_across_batches(
    spark, feed, tmp_path
):
    root = str(tmp_path / "out")
    for minutes in (5, 2, 9):
        feed(
            partial(dedup.stream_dedup, root=root),
            "shop_events",
            [event(event_timestamp=at(minutes=minutes))],
        )
    assert [
        row["event_timestamp"]
        for row in to_records(dedup.passed_table(spark, root).read())
    ] == [at(minutes=2)]


def test_late_event_merges_two_visits_across_midnight(spark, feed, tmp_path):
    root = str(tmp_path / "out")
    job = partial(visits.stream_visits, root=root)
    table = visits.visits_table(spark, root)
    feed(
        job,
        "shop_events",
        [event(event_timestamp=at(minutes=minutes)) for minutes in (-30, 30)],
    )
    assert table.read().count() == 2
    feed(job, "shop_events", [event(arrived_at=at(days=20))])
    (visit,) = to_records(table.read())
    assert (visit["started_at"], visit["ended_at"], visit["event_count"]) == (
        at(minutes=-30),
        at(minutes=30),
        3,
    )


def test_cart_line_is_deleted_at_zero_units_and_restored_by_late_add(
    spark, feed, tmp_path
):
    root = str(tmp_path / "out")

    def apply_event_and_get_units(event_type, quantity, minutes):
        cart_event = event(
            event_type=event_type,
            quantity=quantity,
            event_timestamp=at(minutes=minutes),
        )
        feed(partial(carts.stream_open_carts, root=root), "shop_events", [cart_event])
        return [row.units for row in carts.carts_table(spark, root).read().collect()]

    assert apply_event_and_get_units("add_to_cart", 2, minutes=1) == [2]
    assert apply_event_and_get_units("remove_from_cart", 5, minutes=9) == []
    assert apply_event_and_get_units("add_to_cart", 4, minutes=3) == [1]


def test_carts_match_event_time_replay_regardless_of_arrival_order(
    spark, feed, tmp_path
):
    rng = random.Random(5)
    root = str(tmp_path / "out")
    event_types = ("add_to_cart", "remove_from_cart", "purchase")
    actions = [
        (
            f"user_{user}",
            at(minutes=rng.randrange(-120, 120, 20)),
            type_index,
            rng.randrange(1, 5),
        )
        for user in range(150)
        for type_index in rng.choices(range(3), (10, 9, 1), k=12)
    ]
    expected_units = Counter()
    for user, _, type_index, quantity in sorted(set(actions)):
        expected_units[user] = (
            expected_units[user] + quantity,
            max(expected_units[user] - quantity, 0),
            0,
        )[type_index]

    rng.shuffle(actions)
    for batch in (actions[:700], actions[500:1200], actions[1200:]):
        rows = [
            event(
                user_id=user,
                event_timestamp=timestamp,
                event_type=event_types[type_index],
                quantity=quantity,
            )
            for user, timestamp, type_index, quantity in batch
        ]
        feed(partial(carts.stream_open_carts, root=root), "shop_events", rows)

    assert (
        dict(carts.carts_table(spark, root).read().select("user_id", "units").collect())
        == +expected_units
    )
