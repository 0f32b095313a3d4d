"""Tests for alarm thresholds, partition freshness and single-scan analytics plans."""

import pytest

from shoptrail.analytics.run_logs import throttle_alarms
from shoptrail.analytics.sessions import top_session_paths
from shoptrail.analytics.storage import storage_size_alarm, table_last_updated
from shoptrail.plans.catalogue import PLANS
from shoptrail.plans.definitions import load_sql_definition
from shoptrail.sources import scratch
from shoptrail.sources.inputs import shop_events
from tests.builders import at, make_df
from tests.compare import assert_same_rows, get_physical_plan, to_records, run_sql


def test_throttle_alarm_fires_at_threshold_and_spans_midnight(spark):
    runs = [
        {"started_at": at(minutes=minute), "run_status": "throttled"}
        for minute in (-5, -1, 0, 4, 5, 10, 10)
    ]
    alarms = to_records(
        throttle_alarms(make_df(spark, "transform_runs", runs), threshold=2).orderBy(
            "alarm_start"
        )
    )
    assert [
        (row["alarm_start"], row["alarm_end"], row["throttles"]) for row in alarms
    ] == [
        (at(minutes=-5), at(minutes=5), 4),
        (at(minutes=10), at(minutes=15), 2),
    ]


def test_storage_alarm_fires_only_above_limit_and_reports_bytes_past_retention(spark):
    size_by_day = {0: 100, 8: 1}
    objects = [
        {"area": "results", "size_bytes": size, "modified_at": at(days=day)}
        for day, size in size_by_day.items()
    ]
    daily_df = storage_size_alarm(
        make_df(spark, "area string, size_bytes long, modified_at timestamp", objects),
        100,
    )
    actual = daily_df.orderBy("size_date").select("overdue_bytes", "alarm").collect()
    assert actual == [(0, False)] * 7 + [(100, False), (100, True)]


def test_partition_is_changed_only_by_files_modified_after_registration(spark):
    folders = [f"year=2026/month=1/day={day}" for day in (1, 2, 3, 4)]
    files = [
        {
            "object_key": f"transformed/{folder}/a",
            "size_bytes": size,
            "modified_at": at(microseconds=lag),
        }
        for folder, size, lag in zip(folders, (1, 1, 0, 1), (0, 1, 9, 0))
    ]
    partitions = [{"folder": folder, "registered_at": at()} for folder in folders[:3]]
    status_df = table_last_updated(
        make_df(spark, "stored_objects", files),
        make_df(spark, "catalog_partitions", partitions),
    )
    assert [
        (row["state"], row["table_updated_at"])
        for row in to_records(status_df.orderBy("partition_date"))
    ] == [
        (state, at(microseconds=1))
        for state in ("current", "changed", "empty", "unregistered")
    ]


def test_top_session_paths_are_independent_of_prefix_length(spark, awkward_dir):
    actual_df = top_session_paths(shop_events(spark, awkward_dir), head_chars=7)
    assert_same_rows(
        actual_df, run_sql(awkward_dir, load_sql_definition("top_session_paths"))
    )


@pytest.mark.parametrize(
    "name", ["late_events", "search_attribution", "session_summary", "user_visits"]
)
def test_events_are_scanned_once(spark, sample_dir, monkeypatch, name):
    plans, original_write = [], scratch._written

    def record_plan_and_write(df, folder):
        plans.append(get_physical_plan(df))
        return original_write(df, folder)

    monkeypatch.setattr(scratch, "_written", record_plan_and_write)
    plans.append(get_physical_plan(PLANS[name](spark, sample_dir)))
    assert sum(plan.count("shop_events.parquet") for plan in plans) == 1
