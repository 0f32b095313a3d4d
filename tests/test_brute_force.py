"""Check exact plans that have no SQL definition against plain-Python reference implementations."""

from collections import defaultdict

import pytest

from shoptrail.plans.catalogue import PLANS
from tests import brute_force
from tests.compare import assert_same_rows, read_input_records, to_records

INPUTS = {
    "file_error_rate": ["raw_files"],
    "raw_file_dates": ["raw_files"],
    "file_transform": ["raw_files", "file_notices"],
    "redrive_missed_files": ["raw_files", "file_notices", "transform_runs"],
    "linked_users": ["shop_events"],
    "page_importance": ["shop_events"],
    "page_purchase_chance": ["shop_events"],
}


@pytest.mark.parametrize("name", INPUTS)
def test_plan_matches_brute_force(spark, data_dir, name):
    expected = getattr(brute_force, name)(
        *(read_input_records(data_dir, table) for table in INPUTS[name])
    )
    assert_same_rows(PLANS[name](spark, data_dir), expected)


def test_raw_zone_stats_match_input_lines(spark, data_dir):
    line_sizes_by_date = defaultdict(list)
    for line in read_input_records(data_dir, "raw_lines"):
        line_sizes_by_date[f"{line['arrived_at']:%Y%m%d}"].append(
            len(line["line_text"].encode()) + 1
        )

    partitions = to_records(PLANS["deliver_raw_zone"](spark, data_dir))

    actual = {
        row["year"] + row["month"] + row["day"]: (row["line_count"], row["text_bytes"])
        for row in partitions
    }
    assert actual == {
        date: (len(sizes), sum(sizes)) for date, sizes in line_sizes_by_date.items()
    }
    assert all(row["file_count"] >= 1 for row in partitions)


def test_compaction_leaves_one_file_per_date(spark, data_dir):
    events_by_date = defaultdict(list)
    for event in read_input_records(data_dir, "shop_events"):
        if event["event_timestamp"]:
            events_by_date[event["event_timestamp"].date()].append(event)

    partitions = to_records(PLANS["compact_partitions"](spark, data_dir))

    assert all(row.pop("files_before") >= row["arrival_dates"] for row in partitions)
    assert_same_rows(
        partitions,
        (
            {
                "event_date": date,
                "row_count": len(events),
                "distinct_ids": len({event["event_id"] for event in events} - {None}),
                "arrival_dates": len({event["arrived_at"].date() for event in events}),
                "files_after": 1,
            }
            for date, events in events_by_date.items()
        ),
    )
