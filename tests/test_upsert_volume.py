"""Tests that an upsert shuffles only incoming and replaced events, not unchanged rows."""

from collections import Counter

import pytest

from shoptrail.jobs.reprocess import reprocess_upsert
from shoptrail.operators import screen
from shoptrail.plans import loads
from shoptrail.plans.workspace import Workspace
from tests.builders import (
    at,
    event,
    event_id,
    event_json,
    make_df,
    make_line_rows,
    write_inputs,
)
from tests.shuffles import URL_BYTES, long_url, measure_shuffle_bytes

ROW_COUNT = 1_000


def test_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path, no_broadcasts):
    existing_events = [
        event(number, page_url=long_url(number)) for number in range(ROW_COUNT)
    ]
    input_dir = write_inputs(
        tmp_path,
        shop_events=existing_events,
        raw_lines=make_line_rows([event_json(1), event_json(ROW_COUNT)]),
    )
    result = []
    assert measure_shuffle_bytes(
        spark, lambda: result.extend(loads.reprocess_upsert(spark, input_dir).collect())
    ) < (ROW_COUNT * URL_BYTES / 20)
    assert result == [(at().date(), ROW_COUNT - 1, 1, 1, 25.0 * (ROW_COUNT + 1))]


@pytest.mark.parametrize("words", [1, 4])
def test_upsert_loses_no_rows_when_bloom_filter_is_saturated(
    spark, no_broadcasts, monkeypatch, words
):
    monkeypatch.setattr(screen, "WORDS", words)
    existing_events = [*map(event, range(200)), event(event_id=None)] * 2
    table = Workspace(spark, "upsert").store_events(
        make_df(spark, "shop_events", existing_events)
    )
    lines_df = make_df(
        spark,
        "raw_lines",
        make_line_rows(event_json(number, city="New") for number in range(100, 210)),
    )

    assert Counter(
        row.origin for row in reprocess_upsert(lines_df, table).collect()
    ) == {"updated": 100, "inserted": 10}
    unchanged_counts = {
        (key, "Port Town"): 2 for key in (None, *map(event_id, range(100)))
    }
    upserted_counts = {(event_id(number), "New"): 1 for number in range(100, 210)}
    assert (
        Counter(table.read().select("event_id", "city").collect())
        == unchanged_counts | upserted_counts
    )
