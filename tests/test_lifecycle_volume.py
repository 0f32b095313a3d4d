"""Test that merges, compaction and distinct counts avoid unnecessary shuffling."""

import pytest
from pyspark.sql.functions import count, count_distinct

from shoptrail.jobs.compaction import compact
from shoptrail.jobs.incremental import insert_new_events
from shoptrail.operators import screen
from shoptrail.operators.distinct import count_distinct_ids
from shoptrail.operators.transform import enrich_events
from shoptrail.sources.tables import event_table
from tests.builders import at, data_files, event, event_json, make_df, make_line_rows
from tests.compare import assert_same_rows, to_records
from tests.shuffles import URL_BYTES, long_url, measure_shuffle_bytes

NUM_ROWS = 600


def test_merge_shuffles_existing_events_once(spark, tmp_path, no_broadcasts):
    table = event_table(spark, str(tmp_path))
    texts = (event_json(i, page_url=long_url(i)) for i in range(NUM_ROWS))
    lines_df = make_df(spark, "raw_lines", make_line_rows(texts))
    insert_new_events(lines_df, table)
    assert (
        measure_shuffle_bytes(spark, lambda: insert_new_events(lines_df, table))
        < 1.5 * NUM_ROWS * URL_BYTES
    )
    assert table.read().count() == NUM_ROWS


def test_compaction_uses_one_task_per_small_partition_without_shuffle(spark, tmp_path):
    table = event_table(spark, str(tmp_path))
    rows = [
        event(i, page_url=long_url(i), event_timestamp=at(days=i % 3))
        for i in range(NUM_ROWS)
    ]
    for _ in range(2):
        table.append(
            enrich_events(
                make_df(spark, "shop_events", [*rows, event(event_timestamp=None)])
            )
        )
    rows_before = to_records(table.read())

    assert (
        measure_shuffle_bytes(spark, lambda: compact(table)) < NUM_ROWS * URL_BYTES / 20
    )
    assert_same_rows(table.read(), rows_before)
    assert sorted(
        int(name.partition("/part-")[2][:5]) for name in data_files(tmp_path)
    ) == [0, 1, 2, 3]


@pytest.mark.parametrize("words", [1, 16, screen.WORDS])
def test_distinct_counts_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(screen, "WORDS", words)
    name_expr = "CASE WHEN id % 5 = 4 OR id % 97 = 0 THEN NULL WHEN id % 89 = 0 THEN '' ELSE string(id % 2500) END AS name"
    df = spark.range(3_000).selectExpr("nullif(id % 5, 0) AS day", name_expr)
    expected_df = df.groupBy("day").agg(
        count("*").alias("row_count"), count_distinct("name").alias("distinct_ids")
    )
    assert_same_rows(count_distinct_ids(df, ["day"], "name"), to_records(expected_df))


def test_distinct_count_avoids_shuffling_unique_ids(spark):
    df = spark.range(50_000).selectExpr(
        "id % 5 AS day", "sha2(string(id), 256) AS name"
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, df.groupBy("day").agg(count_distinct("name")).collect
    )
    assert (
        measure_shuffle_bytes(spark, count_distinct_ids(df, ["day"], "name").collect)
        < baseline_bytes / 3
    )
