"""Test that sketch estimates stay within their error bounds of the exact results."""

import datetime as dt
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import col, when

from shoptrail.analytics import sketches
from shoptrail.plans import estimates
from tests.compare import read_input_records, get_physical_plan, to_records


def is_within_tolerance(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def test_unique_users(spark, data_dir):
    users_by_group = defaultdict(list)
    for event in read_input_records(data_dir, "shop_events"):
        event["hour"] = event["event_timestamp"] and f"{event['event_timestamp']:%H}"
        for dimension in ("device_type", "browser", "country", "hour"):
            users_by_group[dimension, event[dimension]].append(event["user_id"])

    rows = to_records(estimates.approx_unique_users(spark, data_dir))

    assert len(rows) == len(users_by_group)
    for row in rows:
        users = users_by_group[row["dimension"], row["dimension_value"]]
        distinct_count = len(set(users) - {None})
        assert row["event_count"] == len(users)
        assert is_within_tolerance(row["approx_users"], distinct_count) and bool(
            row["approx_users"]
        ) == bool(distinct_count)


def test_rollup_of_daily_sketches(spark, data_dir):
    events = [
        row
        for row in read_input_records(data_dir, "shop_events")
        if row["user_id"] and row["event_timestamp"]
    ]
    date_user_pairs = {
        (row["event_timestamp"].date(), row["user_id"]) for row in events
    }
    first_date = min((date for date, _ in date_user_pairs), default=None)
    pairs_by_period = defaultdict(list)
    for date, user in date_user_pairs:
        week_start = date - dt.timedelta(days=date.weekday())
        for period in (
            ("day", date),
            ("week", week_start),
            ("month", date.replace(day=1)),
            ("all", first_date),
        ):
            pairs_by_period[period].append((date, user))

    rows = to_records(estimates.user_sketch_rollup(spark, data_dir))

    assert len(rows) == len(pairs_by_period)
    for row in rows:
        dates, users = map(
            set, zip(*pairs_by_period[row["grain"], row["period_start"]])
        )
        assert row["active_days"] == len(dates) and is_within_tolerance(
            row["approx_users"], len(users)
        )


def test_order_value_quantiles(spark, data_dir):
    values_by_category = defaultdict(list)
    for event in read_input_records(data_dir, "shop_events"):
        if (
            event["event_type"] == "purchase"
            and (event["product_price"] or 0) > 0
            and (event["quantity"] or 0) > 0
        ):
            values_by_category[event["product_category"]].append(
                event["product_price"] * event["quantity"]
            )

    rows = to_records(estimates.approx_order_value_quantiles(spark, data_dir))

    assert len(rows) == 3 * len(values_by_category)
    for row in rows:
        sorted_values = sorted(values_by_category[row["product_category"]])
        assert row["purchase_count"] == len(sorted_values)
        assert (
            bisect_left(sorted_values, row["order_value"])
            <= len(sorted_values) * (row["pct"] + 0.5) / 100
        )
        assert (
            bisect_right(sorted_values, row["order_value"])
            >= len(sorted_values) * (row["pct"] - 0.5) / 100
        )


def assert_heavy_hitters(
    rows: list[dict], column: str, values: list[str | None]
) -> None:
    counts = Counter(filter(None, values))
    total = counts.total()
    heavy_hitters = {
        row["hot_value"]: row for row in rows if row["column_name"] == column
    }
    assert {
        value for value, count in counts.items() if count * 200 >= total
    } <= heavy_hitters.keys()
    for value, row in heavy_hitters.items():
        assert row["total_rows"] == total
        assert counts[value] * 250 >= total
        assert abs(row["approx_count"] - counts[value]) * 1000 <= total


def test_heavy_hitters(spark, data_dir):
    events = read_input_records(data_dir, "shop_events")
    rows = to_records(estimates.approx_heavy_hitters(spark, data_dir))
    for column in sketches.HEAVY_HITTER_COLUMNS:
        assert_heavy_hitters(rows, column, [event[column] for event in events])


def test_heavy_hitter_at_threshold_is_found_in_high_cardinality_column(spark):
    id_col = col("id")
    value_col = (
        when(id_col % 200 == 0, "at")
        .when(id_col % 260 == 1, "below")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(200_000, numPartitions=3).select(value_col.alias("value"))
    rows = to_records(sketches.approx_heavy_hitters(df, ["value"]))
    assert_heavy_hitters(rows, "value", df.toArrow()["value"].to_pylist())
    assert [row["hot_value"] for row in rows] == ["at"]


def test_sketch_merge_retains_heavy_hitters_from_one_or_all_partitions(spark):
    id_col = col("id")
    value_col = (
        when(id_col % 200 == 0, "everywhere")
        .when(id_col < 3_100, "early é")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(600_000, numPartitions=40).select(value_col.alias("value"))
    rows = to_records(sketches.approx_heavy_hitters(df, ["value"]))
    assert_heavy_hitters(rows, "value", df.toArrow()["value"].to_pylist())
    assert {row["hot_value"] for row in rows} == {"everywhere", "early é"}


def test_heavy_hitters_plan_has_single_scan_and_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(estimates.approx_heavy_hitters(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Python|Arrow|SinglePartition", plan)


def test_audience_overlap(spark, data_dir):
    audiences = defaultdict(set)
    for event in read_input_records(data_dir, "shop_events"):
        if event["user_id"] and event["product_category"]:
            audiences[event["product_category"]].add(event["user_id"])

    rows = to_records(estimates.approx_audience_overlap(spark, data_dir))

    assert sorted((row["category_a"], row["category_b"]) for row in rows) == list(
        combinations(sorted(audiences), 2)
    )
    for row in rows:
        users_a = audiences[row["category_a"]]
        users_b = audiences[row["category_b"]]
        assert is_within_tolerance(row["approx_either"], len(users_a | users_b))
        assert is_within_tolerance(
            row["approx_both"], len(users_a & users_b), scale=len(users_a | users_b)
        )
        assert 0 <= row["approx_both"] <= row["approx_either"]


def test_audience_overlap_beyond_sketch_capacity(spark):
    def make_audience_df(category, start, end):
        return spark.range(start, end).selectExpr(
            "string(id) AS user_id", f"'{category}' AS product_category"
        )

    (row,) = to_records(
        sketches.approx_audience_overlap(
            make_audience_df("a", 0, 400_000).union(
                make_audience_df("b", 300_000, 600_000)
            )
        )
    )
    assert is_within_tolerance(row["approx_either"], 600_000) and is_within_tolerance(
        row["approx_both"], 100_000, scale=600_000
    )
