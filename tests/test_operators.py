"""Tests that skew-aware operators return the same results as their naive equivalents."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    nullif,
    sort_array,
    try_element_at,
)

from shoptrail.operators.cooccurrence import count_cooccurrences
from shoptrail.operators.dedup import deduplicate_events, filter_new_rows
from shoptrail.operators.graph import connected_components, propagate_values
from shoptrail.operators.hot_keys import salted_join, with_group_aggregate
from shoptrail.operators.numbering import with_row_number
from shoptrail.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from shoptrail.operators.quantiles import values_at_ranks
from shoptrail.sources.inputs import shop_events
from shoptrail.sources.scratch import materialize
from tests.builders import make_df
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def numbers(spark):
    rng = random.Random(3)
    rows = [
        {
            "id": row_id,
            "key": rng.choice("aaabc"),
            "at": rng.randrange(-300, 300),
            "value": rng.choice(
                (None, 0, rng.randrange(-9, 9), rng.randrange(-(10**12), 10**12))
            ),
        }
        for row_id in range(900)
    ]
    return make_df(spark, "id long, key string, at long, value long", rows)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(numbers, inclusive, keys):
    aggregates = {
        "sum": running_sum("value"),
        "min": running_min("value"),
        "max": running_max("value"),
    }
    window = (
        Window.partitionBy(*keys)
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    assert_same_rows(
        with_running_aggregates(
            numbers, keys, col("at"), aggregates, inclusive=inclusive
        ),
        numbers.withColumns(
            {
                name: spec.aggregate("value").over(window)
                for name, spec in aggregates.items()
            }
        ),
    )


def test_group_aggregate_matches_window_function(numbers, no_broadcasts):
    assert_same_rows(
        with_group_aggregate(numbers, ["key"], "total", F.sum, "value", salt_by="id"),
        numbers.withColumn("total", F.sum("value").over(Window.partitionBy("key"))),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, numbers, no_broadcasts, how):
    df = numbers.withColumn("key", nullif("key", lit("c")))
    lookup_df = spark.sql("VALUES ('a', 1), ('a', 2), (NULL, 3) AS lookup(key, tag)")
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how, salt_by="id"),
        df.join(lookup_df, "key", how),
    )


def test_values_at_ranks_match_full_sort(numbers):
    def get_ranks(total):
        return {"first": lit(1), "hundredth": lit(100), "last": total}

    sorted_df = numbers.groupBy("key").agg(
        F.count("value").alias("total"), sort_array(collect_list("value")).alias("all")
    )
    expected_cols = {
        name: try_element_at("all", rank.cast("int"))
        for name, rank in get_ranks(col("total")).items()
    }
    assert_same_rows(
        values_at_ranks(numbers, ["key"], "value", get_ranks),
        sorted_df.withColumns(expected_cols).drop("all"),
    )


def test_row_numbers_are_consecutive_and_follow_sort_order(numbers):
    rows = (
        with_row_number(numbers, "number", "id", col("at") % 4)
        .orderBy("number")
        .collect()
    )
    sort_keys = [abs(row.at) % 4 * (1 if row.at > 0 else -1) for row in rows]
    assert [row.number for row in rows] == list(range(1, 901))
    assert sort_keys == sorted(sort_keys)


def test_counts_cooccurrences_in_groups_larger_than_tile_size(spark):
    groups = [range(60), range(20, 45), range(3), range(3), [7]]
    rows = [
        {"basket": basket_id, "item": item}
        for basket_id, items in enumerate(groups)
        for item in items
    ]
    result = count_cooccurrences(
        make_df(spark, "basket int, item int", rows), "basket", "item", tile_side=8
    ).collect()
    expected = Counter(pair for items in groups for pair in combinations(items, 2))
    assert sorted(map(tuple, result)) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(1000, 1400), 400)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50)), (500, 500)]
    components_df = connected_components(
        make_df(spark, "a int, b int", [{"a": a, "b": b} for a, b in edges])
    )
    expected = dict.fromkeys(range(1001, 1400), 1000) | dict.fromkeys(
        [*range(1, 50), 99], 0
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())


def test_sharding_high_degree_node_does_not_change_propagated_values(spark):
    nodes_df = spark.range(30).selectExpr(
        "id AS node", "double(id) AS value", "1D AS base"
    )
    edges_df = spark.range(1, 30).selectExpr(
        "stack(2, 0L, id, 0.03D, id, 0L, 0.5D) AS (source, target, weight)"
    )
    assert_same_rows(
        propagate_values(nodes_df, edges_df, 3, edges_per_shard=4),
        propagate_values(nodes_df, edges_df, 3),
    )


def test_duplicates_are_dropped_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(deduplicate_events(shop_events(spark, sample_dir)))
    assert "WindowGroupLimit" in plan.rpartition("Exchange")[2]


def test_small_batch_is_broadcast_to_filter_existing_ids_before_shuffle(
    spark, sample_dir
):
    existing_df = shop_events(spark, sample_dir)
    existing_id = existing_df.filter("event_id != ''").first().event_id
    batch_df = materialize(
        make_df(
            spark, "event_id string", [{"event_id": existing_id}, {"event_id": "new"}]
        ),
        "test",
    )

    assert (
        "BroadcastHashJoin"
        in get_physical_plan(filter_new_rows(batch_df, existing_df)).rpartition(
            "Exchange hashpartitioning"
        )[2]
    )
    assert [
        row.event_id for row in filter_new_rows(batch_df, existing_df).collect()
    ] == ["new"]
