"""Navigation analytics: page transitions, PageRank and purchase probability per page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, unix_micros, when

from shoptrail.analytics.sessions import page_events
from shoptrail.functions.events import is_event_type
from shoptrail.functions.instants import SECOND, micros_between
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.operators.graph import propagate_values
from shoptrail.operators.hot_keys import salted_join, with_group_aggregate
from shoptrail.operators.ordered import (
    running_min,
    with_next_step,
    with_running_aggregates,
)
from shoptrail.schema import PURCHASE
from shoptrail.sources.scratch import materialize

# Page names are never empty, so the empty string can safely identify a graph's single virtual node.
_NULL_PAGE_SENTINEL = ""


def page_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, share of outgoing transitions and mean duration of each transition between distinct pages."""
    transitions = (
        with_next_step(page_events(events), "session_id", "page")
        .filter(col("next_page") != col("page"))
        .groupBy(col("page").alias("from_page"), col("next_page").alias("to_page"))
        .agg(
            count("*").alias("moves"),
            (avg(micros_between("event_timestamp", "next_timestamp")) / SECOND).alias(
                "avg_seconds"
            ),
        )
    )
    return with_group_aggregate(
        transitions, ["from_page"], "moves_out", F.sum, "moves", salt_by="to_page"
    ).select(
        "from_page",
        "to_page",
        "moves",
        (col("moves") / col("moves_out")).alias("move_share"),
        "avg_seconds",
    )


def page_importance(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the page transition graph, weighting edges by transition count.

    Dangling pages (those with no outgoing edges) distribute their rank across all pages. A virtual node mirrors
    their incoming edges and so always holds their total rank, which avoids a global sum in each iteration.
    """
    transitions = materialize(_count_transitions(page_events(events)), "steps")
    is_page_change = col("target") != col("source")
    outgoing_count = when(is_page_change, col("steps"))
    null_count = lit(None).cast("long")
    endpoints = transitions.select(
        col("source").alias("page"),
        null_count.alias("arrived"),
        outgoing_count.alias("left"),
    ).union(transitions.filter(is_page_change).select("target", "steps", null_count))
    pages = materialize(
        endpoints.groupBy("page").agg(
            sum_or_zero("arrived").alias("moves_in"),
            sum_or_zero("left").alias("moves_out"),
        ),
        "pages",
    )
    page_count = max(pages.count(), 1)

    virtual_node = lit(_NULL_PAGE_SENTINEL)
    dangling_pages = pages.filter(col("moves_out") == 0)
    page_edges = (
        salted_join(
            transitions.filter(is_page_change),
            pages.withColumnRenamed("page", "source"),
            ["source"],
            salt_by="target",
        )
        .select(
            "source",
            "target",
            (col("steps") / col("moves_out") * damping).alias("weight"),
        )
        .union(pages.select(virtual_node, "page", lit(damping / page_count)))
    )
    virtual_node_edges = (
        salted_join(
            page_edges,
            dangling_pages.select(col("page").alias("target")),
            ["target"],
            "semi",
            salt_by="source",
        )
        .groupBy("source")
        .agg(virtual_node.alias("target"), F.sum("weight").alias("weight"))
    )
    nodes = (
        pages.select(col("page").alias("node"), lit(1 / page_count).alias("value"))
        .union(dangling_pages.agg(virtual_node, count("*") / page_count))
        .withColumn("base", col("value") * (1 - damping))
    )
    ranks = propagate_values(
        nodes, page_edges.unionByName(virtual_node_edges), iterations
    )
    return pages.join(ranks.toDF("page", "importance"), "page")


def page_purchase_chance(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each page's probability of leading to a purchase within ``iterations`` steps.

    The observed transitions form a Markov chain. Each session is truncated at its first purchase, which is
    modeled as a transition to an absorbing node with a fixed value of 1.
    """
    is_purchase_event = is_event_type(PURCHASE)
    visits = page_events(events).select(
        "session_id",
        "event_timestamp",
        when(is_purchase_event, _NULL_PAGE_SENTINEL)
        .otherwise(col("page"))
        .alias("page"),
    )
    event_time = col("event_timestamp")
    is_purchase = col("page") == _NULL_PAGE_SENTINEL
    first_purchase = {"bought_at": running_min(when(is_purchase, event_time))}
    timeline = with_running_aggregates(
        visits.distinct(),
        ["session_id"],
        unix_micros(event_time),
        first_purchase,
        inclusive=True,
    )
    truncated_sessions = timeline.filter(
        col("bought_at").isNull() | (is_purchase & (event_time == col("bought_at")))
    )
    transitions = materialize(
        _count_transitions(truncated_sessions).filter(
            col("source") != _NULL_PAGE_SENTINEL
        ),
        "steps",
    )
    pages = materialize(
        transitions.groupBy("source").agg(F.sum("steps").alias("step_count")), "pages"
    )

    outgoing = salted_join(
        transitions.filter(col("target").isNotNull()),
        pages,
        ["source"],
        salt_by="target",
    )
    edges = outgoing.selectExpr(
        "target AS source", "source AS target", "steps / step_count AS weight"
    )
    purchase_node = events.sparkSession.range(1, numPartitions=1).select(
        lit(_NULL_PAGE_SENTINEL), lit(1.0), lit(1.0)
    )
    nodes = pages.selectExpr("source AS node", "0D AS value", "0D AS base").union(
        purchase_node
    )
    probabilities = propagate_values(nodes, edges, iterations)
    return pages.toDF("page", "step_count").join(
        probabilities.toDF("page", "purchase_chance"), "page"
    )


def _count_transitions(visits: DataFrame) -> DataFrame:
    """Count transitions (``steps``) per ``source`` and ``target`` page. A null ``target`` marks the end of a session."""
    return (
        with_next_step(visits, "session_id", "page")
        .groupBy(col("page").alias("source"), col("next_page").alias("target"))
        .agg(count("*").alias("steps"))
    )
