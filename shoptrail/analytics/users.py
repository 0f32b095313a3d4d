"""User analytics: visits, cohort retention, active users, RFM scores and identity resolution."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from shoptrail.functions.events import (
    is_event_type,
    order_value,
    revenue,
    has_timestamp_and_keys,
)
from shoptrail.functions.instants import week_start_date, utc_date
from shoptrail.functions.numbers import ceil_div, sum_or_zero
from shoptrail.functions.text import non_empty, null_if_empty
from shoptrail.operators.graph import connected_components
from shoptrail.operators.hot_keys import with_group_aggregate
from shoptrail.operators.ordered import with_span_number
from shoptrail.operators.quantiles import values_at_ranks
from shoptrail.operators.visits import VISIT_TIMEOUT, build_activity_spans
from shoptrail.schema import PURCHASE
from shoptrail.sources.scratch import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 30)
RFM_LEVELS = 5


def user_visits(events: DataFrame, gap: int = VISIT_TIMEOUT) -> DataFrame:
    """Sessionize each user's events into visits, split by inactivity over ``gap`` microseconds, not by session ID."""
    time_range_aggs = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    spans = build_activity_spans(
        events, gap, F.sum(revenue()).alias("revenue"), split_by=("session_id",)
    )
    spans = materialize(spans, "visit-pieces")
    time_buckets = with_span_number(
        spans.groupBy("user_id", "slot").agg(*time_range_aggs), ["user_id"], gap
    )
    return (
        spans.join(
            time_buckets.select("user_id", "slot", "span_no"), ["user_id", "slot"]
        )
        .groupBy("user_id", col("span_no").alias("visit_no"))
        .agg(
            *time_range_aggs,
            F.sum("event_count").alias("event_count"),
            count_distinct(null_if_empty("session_id")).alias("session_count"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by the week they were first seen."""
    user_weeks = (
        events.filter(has_timestamp_and_keys("user_id"))
        .select("user_id", week_start_date(utc_date("event_timestamp")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active users, and new users, for each day with events.

    On any date, a user is counted once, via their most recent active day. Each active day therefore covers
    the dates until the user's next one (``reach`` days, capped at the longest window). Users with the same
    active day and ``reach`` are pre-aggregated before the rows are exploded over those dates.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("active_on")
    user_days = events.filter(has_timestamp_and_keys("user_id")).select(
        "user_id", utc_date("event_timestamp").alias("active_on")
    )
    intervals = user_days.distinct().select(
        "active_on",
        least(
            datediff(lead("active_on").over(user_window), "active_on"),
            lit(max_window_days),
        ).alias("reach"),
        lag("active_on").over(user_window).isNull().alias("is_new"),
    )
    age_days = col("age")
    user_count = col("count")
    return (
        intervals.groupBy("active_on", "reach", "is_new")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("active_on", age_days).alias("event_date"))
        .agg(
            *(
                sum_or_zero(when(age_days < days, user_count)).alias(f"users_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ),
            sum_or_zero(when((age_days == 0) & col("is_new"), user_count)).alias(
                "new_users"
            ),
        )
        .filter(col("users_1d") > 0)
    )


def buyer_rfm_scores(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, based on the fraction of buyers ranked lower.

    A buyer outranks at least k/5 of all buyers if and only if they outrank the buyer at rank ``ceil(k * n / 5)``.
    Four quintile cutoffs per metric therefore determine every score, which avoids a global sort.
    """
    event_date = utc_date("event_timestamp")
    is_paid_purchase = (
        is_event_type(PURCHASE) & (col("product_price") > 0) & (col("quantity") > 0)
    )
    buyers = (
        events.filter(
            is_paid_purchase & has_timestamp_and_keys("user_id") & (event_date < as_of)
        )
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), F.max(event_date)).alias("recency_days"),
            count_distinct(event_date).alias("purchase_days"),
            F.sum(F.round(order_value() * 100).cast("long")).alias("spend_cents"),
        )
    )
    buyers = materialize(buyers, "buyers")
    metrics = {
        "recency_score": -col("recency_days").cast("long"),
        "frequency_score": col("purchase_days"),
        "spend_score": col("spend_cents"),
    }
    cutoff_cols = [f"cut_{level}" for level in range(1, RFM_LEVELS)]
    cutoffs = values_at_ranks(
        buyers.select(posexplode(array(*metrics.values())).alias("measure", "merit")),
        ["measure"],
        "merit",
        lambda total: {
            name: ceil_div(total * level, RFM_LEVELS)
            for level, name in enumerate(cutoff_cols, start=1)
        },
    )
    cutoffs_by_metric = cutoffs.agg(
        map_from_entries(collect_list(struct("measure", array(*cutoff_cols))))
    ).scalar()

    def compute_score(metric_index: int, metric: Column) -> Column:
        return (
            size(F.filter(col("bars")[metric_index], lambda cutoff: metric > cutoff))
            + 1
        )

    scores = {
        name: compute_score(i, metric)
        for i, (name, metric) in enumerate(metrics.items())
    }
    return buyers.withColumn("bars", cutoffs_by_metric).withColumns(scores).drop("bars")


def linked_users(events: DataFrame) -> DataFrame:
    """Group user IDs connected by shared sessions, such as an anonymous ID and the ID it later logs in with."""
    user_sessions = (
        events.filter(non_empty("user_id")).select("user_id", "session_id").distinct()
    )
    valid_sessions = user_sessions.filter(non_empty("session_id"))
    # Link each user to the session's minimum user ID, so connecting a session takes only one edge per user.
    edges = with_group_aggregate(
        valid_sessions,
        ["session_id"],
        "first_user",
        F.min,
        "user_id",
        salt_by="user_id",
    )
    components = connected_components(edges.select("user_id", "first_user")).toDF(
        "user_id", "root"
    )
    user_groups = (
        user_sessions.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .select("user_id", coalesce("root", "user_id").alias("group_id"))
    )
    with_group_size = with_group_aggregate(
        user_groups, ["group_id"], "group_size", F.sum, lit(1), salt_by="user_id"
    )
    return with_group_size.select("user_id", "group_id", "group_size")
