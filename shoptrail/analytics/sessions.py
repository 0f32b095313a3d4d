"""Session analytics: summaries, landing page bounce rates, event paths and cart abandonment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    left,
    lit,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.functions.events import is_event_type, revenue, has_timestamp_and_keys
from shoptrail.functions.instants import utc_date
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.functions.text import non_empty, null_if_empty, strip_query_and_fragment
from shoptrail.operators.hot_keys import salted_join
from shoptrail.operators.ordered import (
    running_sum,
    with_next_step,
    with_running_aggregates,
)
from shoptrail.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE, REMOVE_FROM_CART
from shoptrail.sources.scratch import materialize

# Length of the prefix used to prune candidate paths before building them in full. Does not affect the result.
PATH_PREFIX_CHARS = 200


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's time range, activity counts, revenue and entry and exit URLs, using only aggregation."""
    event_micros = unix_micros("event_timestamp")
    entry_url, exit_url = (
        F.min(when(non_empty("page_url"), struct(sort_key.alias("order"), "page_url")))[
            "page_url"
        ]
        for sort_key in (event_micros, -event_micros)
    )
    by_session = events.filter(has_timestamp_and_keys("session_id")).groupBy(
        "session_id"
    )
    return by_session.agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        count("*").alias("event_count"),
        count_distinct(null_if_empty("user_id")).alias("user_count"),
        count_distinct(
            when(is_event_type(PAGE_VIEW), null_if_empty("product_id"))
        ).alias("products_viewed"),
        count_if(is_event_type(PURCHASE)).alias("purchases"),
        sum_or_zero(revenue()).alias("revenue"),
        entry_url.alias("entry_url"),
        exit_url.alias("exit_url"),
    )


def page_events(events: DataFrame) -> DataFrame:
    """Add a normalized ``page`` column and keep the events that have a timestamp, session ID and page."""
    return events.withColumn("page", strip_query_and_fragment("page_url")).filter(
        has_timestamp_and_keys("session_id", "page")
    )


def landing_page_bounce(events: DataFrame) -> DataFrame:
    """Compute bounce and conversion rates per landing page. A bounce is a session with only one distinct page."""
    sessions = (
        page_events(events)
        .groupBy("session_id")
        .agg(
            F.min(struct("event_timestamp", "page"))["page"].alias("landing_page"),
            (F.min("page") == F.max("page")).alias("bounced"),
            F.max(is_event_type(PURCHASE)).alias("converted"),
        )
    )
    return (
        sessions.groupBy("landing_page")
        .agg(
            count("*").alias("sessions"),
            count_if("bounced").alias("bounces"),
            count_if("converted").alias("conversions"),
        )
        .withColumn("bounce_rate", col("bounces") / col("sessions"))
        .withColumn("conversion_rate", col("conversions") / col("sessions"))
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Count cart items per day as purchased, removed or abandoned after their last add-to-cart in the session."""
    event_types = {
        "added_at": ADD_TO_CART,
        "bought_at": PURCHASE,
        "removed_at": REMOVE_FROM_CART,
    }
    cart_items = (
        events.filter(
            has_timestamp_and_keys("session_id", "product_id")
            & is_event_type(*event_types.values())
        )
        .groupBy("session_id", "product_id")
        .agg(
            *(
                F.max(when(is_event_type(event_type), col("event_timestamp"))).alias(
                    name
                )
                for name, event_type in event_types.items()
            )
        )
        .filter(col("added_at").isNotNull())
    )
    outcome = (
        when(col("bought_at") >= col("added_at"), "purchased")
        .when(col("removed_at") >= col("added_at"), "removed")
        .otherwise("abandoned")
    )
    return (
        cart_items.groupBy(utc_date("added_at").alias("cart_date"))
        .agg(
            count("*").alias("cart_items"),
            *(
                count_if(outcome == name).alias(name)
                for name in ("purchased", "removed", "abandoned")
            ),
        )
        .withColumn("abandonment_rate", col("abandoned") / col("cart_items"))
    )


def top_session_paths(
    events: DataFrame, limit: int = 100, head_chars: int = PATH_PREFIX_CHARS
) -> DataFrame:
    """Return the most common event type sequences in a session, such as ``page_view>add_to_cart>purchase``.

    Consecutive events of the same type are collapsed, and paths are never truncated. Sessions are grouped by a
    128-bit path hash, computed by XORing per-entry hashes. A full path is built only if its count and prefix could
    place it in the top ``limit``, and then from a single representative session.
    """
    entries = materialize(_explode_path_entries(events), "path-entries")
    hash_parts = (bit_xor(xxhash64(lit(seed), "place", "entry")) for seed in range(2))
    prefix = left(_concat_path_entries(col("place") <= head_chars + 1), lit(head_chars))
    sessions = entries.groupBy("session_id").agg(
        array(*hash_parts).alias("digest"), prefix.alias("head")
    )
    paths = sessions.groupBy("digest", "head").agg(
        count("*").alias("sessions"), F.min("session_id").alias("example")
    )
    paths = materialize(paths, "paths")

    rank_key = struct(-col("sessions"), "head")
    cutoff = paths.orderBy(rank_key).limit(limit).agg(F.max(rank_key)).scalar()
    candidates = paths.filter(rank_key <= cutoff).selectExpr(
        "example AS session_id", "sessions"
    )
    sort_cols = (desc("sessions"), "event_path")
    return (
        salted_join(entries, candidates, ["session_id"], salt_by="place")
        .groupBy("session_id", "sessions")
        .agg(_concat_path_entries(lit(True)).alias("event_path"))
        .orderBy(*sort_cols)
        .limit(limit)
        .select(
            "event_path",
            row_number().over(Window.orderBy(*sort_cols)).alias("path_rank"),
            "sessions",
            (col("sessions") / paths.agg(F.sum("sessions")).scalar()).alias(
                "session_share"
            ),
        )
    )


def _explode_path_entries(events: DataFrame) -> DataFrame:
    """Return one row per session path ``entry`` with its 1-based ``place``. Event types are split on ``>``."""
    entries = (
        with_next_step(
            events.filter(has_timestamp_and_keys("session_id", "event_type")),
            "session_id",
            "event_type",
        )
        .filter(~col("event_type").eqNullSafe(col("next_event_type")))
        .select(
            "session_id",
            "event_timestamp",
            "event_type",
            posexplode(split("event_type", ">")),
        )
    )
    running_aggs = {"earlier": running_sum(lit(1))}
    with_offsets = with_running_aggregates(
        entries,
        ["session_id"],
        unix_micros("event_timestamp"),
        running_aggs,
        inclusive=False,
    )
    tie_rank = row_number().over(
        Window.partitionBy("session_id", "event_timestamp").orderBy("event_type", "pos")
    )
    position = zeroifnull("earlier") + tie_rank
    return with_offsets.select(
        "session_id", position.alias("place"), col("col").alias("entry")
    )


def _concat_path_entries(condition: Column) -> Column:
    return array_join(
        sort_array(collect_list(when(condition, struct("place", "entry"))))["entry"],
        ">",
    )
