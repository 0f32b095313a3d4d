"""Search term metrics and search-to-purchase attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    struct,
    unix_micros,
    when,
)

from shoptrail.functions.events import is_event_type, revenue, has_timestamp_and_keys
from shoptrail.functions.instants import DAY
from shoptrail.functions.numbers import sum_or_zero
from shoptrail.functions.text import (
    non_empty,
    normalize_query,
    null_if_empty,
    extract_search_term,
)
from shoptrail.operators.ordered import running_max, with_running_aggregates
from shoptrail.schema import PURCHASE, SEARCH
from shoptrail.sources.lines import is_valid, parse_lines


def search_terms(lines: DataFrame) -> DataFrame:
    """Compute searches, distinct searchers and zero-result rate per term. Only raw lines retain the search fields."""
    zero_result_event_id = when(col("search_results_count") == 0, col("event_id"))
    return (
        parse_lines(lines)
        .filter(is_valid() & is_event_type(SEARCH))
        .withColumn("term", normalize_query("search_query"))
        .filter(non_empty("term"))
        .groupBy("term")
        .agg(
            count_distinct("event_id").alias("searches"),
            count_distinct(null_if_empty("user_id")).alias("searchers"),
            count_distinct(zero_result_event_id).alias("zero_result_searches"),
        )
        .withColumn("zero_result_rate", col("zero_result_searches") / col("searches"))
    )


def search_attribution(events: DataFrame, lookback: int = DAY) -> DataFrame:
    """Attribute each purchase to the user's latest search within ``lookback`` microseconds, or to a null term if none.

    This is an as-of join implemented by forward-filling the latest search per user, which avoids generating
    search-purchase pairs.
    """
    term = when(is_event_type(SEARCH), extract_search_term("page_url"))
    user_timeline = (
        events.filter(
            has_timestamp_and_keys("user_id") & is_event_type(SEARCH, PURCHASE)
        )
        .groupBy("user_id", unix_micros("event_timestamp").alias("at"))
        .agg(
            F.min(term).alias("term"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            F.sum(revenue()).alias("revenue"),
        )
    )
    event_micros = col("at")
    latest_search = {
        "search": running_max(when(col("term").isNotNull(), struct("at", "term")))
    }
    return (
        with_running_aggregates(
            user_timeline, ["user_id"], event_micros, latest_search, inclusive=True
        )
        .filter(col("purchases") > 0)
        .groupBy(
            when(event_micros - col("search.at") <= lookback, col("search.term")).alias(
                "term"
            )
        )
        .agg(
            F.sum("purchases").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
