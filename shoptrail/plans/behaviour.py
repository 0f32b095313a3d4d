"""Analyses of sessions, users, pages, products and revenue. See :mod:`shoptrail.analytics`."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import navigation, products, revenue, search, sessions, users
from shoptrail.plans.workspace import Workspace
from shoptrail.sources.inputs import read_lines_for_parsing, shop_events
from shoptrail.sources.results import save_result

SCORING_DATE = dt.date(2026, 2, 2)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's time span, activity, entry and exit pages, and revenue."""
    return sessions.session_summary(shop_events(spark, data_dir))


def landing_page_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounce rate and conversion rate of each landing page."""
    return sessions.landing_page_bounce(shop_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of cart items that were neither purchased nor removed within their session."""
    return sessions.cart_abandonment(shop_events(spark, data_dir))


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common event type sequences within a session."""
    return sessions.top_session_paths(shop_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and elapsed time of each page-to-page transition."""
    return navigation.page_transitions(shop_events(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return navigation.page_importance(shop_events(spark, data_dir))


def page_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visitor on each page goes on to purchase."""
    return navigation.page_purchase_chance(shop_events(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits using a 30-minute inactivity timeout."""
    return users.user_visits(shop_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for user cohorts defined by first-seen week."""
    return users.cohort_retention(shop_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, 7-day and 30-day active users, and of new users."""
    return users.rolling_active_users(shop_events(spark, data_dir))


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of user IDs linked by shared sessions."""
    return users.linked_users(shop_events(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of the ordered view, add-to-cart and purchase funnel, per product."""
    return products.ordered_funnel(shop_events(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products purchased in the same session, with confidence and lift."""
    return products.products_bought_together(shop_events(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity intervals."""
    return products.product_price_history(shop_events(spark, data_dir))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise search terms and zero-result searches."""
    return search.search_terms(read_lines_for_parsing(spark, data_dir))


def search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's latest search in the preceding 24 hours."""
    return search.search_attribution(shop_events(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category with its 7-day moving average, month-to-date total and 7-day lag."""
    return revenue.revenue_trend(shop_events(spark, data_dir))


def buyer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value before ``as_of``."""
    return users.buyer_rfm_scores(shop_events(spark, data_dir), as_of)


def revenue_cube(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Aggregate events, users and revenue for every combination of month, category, device and country.

    The cube is written to ``table_path``, overwriting the previous one, and read back from there.
    """
    path = table_path or Workspace(spark, "cube").path("revenue_cube")
    return save_result(revenue.revenue_cube(shop_events(spark, data_dir)), path)
