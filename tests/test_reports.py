"""Tests for report sort order and physical plans: scan count, partition pruning and predicate pushdown."""

import datetime as dt
import re

import pytest

from shoptrail.analytics import reports
from shoptrail.functions.instants import WEEKDAYS
from shoptrail.operators.transform import enrich_events
from shoptrail.sources.inputs import shop_events
from shoptrail.sources.tables import event_table
from tests.builders import event, make_df
from tests.compare import get_physical_plan

REPORT_DATE = dt.date(2026, 1, 1)
REPORTS = reports.standard_reports(REPORT_DATE)


@pytest.fixture(scope="module")
def events(spark, awkward_dir, tmp_path_factory):
    table = event_table(spark, str(tmp_path_factory.mktemp("events")))
    table.append(enrich_events(shop_events(spark, awkward_dir)))
    return table.read()


def column(df, name):
    return [row[name] for row in df.collect()]


def get_scan_detail(df, name):
    (detail,) = re.findall(
        rf"{name}: (.*?)(?:, [A-Z]\w+: |$)", get_physical_plan(df), re.MULTILINE
    )
    return detail


@pytest.mark.parametrize(
    ("report", "measure"),
    [
        ("events_by_type", "event_count"),
        ("top_products_by_views", "view_count"),
        ("engagement_by_device", "unique_users"),
        ("top_products_by_revenue", "total_revenue"),
        ("geo_distribution", "unique_users"),
        ("browser_stats", "unique_users"),
        ("category_performance", "total_revenue"),
    ],
)
def test_report_is_sorted_by_measure_descending(events, report, measure):
    values = column(REPORTS[report](events), measure)
    assert len(values) > 1 and values == sorted(values, reverse=True)


def test_time_based_reports_are_sorted_with_nulls_last(events):
    *hours, null_hour = column(reports.hourly_traffic(events), "hour")
    *dates, null_date = (row[:3] for row in reports.daily_revenue(events).collect())
    *weekdays, null_weekday = column(
        reports.day_of_week_performance(events), "day_of_week"
    )

    assert hours == sorted(hours) and null_hour is None
    assert dates == sorted(dates, reverse=True) and null_date == (None, None, None)
    assert weekdays == sorted(weekdays, key=WEEKDAYS.index) and null_weekday is None


def test_rounded_revenue_ties_are_broken_by_product_id(spark):
    prices = [("b", 0.1), ("b", 0.2), ("a", 0.3), (None, 0.3)]
    rows = [
        event(product_id=product, product_price=price, quantity=1)
        for product, price in prices
    ]
    top_products_df = reports.top_products_by_revenue(
        enrich_events(make_df(spark, "shop_events", rows))
    )
    assert column(top_products_df, "product_id") == ["a", "b", None]


@pytest.mark.parametrize("report", REPORTS)
def test_report_uses_single_scan_without_joins_or_python_udfs(events, report):
    plan = get_physical_plan(REPORTS[report](events))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Expand|Python|Arrow", plan)


def test_date_reports_prune_partitions(events):
    def get_partition_filters(df):
        return set(
            re.findall(
                r"\((\w+)#\d+ = (\d+)\)", get_scan_detail(df, "PartitionFilters")
            )
        )

    month_filters = {("year", "2026"), ("month", "01")}
    assert (
        get_partition_filters(reports.category_revenue_month(events, 2026, 1))
        == month_filters
    )
    assert get_partition_filters(
        reports.events_on_date(events, REPORT_DATE)
    ) == month_filters | {("day", "01")}
    assert get_partition_filters(
        reports.date_partition_lookup(events, REPORT_DATE)
    ) == month_filters | {("day", "01")}


def test_filters_are_pushed_down_and_columns_are_pruned(events):
    daily_df = reports.daily_revenue(events)
    assert "EqualTo(event_type,purchase)" in get_scan_detail(daily_df, "PushedFilters")
    assert (
        get_scan_detail(daily_df, "ReadSchema")
        == "struct<event_type:string,revenue:double>"
    )
    assert "EqualTo(event_id,probe)" in get_scan_detail(
        reports.event_by_id(events, "probe"), "PushedFilters"
    )
