"""Test reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    make_bronze_rows,
    create_df,
    sale,
    sorted_tuples,
)
from tillhouse.jobs.reconcile import reconcile_marts
from tillhouse.layers.gold import build_fact_rows
from tillhouse.layers.silver import silver_orders
from tillhouse.quality.anomalies import detect_store_revenue_anomalies
from tillhouse.reports import trends, views
from tillhouse.reports.star import DerivedStar
from tillhouse.schemas import BRONZE_SCHEMA
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.tables import Warehouse


def create_orders_df(spark, *sales: dict):
    sales_with_ids = (
        sale(str(index), **overrides) for index, overrides in enumerate(sales)
    )
    return materialize(
        silver_orders(
            create_df(spark, make_bronze_rows(*sales_with_ids), BRONZE_SCHEMA)
        )
    )


def make_dated_sale(day: date | str, amount: float, **overrides) -> dict:
    return {
        "transaction_timestamp": f"{day}T12:30:00",
        "total_amount": amount,
        **overrides,
    }


@pytest.fixture(scope="module")
def star(spark):
    other_store = {
        "store_id": "S-2",
        "region": "Uplands",
        "product_id": "P-2",
        "payment_method": " Credit_Card",
    }
    sales = [
        make_dated_sale("2024-03-31", 40.0, region="Dry Basin"),
        make_dated_sale("2024-04-09", 0.1),
        make_dated_sale("2024-04-10", 60.2),
        make_dated_sale("2024-04-10", -10.3, quantity=-1),
        make_dated_sale("2024-04-10", 150.0, **other_store),
        make_dated_sale("1970-01-01", 60.0),
    ]
    return DerivedStar(create_orders_df(spark, *sales), NOON.date())


def test_daily_revenue_nets_returns_and_excludes_dates_outside_calendar(star):
    daily_df = views.daily_revenue(star).drop("year", "month_name", "day_name")
    expected = [
        (date(2024, 3, 31), True, 1, 2, 40.0, 40.0, 1),
        (date(2024, 4, 9), False, 1, 2, 0.1, 0.1, 1),
        (date(2024, 4, 10), False, 3, 3, 199.9, 199.9 / 3, 2),
    ]
    assert_same_rows(daily_df.collect(), expected)


def test_products_with_equal_revenue_share_a_rank(star):
    ranked = sorted_tuples(
        views.top_products(star),
        "product_id",
        "total_revenue",
        "total_orders",
        "revenue_rank",
    )
    assert ranked == [("P-1", 150.0, 5, 1), ("P-2", 150.0, 1, 1)]


def test_relocated_store_sales_are_attributed_to_current_region(star):
    months = sorted_tuples(
        trends.region_monthly_growth(star),
        "region",
        "month",
        "total_revenue",
        "mom_growth_pct",
    )
    assert months == [
        ("Lakeside", 3, 40.0, None),
        ("Lakeside", 4, 50.0, 25.0),
        ("Uplands", 4, 150.0, None),
    ]


def test_payment_revenue_share_is_computed_per_month(star):
    shares = sorted_tuples(
        views.payment_analysis(star),
        "month",
        "payment_method",
        "order_count",
        "revenue_share",
    )
    assert shares == [
        (3, "cash", 1, 1.0),
        (4, "cash", 3, 0.25),
        (4, "credit_card", 1, 0.75),
    ]


def test_recent_transactions_window_starts_exactly_24_hours_earlier(star):
    for minutes, counts in ((30, [(1,), (3,)]), (31, [(3,)])):
        assert (
            sorted_tuples(
                views.recent_transactions(star, NOON + timedelta(minutes=minutes)),
                "transaction_count",
            )
            == counts
        )


def test_top_products_per_category_returns_top_ten_with_ties(spark):
    amounts = [120, 110, 100, 90, 80, 70, 60, 50, 40, 30, 30, 29.99]
    sales = [
        {"product_id": f"P-{index:02}", "total_amount": float(amount)}
        for index, amount in enumerate(amounts, 1)
    ]
    toy_sale = {"product_id": "P-99", "category": "Toys", "total_amount": 1.0}
    star = DerivedStar(create_orders_df(spark, *sales, toy_sale), NOON.date())
    ranks = sorted_tuples(
        trends.top_products_per_category(star), "product_id", "category_rank"
    )
    assert ranks == [
        *((f"P-{rank:02}", rank) for rank in range(1, 11)),
        ("P-11", 10),
        ("P-99", 1),
    ]


def test_store_anomalies_report_direction_and_severity(spark):
    # Thirty days alternating between 90 and 110 have a mean of 100 and a standard deviation of 10.
    start = date(2024, 1, 1)
    latest_amounts = {
        "a": 75.0,
        "b": 65.0,
        "c": 130.0,
        "d": 130.5,
        "e": 120.0,
        "f": 80.0,
    }
    baseline = [
        make_dated_sale(start + timedelta(n), 90.0 + n % 2 * 20, store_id=store)
        for store in latest_amounts
        for n in range(30)
    ]
    latest = [
        make_dated_sale(start + timedelta(45), amount, store_id=store)
        for store, amount in latest_amounts.items()
    ]
    anomalies_df = detect_store_revenue_anomalies(
        create_orders_df(spark, *baseline, *latest)
    ).drop("sale_date", "revenue")
    expected = [
        ("a", 100.0, 10.0, -2.5, "drop", "WARNING"),
        ("b", 100.0, 10.0, -3.5, "drop", "CRITICAL"),
        ("c", 100.0, 10.0, 3.0, "spike", "WARNING"),
        ("d", 100.0, 10.0, 3.05, "spike", "CRITICAL"),
    ]
    assert_same_rows(anomalies_df.collect(), expected)


def test_reconcile_marts_classifies_each_difference_from_gold(spark, tmp_path):
    sales = make_bronze_rows(
        sale("same"),
        sale("differs", quantity=None, total_amount=None),
        sale("repeated"),
        sale("repeated", total_amount=1.0),
        sale("no store", store_id=None),
        sale("too long", state="x" * 11),
        sale("no time", transaction_timestamp="n/a"),
    )
    bronze = create_df(spark, sales, BRONZE_SCHEMA)
    assert sorted_tuples(
        reconcile_marts(
            bronze,
            build_fact_rows(silver_orders(bronze)),
            Warehouse(spark, str(tmp_path)),
        )
    ) == [
        (None, "rejected", 1, 0, 10.0, 0.0),
        (20240410, "amount_differs", 1, 1, 5.0, 0.0),
        (20240410, "missing_id", 1, 0, 10.0, 0.0),
        (20240410, "rejected", 1, 0, 10.0, 0.0),
        (20240410, "repeated", 1, 2, 10.0, 11.0),
        (20240410, "same", 1, 1, 10.0, 10.0),
    ]
