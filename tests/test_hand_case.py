"""The hand-computed marketplace gives the values worked out on paper."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from emporium.operators import reports
from emporium.plans.build import Warehouse
from tests.handmade import raw_tables


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(raw_tables(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dim_customers(wh):
    got = {r.customer_id: (r.total_orders, r.lifetime_payment_value, r.first_order_at) for r in wh.dim_customers.collect()}
    assert got["c1"][:2] == (2, D("82.00"))
    assert got["c2"][:2] == (2, D("18.00"))
    assert got["c3"] == (0, D("0.00"), None)


def test_dim_dates(wh):
    days = wh.dim_dates.orderBy("date_day").collect()
    assert len(days) == 16
    assert days[0].date_day == dt.date(2016, 12, 31) and days[-1].date_day == dt.date(2017, 1, 15)
    new_year = days[1]
    assert new_year.day_of_week == 0
    assert new_year.iso_year_week == "2016-52"
    assert new_year.calendar_week_of_year == 1
    assert new_year.month_name == "January  "
    assert new_year.is_weekend is True


def test_fact_orders(wh):
    got = {
        r.order_id: (r.total_payment_value, r.payment_count, r.average_review_score, r.review_count, r.delivery_days)
        for r in wh.fact_orders.collect()
    }
    assert got["o1"] == (D("33.00"), 2, D("4.5"), 2, 1)
    assert got["o2"] == (D("49.00"), 1, D("2"), 1, 10)
    assert got["o3"] == (None, None, None, None, None)
    assert got["o4"] == (D("18.00"), 1, None, None, None)


def test_monthly_and_revenue_by_month(wh):
    monthly = rows(reports.monthly_revenue(wh.fact_order_items, wh.fact_orders, wh.dim_dates))
    assert monthly == [
        ("2016-12", 1, 2, D("30.00"), D("3.00"), D("33.00")),
        ("2017-01", 1, 2, D("45.00"), D("4.00"), D("44.00")),
    ]
    by_month = rows(reports.revenue_by_month(wh.fact_orders, wh.fact_order_items))
    assert [r[-1] for r in by_month] == [D("30.00"), D("45.00")]
    assert [r[0] for r in by_month] == [dt.date(2016, 12, 1), dt.date(2017, 1, 1)]


def test_category_revenue(wh):
    got = rows(reports.category_revenue(wh.fact_order_items, wh.fact_orders, wh.dim_products))
    assert got == [
        ("toys", 2, 3, D("70.00"), D("7.00"), D("77.00")),
        ("unknown", 1, 1, D("5.00"), None, None),
    ]


def test_top_sellers(wh):
    got = rows(reports.top_sellers(wh.fact_order_items, wh.fact_orders, wh.dim_sellers))
    assert got == [("s1", "sao paulo", "SP", 2, 4, D("75.00"), D("7.00"))]


def test_orders_by_state(wh):
    got = rows(reports.orders_by_state(wh.fact_orders, wh.dim_customers))
    assert got == [("RJ", 2, 1, 1, D("50.00")), ("SP", 2, 2, 0, D("100.00"))]


def test_payments(wh):
    got = rows(reports.payment_method_share(wh.fact_payments, wh.fact_orders))
    assert got == [
        ("credit_card", 2, 2, D("79.00"), D("39.50"), D("2.50"), D("79.00")),
        ("boleto", 1, 1, D("18.00"), D("18.00"), D("1.00"), D("18.00")),
        ("voucher", 1, 1, D("3.00"), D("3.00"), D("1.00"), D("3.00")),
    ]


def test_category_review_scores_counts_each_order_once(wh):
    got = rows(reports.category_review_scores(wh.fact_order_items, wh.dim_products, wh.fact_orders))
    assert got == [("toys", 2, D("3.25")), ("unknown", 1, D("2.00"))]


def test_delivery(wh):
    got = rows(reports.delivery_performance(wh.fact_orders, wh.dim_customers))
    assert got == [("SP", 2, D("5.50"), D("5.50"), D("9.10"), 1, 10)]
    got = rows(reports.delivery_time_by_state(wh.fact_orders, wh.dim_customers))
    assert got == [("SP", 2, D("5.50"), D("5.50"), 1, 10)]


def test_order_status_share(wh):
    got = rows(reports.order_status_share(wh.fact_orders))
    assert got == [("delivered", 3, D("75.00")), ("canceled", 1, D("25.00"))]


def test_geolocation_rounds_half_away_from_zero(wh):
    assert wh.stg_geolocation.first().geolocation_lat == D("-23.123457")


def test_ratio_is_exact_for_large_counts(spark):
    from emporium.functions.measures import ratio

    row = spark.range(1).selectExpr(
        f"{ratio('CAST(3.5 AS decimal(38,16)) * 5000000', 'CAST(5000000 AS bigint)', scale=16)} AS mean",
        f"{ratio('CAST(1 AS bigint)', 'CAST(3 AS bigint)', factor=100)} AS third",
        f"{ratio('CAST(-5 AS bigint)', 'CAST(8 AS bigint)')} AS negative",
        f"{ratio('CAST(922337203685477580 AS bigint)', 'CAST(4611686018427387904 AS bigint)', factor=100)} AS big",
    ).first()
    assert str(row.mean) == "3.50"
    assert str(row.third) == "33.33"
    assert str(row.negative) == "-0.63"
    assert str(row.big) == "20.00"


def test_seller_delivery_performance(wh):
    got = rows(reports.seller_delivery_performance(wh.fact_order_items, wh.stg_orders, wh.dim_sellers))
    assert got == [("s1", "SP", 2, 0, D("0.00"), D("5.50"), D("5.50"))]


def test_repeat_purchase_by_cohort(wh):
    got = rows(reports.repeat_purchase_by_cohort(wh.stg_orders, wh.stg_customers))
    assert got == [
        (dt.date(2016, 12, 1), 1, 1, 1, D("100.00"), D("100.00")),
        (dt.date(2017, 1, 1), 1, 1, 1, D("100.00"), D("100.00")),
    ]


def test_freight_share_by_state(wh):
    got = rows(reports.freight_share_by_state(wh.fact_order_items, wh.fact_orders, wh.dim_customers))
    assert got == [("SP", 4, D("75.00"), D("7.00"), D("9.33"))]


def test_late_share_by_month(wh):
    got = rows(reports.late_share_by_month(wh.stg_orders))
    assert got == [(dt.date(2016, 12, 1), 1, 0, D("0.00")), (dt.date(2017, 1, 1), 1, 0, D("0.00"))]
