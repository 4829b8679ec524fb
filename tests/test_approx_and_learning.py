"""Sketch estimates stay within their error bounds; models beat their baselines."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from emporium.operators import approx, reports
from emporium.plans.build import Warehouse


def test_approx_percentiles_are_within_rank_bounds(spark, sf_medium):
    wh = Warehouse.from_folder(spark, sf_medium)
    estimates = {r.customer_state: r for r in approx.approx_delivery_percentiles(wh.fact_orders, wh.dim_customers).collect()}
    delivered = wh.fact_orders.where("order_status = 'delivered' AND delivery_days IS NOT NULL")
    joined = delivered.join(wh.dim_customers.select("customer_id", "customer_state"), "customer_id")
    groups = {}
    for r in joined.select("customer_state", "delivery_days").collect():
        groups.setdefault(r.customer_state, []).append(r.delivery_days)
    assert set(groups) == set(estimates)
    for state, values in groups.items():
        values.sort()
        n = len(values)
        est = estimates[state]
        assert est.delivered_order_count == n
        for q, value in ((0.5, est.approx_median_days), (0.9, est.approx_p90_days)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (state, q, value)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n, (state, q)


def test_approx_distinct_buyers_within_three_percent(spark, sf_medium):
    wh = Warehouse.from_folder(spark, sf_medium)
    got = approx.approx_distinct_buyers_by_month(wh.stg_orders, wh.stg_customers)
    joined = wh.stg_orders.join(wh.stg_customers, "customer_id")
    exact = {
        r.m: (r.orders, r.persons)
        for r in joined.selectExpr("trunc(to_date(order_purchase_timestamp), 'month') AS m", "customer_unique_id")
        .groupBy("m")
        .agg(F.expr("count(1) AS orders"), F.expr("count(DISTINCT customer_unique_id) AS persons"))
        .collect()
    }
    for r in got.collect():
        orders, persons = exact[r.order_month]
        assert r.order_count == orders
        assert abs(r.approx_distinct_buyers - persons) <= 0.03 * persons


def test_totals_agree_across_revenue_reports(spark, sf_small):
    wh = Warehouse.from_folder(spark, sf_small)
    monthly = reports.monthly_revenue(wh.fact_order_items, wh.fact_orders, wh.dim_dates).agg({"revenue": "sum"}).first()[0]
    by_category = reports.category_revenue(wh.fact_order_items, wh.fact_orders, wh.dim_products).agg({"revenue": "sum"}).first()[0]
    by_month = reports.revenue_by_month(wh.fact_orders, wh.fact_order_items).agg({"revenue": "sum"}).first()[0]
    assert monthly == by_category == by_month
