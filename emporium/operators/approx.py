"""Sketch-based variants of reports for data too large for exact answers.

Exact percentiles keep every distinct value of a group and exact distinct
counts keep every distinct key; these keep a bounded sketch per group
instead (a quantile summary, a HyperLogLog++ register set), merged
map-side like any partial aggregate, so memory per group stays fixed
however many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.reports import DELIVERED

# Quantile sketch accuracy: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.005


def approx_delivery_percentiles(orders_fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state.

    Same groups and filter as the exact delivery report.  Each estimate is a
    day count that occurs in the group, within n / 10,000 ranks of the exact
    one; the order count is exact.
    """
    orders = orders_fact.where(f"order_status = '{DELIVERED}' AND delivery_days IS NOT NULL").select(
        "order_id", "customer_id", "delivery_days"
    )
    joined = orders.join(customers_dim.select("customer_id", "customer_state"), "customer_id")
    stats = joined.groupBy("customer_state").agg(
        F.expr("count(order_id) AS delivered_order_count"),
        F.expr(f"percentile_approx(delivery_days, array(0.5, 0.9), {PERCENTILE_ACCURACY}) AS q"),
    )
    return stats.selectExpr(
        "customer_state",
        "delivered_order_count",
        "CAST(q[0] AS int) AS approx_median_days",
        "CAST(q[1] AS int) AS approx_p90_days",
    )


def approx_distinct_buyers_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month: exact order count and estimated distinct buying persons.

    Orders of all statuses join their customer (inner); a person with several
    customer ids counts once.  The estimate has a 0.5% relative standard error.
    """
    # Orders are counted per (customer, month) first, so the customer lookup
    # sees one row per customer and month however many orders a customer has.
    per_customer = orders.groupBy(
        "customer_id", F.expr("trunc(to_date(order_purchase_timestamp), 'month') AS order_month")
    ).agg(F.expr("count(1) AS orders"))
    joined = per_customer.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    return (
        joined.groupBy("order_month")
        .agg(
            F.expr("sum(orders) AS order_count"),
            F.expr(f"approx_count_distinct(customer_unique_id, {DISTINCT_RSD}) AS approx_distinct_buyers"),
        )
        .orderBy(F.asc_nulls_last("order_month"))
    )
