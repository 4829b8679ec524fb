"""Reports on how orders are paid: in instalments, and in full or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import exact_mean, percent
from emporium.operators.reports import delivered_orders

VALUE_BAND = """CASE WHEN payment_value < 50 THEN 'under 50' WHEN payment_value < 100 THEN '50-100'
    WHEN payment_value < 200 THEN '100-200' WHEN payment_value <= 500 THEN '200-500' ELSE 'over 500' END"""


def installments_by_value_band(payments_fact: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Delivered payments per value band: how many, their mean installments and the share paid by card.

    Each band holds its lower limit, and '200-500' also 500.00.  Payments without a value are left out.
    """
    valued = payments_fact.where("payment_value IS NOT NULL").join(delivered_orders(orders_fact), "order_id")
    bands = valued.groupBy(F.expr(VALUE_BAND).alias("value_band")).agg(
        F.expr("count(1) AS payment_count"),
        F.expr("sum(payment_installments) AS installments_sum"),
        F.expr("count(payment_installments) AS installments_count"),
        F.expr("count_if(payment_type IN ('credit_card', 'debit_card')) AS card_count"),
    )
    return bands.selectExpr(
        "value_band",
        "payment_count",
        f"{exact_mean('installments_sum', 'installments_count')} AS average_installments",
        f"{percent('card_count', 'payment_count')} AS card_payment_pct",
    )


def order_payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each staged order with the cost of its items, the sum of its payments and how the two compare.

    Repeated item and payment rows are load errors and count once.  The item total is NULL if any
    item lacks its price or freight; a payment without a value counts 0.  Differences of up to five
    cents still match, since shares of a split payment are rounded.
    """
    item_totals = (
        items.repartition("order_id")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.expr("count(1) AS items"),
            F.expr("CASE WHEN count(price + freight_value) = count(1) THEN sum(price + freight_value) END AS item_total"),
        )
    )
    payment_totals = (
        payments.repartition("order_id").distinct().groupBy("order_id").agg(F.expr("sum(coalesce(payment_value, 0)) AS payment_total"))
    )
    joined = orders.select("order_id", "order_status").join(item_totals, "order_id", "left").join(payment_totals, "order_id", "left")
    compared = joined.selectExpr(
        "order_id",
        "order_status",
        "items",
        "CAST(item_total AS decimal(22,2)) AS item_total",
        "CAST(payment_total AS decimal(22,2)) AS payment_total",
        "CAST(payment_total - item_total AS decimal(22,2)) AS difference",
    )
    outcome = """CASE WHEN items IS NULL THEN 'no items' WHEN payment_total IS NULL THEN 'no payment'
        WHEN item_total IS NULL THEN 'price unknown' WHEN abs(difference) <= 0.05 THEN 'matched'
        WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END"""
    return compared.withColumn("outcome", F.expr(outcome)).drop("items")


def seller_statements(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each seller is to be paid for the delivered orders of each purchase month.

    The payments of an order are split by the value (price and freight) of each seller's items in
    it, or evenly if nothing in it has a value.  Shares are whole cents: each is rounded down, and
    the cents left over go one each to the order's sellers by id, so the shares add up to what was
    paid.  Repeated item and payment rows are load errors and count once.
    """
    value = "coalesce(price, 0) + coalesce(freight_value, 0)"
    per_seller = items.distinct().groupBy("order_id", "seller_id").agg(F.expr(f"sum({value}) AS item_value"))
    paid = payments.distinct().groupBy("order_id").agg(F.expr("sum(payment_value) AS paid"))
    month = "trunc(to_date(order_purchase_timestamp), 'MM') AS order_month"
    parts = per_seller.join(delivered_orders(orders, month), "order_id").join(paid, "order_id", "left")

    weighed = parts.selectExpr(
        "*",
        "CAST(coalesce(paid, 0) * 100 AS decimal(19,0)) AS paid_cents",
        "sum(item_value) OVER (PARTITION BY order_id) AS order_value",
        "count(1) OVER (PARTITION BY order_id) AS sellers",
    ).selectExpr(
        "*",
        "CAST(CASE WHEN order_value = 0 THEN 1 WHEN order_value < 0 THEN -100 * item_value ELSE 100 * item_value END AS decimal(19,0)) AS weight",
        "CAST(CASE WHEN order_value = 0 THEN sellers ELSE 100 * abs(order_value) END AS decimal(19,0)) AS weights",
    )
    shares = weighed.withColumn("share", F.expr("(paid_cents * weight - pmod(paid_cents * weight, weights)) div weights"))
    left_over = "paid_cents - sum(share) OVER (PARTITION BY order_id)"
    place = "row_number() OVER (PARTITION BY order_id ORDER BY seller_id NULLS LAST)"
    whole = shares.withColumn("cents", F.expr(f"share + CASE WHEN {place} <= {left_over} THEN 1 ELSE 0 END"))
    return whole.groupBy("seller_id", "order_month").agg(
        F.expr("count(1) AS order_count"),
        F.expr("CAST(sum(item_value) AS decimal(38,2)) AS item_value"),
        F.expr("CAST(sum(CAST(cents AS decimal(20,0))) / 100 AS decimal(38,2)) AS paid_value"),
    )
