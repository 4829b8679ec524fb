"""Orders on their way to the customer, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Orders in these states are over, even if their delivery time is missing.
ENDED = "'delivered', 'canceled', 'unavailable'"


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """Per day: orders purchased, delivered, open, of these with the carrier, and of these overdue.

    An order is open from its purchase until the day before its delivery; without a delivery it
    stays open, unless its status says that it has ended: then nobody knows when, and it is left out.
    Each order adds to the day on which it enters a count and takes away from the day on which it
    leaves it.  Running sums over the days give the counts, so the work doesn't grow with how long
    orders stay open, and only one row per day is ever sorted together.
    """
    taken = orders.where(
        f"""order_purchase_timestamp IS NOT NULL
        AND (order_delivered_customer_date IS NOT NULL OR coalesce(order_status, '') NOT IN ({ENDED}))"""
    ).selectExpr(
        "to_date(order_purchase_timestamp) AS bought",
        "to_date(order_delivered_customer_date) AS arrived",
        "to_date(order_delivered_carrier_date) AS shipped",
        "date_add(to_date(order_estimated_delivery_date), 1) AS late",
    )
    # greatest and least skip NULL: an order without an end isn't cut short, and one that never
    # ships or has no estimate must be kept out by hand.
    spans = taken.withColumn("arrived", F.expr("CASE WHEN arrived IS NOT NULL THEN greatest(bought, arrived) END"))
    changes = spans.selectExpr(
        """stack(4,
            bought, 1, 0, 0, 0,
            arrived, 0, 1, if(shipped IS NULL, 0, -1), if(late IS NULL, 0, -1),
            if(shipped IS NULL, NULL, least(greatest(bought, shipped), arrived)), 0, 0, 1, 0,
            if(late IS NULL, NULL, least(greatest(bought, late), arrived)), 0, 0, 0, 1
        ) AS (date_day, bought, arrived, shipped, late)"""
    )
    sums = [F.sum(name).alias(name) for name in ("bought", "arrived", "shipped", "late")]
    by_day = changes.where("date_day IS NOT NULL").groupBy("date_day").agg(*sums)
    # Estimates can lie beyond the last purchase or delivery, with which the report ends.
    within = by_day.withColumn("last_day", F.expr("max(if(bought + arrived > 0, date_day, NULL)) OVER ()")).where("date_day <= last_day")
    running = within.selectExpr(
        "date_day AS since",
        "bought",
        "arrived",
        "sum(bought - arrived) OVER (ORDER BY date_day) AS open_orders",
        "sum(shipped) OVER (ORDER BY date_day) AS with_carrier_orders",
        "sum(late) OVER (ORDER BY date_day) AS overdue_orders",
        "coalesce(date_sub(lead(date_day) OVER (ORDER BY date_day), 1), last_day) AS until",
    )
    return running.withColumn("date_day", F.expr("explode(sequence(since, until))")).selectExpr(
        "date_day",
        "if(date_day = since, bought, 0L) AS purchased_orders",
        "if(date_day = since, arrived, 0L) AS delivered_orders",
        "open_orders",
        "with_carrier_orders",
        "overdue_orders",
    )
