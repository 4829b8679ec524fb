"""Stored orders and marts kept up to date with the feed of order changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.contracts import MARTS, ORDERS
from emporium.operators import models
from emporium.operators.changes import merge_changes, newest_changes, remaining, unchanged
from emporium.plans.build import Warehouse
from emporium.plans.catalog import ANALYTICS
from emporium.plans.refresh import MART
from emporium.sources.warehouse import Layer

STORED_ORDERS = "current_orders"


# Orders -----------------------------------------------------------------------------------
def store_orders(spark: SparkSession, orders: DataFrame, root: str) -> None:
    """Store staged ``orders`` as the state that changes are merged into."""
    run = Layer(spark, root, STORED_ORDERS).begin()
    run.write("orders", unchanged(orders))
    run.commit()


def merge_into_stored_orders(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Merge a staged batch of the feed into the stored orders; readers see all of it or nothing."""
    layer = Layer(spark, root, STORED_ORDERS)
    run = layer.begin()
    run.write("orders", merge_changes(layer.open()["orders"], batch))
    run.commit()


def stored_orders(spark: SparkSession, root: str) -> DataFrame:
    return remaining(Layer(spark, root, STORED_ORDERS).open()["orders"])


# Marts ------------------------------------------------------------------------------------
def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row (rows_removed, rows_added); all columns are compared, and repeated rows count each time.

    Old rows count as -1 and new ones as 1, so one grouping compares both and a hot row is summed up early.
    """
    signed = old.withColumn("__sign", F.lit(-1)).unionByName(new.withColumn("__sign", F.lit(1)))
    balance = signed.groupBy(*new.columns).agg(F.sum("__sign").alias("balance"))
    return balance.selectExpr("coalesce(sum(greatest(-balance, 0)), 0L) AS rows_removed", "coalesce(sum(greatest(balance, 0)), 0L) AS rows_added")


def parted(table: DataFrame, key: str, touched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` whose ``key`` is in ``touched`` (one column), and the others."""
    same = F.col(key) == F.col("__touched")
    keys = touched.toDF("__touched")
    return table.join(keys, same, "left_semi"), table.join(keys, same, "left_anti")


def marts_change_refresh(spark: SparkSession, raw: dict[str, DataFrame], feed: DataFrame, root: str) -> DataFrame:
    """Bring the stored marts up to date with the staged ``feed``, and report what changed in each.

    Only orders with a change, and the customers who have or had them, are computed again.  The
    calendar follows from the new dates; marts that hold nothing of an order's header stay as they are.
    All seven change at the same moment.  Returns (table_name, rows_before, rows_removed,
    rows_added, rows_after); applying the same feed again changes nothing.
    """
    wh = Warehouse(raw)
    layer = Layer(spark, root, MART)
    stored, run = layer.latest(), layer.begin()
    if stored is None:
        raise RuntimeError(f"no committed mart run under {root}")
    changes = newest_changes(feed).checkpoint()
    touched = changes.select("order_id")
    orders = changes.where("change_type != 'delete'").select(*ORDERS.staged_columns)
    payments, reviews = (parted(table, "order_id", touched)[0] for table in (wh.stg_order_payments, wh.stg_order_reviews))
    recomputed = models.fact_orders(models.order_measures(orders, payments, reviews)).checkpoint()
    before, others = parted(stored.read("fact_orders"), "order_id", touched)
    run.write("fact_orders", others.unionByName(recomputed))
    fact_orders = run.read("fact_orders")
    differences = {"fact_orders": difference(before, recomputed)}

    buyers = before.select("customer_id").union(recomputed.select("customer_id")).where("customer_id IS NOT NULL").distinct().checkpoint()
    customers = models.dim_customers(parted(wh.stg_customers, "customer_id", buyers)[0], parted(fact_orders, "customer_id", buyers)[0]).checkpoint()
    before, others = parted(stored.read("dim_customers"), "customer_id", buyers)
    run.write("dim_customers", others.unionByName(customers))
    differences["dim_customers"] = difference(before, customers)

    purchases = fact_orders.selectExpr("order_purchase_timestamp", "order_delivered_customer_timestamp AS order_delivered_customer_date")
    run.write("dim_dates", models.dim_dates(purchases, stored.read("fact_order_items")))
    differences["dim_dates"] = difference(stored.read("dim_dates"), run.read("dim_dates"))

    for name in MARTS:
        if name not in differences:
            run.take(name, stored)
    named = [found.withColumn("table_name", F.lit(name)) for name, found in differences.items()]
    counts = {r.table_name: (r.rows_removed, r.rows_added) for r in reduce(DataFrame.unionByName, named).collect()}
    run.commit()
    run.publish(ANALYTICS)
    rows = [(name, stored.row_counts[name], *counts.get(name, (0, 0)), run.row_counts[name]) for name in MARTS]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint")
