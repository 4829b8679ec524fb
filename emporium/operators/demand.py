"""Weekly demand per product category and its forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.reports import UNKNOWN_CATEGORY, delivered_orders

WEEKS = 8


def category_demand_forecast(items_fact: DataFrame, orders_fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Items sold per category and week: a forecast of the coming eight weeks, and one of the last eight to test it.

    Each forecast is the category's mean weekly demand over the eight full weeks before it, weeks
    without sales included.
    """
    delivered = delivered_orders(orders_fact, "order_purchase_date")
    latest = delivered.agg(F.max("order_purchase_date")).scalar()
    last_week = F.date_sub(F.trunc(F.date_add(latest, 1), "week"), 7)
    # 0 is the last full week, 1 the one before it.
    weeks_ago = F.floor(F.date_diff(last_week, F.trunc("order_purchase_date", "week")) / 7).cast("int")
    per_product = items_fact.select("order_id", "product_id").join(delivered, "order_id").groupBy("product_id", weeks_ago.alias("ago")).agg(F.count("*").alias("n"))
    category = F.coalesce("product_category_name_english", F.lit(UNKNOWN_CATEGORY)).alias("product_category")
    weekly = (
        per_product.join(products_dim.select("product_id", "product_category_name_english"), "product_id", "left")
        .groupBy(category, "ago")
        .agg(F.sum("n").alias("n"))
    )
    per_category = weekly.groupBy("product_category").agg(
        F.expr(f"coalesce(sum(n) FILTER (WHERE ago BETWEEN 0 AND {WEEKS - 1}), 0) AS recent"),
        F.expr(f"coalesce(sum(n) FILTER (WHERE ago BETWEEN {WEEKS} AND {2 * WEEKS - 1}), 0) AS earlier"),
        F.expr(f"map_from_entries(collect_list(struct(ago, n)) FILTER (WHERE ago BETWEEN 0 AND {WEEKS - 1})) AS sold"),
    )
    return (
        per_category.withColumn("ago", F.explode(F.sequence(F.lit(WEEKS - 1), F.lit(-WEEKS))))
        .withColumn("week_start", F.date_sub(last_week, F.col("ago") * 7))
        .selectExpr(
            "product_category",
            "week_start",
            "ago >= 0 AS is_test",
            "CASE WHEN ago >= 0 THEN coalesce(try_element_at(sold, ago), 0L) END AS actual_items",
            f"CAST(CASE WHEN ago >= 0 THEN earlier ELSE recent END AS double) / {WEEKS} AS forecast_items",
        )
    )
