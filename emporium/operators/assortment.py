"""Which products carry the revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.measures import percent
from emporium.operators.reports import UNKNOWN_CATEGORY, delivered_orders


def product_abc_classes(items_fact: DataFrame, orders_fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Each product sold in delivered orders with its revenue, rank, running share of all revenue and class.

    Class A holds the products that bring the first 80% of revenue, B those up to 95%, C the rest.
    Products are split into ranges of revenue that are ranked side by side; only the sums of the
    ranges are put in one order.  The ranges are stored in the session's checkpoint folder, because
    a range that is computed again could be cut elsewhere.
    """
    sold = items_fact.where("product_id IS NOT NULL").select("order_id", "product_id", "price").join(delivered_orders(orders_fact), "order_id")
    revenue = sold.groupBy("product_id").agg(F.expr("CAST(sum(coalesce(price, 0)) AS decimal(38,2)) AS revenue"))
    best_first = [F.desc("revenue"), F.asc("product_id")]
    products = revenue.repartitionByRange(*best_first).withColumn("range", F.spark_partition_id()).checkpoint()

    ranges = products.groupBy("range").agg(F.count("*").alias("size"), F.sum("revenue").alias("sum"))
    earlier = "OVER (ORDER BY range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    ranges = ranges.selectExpr(
        "range",
        f"coalesce(sum(size) {earlier}, 0L) AS products_before",
        f"coalesce(sum(sum) {earlier}, 0) AS revenue_before",
        "sum(sum) OVER () AS total",
    )
    inside = Window.partitionBy("range").orderBy(*best_first)
    up_to = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        products.withColumn("place", F.row_number().over(inside))
        .withColumn("reached", F.sum("revenue").over(up_to))
        .join(ranges, "range")
        .withColumn("reached", F.expr("CAST(revenue_before + reached AS decimal(38,2))"))
        .withColumn("before", F.expr("reached - revenue"))
    )
    categories = products_dim.select("product_id", "product_category_name_english")
    return ranked.join(categories, "product_id", "left").selectExpr(
        "product_id",
        f"coalesce(product_category_name_english, '{UNKNOWN_CATEGORY}') AS product_category",
        "revenue",
        "products_before + place AS revenue_rank",
        f"{percent('reached', 'total', scale=2)} AS cumulative_pct",
        "CASE WHEN total = 0 THEN 'C' WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class",
    )
