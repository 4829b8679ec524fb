"""Keep the stored order fact current by merging batches instead of rebuilding it.

A batch holds new or changed orders with all of their payment and review
rows.  Its fact rows are computed with the same functions as the full build
and upserted by ``order_id``: new orders are inserted, stored orders are
replaced, all other rows stay.

Every purchase month is a table of its own in a warehouse layer.  A merge
writes only the months that receive batch rows or hold an older row of a
batch order, and takes all others over as they are.  One commit makes its
months current together, so readers see a merge entirely or not at all, and
a merge that was stopped can simply be repeated.  Merging the same batch
twice gives the same table, and the result does not depend on how the input
was split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import models, staging
from emporium.session import stored as stored_once
from emporium.sources.warehouse import Layer

MONTH = "month"
MONTH_OF_ORDER = "coalesce(date_format(order_purchase_date, 'yyyy-MM'), 'unknown')"


def batch_fact(orders: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Order fact rows of one batch of raw orders with their raw payments and reviews.

    ``customers`` is the full raw customer table, for the customer lookup.
    """
    enriched = models.int_orders_enriched(
        staging.stg_orders(orders),
        staging.stg_customers(customers),
        staging.stg_order_payments(payments),
        staging.stg_order_reviews(reviews),
    )
    return models.fact_orders(enriched)


class OrderFactStore:
    """The stored order fact under ``root``, one table per purchase month."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.layer = Layer(spark, root, "order_fact")

    def read(self) -> DataFrame | None:
        """The current table, or None before the first merge."""
        stored = self.layer.latest()
        return stored and self.spark.read.parquet(*map(stored.table_path, stored.row_counts))

    def merge(self, batch: DataFrame) -> int:
        """Upsert ``batch`` (order fact rows) by order_id; returns the months rewritten.

        The batch is computed once, and so are the ids of the stored orders that it replaces.
        """
        batch = stored_once(batch, "order-batch")
        if batch.isEmpty():
            return 0
        table_of_order = F.expr(f"concat('{MONTH}=', {MONTH_OF_ORDER})")
        stored, run = self.layer.latest(), self.layer.begin()
        touched, merged = batch.select(table_of_order.alias("name")), batch
        if stored:
            same = F.col("order_id") == F.col("__batch_order")
            keys = batch.select(F.col("order_id").alias("__batch_order"))
            # Only ids and dates are read here; full rows are read for the touched months alone.
            replaced = self.read().join(keys, same, "left_semi").select(F.col("order_id").alias("__batch_order"), table_of_order.alias("name"))
            replaced = stored_once(replaced, "replaced-orders")
            touched = touched.union(replaced.select("name"))
        # The months touched by one batch are few (one row each), so they are listed on Spark's driver.
        months = {r[0] for r in touched.distinct().collect()}
        if stored and (older := sorted(months & stored.row_counts.keys())):
            merged = self.spark.read.parquet(*map(stored.table_path, older)).join(replaced, same, "left_anti").unionByName(batch)
        # One job writes all months.  Writers are dealt by measured size, so a large month gets as many as it needs.
        folder = f"{run.root}/{run.layer}"
        parted = merged.withColumn(MONTH, F.expr(MONTH_OF_ORDER)).withColumn("run", F.lit(run.run_id))
        parted.hint("rebalance", MONTH).write.mode("append").option("compression", "zstd").partitionBy(MONTH, "run").parquet(folder)
        written = self.spark.read.parquet(f"{folder}/*/run={run.run_id}").groupBy(table_of_order.alias("name")).count()
        run.row_counts |= {r["name"]: r["count"] for r in written.collect()}
        if stored:
            for name in stored.row_counts.keys() - months:
                run.take(name, stored)
        run.commit()
        return len(months)
