"""Orders under a feed of inserts, updates and deletes whose rows arrive late or twice.

The change with the greatest change_id is the newest, wherever it stands in the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.contracts import ORDERS, TIMESTAMP
from emporium.functions.cleaning import clean_sql, converted_sql
from emporium.operators.staging import typed_columns


def stg_order_changes(raw: DataFrame) -> DataFrame:
    """The feed with its order columns cleaned and typed as staged orders are."""
    changed_at = converted_sql("changed_at", TIMESTAMP, "order_changes.changed_at")
    return raw.selectExpr("change_id", f"{clean_sql('change_type')} AS change_type", f"{changed_at} AS changed_at", *typed_columns(ORDERS))


def newest_changes(changes: DataFrame) -> DataFrame:
    """The newest change of each order."""
    newest = changes.groupBy(F.col("order_id").alias("__order")).agg(F.max_by(F.struct(*changes.columns), "change_id").alias("change"))
    return newest.select("change.*")


def unchanged(orders: DataFrame) -> DataFrame:
    """Staged ``orders`` before any change, as :func:`merge_changes` takes them."""
    return orders.select(*ORDERS.staged_columns, F.lit(None).cast("long").alias("last_change_id"), F.lit(False).alias("deleted"))


def merge_changes(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """``orders`` after a staged batch of the feed.

    Each order remembers the last change that counted, and deleted orders stay, marked.  So late rows,
    replayed batches and changes older than a delete do no harm.
    """
    newest = newest_changes(batch).selectExpr(*ORDERS.staged_columns, "change_id AS last_change_id", "change_type = 'delete' AS deleted")
    known = orders.where("last_change_id IS NOT NULL").selectExpr("order_id AS __known", "last_change_id AS __last")
    due = newest.join(known, (F.col("order_id") == F.col("__known")) & (F.col("last_change_id") <= F.col("__last")), "left_anti")
    replaced = due.select(F.col("order_id").alias("__due"))
    return orders.join(replaced, F.col("order_id") == F.col("__due"), "left_anti").unionByName(due)


def remaining(orders: DataFrame) -> DataFrame:
    """The orders that are not deleted, with ``last_change_id``, NULL for those without a change."""
    return orders.where("NOT deleted").drop("deleted")


def order_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every order with the time it held.

    A version starts where a change alters any column or finds no order, and ends at the next such
    change or at a delete.  The version that still holds has no ``valid_to``.
    """
    columns = list(ORDERS.staged_columns)
    first = orders.select("order_id", F.lit(None).cast("long").alias("change_id"), F.lit(None).cast(TIMESTAMP).alias("changed_at"), F.struct(*columns).alias("state"))
    later = changes.dropDuplicates(["change_id"]).select(
        "order_id", "change_id", "changed_at", F.when(F.col("change_type") != "delete", F.struct(*columns)).alias("state")
    )
    in_order = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("change_id"))
    events = first.unionByName(later).withColumn("before", F.lag("state").over(in_order))
    turns = events.where("NOT (state <=> before)").select(
        "order_id",
        F.count("state").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("version"),
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(in_order).alias("valid_to"),
        "state",
    )
    return turns.where("state IS NOT NULL").select("order_id", "version", "valid_from", "valid_to", *[f"state.{c}" for c in columns if c != "order_id"])
