"""Removing the personal data of buyers who stay away."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INACTIVE_DAYS = 730


def without_inactive_buyers(customers: DataFrame, orders: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """All staged customers and ``inactive``; inactive persons lose zip prefix and city and get a new id.

    A person is inactive without an order purchased at most ``days`` days before the latest purchase
    of all.  State and number of orders stay, so reports stay right.  New ids are keyed hashes.  Their
    random key only exists while the job runs: tasks that are repeated give the same ids, but
    nobody can link them to the old ones later.  Rows without a person's id stay as they are.
    """
    key = secrets.token_bytes(32)

    def renamed(ids: pa.Array) -> pa.Array:
        return pa.array([hmac.new(key, i.encode(), hashlib.sha256).hexdigest() for i in ids.to_pylist()], pa.string())

    purchases = orders.select("customer_id", F.to_date("order_purchase_timestamp").alias("day"))
    latest = purchases.agg(F.max("day")).scalar()
    per_customer = purchases.groupBy("customer_id").agg(F.max("day").alias("day"))
    persons = (
        customers.where("customer_unique_id IS NOT NULL")
        .select("customer_id", "customer_unique_id")
        .join(per_customer, "customer_id", "left")
        .groupBy("customer_unique_id")
        .agg(F.max("day").alias("day"))
    )
    active = F.coalesce(F.col("day") >= F.date_sub(latest, days), F.lit(False))
    gone = persons.where(~active).select("customer_unique_id", F.arrow_udf(renamed, "string")("customer_unique_id").alias("new_id"))
    return customers.join(gone, "customer_unique_id", "left").selectExpr(
        "customer_id",
        "coalesce(new_id, customer_unique_id) AS customer_unique_id",
        "if(new_id IS NULL, customer_zip_code_prefix, NULL) AS customer_zip_code_prefix",
        "if(new_id IS NULL, customer_city, NULL) AS customer_city",
        "customer_state",
        "new_id IS NOT NULL AS inactive",
    )


def without_their_texts(reviews: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """All staged reviews, without title and message where the order is one of an inactive person.

    ``customers`` is the result of :func:`without_inactive_buyers`.
    """
    gone = orders.join(customers.where("inactive"), "customer_id", "left_semi").select("order_id").distinct()
    marked = reviews.join(gone.withColumn("gone", F.lit(True)), "order_id", "left")
    for text in ("review_comment_title", "review_comment_message"):
        marked = marked.withColumn(text, F.expr(f"if(gone, NULL, {text})"))
    return marked.select(*reviews.columns)
