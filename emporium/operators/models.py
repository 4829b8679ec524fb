"""Enriched views, dimensions and facts of the star schema.

Inputs are staged tables.  Join strategies are left to the planner: it
broadcasts a side only when that side's size estimate is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans
with the measured size of each shuffle, so a dimension that grows with the
data falls back to a sort-merge join by itself.  Children (payments, reviews) are aggregated per
order *before* they are joined, so an order never fans out; lookups are left
joins so unmatched rows stay.  Joins on ``order_id`` share one hash
partitioning, so the enriched order view shuffles each input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.calendar import calendar_attributes, whole_days_between
from emporium.functions.measures import col, mean_to_scale

PRODUCT_MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: sum of payment values and number of payment rows."""
    return payments.groupBy("order_id").agg(
        F.expr("sum(payment_value) AS total_payment_value"),
        F.expr("count(1) AS payment_count"),
    )


def review_summary(reviews: DataFrame) -> DataFrame:
    """Per order: exact mean of non-NULL scores (16 places) and number of review rows."""
    return reviews.groupBy("order_id").agg(
        col(mean_to_scale("sum(review_score)", "count(review_score)", 16), "average_review_score"),
        F.expr("count(1) AS review_count"),
    )


def order_measures(orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per staged order with its payment totals and review averages.

    Orders without payments or reviews get NULL measures and NULL counts;
    payments and reviews of unknown orders are ignored.
    """
    return (
        orders.select(
            "order_id",
            "customer_id",
            "order_status",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
        )
        .join(payment_totals(payments), "order_id", "left")
        .join(review_summary(reviews), "order_id", "left")
    )


def int_orders_enriched(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """:func:`order_measures` with the attributes of each order's customer."""
    enriched = order_measures(orders, payments, reviews).join(
        customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state"),
        "customer_id",
        "left",
    )
    return enriched.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "total_payment_value",
        "payment_count",
        "average_review_score",
        "review_count",
    )


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each staged product with its English category; NULL when untranslated.

    The translation list is small, so the planner broadcasts it when its
    size estimate is under the broadcast threshold; nothing forces a
    broadcast of a table whose size is not known.
    """
    lookup = translation.select("product_category_name", "product_category_name_english")
    return products.join(lookup, "product_category_name", "left").select(
        "product_id", "product_category_name", "product_category_name_english", *PRODUCT_MEASURES
    )


def int_order_items_enriched(
    items: DataFrame, products: DataFrame, sellers: DataFrame, translation: DataFrame
) -> DataFrame:
    """One row per staged item line with product, English category and seller attributes."""
    enriched = items.join(dim_products(products, translation), "product_id", "left").join(
        sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
        "seller_id",
        "left",
    )
    return enriched.select(
        "order_id",
        "order_item_id",
        "product_id",
        "product_category_name",
        "product_category_name_english",
        *PRODUCT_MEASURES,
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        "shipping_limit_date",
        "price",
        "freight_value",
    )


def dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each staged customer with order count, lifetime payments and first and last purchase.

    ``orders`` is the enriched order view or the order fact: any frame with
    customer_id, total_payment_value and order_purchase_timestamp.  All
    statuses count; customers without orders get 0, 0.00 and NULL times.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.expr("count(1) AS total_orders"),
        F.expr("sum(total_payment_value) AS lifetime_payment_value"),
        F.expr("min(order_purchase_timestamp) AS first_order_at"),
        F.expr("max(order_purchase_timestamp) AS last_order_at"),
    )
    joined = customers.join(per_customer, "customer_id", "left")
    return joined.selectExpr(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "coalesce(total_orders, 0L) AS total_orders",
        "CAST(coalesce(lifetime_payment_value, 0) AS decimal(22,2)) AS lifetime_payment_value",
        "first_order_at",
        "last_order_at",
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """The four staged seller columns."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def date_bounds(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row with the earliest and latest purchase, delivery or shipping-limit day.

    Each table is reduced to its own bounds first (a partial aggregate per
    task), then the two one-row results are combined, so nothing is shuffled.
    """
    order_bounds = orders.selectExpr(
        "least(min(to_date(order_purchase_timestamp)), min(to_date(order_delivered_customer_date))) AS low",
        "greatest(max(to_date(order_purchase_timestamp)), max(to_date(order_delivered_customer_date))) AS high",
    )
    item_bounds = items.selectExpr(
        "min(to_date(shipping_limit_date)) AS low",
        "max(to_date(shipping_limit_date)) AS high",
    )
    return order_bounds.unionByName(item_bounds).selectExpr("min(low) AS low", "max(high) AS high")


def dim_dates(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Gap-free calendar from the earliest to the latest order or shipping day.

    One row per day with twelve attributes; no dates at all gives no rows.
    The calendar is generated from two bounds, so its size depends on the
    date span, not on the number of orders.
    """
    spine = date_bounds(orders, items).selectExpr("explode(sequence(low, high)) AS date_day")
    return spine.selectExpr("date_day", *calendar_attributes("date_day"))


def fact_orders(orders: DataFrame) -> DataFrame:
    """Order fact: :func:`order_measures` with date keys and whole delivery days."""
    delivery_days = whole_days_between("order_purchase_timestamp", "order_delivered_customer_date")
    return orders.selectExpr(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "to_date(order_purchase_timestamp) AS order_purchase_date",
        "order_delivered_customer_date AS order_delivered_customer_timestamp",
        "to_date(order_delivered_customer_date) AS order_delivered_customer_date",
        "total_payment_value",
        "payment_count",
        "average_review_score",
        "review_count",
        f"{delivery_days} AS delivery_days",
    )


def fact_order_items(items: DataFrame) -> DataFrame:
    """Item fact: text key ``order_id-order_item_id``, shipping day and item total.

    ``items`` is any frame with the staged item columns.  A NULL key part or a NULL amount makes the key or total NULL.
    """
    return items.selectExpr(
        "concat(order_id, '-', CAST(order_item_id AS string)) AS order_item_key",
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "to_date(shipping_limit_date) AS shipping_limit_date_day",
        "price",
        "freight_value",
        "price + freight_value AS total_item_value",
    )


def fact_payments(payments: DataFrame) -> DataFrame:
    """Payment fact: text key ``order_id-payment_sequential`` and the staged columns."""
    return payments.selectExpr(
        "concat(order_id, '-', CAST(payment_sequential AS string)) AS payment_key",
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    )
