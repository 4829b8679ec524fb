"""Analytical and dashboard reports over the star schema.

Shared definitions:

* an order is *delivered* when its status is exactly ``'delivered'``;
* the *sales measures* are ``order_count`` (distinct orders), ``item_count``
  (non-NULL item keys), ``revenue`` (sum of price), ``freight_value`` and
  ``customer_spend`` (sum of item totals), from an inner join of items and
  orders, so an order without items is not counted;
* every sum, mean, ratio and percentile is rounded once, to two places,
  half away from zero.

Distinct order counts are computed in two aggregation steps instead of
``count(DISTINCT ...)``: items are first reduced to one row per
(order, group) pair, right after the join on ``order_id`` and without a new
shuffle, and the pairs are then counted per group.  This avoids the row
expansion a distinct aggregate needs, and the second step combines partial
results map-side, so a group that holds a third of all rows is still
spread over every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import exact_mean, money, percent, ratio, round2

DELIVERED = "delivered"
CANCELED = "canceled"
UNKNOWN_CATEGORY = "unknown"

SALES_COLUMNS = ("order_count", "item_count", "revenue", "freight_value", "customer_spend")


def _agg(*expressions: str) -> list:
    return [F.expr(e) for e in expressions]


def delivered_orders(orders_fact: DataFrame, *columns: str) -> DataFrame:
    """Order ids (and ``columns``, SQL expressions) of orders whose status is exactly 'delivered'."""
    return orders_fact.where(f"order_status = '{DELIVERED}'").selectExpr("order_id", *columns)


def _item_measures(items_fact: DataFrame) -> DataFrame:
    return items_fact.select(
        "order_id", "product_id", "seller_id", "order_item_key", "price", "freight_value", "total_item_value"
    )


def sales_by(joined: DataFrame, *keys: str) -> DataFrame:
    """Unrounded sales measures per ``keys`` from item rows joined to their order.

    Returns the keys, ``order_count``, ``item_count`` and the unrounded sums
    ``revenue_sum``, ``freight_sum`` and ``spend_sum``.
    """
    per_order = joined.groupBy("order_id", *keys).agg(
        *_agg(
            "count(order_item_key) AS item_count",
            "sum(price) AS revenue_sum",
            "sum(freight_value) AS freight_sum",
            "sum(total_item_value) AS spend_sum",
        )
    )
    return per_order.groupBy(*keys).agg(
        *_agg(
            "count(1) AS order_count",
            "sum(item_count) AS item_count",
            "sum(revenue_sum) AS revenue_sum",
            "sum(freight_sum) AS freight_sum",
            "sum(spend_sum) AS spend_sum",
        )
    )


SALES_MEASURES = (
    "order_count",
    "item_count",
    f"{money('revenue_sum')} AS revenue",
    f"{money('freight_sum')} AS freight_value",
    f"{money('spend_sum')} AS customer_spend",
)


def monthly_revenue(items_fact: DataFrame, orders_fact: DataFrame, dates_dim: DataFrame) -> DataFrame:
    """Delivered sales per purchase month, through the calendar; month ascending."""
    orders = delivered_orders(orders_fact, "order_purchase_date").join(
        dates_dim.selectExpr("date_day AS order_purchase_date", "year_month"), "order_purchase_date"
    )
    joined = _item_measures(items_fact).join(orders.select("order_id", "year_month"), "order_id")
    return (
        sales_by(joined, "year_month")
        .selectExpr("year_month", *SALES_MEASURES)
        .orderBy(F.asc_nulls_last("year_month"))
    )


def _category_sales(items_fact: DataFrame, orders_fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    with_category = _item_measures(items_fact).join(
        products_dim.select("product_id", "product_category_name_english"), "product_id", "left"
    )
    joined = with_category.join(delivered_orders(orders_fact), "order_id").withColumn(
        "product_category", F.expr(f"coalesce(product_category_name_english, '{UNKNOWN_CATEGORY}')")
    )
    return sales_by(joined, "product_category").selectExpr("product_category", *SALES_MEASURES)


def _by_revenue(df: DataFrame, tie: str) -> DataFrame:
    return df.orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last(tie))


def category_revenue(items_fact: DataFrame, orders_fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Delivered sales per English category ('unknown' when missing), revenue descending."""
    return _by_revenue(_category_sales(items_fact, orders_fact, products_dim), "product_category")


def top_categories(
    items_fact: DataFrame, orders_fact: DataFrame, products_dim: DataFrame, k: int = 10
) -> DataFrame:
    """The first ``k`` rows of :func:`category_revenue`."""
    return category_revenue(items_fact, orders_fact, products_dim).limit(k)


def top_sellers(
    items_fact: DataFrame, orders_fact: DataFrame, sellers_dim: DataFrame, k: int = 20
) -> DataFrame:
    """The ``k`` sellers with the highest delivered revenue.

    Items are reduced to one row per seller before the seller lookup, so a
    seller holding a large share of all items never lands in one join task.
    An item joins every seller row with its id, so a seller id listed twice
    with the same city and state counts its items twice, as a plain join
    of items and sellers would.
    """
    joined = _item_measures(items_fact).join(delivered_orders(orders_fact), "order_id")
    per_seller = sales_by(joined, "seller_id")
    sellers = sellers_dim.groupBy("seller_id", "seller_city", "seller_state").agg(F.expr("count(1) AS copies"))
    ranked = per_seller.join(sellers, "seller_id").selectExpr(
        "seller_id",
        "seller_city",
        "seller_state",
        "order_count",
        "item_count * copies AS item_count",
        f"{money('revenue_sum * copies')} AS revenue",
        f"{money('freight_sum * copies')} AS freight_value",
    )
    return _by_revenue(ranked, "seller_id").limit(k)


def orders_by_state(orders_fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Orders of all statuses per customer state with delivered, canceled and rate.

    Orders are counted per customer before the customer lookup, so the join
    sees one row per customer and a customer with a large share of all
    orders never fills one join task.  Counts are then multiplied out over
    the customer rows they join, exactly as joining every order would.
    """
    per_customer = orders_fact.groupBy("customer_id").agg(
        *_agg(
            "count(order_id) AS total_orders",
            f"count(CASE WHEN order_status = '{DELIVERED}' THEN order_id END) AS delivered_orders",
            f"count(CASE WHEN order_status = '{CANCELED}' THEN order_id END) AS canceled_orders",
        )
    )
    joined = per_customer.join(customers_dim.select("customer_id", "customer_state"), "customer_id")
    counts = joined.groupBy("customer_state").agg(
        *_agg(
            "sum(total_orders) AS total_orders",
            "sum(delivered_orders) AS delivered_orders",
            "sum(canceled_orders) AS canceled_orders",
        )
    )
    return counts.selectExpr(
        "customer_state",
        "total_orders",
        "delivered_orders",
        "canceled_orders",
        f"{percent('delivered_orders', 'total_orders')} AS delivery_rate_pct",
    ).orderBy(F.desc_nulls_first("total_orders"), F.asc_nulls_last("customer_state"))


def _payment_totals(payments_fact: DataFrame, orders_fact: DataFrame) -> DataFrame:
    joined = payments_fact.join(delivered_orders(orders_fact), "order_id")
    per_order = joined.groupBy("order_id", "payment_type").agg(
        *_agg(
            "count(payment_key) AS payment_count",
            "sum(payment_value) AS value_sum",
            "count(payment_value) AS value_count",
            "sum(payment_installments) AS installments_sum",
            "count(payment_installments) AS installments_count",
        )
    )
    return per_order.groupBy("payment_type").agg(
        *_agg(
            "sum(payment_count) AS payment_count",
            "count(1) AS order_count",
            "sum(value_sum) AS value_sum",
            "sum(value_count) AS value_count",
            "sum(installments_sum) AS installments_sum",
            "sum(installments_count) AS installments_count",
        )
    )


PAYMENT_MEASURES = (
    "payment_type",
    "payment_count",
    "order_count",
    f"{money('value_sum')} AS total_payment_value",
    f"{exact_mean('value_sum', 'value_count', total_scale=2)} AS average_payment_value",
    f"{exact_mean('installments_sum', 'installments_count')} AS average_installments",
)


def _by_total(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc_nulls_first("total_payment_value"), F.asc_nulls_last("payment_type"))


def payments_by_type(payments_fact: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Delivered payments per payment type: counts, orders, total and exact means."""
    return _by_total(_payment_totals(payments_fact, orders_fact).selectExpr(*PAYMENT_MEASURES))


def payment_method_share(payments_fact: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """:func:`payments_by_type` plus each type's percent of delivered payment value.

    The share divides the unrounded type total by the unrounded overall total.
    The overall total is a window over the grouped result, which has one row
    per payment type.
    """
    totals = _payment_totals(payments_fact, orders_fact).withColumn("overall_sum", F.expr("sum(value_sum) OVER ()"))
    share = percent("value_sum", "overall_sum", scale=2)
    return _by_total(totals.selectExpr(*PAYMENT_MEASURES, f"{share} AS payment_share_pct"))


def category_review_scores(
    items_fact: DataFrame, products_dim: DataFrame, orders_fact: DataFrame
) -> DataFrame:
    """Mean review score of delivered orders per English category.

    Each (order, category) pair counts once, so an order with several items
    in one category does not weigh more.  The pairs are made distinct within
    an ``order_id`` hash partitioning that the following join reuses.
    """
    pairs = (
        items_fact.select("order_id", "product_id")
        .join(products_dim.select("product_id", "product_category_name_english"), "product_id", "left")
        .selectExpr("order_id", f"coalesce(product_category_name_english, '{UNKNOWN_CATEGORY}') AS product_category")
        .repartition("order_id")
        .distinct()
    )
    joined = pairs.join(delivered_orders(orders_fact, "average_review_score"), "order_id")
    scores = joined.groupBy("product_category").agg(
        *_agg("count(average_review_score) AS reviewed_order_count", "sum(average_review_score) AS score_sum")
    )
    mean = ratio("score_sum", "reviewed_order_count", scale=16)
    return scores.selectExpr(
        "product_category", "reviewed_order_count", f"{mean} AS average_review_score"
    ).orderBy(F.desc_nulls_last("average_review_score"), F.asc_nulls_last("product_category"))


def _delivery_stats(orders_fact: DataFrame, customers_dim: DataFrame, quantiles: tuple[float, ...]) -> DataFrame:
    """Per state: order count, day sum and count, exact percentiles, minimum and maximum.

    Delivered orders are first counted per (customer, delivery days), so the
    customer lookup joins one row per customer and day count, and the
    percentiles take those counts as frequencies: the result is the same as
    over every order, but no join task holds all orders of a hot customer.
    """
    per_customer = (
        orders_fact.where(f"order_status = '{DELIVERED}' AND delivery_days IS NOT NULL")
        .groupBy("customer_id", "delivery_days")
        .agg(*_agg("count(order_id) AS orders", "count(1) AS n"))
    )
    joined = per_customer.join(customers_dim.select("customer_id", "customer_state"), "customer_id")
    levels = ", ".join(str(q) for q in quantiles)
    return joined.groupBy("customer_state").agg(
        *_agg(
            "sum(orders) AS delivered_order_count",
            "sum(delivery_days * n) AS days_sum",
            "sum(n) AS days_count",
            # Exact, interpolated percentiles; the aggregation state is a map of
            # distinct day counts, which stays small however many orders there are.
            f"percentile(delivery_days, array({levels}), n) AS quantiles",
            "min(delivery_days) AS minimum_delivery_days",
            "max(delivery_days) AS maximum_delivery_days",
        )
    )


def _delivery_columns(with_p90: bool) -> list[str]:
    columns = [
        "customer_state",
        "delivered_order_count",
        f"{exact_mean('days_sum', 'days_count')} AS average_delivery_days",
        f"{round2('quantiles[0]')} AS median_delivery_days",
    ]
    if with_p90:
        columns.append(f"{round2('quantiles[1]')} AS p90_delivery_days")
    return columns + ["minimum_delivery_days", "maximum_delivery_days"]


def delivery_time_by_state(orders_fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Delivery days of delivered orders per state; mean ascending."""
    stats = _delivery_stats(orders_fact, customers_dim, (0.5,))
    return stats.selectExpr(*_delivery_columns(False)).orderBy(
        F.asc_nulls_last("average_delivery_days"), F.asc_nulls_last("customer_state")
    )


def delivery_performance(orders_fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """:func:`delivery_time_by_state` plus the 90th percentile; slowest states first."""
    stats = _delivery_stats(orders_fact, customers_dim, (0.5, 0.9))
    return stats.selectExpr(*_delivery_columns(True)).orderBy(
        F.desc_nulls_first("average_delivery_days"), F.asc_nulls_last("customer_state")
    )


def revenue_by_month(orders_fact: DataFrame, items_fact: DataFrame) -> DataFrame:
    """Delivered sales per purchase month with average order value; month ascending."""
    orders = delivered_orders(orders_fact, "trunc(order_purchase_date, 'month') AS order_month")
    joined = _item_measures(items_fact).join(orders, "order_id")
    average = exact_mean("revenue_sum", "order_count", total_scale=2)
    return (
        sales_by(joined, "order_month")
        .selectExpr("order_month", *SALES_MEASURES, f"{average} AS average_order_value")
        .orderBy(F.asc_nulls_last("order_month"))
    )


def order_status_share(orders_fact: DataFrame) -> DataFrame:
    """Orders per status (all statuses) with each status's percent of all orders.

    The overall count is a window over the grouped result, one row per status.
    """
    counts = orders_fact.groupBy("order_status").agg(F.expr("count(order_id) AS order_count"))
    with_total = counts.withColumn("all_orders", F.expr("sum(order_count) OVER ()"))
    return with_total.selectExpr(
        "order_status", "order_count", f"{percent('order_count', 'all_orders')} AS order_share_pct"
    ).orderBy(F.desc_nulls_first("order_count"), F.asc_nulls_last("order_status"))


def seller_delivery_performance(items_fact: DataFrame, orders: DataFrame, sellers_dim: DataFrame) -> DataFrame:
    """Per seller: delivered orders, how many arrived after the promised date, and delivery days.

    ``orders`` is the staged order table (it holds the estimated date).  An
    order counts once per seller whose items it holds, when its status is
    exactly 'delivered' and both its delivery and estimated dates are known.
    Orders are reduced to (seller, delivery days) counts before the seller
    lookup, so a seller with a large share of all items never fills one task,
    and the exact median takes those counts as frequencies.  Sellers without
    such orders are absent; a seller listed under several rows of the seller
    table is reported once, with its smallest state.  Sorted by late share
    descending, then seller id.
    """
    pairs = items_fact.select("order_id", "seller_id").where("seller_id IS NOT NULL").repartition("order_id").distinct()
    delivered = orders.where(
        f"order_status = '{DELIVERED}' AND order_delivered_customer_date IS NOT NULL "
        "AND order_estimated_delivery_date IS NOT NULL"
    ).selectExpr(
        "order_id",
        "CAST(extract(DAY FROM order_delivered_customer_date - order_purchase_timestamp) AS int) AS delivery_days",
        "order_delivered_customer_date > order_estimated_delivery_date AS late",
    )
    per_days = (
        pairs.join(delivered, "order_id")
        .groupBy("seller_id", "delivery_days")
        .agg(*_agg("count(1) AS n", "count_if(late) AS late_n"))
    )
    per_seller = per_days.groupBy("seller_id").agg(
        *_agg(
            "sum(n) AS delivered_order_count",
            "sum(late_n) AS late_order_count",
            "sum(CASE WHEN delivery_days IS NOT NULL THEN delivery_days * n END) AS days_sum",
            "sum(CASE WHEN delivery_days IS NOT NULL THEN n END) AS days_count",
            "percentile(delivery_days, 0.5, n) AS median_days",
        )
    )
    sellers = sellers_dim.groupBy("seller_id").agg(F.expr("min(seller_state) AS seller_state"))
    return (
        per_seller.join(sellers, "seller_id")
        .selectExpr(
            "seller_id",
            "seller_state",
            "delivered_order_count",
            "late_order_count",
            f"{percent('late_order_count', 'delivered_order_count')} AS late_share_pct",
            f"{exact_mean('days_sum', 'days_count')} AS average_delivery_days",
            f"{round2('median_days')} AS median_delivery_days",
        )
        .orderBy(F.desc_nulls_first("late_share_pct"), F.asc_nulls_last("seller_id"))
    )


def repeat_purchase_by_cohort(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per first-purchase month: buying persons and how many bought again within 90 and 180 days.

    ``orders`` and ``customers`` are staged tables; a person is a
    customer_unique_id, across all of its customer ids, and every order
    status counts.  A person repeats within d days when another of their
    purchases falls after the first one and no more than d days later.
    Purchases are first reduced to distinct (person, time) pairs, so the
    join back to each person's first purchase carries at most one row per
    purchase instant; a person with a very large share of all orders is
    split across tasks by adaptive skew handling of that join.
    """
    purchases = (
        orders.where("order_purchase_timestamp IS NOT NULL")
        .select("customer_id", "order_purchase_timestamp")
        .join(customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id"), "customer_id")
        .select("customer_unique_id", F.col("order_purchase_timestamp").alias("purchased_at"))
        .distinct()
    )
    firsts = purchases.groupBy("customer_unique_id").agg(F.expr("min(purchased_at) AS first_at"))
    per_person = (
        purchases.join(firsts, "customer_unique_id")
        .groupBy("customer_unique_id", "first_at")
        .agg(
            *_agg(
                "max(purchased_at > first_at AND purchased_at <= first_at + INTERVAL 90 DAYS) AS repeat_90",
                "max(purchased_at > first_at AND purchased_at <= first_at + INTERVAL 180 DAYS) AS repeat_180",
            )
        )
    )
    cohorts = per_person.groupBy(F.expr("trunc(to_date(first_at), 'month') AS cohort_month")).agg(
        *_agg(
            "count(1) AS buyers",
            "count_if(repeat_90) AS repeat_90_days",
            "count_if(repeat_180) AS repeat_180_days",
        )
    )
    return cohorts.selectExpr(
        "cohort_month",
        "buyers",
        "repeat_90_days",
        "repeat_180_days",
        f"{percent('repeat_90_days', 'buyers')} AS repeat_90_pct",
        f"{percent('repeat_180_days', 'buyers')} AS repeat_180_pct",
    ).orderBy(F.asc_nulls_last("cohort_month"))


def freight_share_by_state(items_fact: DataFrame, orders_fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Per customer state: delivered item value, freight, and freight as a percent of item value.

    Items of delivered orders are summed per order on the ``order_id``
    partitioning of their join, then per customer, and only then joined to
    the customer's state, so hot customers and states never gather their
    rows in one task.  Sums skip NULL prices and freights; the percent is
    rounded once and NULL when the price sum is zero or NULL.  Sorted by the
    percent descending, then state.
    """
    joined = _item_measures(items_fact).join(delivered_orders(orders_fact, "customer_id"), "order_id")
    per_customer = (
        joined.groupBy("order_id", "customer_id")
        .agg(*_agg("count(order_item_key) AS item_count", "sum(price) AS price_sum", "sum(freight_value) AS freight_sum"))
        .groupBy("customer_id")
        .agg(*_agg("sum(item_count) AS item_count", "sum(price_sum) AS price_sum", "sum(freight_sum) AS freight_sum"))
    )
    per_state = (
        per_customer.join(customers_dim.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(*_agg("sum(item_count) AS item_count", "sum(price_sum) AS price_sum", "sum(freight_sum) AS freight_sum"))
    )
    return per_state.selectExpr(
        "customer_state",
        "item_count",
        f"{money('price_sum')} AS item_value",
        f"{money('freight_sum')} AS freight_value",
        f"{percent('freight_sum', 'price_sum', scale=2)} AS freight_share_pct",
    ).orderBy(F.desc_nulls_first("freight_share_pct"), F.asc_nulls_last("customer_state"))


def late_share_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, how many arrived after the estimate, and the percent.

    ``orders`` is the staged order table.  An order counts when its status
    is exactly 'delivered' and its purchase, delivery and estimated dates are
    known.  Sorted by month.
    """
    counted = (
        orders.where(
            f"order_status = '{DELIVERED}' AND order_purchase_timestamp IS NOT NULL "
            "AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL"
        )
        .groupBy(F.expr("trunc(to_date(order_purchase_timestamp), 'month') AS order_month"))
        .agg(
            *_agg(
                "count(1) AS delivered_orders",
                "count_if(order_delivered_customer_date > order_estimated_delivery_date) AS late_orders",
            )
        )
    )
    return counted.selectExpr(
        "order_month",
        "delivered_orders",
        "late_orders",
        f"{percent('late_orders', 'delivered_orders')} AS late_share_pct",
    ).orderBy(F.asc_nulls_last("order_month"))
