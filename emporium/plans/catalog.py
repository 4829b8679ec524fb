"""All relations of the warehouse by name, for ad-hoc SQL.

Raw tables are in the namespace ``raw``, all others in ``analytics``.  Staged and intermediate relations
store no rows: they are views over the raw names, so they always show the current raw tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.contracts import MARTS, RAW_TABLES
from emporium.functions.measures import mean_to_scale
from emporium.operators.models import PRODUCT_MEASURES
from emporium.operators.staging import typed_columns
from emporium.sources.warehouse import Run

RAW = "raw"
ANALYTICS = "analytics"

STAGED_NAMES = {contract.name: f"stg_{contract.name}" for contract in RAW_TABLES} | {
    "order_headers": "stg_orders",
    "product_category_name_translation": "stg_category_translation",
}

INT_ORDERS_ENRICHED = f"""
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state, o.order_status,
       o.order_purchase_timestamp, o.order_delivered_customer_date,
       p.total_payment_value, p.payment_count, r.average_review_score, r.review_count
FROM {ANALYTICS}.stg_orders o
LEFT JOIN (
    SELECT order_id, sum(payment_value) AS total_payment_value, count(1) AS payment_count
    FROM {ANALYTICS}.stg_order_payments GROUP BY order_id
) p ON o.order_id = p.order_id
LEFT JOIN (
    SELECT order_id, {mean_to_scale("sum(review_score)", "count(review_score)", 16)} AS average_review_score, count(1) AS review_count
    FROM {ANALYTICS}.stg_order_reviews GROUP BY order_id
) r ON o.order_id = r.order_id
LEFT JOIN {ANALYTICS}.stg_customers c ON o.customer_id = c.customer_id
"""

INT_ORDER_ITEMS_ENRICHED = f"""
SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name, t.product_category_name_english,
       {", ".join(f"p.{name}" for name in PRODUCT_MEASURES)},
       i.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state, i.shipping_limit_date, i.price, i.freight_value
FROM {ANALYTICS}.stg_order_items i
LEFT JOIN {ANALYTICS}.stg_products p ON i.product_id = p.product_id
LEFT JOIN {ANALYTICS}.stg_category_translation t ON p.product_category_name = t.product_category_name
LEFT JOIN {ANALYTICS}.stg_sellers s ON i.seller_id = s.seller_id
"""


def view_definitions() -> dict[str, str]:
    """The query behind each staged and intermediate relation."""
    staged = {STAGED_NAMES[c.name]: f"SELECT {', '.join(typed_columns(c))} FROM {RAW}.{c.name}" for c in RAW_TABLES}
    return staged | {"int_orders_enriched": INT_ORDERS_ENRICHED, "int_order_items_enriched": INT_ORDER_ITEMS_ENRICHED}


def publish_names(raw: Run, marts: Run | None = None) -> None:
    """Make all relations readable by name, the marts if there are any yet.

    Names are settled once; what they show follows every later commit.
    """
    raw.publish(RAW)
    raw.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ANALYTICS}")
    for name, query in view_definitions().items():
        raw.spark.sql(f"CREATE OR REPLACE VIEW {ANALYTICS}.{name} AS {query}")
    if marts:
        marts.publish(ANALYTICS)


def named_relations(spark: SparkSession) -> DataFrame:
    """(namespace, relation, kind, column_count, row_count) of the 27 relations, read by name.

    ``kind`` is 'table' for relations that store rows and 'view' for the others.
    """
    relations = [(RAW, c.name, "table") for c in RAW_TABLES]
    relations += [(ANALYTICS, name, "view") for name in view_definitions()] + [(ANALYTICS, name, "table") for name in MARTS]

    def described(namespace: str, name: str, kind: str) -> DataFrame:
        table = spark.table(f"{namespace}.{name}")
        row_count = table.agg(F.count("*").alias("row_count"))
        return row_count.selectExpr(f"'{namespace}' AS namespace", f"'{name}' AS relation", f"'{kind}' AS kind", f"{len(table.columns)} AS column_count", "row_count")

    return reduce(DataFrame.unionByName, [described(*relation) for relation in relations])
