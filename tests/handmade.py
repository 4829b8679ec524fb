"""A small hand-computed marketplace, built as raw text tables.

All ids, names and amounts are made up for the tests.

Customers c1 and c3 live in SP and c2 in RJ; c3 never ordered.  Product p1's
category translates to 'toys', p2's has no translation.  Seller s1 sells
everything, and each shipping limit equals its order's purchase time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.contracts import CONTRACTS

CUSTOMERS = [
    ("c1", "u1", "01001", "sao paulo", "SP"),
    ("c2", "u2", "20001", "rio de janeiro", "RJ"),
    ("c3", "u3", "01002", "sao paulo", "SP"),
]
GEOLOCATION = [("01001", "-23.1234565", "-46.6", "sao paulo", "SP")]
ORDERS = [
    ("o1", "c1", "delivered", "2016-12-31 23:00:00", None, None, "2017-01-02 01:00:00", "2017-01-10 00:00:00"),
    ("o2", "c1", "delivered", "2017-01-05 10:00:00", None, None, "2017-01-15 10:00:00", "2017-01-20 00:00:00"),
    ("o3", "c2", "canceled", "2017-01-06 08:00:00", None, None, None, "2017-01-20 00:00:00"),
    ("o4", "c2", "delivered", "2017-01-07 08:00:00", None, None, None, "2017-01-20 00:00:00"),
]
ITEMS = [
    ("o1", "1", "p1", "s1", "2016-12-31 23:00:00", "10.00", "1.00"),
    ("o1", "2", "p1", "s1", "2016-12-31 23:00:00", "20.00", "2.00"),
    ("o2", "1", "p1", "s1", "2017-01-05 10:00:00", "40.00", "4.00"),
    ("o2", "2", "p2", "s1", "2017-01-05 10:00:00", "5.00", None),
    ("o3", "1", "p2", "s1", "2017-01-06 08:00:00", "99.00", "9.00"),
]
PAYMENTS = [
    ("o1", "1", "credit_card", "3", "30.00"),
    ("o1", "2", "voucher", "1", "3.00"),
    ("o2", "1", "credit_card", "2", "49.00"),
    ("o4", "1", "boleto", "1", "18.00"),
]
REVIEWS = [
    ("r1", "o1", "5", None, None, "2017-01-03 00:00:00", "2017-01-04 00:00:00"),
    ("r2", "o1", "4", None, None, "2017-01-03 00:00:00", "2017-01-04 00:00:00"),
    ("r3", "o2", "2", None, None, "2017-01-16 00:00:00", "2017-01-17 00:00:00"),
]
PRODUCTS = [
    ("p1", "brinquedos", "10", "100", "1", "500", "10", "10", "10"),
    ("p2", "sem_traducao", "12", "120", "2", "600", "20", "20", "20"),
]
SELLERS = [("s1", "01003", "sao paulo", "SP")]
TRANSLATION = [("brinquedos", "toys")]

ROWS = {
    "customers": CUSTOMERS,
    "geolocation": GEOLOCATION,
    "order_items": ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
    "order_headers": ORDERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "product_category_name_translation": TRANSLATION,
}


def raw_tables(spark: SparkSession, overrides: dict[str, list[tuple]] | None = None) -> dict[str, DataFrame]:
    rows = dict(ROWS)
    rows.update(overrides or {})
    return {name: spark.createDataFrame(data, CONTRACTS[name].raw_schema) for name, data in rows.items()}
