"""Staging: raw text tables to cleaned, typed tables.

Every staged table keeps every raw row: there is no filter, deduplication
or case folding.  Each value is trimmed of U+0020 spaces and an empty
result becomes NULL; typed columns are then converted strictly, so a value
that does not convert fails the job instead of silently turning NULL.
Staging is a pure projection, so it runs inside the scan's code-generated
stage and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emporium import contracts as C
from emporium.functions.cleaning import clean_sql, converted_sql, quote


def typed_columns(contract: C.TableContract) -> list[str]:
    """SQL that cleans, types and names each column of a raw table by its contract."""
    columns = []
    for name in contract.columns:
        target = quote(contract.staged_column(name))
        type_name = contract.types.get(name)
        if type_name is None:
            columns.append(f"{clean_sql(name)} AS {target}")
        else:
            columns.append(f"{converted_sql(name, type_name, f'{contract.name}.{name}')} AS {target}")
    return columns


def stage(raw: DataFrame, contract: C.TableContract) -> DataFrame:
    """Clean and type ``raw`` by its contract, renaming misspelt columns."""
    return raw.selectExpr(*typed_columns(contract))


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers with their five columns cleaned; zip prefixes stay text."""
    return stage(raw, C.CUSTOMERS)


def stg_geolocation(raw: DataFrame) -> DataFrame:
    """Geolocation rows with coordinates rounded to six decimals; copies stay."""
    return stage(raw, C.GEOLOCATION)


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Item lines with typed item number, shipping limit, price and freight."""
    return stage(raw, C.ORDER_ITEMS)


def stg_order_payments(raw: DataFrame) -> DataFrame:
    """Payments with typed sequence, installments and value."""
    return stage(raw, C.ORDER_PAYMENTS)


def stg_order_reviews(raw: DataFrame) -> DataFrame:
    """Reviews with typed score and timestamps; comment text kept exactly."""
    return stage(raw, C.ORDER_REVIEWS)


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders with the five lifecycle timestamps typed; status case kept."""
    return stage(raw, C.ORDERS)


def stg_products(raw: DataFrame) -> DataFrame:
    """Products with seven integer measures and corrected column names."""
    return stage(raw, C.PRODUCTS)


def stg_sellers(raw: DataFrame) -> DataFrame:
    """Sellers with their four columns cleaned."""
    return stage(raw, C.SELLERS)


def stg_category_translation(raw: DataFrame) -> DataFrame:
    """Category translations with both columns cleaned."""
    return stage(raw, C.CATEGORY_TRANSLATION)
