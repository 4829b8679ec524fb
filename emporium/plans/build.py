"""Lazy construction of the staged, intermediate and mart layers.

Nothing here runs a job: every property is a DataFrame whose plan reaches
back to the raw scans, so Catalyst prunes columns and pushes filters all
the way down when a report reads only part of a mart.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import models, staging
from emporium.sources.raw import read_raw_tables


class Warehouse:
    """The layers of one warehouse built from nine raw tables.

    Stored staged tables, where given, take the place of the lazy ones.
    """

    def __init__(self, raw: Mapping[str, DataFrame], staged: Mapping[str, DataFrame] | None = None):
        self.raw = raw
        vars(self).update(staged or {})

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        return cls(read_raw_tables(spark, source_dir))

    # Staged layer -------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["customers"])

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw["geolocation"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["order_items"])

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw["order_payments"])

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.raw["order_reviews"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["order_headers"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw["products"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw["sellers"])

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return staging.stg_category_translation(self.raw["product_category_name_translation"])

    def staged(self) -> dict[str, DataFrame]:
        return {
            "stg_customers": self.stg_customers,
            "stg_geolocation": self.stg_geolocation,
            "stg_order_items": self.stg_order_items,
            "stg_order_payments": self.stg_order_payments,
            "stg_order_reviews": self.stg_order_reviews,
            "stg_orders": self.stg_orders,
            "stg_products": self.stg_products,
            "stg_sellers": self.stg_sellers,
            "stg_category_translation": self.stg_category_translation,
        }

    # Intermediate layer ---------------------------------------------------
    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        return models.int_orders_enriched(
            self.stg_orders, self.stg_customers, self.stg_order_payments, self.stg_order_reviews
        )

    @cached_property
    def int_order_items_enriched(self) -> DataFrame:
        return models.int_order_items_enriched(
            self.stg_order_items, self.stg_products, self.stg_sellers, self.stg_category_translation
        )

    # Marts ------------------------------------------------------------------
    # Facts keep no lookup columns, so they are built without the lookup joins of the enriched views.
    @cached_property
    def order_measures(self) -> DataFrame:
        return models.order_measures(self.stg_orders, self.stg_order_payments, self.stg_order_reviews)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return models.fact_orders(self.order_measures)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return models.fact_order_items(self.stg_order_items)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return models.fact_payments(self.stg_order_payments)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return models.dim_customers(self.stg_customers, self.order_measures)

    @cached_property
    def dim_products(self) -> DataFrame:
        return models.dim_products(self.stg_products, self.stg_category_translation)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return models.dim_sellers(self.stg_sellers)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return models.dim_dates(self.stg_orders, self.stg_order_items)

    def marts(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_sellers": self.dim_sellers,
            "dim_dates": self.dim_dates,
            "fact_orders": self.fact_orders,
            "fact_order_items": self.fact_order_items,
            "fact_payments": self.fact_payments,
        }


class Marts:
    """Reports' view of the seven mart tables, however they were produced.

    Built either from a :class:`Warehouse` (lazy, straight from raw tables)
    or from stored mart tables.
    """

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self.__dict__["tables"][name]
        except KeyError:
            raise AttributeError(name) from None
