"""Table contracts for the nine raw marketplace exports.

One declaration per raw table drives loading, cleaning and every quality
check: the ordered column list (every raw column is nullable text), the
columns that must be filled, the unique keys and the foreign keys between
raw tables.  Staged types are declared here too, so the staging layer,
the CSV loader and the checks never disagree about a column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Staged types.  Money is exact to the cent, coordinates to six decimals,
# and all timestamps are wall-clock times without a zone.
MONEY = "decimal(12,2)"
COORDINATE = "decimal(10,6)"
INTEGER = "int"
TIMESTAMP = "timestamp_ntz"
TEXT = "string"


@dataclass(frozen=True)
class TableContract:
    """What a raw table must look like and how its staged form is typed."""

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    staged_name: str = ""
    # Staged type per raw column; columns not listed stay text.
    types: dict[str, str] = field(default_factory=dict)
    # Staged name per raw column, for columns that are renamed.
    renames: dict[str, str] = field(default_factory=dict)

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    def staged_column(self, raw_column: str) -> str:
        return self.renames.get(raw_column, raw_column)

    @property
    def staged_columns(self) -> tuple[str, ...]:
        return tuple(self.staged_column(c) for c in self.columns)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str


CUSTOMERS = TableContract(
    name="customers",
    columns=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    required=("customer_id", "customer_unique_id"),
    unique=(("customer_id",),),
    staged_name="stg_customers",
)

GEOLOCATION = TableContract(
    name="geolocation",
    columns=(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    required=("geolocation_zip_code_prefix",),
    staged_name="stg_geolocation",
    types={"geolocation_lat": COORDINATE, "geolocation_lng": COORDINATE},
)

ORDER_ITEMS = TableContract(
    name="order_items",
    columns=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    required=("order_id", "order_item_id", "product_id", "seller_id"),
    unique=(("order_id", "order_item_id"),),
    staged_name="stg_order_items",
    types={
        "order_item_id": INTEGER,
        "shipping_limit_date": TIMESTAMP,
        "price": MONEY,
        "freight_value": MONEY,
    },
)

ORDER_PAYMENTS = TableContract(
    name="order_payments",
    columns=(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    required=("order_id", "payment_sequential", "payment_type"),
    unique=(("order_id", "payment_sequential"),),
    staged_name="stg_order_payments",
    types={
        "payment_sequential": INTEGER,
        "payment_installments": INTEGER,
        "payment_value": MONEY,
    },
)

ORDER_REVIEWS = TableContract(
    name="order_reviews",
    columns=(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    required=("review_id", "order_id", "review_score"),
    staged_name="stg_order_reviews",
    types={
        "review_score": INTEGER,
        "review_creation_date": TIMESTAMP,
        "review_answer_timestamp": TIMESTAMP,
    },
)

ORDERS = TableContract(
    name="order_headers",
    columns=(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    required=("order_id", "customer_id", "order_status"),
    unique=(("order_id",),),
    staged_name="stg_orders",
    types={
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_carrier_date": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
    },
)

PRODUCTS = TableContract(
    name="products",
    columns=(
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    required=("product_id",),
    unique=(("product_id",),),
    staged_name="stg_products",
    types={
        "product_name_lenght": INTEGER,
        "product_description_lenght": INTEGER,
        "product_photos_qty": INTEGER,
        "product_weight_g": INTEGER,
        "product_length_cm": INTEGER,
        "product_height_cm": INTEGER,
        "product_width_cm": INTEGER,
    },
    # The export misspells two column names; the staged table corrects them.
    renames={
        "product_name_lenght": "product_name_length",
        "product_description_lenght": "product_description_length",
    },
)

SELLERS = TableContract(
    name="sellers",
    columns=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    required=("seller_id",),
    unique=(("seller_id",),),
    staged_name="stg_sellers",
)

CATEGORY_TRANSLATION = TableContract(
    name="product_category_name_translation",
    columns=("product_category_name", "product_category_name_english"),
    required=("product_category_name", "product_category_name_english"),
    unique=(("product_category_name",),),
    staged_name="stg_category_translation",
)

# Load order of the nine raw tables.
RAW_TABLES: tuple[TableContract, ...] = (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    CATEGORY_TRANSLATION,
)

CONTRACTS: dict[str, TableContract] = {t.name: t for t in RAW_TABLES}

# Foreign keys between raw tables, each to the parent column of the same name.
RAW_FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("order_headers", "customer_id", "customers", "customer_id"),
    ForeignKey("order_items", "order_id", "order_headers", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey("order_payments", "order_id", "order_headers", "order_id"),
    ForeignKey("order_reviews", "order_id", "order_headers", "order_id"),
)

# Mart tables in build order.
DIMENSIONS = ("dim_customers", "dim_products", "dim_sellers", "dim_dates")
FACTS = ("fact_orders", "fact_order_items", "fact_payments")
MARTS = DIMENSIONS + FACTS
