"""One job per query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` is a folder holding the nine raw tables as Parquet.  Each job
builds the layers it needs lazily from the raw scans and returns the result
DataFrame without running it, so the caller decides how to consume it
(write, collect, count) and Catalyst plans the whole chain at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.contracts import CONTRACTS, RAW_TABLES
from emporium.operators import (
    approx,
    assortment,
    backlog,
    buyers,
    changes,
    complaints,
    demand,
    learning,
    models,
    payments,
    places,
    profile,
    quality,
    repair,
    reports,
    retention,
)
from emporium.plans import changes as change_plans
from emporium.plans import refresh
from emporium.plans.build import Warehouse
from emporium.session import checkpoint_root, warehouse_root
from emporium.sources.raw import read_raw_tables, read_table, try_read_table
from emporium.sources.warehouse import Layer


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_folder(spark, source_dir)


# Staged tables -------------------------------------------------------------
def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers."""
    return _wh(spark, source_dir).stg_customers


def stg_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned geolocation with six-decimal coordinates."""
    return _wh(spark, source_dir).stg_geolocation


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned and typed item lines."""
    return _wh(spark, source_dir).stg_order_items


def stg_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned and typed payments."""
    return _wh(spark, source_dir).stg_order_payments


def stg_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned and typed reviews."""
    return _wh(spark, source_dir).stg_order_reviews


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned and typed orders."""
    return _wh(spark, source_dir).stg_orders


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned and typed products with corrected column names."""
    return _wh(spark, source_dir).stg_products


def stg_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sellers."""
    return _wh(spark, source_dir).stg_sellers


def stg_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned category translations."""
    return _wh(spark, source_dir).stg_category_translation


# Intermediate views and marts -------------------------------------------------
def int_orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order with customer, payment totals and review averages."""
    return _wh(spark, source_dir).int_orders_enriched


def int_order_items_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per item line with product, English category and seller."""
    return _wh(spark, source_dir).int_order_items_enriched


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with order count, lifetime value and purchase span."""
    return _wh(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with English category."""
    return _wh(spark, source_dir).dim_products


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension."""
    return _wh(spark, source_dir).dim_sellers


def dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free calendar over every purchase, delivery and shipping-limit day."""
    return _wh(spark, source_dir).dim_dates


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact with date keys and whole delivery days."""
    return _wh(spark, source_dir).fact_orders


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item fact with text key and item total."""
    return _wh(spark, source_dir).fact_order_items


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact with text key."""
    return _wh(spark, source_dir).fact_payments


# Reports ------------------------------------------------------------------------
def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sales per purchase month through the calendar."""
    wh = _wh(spark, source_dir)
    return reports.monthly_revenue(wh.fact_order_items, wh.fact_orders, wh.dim_dates)


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sales per English category."""
    wh = _wh(spark, source_dir)
    return reports.category_revenue(wh.fact_order_items, wh.fact_orders, wh.dim_products)


def top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 sellers with the highest delivered revenue."""
    wh = _wh(spark, source_dir)
    return reports.top_sellers(wh.fact_order_items, wh.fact_orders, wh.dim_sellers)


def orders_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per customer state with delivered and canceled counts."""
    wh = _wh(spark, source_dir)
    return reports.orders_by_state(wh.fact_orders, wh.dim_customers)


def payments_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered payments per payment type."""
    wh = _wh(spark, source_dir)
    return reports.payments_by_type(wh.fact_payments, wh.fact_orders)


def category_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score of delivered orders per English category."""
    wh = _wh(spark, source_dir)
    return reports.category_review_scores(wh.fact_order_items, wh.dim_products, wh.fact_orders)


def delivery_time_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery days per customer state with exact median."""
    wh = _wh(spark, source_dir)
    return reports.delivery_time_by_state(wh.fact_orders, wh.dim_customers)


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sales per purchase month with average order value."""
    wh = _wh(spark, source_dir)
    return reports.revenue_by_month(wh.fact_orders, wh.fact_order_items)


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten categories with the highest delivered revenue."""
    wh = _wh(spark, source_dir)
    return reports.top_categories(wh.fact_order_items, wh.fact_orders, wh.dim_products)


def order_status_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per status with percent of all orders."""
    return reports.order_status_share(_wh(spark, source_dir).fact_orders)


def payment_method_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered payments per type with share of payment value."""
    wh = _wh(spark, source_dir)
    return reports.payment_method_share(wh.fact_payments, wh.fact_orders)


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery days per state with exact median and 90th percentile."""
    wh = _wh(spark, source_dir)
    return reports.delivery_performance(wh.fact_orders, wh.dim_customers)


# Quality --------------------------------------------------------------------------
def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, source_dir)


def check_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw table exists with exactly its contracted columns in order."""
    tables = {c.name: try_read_table(spark, source_dir, c.name) for c in RAW_TABLES}
    return quality.check_schema(spark, tables)


def check_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank required values per raw (table, column)."""
    return quality.check_required(_raw(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicated key groups per raw unique key."""
    return quality.check_unique_keys(_raw(spark, source_dir))


def check_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw child rows without a parent, per raw relationship."""
    return quality.check_orphans(_raw(spark, source_dir))


def all_relations(wh: Warehouse) -> dict[str, DataFrame]:
    """Raw, staged, intermediate and mart relations by name."""
    relations = {name: wh.raw[name] for name in wh.raw}
    relations.update(wh.staged())
    relations["int_orders_enriched"] = wh.int_orders_enriched
    relations["int_order_items_enriched"] = wh.int_order_items_enriched
    relations.update(wh.marts())
    return relations


def test_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts for every declared not-null column across layers."""
    return quality.test_not_null(all_relations(_wh(spark, source_dir)))


def test_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated non-NULL values for every declared unique column across layers."""
    return quality.test_unique(all_relations(_wh(spark, source_dir)))


def test_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart child values without a parent, per declared relationship."""
    return quality.test_relationships(all_relations(_wh(spark, source_dir)))


def declared_test_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """All declared tests over raw, staged, intermediate and mart relations.

    The two enriched views are materialized once (reliable checkpoints in
    the session's checkpoint folder) and the marts are derived from them,
    so no join is computed more than once however many tests read it.
    """
    checkpoint_root(spark)
    wh = _wh(spark, source_dir)
    relations = {name: wh.raw[name] for name in wh.raw}
    relations.update(wh.staged())
    orders = wh.int_orders_enriched.checkpoint(eager=True)
    items = wh.int_order_items_enriched.checkpoint(eager=True)
    relations["int_orders_enriched"] = orders
    relations["int_order_items_enriched"] = items
    relations["fact_orders"] = models.fact_orders(orders).checkpoint(eager=True)
    relations["dim_customers"] = models.dim_customers(wh.stg_customers, orders).checkpoint(eager=True)
    relations["fact_order_items"] = models.fact_order_items(items)
    relations["dim_products"] = wh.dim_products.checkpoint(eager=True)
    relations["dim_dates"] = wh.dim_dates.checkpoint(eager=True)
    relations["dim_sellers"] = wh.dim_sellers
    relations["fact_payments"] = wh.fact_payments
    return quality.declared_test_suite(relations)


# Profiles -------------------------------------------------------------------------
def _stats(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return _union_all([profile.column_stats(spark, name, df) for name, df in raw.items()])


def _types(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return _union_all([profile.column_types(spark, name, df) for name, df in raw.items()])


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def profile_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, column count and column names of each raw table."""
    raw = _raw(spark, source_dir)
    return _union_all([profile.profile_shape(spark, name, df) for name, df in raw.items()])


def profile_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inferred type of each raw text column."""
    return profile.profile_types(_types(spark, source_dir))


def profile_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns with NULLs in each raw table, with count and percent."""
    return profile.profile_missing(_types(spark, source_dir))


def profile_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus full-row copies in each raw table."""
    raw = _raw(spark, source_dir)
    return _union_all([profile.profile_duplicate_rows(name, df) for name, df in raw.items()])


def profile_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct non-NULL values of every raw column."""
    return profile.profile_cardinality(_stats(spark, source_dir))


def profile_candidate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw columns with no NULL and no repeated value."""
    return profile.profile_candidate_keys(_stats(spark, source_dir))


def profile_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten stored rows of each raw table."""
    raw = _raw(spark, source_dir)
    return _union_all([profile.profile_sample(name, df) for name, df in raw.items()])


def dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column statistic of every raw table, one row per (table, column).

    The ten-row samples are a side output, written under the warehouse
    folder (``profiles/samples``), replacing the previous samples.
    """
    raw = _raw(spark, source_dir)
    samples = _union_all([profile.profile_sample(name, df) for name, df in raw.items()])
    samples.write.mode("overwrite").parquet(f"{warehouse_root(spark)}/profiles/samples")
    return profile.dataset_profile(spark, raw)


# Stored builds --------------------------------------------------------------------
def staging_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and store the nine raw tables in the warehouse; (relation, row_count)."""
    return refresh.staging_build(spark, _raw(spark, source_dir), warehouse_root(spark))


def star_schema_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, store and commit the seven marts; (table_name, row_count)."""
    return refresh.star_schema_build(spark, _raw(spark, source_dir), warehouse_root(spark))


def warehouse_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store raw tables and marts and make all 27 relations readable by name, each with its columns and rows."""
    return refresh.warehouse_catalog(spark, _raw(spark, source_dir), warehouse_root(spark))


def marts_change_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the marts, bring them up to date with the feed of order changes, and count what changed in each."""
    root, raw = warehouse_root(spark), _raw(spark, source_dir)
    checkpoint_root(spark)
    refresh.star_schema_build(spark, raw, root)
    feed = changes.stg_order_changes(read_table(spark, source_dir, "order_changes"))
    return change_plans.marts_change_refresh(spark, raw, feed, root)


def analytics_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the marts, then store the seven analytical reports; (report_name, row_count)."""
    root = warehouse_root(spark)
    refresh.star_schema_build(spark, _raw(spark, source_dir), root)
    return refresh.analytics_report_run(spark, root)


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the marts, then store the five dashboard results; (result_name, row_count)."""
    root = warehouse_root(spark)
    refresh.star_schema_build(spark, _raw(spark, source_dir), root)
    return refresh.dashboard_refresh(spark, root)


# Approximate reports and learned models ----------------------------------------------------
def approx_delivery_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state."""
    wh = _wh(spark, source_dir)
    return approx.approx_delivery_percentiles(wh.fact_orders, wh.dim_customers)


def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact orders and approximate distinct buying persons per purchase month."""
    wh = _wh(spark, source_dir)
    return approx.approx_distinct_buyers_by_month(wh.stg_orders, wh.stg_customers)


def _order_features(wh: Warehouse) -> DataFrame:
    per_order = learning.item_features(wh.stg_order_items, wh.stg_products, wh.stg_sellers)
    return learning.order_features(wh.stg_orders, wh.stg_customers, per_order)


def late_delivery_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery probability of all open and the latest delivered orders, from a model of earlier ones."""
    return learning.late_delivery_classifier(_order_features(_wh(spark, source_dir))).predictions


def review_score_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted review score of the latest reviewed orders, from a model of earlier ones."""
    wh = _wh(spark, source_dir)
    labelled = learning.review_features(_order_features(wh), wh.stg_order_reviews, wh.stg_order_payments)
    return learning.review_score_prediction(labelled).predictions


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: delivered orders, share delivered late, mean and median delivery days."""
    wh = _wh(spark, source_dir)
    return reports.seller_delivery_performance(wh.fact_order_items, wh.stg_orders, wh.dim_sellers)


def repeat_purchase_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first-purchase month: buyers and the share buying again within 90 and 180 days."""
    wh = _wh(spark, source_dir)
    return reports.repeat_purchase_by_cohort(wh.stg_orders, wh.stg_customers)


def freight_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state: delivered item value, freight and freight share."""
    wh = _wh(spark, source_dir)
    return reports.freight_share_by_state(wh.fact_order_items, wh.fact_orders, wh.dim_customers)


def late_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month: delivered orders and the share delivered after the estimate."""
    return reports.late_share_by_month(_wh(spark, source_dir).stg_orders)


def installments_by_value_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered payments per value band: count, mean installments and share paid by card."""
    wh = _wh(spark, source_dir)
    return payments.installments_by_value_band(wh.fact_payments, wh.stg_orders)


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: what its items cost against what was paid."""
    wh = _wh(spark, source_dir)
    return payments.order_payment_reconciliation(wh.stg_orders, wh.stg_order_items, wh.stg_order_payments)


def seller_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and purchase month: delivered orders, value of the items and the seller's part of what was paid."""
    wh = _wh(spark, source_dir)
    return payments.seller_statements(wh.stg_orders, wh.stg_order_items, wh.stg_order_payments)


def open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: orders purchased, delivered, on their way, with the carrier and overdue."""
    return backlog.open_orders_by_day(_wh(spark, source_dir).stg_orders)


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sold product: revenue, rank, running share of all revenue and class A, B or C."""
    checkpoint_root(spark)
    wh = _wh(spark, source_dir)
    return assortment.product_abc_classes(wh.fact_order_items, wh.fact_orders, wh.dim_products)


def review_complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product category: the 20 words that mark bad reviews."""
    wh = _wh(spark, source_dir)
    return complaints.review_complaint_words(wh.stg_order_reviews, wh.stg_order_items, wh.dim_products)


def buyer_data_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers without the personal data of persons who bought nothing for two years.

    Stores them and the reviews without these persons' texts under the warehouse folder.
    """
    wh = _wh(spark, source_dir)
    run = Layer(spark, warehouse_root(spark), "retention").begin()
    run.write("stg_customers", retention.without_inactive_buyers(wh.stg_customers, wh.stg_orders))
    customers = run.read("stg_customers")
    run.write("stg_order_reviews", retention.without_their_texts(wh.stg_order_reviews, wh.stg_orders, customers))
    run.commit()
    return customers


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buying person: recency, frequency and value of purchases, each scored from 1 to 5."""
    checkpoint_root(spark)
    wh = _wh(spark, source_dir)
    persons = buyers.purchases_by_person(wh.stg_orders, wh.stg_customers, wh.stg_order_payments)
    return buyers.customer_value_scores(persons.checkpoint())


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: the five products that most of its buyers also bought."""
    wh = _wh(spark, source_dir)
    return buyers.bought_together(wh.stg_order_items, wh.stg_orders, wh.stg_customers)


def freight_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per distance between seller and customer: delivered items, freight and delivery days."""
    wh = _wh(spark, source_dir)
    return places.freight_by_distance(wh.fact_order_items, wh.fact_orders, wh.stg_customers, wh.stg_sellers, wh.stg_geolocation)


def city_names_unify(spark: SparkSession, source_dir: str) -> DataFrame:
    """One spelling per city; stores customers, sellers and geolocation with it under the warehouse folder."""
    wh = _wh(spark, source_dir)
    tables = {
        "stg_customers": (wh.stg_customers, "customer_state", "customer_city"),
        "stg_sellers": (wh.stg_sellers, "seller_state", "seller_city"),
        "stg_geolocation": (wh.stg_geolocation, "geolocation_state", "geolocation_city"),
    }
    found = _union_all([table.selectExpr(f"{state} AS state", f"{city} AS city") for table, state, city in tables.values()])
    run = Layer(spark, warehouse_root(spark), "cities").begin()
    run.write("city_names", places.city_names_unify(found))
    cities = run.read("city_names")
    for name, (table, state, city) in tables.items():
        run.write(name, places.with_unified_city(table, cities, state, city))
    run.commit()
    return cities


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product category: forecast items of the coming eight weeks, and of the last eight as a test."""
    wh = _wh(spark, source_dir)
    return demand.category_demand_forecast(wh.fact_order_items, wh.fact_orders, wh.dim_products)


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every order, from the stored orders and the feed of changes."""
    feed = changes.stg_order_changes(read_table(spark, source_dir, "order_changes"))
    return changes.order_history(_wh(spark, source_dir).stg_orders, feed)


def raw_tables_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw table and outcome of its repair.

    Stores the repaired tables under the warehouse folder, and beside each the rows set aside
    (``<table>_set_aside``) with their table and outcome.
    """
    checkpoint_root(spark)
    run = Layer(spark, warehouse_root(spark), "repaired").begin()
    kept, counts = {}, []
    for name in repair.REPAIR_ORDER:
        marked = repair.repair(read_table(spark, source_dir, name), CONTRACTS[name], kept)
        found = {"kept": run.write(name, marked.where("outcome = 'kept'").drop("outcome"))}
        run.write(f"{name}_set_aside", marked.where("outcome != 'kept'").selectExpr(f"'{name}' AS table_name", "*"))
        kept[name] = run.read(name)
        found |= dict(run.read(f"{name}_set_aside").groupBy("outcome").count().collect())
        counts += [(name, outcome, found.get(outcome, 0)) for outcome in repair.OUTCOMES]
    run.commit()
    return spark.createDataFrame(counts, "table_name string, outcome string, row_count bigint")
