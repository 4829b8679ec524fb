"""Injected faults are caught by the right checks with exact counts."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from emporium.operators import quality
from emporium.plans.build import Warehouse
from emporium.plans.jobs import all_relations
from tests.handmade import ITEMS, ORDERS, SELLERS, raw_tables


def failures(report, **where):
    rows = report.collect()
    picked = [r for r in rows if all(r[k] == v for k, v in where.items())]
    assert len(picked) == 1, (where, rows)
    return picked[0].failures


def test_clean_data_passes_everything(spark):
    raw = raw_tables(spark)
    for report in (quality.check_required(raw), quality.check_unique_keys(raw), quality.check_orphans(raw)):
        assert all(r.passed for r in report.collect())
    suite = quality.declared_test_suite(all_relations(Warehouse(raw))).collect()
    assert len(suite) == 89
    assert all(r.passed for r in suite)


def test_swapped_columns_fail_schema_check(spark):
    raw = raw_tables(spark)
    raw["sellers"] = raw["sellers"].select("seller_city", "seller_id", "seller_zip_code_prefix", "seller_state")
    report = quality.check_schema(spark, raw)
    assert failures(report, table_name="sellers") == 1
    assert failures(report, table_name="customers") == 0


def test_missing_table_fails_schema_check(spark):
    raw = raw_tables(spark)
    raw["products"] = None
    assert failures(quality.check_schema(spark, raw), table_name="products") == 1


def test_status_of_spaces(spark):
    orders = [ORDERS[0][:2] + ("  ",) + ORDERS[0][3:]] + ORDERS[1:]
    raw = raw_tables(spark, {"order_headers": orders})
    assert failures(quality.check_required(raw), table_name="order_headers", column_name="order_status") == 1
    relations = all_relations(Warehouse(raw))
    nn = quality.test_not_null(relations)
    assert failures(nn, relation="order_headers", column_name="order_status") == 0
    assert failures(nn, relation="stg_orders", column_name="order_status") == 1


def test_repeated_order_rows(spark):
    raw = raw_tables(spark, {"order_headers": ORDERS + [ORDERS[0], ORDERS[0]]})
    assert failures(quality.check_unique_keys(raw), table_name="order_headers") == 1
    assert failures(quality.test_unique(all_relations(Warehouse(raw))), relation="stg_orders", column_name="order_id") == 1
    from emporium.operators import profile

    assert profile.profile_duplicate_rows("order_headers", raw["order_headers"]).first().duplicate_rows == 2


def test_null_seller_ids(spark):
    raw = raw_tables(spark, {"sellers": SELLERS + [(None, "1", "x", "SP"), (None, "2", "y", "SP")]})
    assert failures(quality.check_required(raw), table_name="sellers", column_name="seller_id") == 2
    assert failures(quality.check_unique_keys(raw), table_name="sellers") == 1
    assert failures(quality.test_unique(all_relations(Warehouse(raw))), relation="stg_sellers", column_name="seller_id") == 0


def test_padded_seller_id(spark):
    raw = raw_tables(spark, {"sellers": SELLERS + [(" s1", "1", "x", "SP")]})
    assert failures(quality.check_unique_keys(raw), table_name="sellers") == 0
    assert failures(quality.test_unique(all_relations(Warehouse(raw))), relation="stg_sellers", column_name="seller_id") == 1


def test_unknown_products(spark):
    items = ITEMS + [("o4", "1", "p9", "s1", "2017-01-07 08:00:00", "1.00", "1.00"), ("o4", "2", "p9", "s1", None, "1.00", "1.00")]
    raw = raw_tables(spark, {"order_items": items})
    assert failures(quality.check_orphans(raw), child_table="order_items", child_column="product_id") == 2
    related = quality.test_relationships(all_relations(Warehouse(raw)))
    assert failures(related, relation="fact_order_items", column_name="product_id") == 2


def test_blank_product_is_required_not_orphan(spark):
    items = [ITEMS[0][:2] + (" ",) + ITEMS[0][3:]] + ITEMS[1:]
    raw = raw_tables(spark, {"order_items": items})
    assert failures(quality.check_required(raw), table_name="order_items", column_name="product_id") == 1
    assert failures(quality.check_orphans(raw), child_table="order_items", child_column="product_id") == 0


def test_null_purchase_time_fails_declared_test(spark):
    orders = [ORDERS[0][:3] + (None,) + ORDERS[0][4:]] + ORDERS[1:]
    raw = raw_tables(spark, {"order_headers": orders})
    nn = quality.test_not_null(all_relations(Warehouse(raw)))
    assert failures(nn, relation="fact_orders", column_name="order_purchase_date") == 1


@pytest.mark.parametrize("price, expected", [("1.005", "1.01"), ("12.345", "12.35"), (" 7.5 ", "7.50")])
def test_price_rounding(spark, price, expected):
    items = [ITEMS[0][:5] + (price,) + ITEMS[0][6:]]
    wh = Warehouse(raw_tables(spark, {"order_items": items}))
    assert str(wh.stg_order_items.first().price) == expected


@pytest.mark.parametrize("price", ["abc", "10000000000", "1,5"])
def test_bad_price_fails_the_job(spark, price):
    items = [ITEMS[0][:5] + (price,) + ITEMS[0][6:]]
    wh = Warehouse(raw_tables(spark, {"order_items": items}))
    with pytest.raises((PySparkException, Py4JJavaError)):
        wh.stg_order_items.collect()


@pytest.mark.parametrize("stamp", ["2018", "01/02/2018 10:00:00", "2018-02-30 10:00:00"])
def test_bad_timestamp_fails_the_job(spark, stamp):
    orders = [ORDERS[0][:3] + (stamp,) + ORDERS[0][4:]]
    wh = Warehouse(raw_tables(spark, {"order_headers": orders}))
    with pytest.raises((PySparkException, Py4JJavaError)):
        wh.stg_orders.collect()


def test_enforce_raises_on_failure(spark):
    raw = raw_tables(spark, {"sellers": SELLERS + [(None, "1", "x", "SP")]})
    with pytest.raises(quality.QualityGateError):
        quality.enforce(quality.check_required(raw), "raw checks")


def test_gate_reports_missing_table_and_column_as_failed(spark, scratch_dir):
    from emporium.plans import refresh

    raw = raw_tables(spark)
    raw["products"] = None
    raw["sellers"] = raw["sellers"].drop("seller_id")
    report = refresh.raw_quality_gate(spark, scratch_dir, raw).collect()
    assert len(report) == 51
    by_key = {(r.check, r.table_name, r.columns): r for r in report}
    assert by_key[("schema", "products", "")].failures == 1
    assert by_key[("required", "products", "product_id")].failures is None
    assert not by_key[("required", "sellers", "seller_id")].passed
    assert by_key[("orphans", "order_items", "product_id")].failures is None
    assert by_key[("required", "customers", "customer_id")].passed
