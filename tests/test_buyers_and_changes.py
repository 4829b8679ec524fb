"""Payment, buyer, place, demand and change-feed operators on the hand-computed marketplace."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from emporium.operators import buyers, changes, demand, payments, places
from emporium.plans import changes as change_plans
from emporium.plans import refresh
from emporium.plans.build import Warehouse
from emporium.session import checkpoint_root
from emporium.sources.warehouse import Layer
from tests.handmade import raw_tables


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(raw_tables(spark))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_value_bands_hold_their_limits(spark):
    made = [("o1", "1", "credit_card", "3", "500.00"), ("o1", "2", "voucher", None, "500.01"), ("o2", "1", "debit_card", "0", "50.00"), ("o3", "1", "boleto", "1", "70.00")]
    wh = Warehouse(raw_tables(spark, {"order_payments": made}))
    assert rows(payments.installments_by_value_band(wh.fact_payments, wh.stg_orders)) == [
        ("200-500", 1, D("3.00"), D("100.00")),
        ("50-100", 1, D("0.00"), D("100.00")),
        ("over 500", 1, None, D("0.00")),
    ]


def test_orders_are_reconciled_with_payments(wh):
    items = wh.stg_order_items.unionByName(wh.stg_order_items)
    assert rows(payments.order_payment_reconciliation(wh.stg_orders, items, wh.stg_order_payments)) == [
        ("o1", "delivered", D("33.00"), D("33.00"), D("0.00"), "matched"),
        ("o2", "delivered", None, D("49.00"), None, "price unknown"),
        ("o3", "canceled", D("108.00"), None, None, "no payment"),
        ("o4", "delivered", None, D("18.00"), None, "no items"),
    ]


def test_persons_are_scored_by_the_share_that_is_worse(spark, wh):
    persons = buyers.purchases_by_person(wh.stg_orders, wh.stg_customers, wh.stg_order_payments)
    assert rows(buyers.customer_value_scores(persons)) == [("u1", 2, 2, D("82.00"), 1, 3, 3), ("u2", 0, 1, D("18.00"), 3, 1, 1)]
    values = [0, 0, 1, 3, 3, 3, 8, 20, 21, 500]
    made = spark.createDataFrame([(v,) for v in values], "value int")
    got = made.select("value", buyers.fifth_of(made, "value").alias("score")).collect()
    assert [(r.value, r.score) for r in sorted(got)] == [(v, 1 + 5 * sum(w < v for w in values) // len(values)) for v in values]


def test_products_bought_by_the_same_person(wh):
    got = rows(buyers.bought_together(wh.stg_order_items, wh.stg_orders, wh.stg_customers))
    assert got == [("p1", 1, "p2", 1, D("100.00")), ("p2", 1, "p1", 1, D("100.00"))]


def test_freight_by_distance(spark, wh):
    def report(wh):
        return rows(places.freight_by_distance(wh.fact_order_items, wh.fact_orders, wh.stg_customers, wh.stg_sellers, wh.stg_geolocation))

    assert report(wh) == [("unknown", 4, None, D("2.33"), D("5.50"))]
    placed = [("01001", "-23.0", "-46.6", "a", "SP"), ("01003", "-24.0", "-46.6", "b", "SP"), ("01003", None, "-40.0", "b", "SP")]
    [(band, count, distance, *_)] = report(Warehouse(raw_tables(spark, {"geolocation": placed})))
    assert (band, count) == ("100-500", 4) and distance == pytest.approx(111.195, abs=0.01)


def test_cities_take_their_most_frequent_spelling(spark):
    made = [("SP", "são tabor")] * 3 + [("SP", "SÃO  TABOR"), ("SP", "sao tabor"), ("RJ", "sao tabor"), (None, "Ilha"), (None, "ilha"), ("SP", None)]
    table = spark.createDataFrame(made, "state string, city string")
    cities = places.city_names_unify(table)
    assert {(r.state, r.city): (r.unified_city, r.row_count) for r in cities.collect()} == {
        ("SP", "são tabor"): ("são tabor", 3),
        ("SP", "SÃO  TABOR"): ("são tabor", 1),
        ("SP", "sao tabor"): ("são tabor", 1),
        ("RJ", "sao tabor"): ("sao tabor", 1),
        (None, "Ilha"): ("Ilha", 1),
        (None, "ilha"): ("Ilha", 1),
    }
    unified = places.with_unified_city(table, cities, "state", "city")
    assert rows(unified) == sorted([("SP", "são tabor")] * 5 + [("RJ", "sao tabor"), (None, "Ilha"), (None, "Ilha"), ("SP", None)], key=str)


def test_forecast_is_the_mean_of_the_weeks_before(wh):
    got = {(r.product_category, r.week_start): r for r in demand.category_demand_forecast(wh.fact_order_items, wh.fact_orders, wh.dim_products).collect()}
    assert len(got) == 32
    # The latest delivered purchase is on Saturday, 7 January 2017, so the last full week starts on 26 December.
    last = got["toys", dt.date(2016, 12, 26)]
    assert (last.is_test, last.actual_items, last.forecast_items) == (True, 2, 0.0)
    coming = got["toys", dt.date(2017, 1, 2)]
    assert (coming.is_test, coming.actual_items, coming.forecast_items) == (False, None, 0.25)


def feed(spark):
    """Changes made up for the test, one late and one sent twice."""
    order = lambda i, kind, at, order_id, status: (i, kind, f"2017-02-0{at} 00:00:00", order_id, "c1" if status else None, status, *[None] * 5)
    made = [
        order(1, "update", 1, "o3", "approved "),
        order(4, "delete", 4, "o3", None),
        order(3, "update", 3, "o3", "shipped"),
        order(5, "insert", 5, "o9", "created"),
        order(5, "insert", 5, "o9", "created"),
        order(6, "update", 6, "o9", "created"),
        order(7, "delete", 7, "unknown", None),
        order(8, "insert", 8, "o3", "created"),
    ]
    text = "customer_id order_status order_purchase_timestamp order_approved_at order_delivered_carrier_date order_delivered_customer_date order_estimated_delivery_date"
    columns = ", ".join(f"{c} string" for c in ["change_type", "changed_at", "order_id", *text.split()])
    return changes.stg_order_changes(spark.createDataFrame(made, f"change_id long, {columns}"))


def test_newest_change_counts_in_any_split(spark, wh, scratch_dir):
    changed = feed(spark)
    change_plans.store_orders(spark, wh.stg_orders, scratch_dir)
    for batch in (changed.where("change_id > 4"), changed.where("change_id < 5"), changed.where("change_id > 4")):
        change_plans.merge_into_stored_orders(spark, batch, scratch_dir)
    merged = change_plans.stored_orders(spark, scratch_dir)
    assert {r.order_id: (r.order_status, r.last_change_id) for r in merged.collect()} == {
        "o1": ("delivered", None),
        "o2": ("delivered", None),
        "o4": ("delivered", None),
        "o3": ("created", 8),
        "o9": ("created", 6),
    }


def test_history_holds_each_version(spark, wh):
    got = changes.order_history(wh.stg_orders, feed(spark)).where("order_id IN ('o1', 'o3', 'o9')").collect()
    day = lambda x: x and x.day
    assert sorted((r.order_id, r.version, day(r.valid_from), day(r.valid_to), r.order_status) for r in got) == [
        ("o1", 1, None, None, "delivered"),
        ("o3", 1, None, 1, "canceled"),
        ("o3", 2, 1, 3, "approved"),
        ("o3", 3, 3, 4, "shipped"),
        ("o3", 4, 8, None, "created"),
        ("o9", 1, 5, None, "created"),
    ]


def test_marts_follow_the_feed_and_a_second_run_changes_nothing(spark, scratch_dir):
    checkpoint_root(spark)
    raw = raw_tables(spark)
    refresh.star_schema_build(spark, raw, scratch_dir)
    before = {name: Counter(map(tuple, df.collect())) for name, df in Layer(spark, scratch_dir, refresh.MART).open().items()}
    report = {r.table_name: tuple(r)[1:] for r in change_plans.marts_change_refresh(spark, raw, feed(spark), scratch_dir).collect()}
    after = {name: Counter(map(tuple, df.collect())) for name, df in Layer(spark, scratch_dir, refresh.MART).open().items()}

    merged = Warehouse(raw)
    merged.stg_orders = changes.remaining(changes.merge_changes(changes.unchanged(merged.stg_orders), feed(spark)))
    assert after == {name: Counter(map(tuple, df.collect())) for name, df in merged.marts().items()}
    total = lambda rows: sum(rows.values())
    assert report == {name: (total(before[name]), total(before[name] - after[name]), total(after[name] - before[name]), total(after[name])) for name in after}
    assert report["fact_orders"][1:3] != (0, 0) and report["dim_customers"][1:3] != (0, 0)
    assert spark.table("analytics.fact_orders").count() == total(after["fact_orders"])
    again = change_plans.marts_change_refresh(spark, raw, feed(spark), scratch_dir).collect()
    assert {(r.rows_removed, r.rows_added) for r in again} == {(0, 0)}
