"""Laws that hold on any input: row counts, calendar continuity and repeatable builds."""

from __future__ import annotations

from emporium.plans import refresh
from emporium.plans.build import Warehouse
from emporium.sources.raw import read_raw_tables
from emporium.sources.warehouse import Layer


def test_facts_keep_input_row_counts(spark, odd_dir):
    wh = Warehouse.from_folder(spark, odd_dir)
    assert wh.fact_orders.count() == wh.raw["order_headers"].count()
    assert wh.fact_order_items.count() == wh.raw["order_items"].count()
    assert wh.fact_payments.count() == wh.raw["order_payments"].count()
    assert wh.dim_customers.count() == wh.raw["customers"].count()
    for name, df in wh.staged().items():
        raw_name = {"stg_orders": "order_headers", "stg_category_translation": "product_category_name_translation"}.get(
            name, name.removeprefix("stg_")
        )
        assert df.count() == wh.raw[raw_name].count(), name


def test_calendar_has_no_gaps(spark, sf_medium):
    span = Warehouse.from_folder(spark, sf_medium).dim_dates.selectExpr(
        "count(1) AS days", "datediff(max(date_day), min(date_day)) + 1 AS span", "count(DISTINCT date_day) AS distinct_days"
    ).first()
    assert span.days == span.span == span.distinct_days


def test_star_schema_rebuild_is_identical(spark, sf_small, scratch_dir):
    raw = read_raw_tables(spark, sf_small)
    refresh.star_schema_build(spark, raw, scratch_dir).collect()
    first = {name: sorted(map(repr, df.collect())) for name, df in Layer(spark, scratch_dir, "marts").open().items()}
    refresh.star_schema_build(spark, raw, scratch_dir).collect()
    second = {name: sorted(map(repr, df.collect())) for name, df in Layer(spark, scratch_dir, "marts").open().items()}
    assert first == second
    assert len(first) == 7


def test_stored_dashboard_results_keep_their_order(spark, sf_small, scratch_dir):
    from emporium.plans.build import Marts

    wh = Warehouse.from_folder(spark, sf_small)
    results = refresh.dashboard_results(Marts(wh.marts()))
    refresh.store_results(spark, results, scratch_dir, refresh.DASHBOARD, "result_name").collect()
    stored = Layer(spark, scratch_dir, refresh.DASHBOARD).open()
    for name, df in results.items():
        assert [tuple(r) for r in stored[name].collect()] == [tuple(r) for r in df.collect()], name
