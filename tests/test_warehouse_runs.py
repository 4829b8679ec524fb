"""Run folders: only committed runs are visible, the newest wins."""

from __future__ import annotations

from pathlib import Path

import pytest

from emporium.sources.warehouse import Layer, RefreshRunning, commit, only_refresh


def test_uncommitted_run_is_invisible(spark, scratch_dir):
    layer = Layer(spark, scratch_dir, "marts")
    assert layer.latest() is None
    first = layer.begin()
    first.write("t", spark.range(3))
    assert layer.latest() is None
    first.commit()
    assert layer.latest().run_id == first.run_id
    second = layer.begin()
    second.write("t", spark.range(5))
    assert layer.open()["t"].count() == 3
    second.commit()
    assert layer.open()["t"].count() == 5
    assert layer.latest().row_counts == {"t": 5}


def test_register_makes_tables_readable_by_name(spark, scratch_dir):
    layer = Layer(spark, scratch_dir, "reports")
    run = layer.begin()
    run.write("numbers_table", spark.range(4))
    run.commit()
    layer.register()
    assert spark.sql("SELECT count(*) AS n FROM numbers_table").first().n == 4


def test_raw_tables_exist_before_the_first_load(spark, scratch_dir):
    from emporium.plans import refresh

    first = refresh.create_raw_tables(spark, scratch_dir)
    tables = Layer(spark, scratch_dir, "raw").open()
    assert len(tables) == 9 and all(df.count() == 0 for df in tables.values())
    assert refresh.create_raw_tables(spark, scratch_dir).run_id == first.run_id


def test_names_follow_the_newest_build(spark, sf_small, scratch_dir):
    from emporium.plans import refresh
    from emporium.sources.raw import read_raw_tables

    raw = read_raw_tables(spark, sf_small)
    for orders in (raw["order_headers"], raw["order_headers"].where("order_status = 'delivered'")):
        built = refresh.star_schema_build(spark, {**raw, "order_headers": orders}, scratch_dir)
        counts = {r.table_name: r.row_count for r in built.collect()}
        assert len(counts) == 7 and counts["fact_orders"] == orders.count()
        assert {name: spark.table(f"analytics.{name}").count() for name in counts} == counts
        assert spark.table("fact_orders").count() == counts["fact_orders"]


def test_a_second_refresh_is_refused_while_the_first_lives(spark, scratch_dir):
    with only_refresh(spark, scratch_dir, lease=2):
        with pytest.raises(RefreshRunning):
            with only_refresh(spark, scratch_dir, lease=2):
                pass
    with only_refresh(spark, scratch_dir, lease=2):
        pass


def test_a_killed_refresh_holds_nobody_up(spark, scratch_dir):
    left = Path(scratch_dir) / "refreshing" / "left-by-a-killed-run"
    left.parent.mkdir()
    left.touch()
    with only_refresh(spark, scratch_dir, lease=1):
        assert left.exists()


def test_commits_change_all_names_together(spark, scratch_dir):
    raw, marts = (Layer(spark, scratch_dir, name) for name in ("raw", "marts"))

    def run(layer, size):
        made = layer.begin()
        made.write(f"{layer.layer}_numbers", spark.range(size))
        return made

    named = lambda: [spark.newSession().table(f"probe.{name}_numbers").count() for name in ("raw", "marts")]
    first = [run(raw, 1), run(marts, 1)]
    commit(*first)
    for each in first:
        each.publish("probe")
    second = [run(raw, 2), run(marts, 2)]
    assert named() == [1, 1]
    commit(*second)
    assert named() == [2, 2]
    third = raw.begin()
    third.take("raw_numbers", second[0])
    third.write("more", spark.range(3))
    third.commit()
    assert named() == [2, 2] and {name: df.count() for name, df in raw.open().items()} == {"raw_numbers": 2, "more": 3}


def test_all_relations_are_readable_by_name(spark, sf_small, scratch_dir):
    from emporium.plans import refresh
    from emporium.plans.build import Warehouse
    from emporium.sources.raw import read_raw_tables

    raw = dict(read_raw_tables(spark, sf_small))
    wh = Warehouse(raw)
    expected = {("raw", n): df for n, df in raw.items()} | {("analytics", n): df for n, df in (wh.staged() | wh.marts()).items()}
    expected |= {("analytics", n): getattr(wh, n) for n in ("int_orders_enriched", "int_order_items_enriched")}
    got = refresh.warehouse_catalog(spark, raw, scratch_dir).collect()
    assert {(r.namespace, r.relation): (r.column_count, r.row_count) for r in got} == {k: (len(df.columns), df.count()) for k, df in expected.items()}
    assert sum(r.kind == "view" for r in got) == 11
    other = spark.newSession()
    for (namespace, name), df in expected.items():
        shown = other.table(f"{namespace}.{name}")
        assert shown.dtypes == df.dtypes
        digest = lambda table: table.selectExpr("bit_xor(xxhash64(*))", "sum(CAST(xxhash64(*) AS decimal(38,0)))").first()
        assert digest(shown) == digest(df), name
    fewer = {**raw, "order_headers": raw["order_headers"].where("order_status = 'delivered'")}
    refresh.warehouse_catalog(spark, fewer, scratch_dir)
    delivered = fewer["order_headers"].count()
    assert [other.table(n).count() for n in ("raw.order_headers", "analytics.stg_orders", "analytics.int_orders_enriched", "analytics.fact_orders")] == [delivered] * 4
