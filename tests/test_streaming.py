"""Order streams survive restarts and the incremental fact equals a full build."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from emporium.contracts import CONTRACTS
from emporium.operators import staging
from emporium.plans.build import Warehouse
from emporium.streaming import incremental, orders
from tests.handmade import ORDERS, raw_tables


def bag(df):
    return sorted((tuple(map(repr, r)) for r in df.collect()))


def arrive(spark, rows, folder):
    spark.createDataFrame(rows, CONTRACTS["order_headers"].raw_schema).coalesce(1).write.mode("append").parquet(folder)


LATE = ("o5", "c1", "delivered", "2016-12-31 08:00:00", None, None, "2017-01-03 00:00:00", "2017-01-10 00:00:00")


def test_ingest_resumes_after_restart(spark, scratch_dir):
    source, table, ckpt = (os.path.join(scratch_dir, n) for n in ("in", "out", "ckpt"))
    arrive(spark, ORDERS[:2], source)
    orders.ingest_orders(spark, source, table, ckpt).awaitTermination()
    assert spark.read.parquet(table).count() == 2
    arrive(spark, ORDERS[2:], source)
    arrive(spark, [LATE], source)
    orders.ingest_orders(spark, source, table, ckpt).awaitTermination()
    orders.ingest_orders(spark, source, table, ckpt).awaitTermination()  # nothing new: no change
    expected = staging.stg_orders(spark.createDataFrame(ORDERS + [LATE], CONTRACTS["order_headers"].raw_schema))
    assert bag(spark.read.parquet(table)) == bag(expected)


def test_daily_counts_take_late_rows(spark, scratch_dir):
    source, result, ckpt = (os.path.join(scratch_dir, n) for n in ("in", "out", "ckpt"))
    arrive(spark, ORDERS, source)
    orders.run_daily_counts(spark, source, result, ckpt).awaitTermination()
    arrive(spark, [LATE], source)
    orders.run_daily_counts(spark, source, result, ckpt).awaitTermination()
    got = {r.purchase_date.isoformat(): (r.order_count, r.delivered_count) for r in orders.read_daily_counts(spark, result).collect()}
    assert got["2016-12-31"] == (2, 2)
    assert got["2017-01-06"] == (1, 0)
    assert sum(v[0] for v in got.values()) == 5


def test_incremental_fact_matches_full_build_and_replays(spark, scratch_dir):
    raw = raw_tables(spark)
    full = Warehouse(raw).fact_orders

    def batch(ids):
        pick = lambda df: df.where(F.col("order_id").isin(ids))
        return incremental.batch_fact(pick(raw["order_headers"]), raw["customers"], pick(raw["order_payments"]), pick(raw["order_reviews"]))

    one = incremental.OrderFactStore(spark, os.path.join(scratch_dir, "a"))
    for ids in (["o1", "o3"], ["o2"], ["o4"]):
        one.merge(batch(ids))
    one.merge(batch(["o2"]))
    other = incremental.OrderFactStore(spark, os.path.join(scratch_dir, "b"))
    other.merge(batch(["o4", "o2"]))
    other.merge(batch(["o1", "o3"]))
    assert bag(one.read()) == bag(full)
    assert bag(other.read()) == bag(full)


def test_a_merge_computes_its_batch_once(spark, scratch_dir):
    fact = Warehouse(raw_tables(spark)).fact_orders
    store = incremental.OrderFactStore(spark, scratch_dir)
    store.merge(fact)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    store.merge(fact.mapInArrow(counted, fact.schema))
    assert seen.value == len(ORDERS) == store.read().count()


def test_incremental_replaces_a_changed_order(spark, scratch_dir):
    raw = raw_tables(spark)
    store = incremental.OrderFactStore(spark, scratch_dir)
    store.merge(incremental.batch_fact(raw["order_headers"], raw["customers"], raw["order_payments"], raw["order_reviews"]))
    changed = [ORDERS[2][:2] + ("delivered", "2017-02-06 08:00:00") + ORDERS[2][4:]]
    orders_df = spark.createDataFrame(changed, CONTRACTS["order_headers"].raw_schema)
    store.merge(incremental.batch_fact(orders_df, raw["customers"], raw["order_payments"].limit(0), raw["order_reviews"].limit(0)))
    rows = {r.order_id: r for r in store.read().collect()}
    assert len(rows) == 4
    assert rows["o3"].order_status == "delivered"
    assert rows["o3"].order_purchase_date.isoformat() == "2017-02-06"


def test_a_stopped_merge_never_shows(spark, scratch_dir, monkeypatch):
    import pytest
    from emporium.sources.warehouse import Run

    raw = raw_tables(spark)
    fact = Warehouse(raw).fact_orders
    store = incremental.OrderFactStore(spark, scratch_dir)
    store.merge(fact.where("order_id <> 'o3'"))
    before = bag(store.read())
    with monkeypatch.context() as stopped:
        stopped.setattr(Run, "commit", lambda run: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.merge(fact)
    assert bag(store.read()) == before
    store.merge(fact)
    assert bag(store.read()) == bag(fact)


def test_bad_value_stops_the_stream(spark, scratch_dir):
    import pytest
    from pyspark.errors import StreamingQueryException

    source, table, ckpt = (os.path.join(scratch_dir, n) for n in ("in", "out", "ckpt"))
    arrive(spark, [ORDERS[0][:3] + ("2017-13-45 99:00:00",) + ORDERS[0][4:]], source)
    with pytest.raises(StreamingQueryException):
        orders.ingest_orders(spark, source, table, ckpt).awaitTermination()
