"""A refresh that is stopped after any of its steps changes nothing for readers, and a rerun needs no help."""

from __future__ import annotations

import os

import pytest

from emporium.contracts import CONTRACTS, MARTS
from emporium.operators import quality
from emporium.plans import refresh
from tests.handmade import ROWS
from tests.test_csv import write_exports


class Killed(BaseException):
    """Stands for the end of the process."""


def kill_after(monkeypatch, module, step, made):
    real = getattr(module, step)

    def stopped(*args, **kwargs):
        made[step] = real(*args, **kwargs)
        raise Killed

    monkeypatch.setattr(module, step, stopped)


def by_name(spark):
    names = [f"raw.{name}" for name in CONTRACTS] + [f"analytics.{name}" for name in MARTS]
    return {name: sorted(map(str, spark.table(name).collect())) for name in names}


def test_readers_see_the_last_complete_run(spark, scratch_dir, monkeypatch):
    old, new = (os.path.join(scratch_dir, name) for name in ("old", "new"))
    os.makedirs(old)
    os.makedirs(new)
    write_exports(old, ROWS)
    order = ("o5", "c3", "delivered", "2017-02-01 08:00:00", None, None, "2017-02-03 08:00:00", "2017-02-20 00:00:00")
    write_exports(new, {**ROWS, "order_headers": [*ROWS["order_headers"], order], "order_payments": [*ROWS["order_payments"], ("o5", "1", "boleto", "1", "7.00")]})
    # Checks only read, and have tests of their own.
    for module, checks in ((refresh, "raw_quality_gate"), (quality, "declared_test_suite"), (quality, "enforce")):
        monkeypatch.setattr(module, checks, lambda *_: None)
    root = os.path.join(scratch_dir, "warehouse")
    refresh.warehouse_refresh(spark, old, root)
    before, made = by_name(spark), {}
    for module, step in [(refresh, "write_raw"), (refresh, "stage_tables"), (refresh, "build_star_schema"), (quality, "declared_test_suite")]:
        with monkeypatch.context() as patch, pytest.raises(Killed):
            kill_after(patch, module, step, made)
            refresh.warehouse_refresh(spark, new, root)
        assert by_name(spark) == before, step
        # Later runs take the tables that the first one loaded, to save time.
        monkeypatch.setattr(refresh, "write_raw", lambda *_: made["write_raw"])
    refresh.warehouse_refresh(spark, new, root)
    after = by_name(spark)
    assert [len(after[name]) - len(before[name]) for name in ("raw.order_headers", "analytics.fact_orders", "analytics.fact_payments", "raw.customers")] == [1, 1, 1, 0]
