"""Profile samples follow stored order; plans avoid Python and Cartesian products."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from emporium.operators import profile
from emporium.plans import jobs
from emporium.sources.raw import read_table


def test_sample_is_first_ten_stored_rows(spark, sf_small):
    got = profile.profile_sample("order_reviews", read_table(spark, sf_small, "order_reviews")).collect()
    expected = pq.read_table(Path(sf_small) / "order_reviews.parquet").slice(0, 10).to_pylist()
    assert [r.row_number for r in got] == list(range(1, 11))
    assert [list(r.row_values) for r in got] == [list(row.values()) for row in expected]


def test_sample_reads_only_the_first_files(spark, scratch_dir):
    folder = f"{scratch_dir}/numbers"
    spark.range(0, 200, 1, 50).write.parquet(folder)  # four rows a file
    for file in sorted(Path(folder).glob("part-*.parquet"))[4:]:
        file.write_bytes(b"spoiled for the test: reading this file fails")
    sample = profile.profile_sample("numbers", spark.read.schema("id long").parquet(folder))
    assert [int(r.row_values[0]) for r in sample.orderBy("row_number").collect()] == list(range(10))
    derived = profile.profile_sample("numbers", spark.range(30).groupBy("id").count())
    assert derived.count() == 10


def test_long_values_are_counted_and_typed_whole(spark):
    long = "x" * 5000
    rows = [(long + "a", "0" * 60 + "7", "1"), (long + "b", "0" * 60 + "8", "2"), (long + "a", "12", None), (long + "a", "12", None)]
    df = spark.createDataFrame(rows, "words string, padded string, short string")
    stats = {r.column_name: r for r in profile.column_stats(spark, "t", df).collect()}
    assert [stats[c].unique_count for c in df.columns] == [2, 3, 2]
    assert [stats[c].missing_count for c in df.columns] == [0, 0, 2]
    types = {r.column_name: r for r in profile.column_types(spark, "t", df).collect()}
    for name, expected in {"words": "string", "padded": "int", "short": "int"}.items():
        assert stats[name].inferred_type == types[name].inferred_type == expected
        assert stats[name].missing_count == types[name].missing_count
        assert types[name].row_count == 4
    assert profile.profile_duplicate_rows("t", df).first().duplicate_rows == 1


def test_profile_of_an_empty_table(spark, sf_small):
    empty = read_table(spark, sf_small, "sellers").limit(0)
    stats = profile.column_stats(spark, "sellers", empty).collect()
    assert all(r.row_count == 0 and r.inferred_type == "string" for r in stats)
    assert len(profile.profile_candidate_keys(profile.column_stats(spark, "sellers", empty)).collect()) == 4


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["revenue_by_month", "category_revenue", "top_sellers", "category_review_scores", "delivery_performance", "check_orphans"],
)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = jobs.order_status_share(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "review_comment_message" not in plan
    assert "order_approved_at" not in plan


@pytest.mark.parametrize(
    "name",
    ["revenue_by_month", "monthly_revenue", "category_revenue", "top_sellers", "payments_by_type", "payment_method_share"],
)
def test_distinct_order_counts_need_no_row_expansion(spark, sf_small, name):
    assert "Expand" not in _plan(getattr(jobs, name)(spark, sf_small))


@pytest.mark.parametrize(("name", "joins"), [("order_status_share", 0), ("fact_order_items", 0), ("revenue_by_month", 1)])
def test_facts_join_no_lookup_they_do_not_keep(spark, sf_small, name, joins):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert sum(line.lstrip(" :+-").startswith("Join ") for line in plan.splitlines()) == joins
