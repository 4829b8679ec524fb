"""Clusters and neighbours against plain versions, and rearranged texts by their exact round trip."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import nearest_neighbours as neighbours
from emporium.llm.centroid_clustering import cluster_vectors
from emporium.llm.fill_in_middle import fill_in_middle, restored

VECTORS = "vec_id long, embedding array<double>, cluster int, score string"
ODD = [None, [], [1.0], [0.0, None, 0.0, 1.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0]]


def with_odd_rows(vectors):
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    return [*rows, *((9000 + i, v, 1, "x") for i, v in enumerate(ODD)), (9100, [0.0] * 4, 1, "x")]


def plain_clusters(rows, count, rounds):
    """Each round with all distances, in Python's unbounded integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:count]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v), []).append(v)
        centroids = [[sum(x) // len(groups[c]) for x in zip(*groups[c], strict=True)] if c in groups else old for c, old in enumerate(centroids)]
    return centroids, sorted((i, nearest(v), far(v, centroids[nearest(v)])) for i, v in kept)


@pytest.mark.parametrize("count", [7, 2000])
def test_clusters_equal_those_of_all_distances(spark, count):
    draw = np.random.default_rng(1)
    # Few different values, so that many vectors are equal or equally far from two centroids.
    vectors = draw.integers(-3, 4, (600, 4)) / 64 if count == 7 else draw.standard_normal((60, 4))
    rows = with_odd_rows(vectors)
    rows += rows[:200]
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    members, centroids = cluster_vectors(table, clusters=count, rounds=3, dims=4)
    expected_centroids, expected = plain_clusters(rows, count, 3)
    assert sorted(map(tuple, members.collect())) == expected
    got = centroids.orderBy("cluster").collect()
    assert [r["centroid"] for r in got] == expected_centroids
    assert sum(r["inertia"] for r in got) == sum(d for *_, d in expected) and sum(r["size"] for r in got) == len(expected)


def test_vectors_too_large_for_exact_distances_are_left_out(spark):
    table = spark.createDataFrame([(1, [1e300] * 4, 0, ""), (2, [-1e6] * 4, 0, ""), (3, [1e6] * 4, 0, "")], VECTORS)
    members, _ = cluster_vectors(table, clusters=1, dims=4)
    assert {r["vec_id"]: r["distance"] for r in members.collect()} == {2: 4 * 64_000_000**2, 3: 4 * 64_000_000**2}


def test_no_vectors_give_no_clusters_and_no_neighbours(spark):
    for rows in ([], with_odd_rows(np.zeros((0, 4)))[:-1]):
        table = spark.createDataFrame(rows, VECTORS)
        members, centroids = cluster_vectors(table, dims=4)
        assert members.count() == centroids.count() == 0
        assert neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).count() == 0


def inner_product(v, w):
    total = 0.0  # sum() would correct rounding errors
    for a, b in zip(v, w, strict=True):
        total += a * b
    return total


def plain_neighbours(rows, count):
    usable = {i: v for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    found = []
    for q, v in usable.items():
        if q % 20 == 0:
            scores = sorted((-inner_product(v, w), i) for i, w in usable.items() if i != q and len(w) == len(v))
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(1 << 15, 1 << 11), (100, 16)])
def test_neighbours_equal_those_of_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(neighbours, "BLOCK", blocks[0])
    monkeypatch.setattr(neighbours, "LEAST_BLOCK", blocks[1])
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((900, 4)) * draw.choice([1e-3, 1, 50], (900, 1))
    vectors[100:400] = vectors[100]  # equal vectors, queries among them
    vectors[400:500] = vectors[100] + 1e-9 * draw.standard_normal((100, 4))  # closer than int8 can tell
    rows = with_odd_rows(vectors)
    table = spark.createDataFrame([*rows, *rows[:50], (None, [1.0] * 4, 0, "")], VECTORS).repartition(3)
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, count=20)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_neighbours(rows, 20)


def test_few_candidates_are_all_returned(spark):
    table = spark.createDataFrame([(0, [1e-200] * 4, 0, ""), (1, [1e200] * 4, 0, ""), (2, [1e-320] * 4, 0, "")], VECTORS)
    got = neighbours.nearest_neighbours(table, F.col("vec_id") == 0, count=20).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1), (2, 2)]


TEXTS = [None, "", "\n", "a", "a\n", "\n\n\n", "é\nß\r\nc", "x<S>y\nz", "one\ntwo\n\nfour", "<P", "<\nP>", "S>\n<", "ab\n" * 50_000, "🙂" * 9000]


def plain_middle(doc_id, text, percent):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(units)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, n, "plain", None, None, text
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, n, form, len(prefix), len(middle), output


@pytest.mark.parametrize("percent", [100, 40])
def test_middles_come_last_and_texts_can_be_restored(spark, percent):
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS * 12)]
    rows += [rows[8], (None, "p\nq", "x", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(2)
    made = fill_in_middle(table, percent=percent)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, made.collect()), key=key) == sorted((plain_middle(i, t, percent) for i, t, *_ in rows), key=key)
    back = made.select("doc_id", restored(F.col("output"), F.col("form")).alias("text")).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {i: t or "" for i, t, *_ in rows}
    assert fill_in_middle(table.limit(0)).count() == 0
