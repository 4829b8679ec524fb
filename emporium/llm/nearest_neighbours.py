"""Nearest neighbours by inner product, as a product of two block matrices.

Queries and candidates are dealt into blocks, and every pair of blocks is one task's tile.  A tile first
multiplies the vectors rounded to int8.  How far rounding can move a product is bounded by
the lengths of what it cut off, so most pairs are ruled out exactly.  The rest are computed
again from the original vectors, and a heap per query keeps the nearest of the tile.

The result is that of comparing all pairs.  The work grows with queries times candidates, as
any exact search; what is sent grows with the blocks that a vector meets.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.scratch import Scratch

#: Vectors of one side of a tile at most, on average; a task holds two such blocks.
BLOCK = 1 << 15
#: Candidates that are worth a tile of their own.
LEAST_BLOCK = 1 << 11
QUERY_STEP, CANDIDATE_STEP, EXACT_STEP = 256, 4096, 1 << 16


class Rounded:
    """Vectors as multiples, from -127 to 127, of a step per vector."""

    def __init__(self, rows: np.ndarray):
        self.step = np.maximum(np.abs(rows).max(axis=1) / 127, np.finfo(np.float64).tiny)
        self.cells = np.rint(rows / self.step[:, None]).astype(np.int8)
        self.length = np.linalg.norm(rows, axis=1)
        # The second part covers what double precision itself rounds off.
        self.rest = np.linalg.norm(rows - self.cells * self.step[:, None], axis=1) + 1e-12 * self.length

    def factors(self) -> np.ndarray:
        """The multiples as floating-point numbers wide enough for exact sums of their products."""
        return self.cells.astype(np.float32 if self.cells.shape[1] * 127**2 < 2**24 else np.float64)


def inner_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Row by row; components are added in order, so equal vectors get equal results everywhere."""
    total = np.zeros(len(one))
    for a, b in zip(one.T, other.T, strict=True):
        total += a * b
    return np.where(np.isnan(total), -np.inf, total)


def first_of_equals(ids: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """The rows without those that ``count`` equal rows with smaller ids precede."""
    _, value = np.unique(np.ascontiguousarray(rows).view(np.dtype((np.void, rows.itemsize * rows.shape[1]))).ravel(), return_inverse=True)
    order = np.lexsort((ids, value))
    return order[leading(value[order], count)]


def leading(groups: np.ndarray, count: int) -> np.ndarray:
    """Which entries are among the first ``count`` of their run of equal values."""
    start = np.concatenate(([True], groups[1:] != groups[:-1]))[: len(groups)]
    return np.arange(len(groups)) - np.maximum.accumulate(np.where(start, np.arange(len(groups)), 0)) < count


def nearest_in_tile(count: int):
    """The ``count`` nearest candidates of each query within a pair of blocks."""

    def of(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        heaps: list[list[tuple[float, int]]] = [[] for _ in range(len(queries))]
        names = queries["id"].to_numpy() if len(queries) else np.zeros(0, dtype=np.int64)
        if len(queries) and len(candidates):
            with np.errstate(over="ignore", invalid="ignore"):
                search(heaps, names, matrix(queries), candidates["id"].to_numpy(), matrix(candidates), count)
        found = [(name, -other, score) for name, heap in zip(names.tolist(), heaps, strict=True) for score, other in heap]
        query, other, score = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(other, pa.int64()), "score": pa.array(score, pa.float64())})

    return of


def matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(table), -1)


def search(heaps: list[list[tuple[float, int]]], names: np.ndarray, rows: np.ndarray, others: np.ndarray, against: np.ndarray, count: int) -> None:
    """Fill the queries' heaps, whose roots are the farthest of the nearest.

    Of equal candidates only those with the smallest ids can be among the nearest, one more than
    ``count`` because a query never finds itself.
    """
    keep = first_of_equals(others, against, count + 1)
    others, against = others[keep], against[keep]
    left, right = Rounded(rows), Rounded(against)
    left_cells, right_cells = left.factors(), right.factors()
    for q in range(0, len(rows), QUERY_STEP):
        near = slice(q, q + QUERY_STEP)
        reach = np.full(len(names[near]), -np.inf)
        for c in range(0, len(against), CANDIDATE_STEP):
            far = slice(c, c + CANDIDATE_STEP)
            product = (left_cells[near] @ right_cells[far].T) * left.step[near, None] * right.step[far]
            error = left.rest[near, None] * right.length[far] + (left.length[near] + left.rest[near])[:, None] * right.rest[far]
            if np.isneginf(reach).any() and product.shape[1] > count:
                sure = np.partition(product - error, -count - 1, axis=1)[:, -count - 1]
                reach = np.fmax(reach, sure)
            # Not "at least": a bound beyond double precision must not rule a pair out.
            query, candidate = np.nonzero(~(product + error < reach[:, None]))
            other = names[near][query] != others[far][candidate]
            query, candidate = query[other] + q, candidate[other] + c
            for i in range(0, len(query), EXACT_STEP):
                a, b = query[i : i + EXACT_STEP], candidate[i : i + EXACT_STEP]
                score = inner_products(rows[a], against[b])
                order = np.lexsort((others[b], -score, a))
                order = order[leading(a[order], count)]
                for name, pair in zip(a[order].tolist(), zip(score[order].tolist(), (-others[b[order]]).tolist(), strict=True), strict=True):
                    (heapq.heappush if len(heaps[name]) < count else heapq.heappushpop)(heaps[name], pair)
            full = [heap[0][0] if len(heap) == count else -np.inf for heap in heaps[near]]
            reach = np.fmax(reach, full)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, count: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): the ``count`` vectors with the largest inner product with each query.

    ``queries`` tells which rows of ``vectors`` are queries, by their id; each is compared with all other ids.
    Rank 1 is the nearest, and of equally near ones that with the smaller id.  Only vectors of the
    same length are compared.  Vectors that are null, empty or zero, or hold a null or non-finite
    component, take no part, nor does a null id.  If an id repeats, its smallest vector counts.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("asks"), F.col(vector_column).alias("vector"))
    sound = F.expr("forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)")
    usable = scratch.store("vectors", rows.where(F.col("id").isNotNull() & sound).groupBy("id").agg(F.max("asks").alias("asks"), F.min("vector").alias("vector")))
    total, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    query_blocks = max(1, math.ceil(asking / BLOCK))
    # More blocks of candidates cost copies of queries.  They may cost as much as the candidates themselves.
    candidate_blocks = max(1, math.ceil(total / BLOCK), min(total * query_blocks // max(1, asking), total // LEAST_BLOCK))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        place = F.expr(f"INT(pmod(xxhash64(id), {blocks}))").alias(own)
        return side.select("id", "vector", F.size("vector").alias("size"), place, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    tile = ["size", "row", "column"]
    asked = dealt(usable.where("asks"), "row", query_blocks, "column", candidate_blocks).groupBy(*tile)
    tiles = asked.cogroup(dealt(usable, "column", candidate_blocks, "row", query_blocks).groupBy(*tile))
    found = tiles.applyInArrow(nearest_in_tile(count), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_column), "score")
