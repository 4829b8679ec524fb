"""Near-duplicate vectors by sorted projection passes.

Equal vectors are one node.  Each pass hashes every node to the signs of its projections on random
directions, sorts all nodes by these bits and compares each with its neighbours in that order.  The
more nodes there are, the more come between two neighbours, so the number of passes grows with
them.  Verified pairs of all passes are united into components.  Links are then counted exactly within each component, in
blocks, so a large group costs many small tasks and no pair is written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.linking import components
from emporium.llm.scratch import Scratch

BITS = 62
BLOCK = 512
#: Chance that all passes miss a pair at the cosine limit that no other vector links.
MISS = 1e-4
#: Also for small tables, where the ends of partitions part many neighbours.
LEAST_PASSES = 16


def passes_for(count: int, cosine: float, window: int) -> int:
    """The passes that ``count`` vectors with evenly spread codes need for MISS.

    A pass surely compares two vectors if they agree in so many leading bits that no more than
    ``window`` vectors share them.
    """
    agree = 1 - math.acos(cosine) / math.pi
    found = agree ** max(0.0, math.log2(max(1, count) / window))
    return LEAST_PASSES if found == 1 else max(LEAST_PASSES, math.ceil(math.log(MISS) / math.log1p(-found)))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length, scaled to length 1 in double precision."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codes(passes: int, seed: int):
    """One sort key per pass for each vector."""

    def of(vectors: pa.Array) -> pa.Array:
        keys = np.zeros((len(vectors), passes), dtype=np.int64)
        sizes = np.diff(vectors.offsets.to_numpy())
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            rows, draw = unit_rows(vectors.take(pa.array(at))), np.random.default_rng([seed, size])
            for turn in range(passes):
                signs = rows @ draw.standard_normal((size, BITS)) > 0
                keys[at, turn] = signs @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * passes), pa.array(keys.ravel()))

    return F.arrow_udf(of, "array<long>")


def neighbours(in_order: DataFrame, cosine: float, window: int) -> DataFrame:
    """(a, b): for each vector near an earlier one of its pass, the first vector of their group in the window.

    ``in_order`` holds (turn, size, id, vector), sorted.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if before is not None:
                table = pa.concat_tables([before, table]).combine_chunks()
            before = table.slice(max(0, len(table) - window))
            turn, size, ids = (table[c].to_numpy() for c in ("turn", "size", "id"))
            cuts = [0, *np.flatnonzero((np.diff(turn) != 0) | (np.diff(size) != 0)) + 1, len(table)]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                if end - begin < 2:
                    continue
                rows = unit_rows(table["vector"].slice(begin, end - begin).combine_chunks())
                near = [(s, np.flatnonzero(np.einsum("ij,ij->i", rows[s:], rows[:-s]) >= cosine)) for s in range(1, min(window, len(rows) - 1) + 1)]
                first = np.arange(len(rows))
                changed = True
                while changed:
                    known = first.copy()
                    for shift, at in near:
                        least = np.minimum(first[at], first[at + shift])
                        first[at], first[at + shift] = least, least
                    changed = not np.array_equal(known, first)
                linked = np.flatnonzero(first != np.arange(len(rows)))
                group = ids[begin:end]
                yield pa.RecordBatch.from_arrays([pa.array(group[first[linked]]), pa.array(group[linked])], names=["a", "b"])

    return in_order.mapInArrow(of_batches, "a long, b long")


def count_links(cosine: float):
    """Links of each node to the vectors of others within one pair of blocks of a component."""

    def of(group: pa.Table) -> pa.Table:
        rows, own = unit_rows(group["vector"].combine_chunks()), group["block"].to_numpy()
        copies = group["copies"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        one, other = np.flatnonzero(own == low), np.flatnonzero(own == high)
        near = rows[one] @ rows[other].T >= cosine
        links = np.zeros(len(rows), dtype=np.int64)
        if low == high:
            np.fill_diagonal(near, False)
            links[one] = near @ copies[one]
        else:
            links[one], links[other] = near @ copies[other], copies[one] @ near
        return pa.table({"id": group["id"], "links": links})

    return of


def link_vectors(
    vectors: DataFrame, cosine: float = 0.9, window: int = 32, seed: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(id, n_links, component_id, kept), one row per id.

    Vectors are linked if their cosine is at least ``cosine``; only vectors of the same length can
    be.  ``component_id`` is the smallest id reachable by links, ``kept`` marks that vector.  Vectors
    that are null, empty or zero, or hold a null or non-finite component, are linked with nothing,
    and so is a null id.  If an id repeats, its smallest vector counts.
    """
    scratch = Scratch(vectors.sparkSession, "embedding-dedup")
    one_each = scratch.store("vectors", vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).groupBy("id").agg(F.min("vector").alias("vector")))
    sound = F.expr("forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)")
    usable = one_each.where(F.col("id").isNotNull() & sound)
    # A node is named by the smallest id of its equal vectors.
    nodes = scratch.store("nodes", usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    passes = passes_for(nodes.count(), cosine, window)
    turns = nodes.select("id", "vector", F.size("vector").alias("size"), F.posexplode(codes(passes, seed)("vector")).alias("turn", "code"))
    order = ["turn", "size", "code", "id"]
    pairs = neighbours(turns.repartitionByRange(*order).sortWithinPartitions(*order).select("turn", "size", "id", "vector"), cosine, window)
    groups = components(scratch.store("pairs", pairs.distinct()), scratch)
    blocks = scratch.store("blocks", groups.groupBy(F.col("component").alias("of")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    members = groups.join(blocks, F.col("component") == F.col("of")).join(nodes.withColumnRenamed("id", "node"), "node")
    members = members.withColumn("block", F.expr("CAST(pmod(xxhash64(node), blocks) AS INT)"))
    dealt = members.select("component", F.col("node").alias("id"), "vector", "copies", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("component", "id", "vector", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = dealt.groupBy("component", "low", "high").applyInArrow(count_links(cosine), "id long, links long").groupBy("id").agg(F.sum("links").alias("n_links"))
    found = (
        nodes.join(groups.withColumnRenamed("node", "id"), "id", "left")
        .join(links, "id", "left")
        .select("id", "vector", "copies", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    found = scratch.store("found", found)
    others = usable.join(found.where("copies > 1").withColumnRenamed("id", "node"), "vector").where("id != node").select("id", "n_links", "component")
    named = found.select("id", "n_links", "component").unionByName(others)
    return (
        one_each.select("id")
        .join(named, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            F.col("id").eqNullSafe(F.coalesce("component", "id")).alias("kept"),
        )
    )
