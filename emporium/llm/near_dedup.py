"""Near-duplicate texts by banded MinHash with sequential Bayesian verification.

Texts with equal shingle sets are one node.  Nodes that agree in a whole band of their
signatures are candidates.  Signatures are then compared a batch of hashes at a time, and a pair
is dropped once the posterior chance that it is similar enough falls below the chosen chance of
a miss.  What remains is verified on the full shingle sets.

Altered copies of one text that are just too different to be linked still meet in the bands.
Sets that no link has joined are therefore listed by their rarest shingles: two sets can only be
similar enough if they share one of those early on, and what is new in a copy is rare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.linking import linked_groups, shared_buckets
from emporium.llm.membership import may_be_in, member_filter, parted
from emporium.llm.scratch import Scratch
from emporium.llm.text_arrays import RollingHash, lower_ascii, mix, slices, word_hashes, words

HASHES = 128
BATCH = 32
#: Chance that banding or the signature test misses a pair at the similarity limit.
MISS = 1e-4

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64))
_SHINGLES_AT_ONCE = 4096
#: Cells of the table of shingle frequencies: 2 MB, whatever the number of shingles.
CELLS = 1 << 18


def band_size(similarity: float) -> int:
    """The most hashes per band with which a pair at the limit still shares a band, but for MISS."""
    return max(r for r in range(1, 33) if r == 1 or (1 - similarity**r) ** (HASHES // r) <= MISS)


def least_matches(similarity: float, compared: int) -> int:
    """The fewest equal hashes of ``compared`` with which a pair stays: below it, the posterior chance
    of the similarity (any value equally likely before) is under MISS."""
    total = compared + 1
    chance = 0.0
    for equal in range(compared + 1):
        chance += math.comb(total, equal) * similarity**equal * (1 - similarity) ** (total - equal)
        if chance >= MISS:
            return equal
    return compared


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, no words give none."""
    data = lower_ascii(data)
    starts, ends, first = words(data, bounds)
    rolling = RollingHash(word_hashes(data, starts, ends))
    at = np.arange(max(0, len(starts) - size + 1))
    shingles = rolling.of(at, at + size)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= size:
            yield np.unique(shingles[begin : end - size + 1])
        elif end > begin:
            yield rolling.of(np.array([begin]), np.array([end]))
        else:
            yield np.zeros(0, dtype=np.uint64)


def node_of(shingles: np.ndarray) -> int:
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64))


def signature(shingles: np.ndarray) -> bytes:
    """The smallest value of each hash function over the set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for begin in range(0, len(shingles), _SHINGLES_AT_ONCE):
        part = shingles[begin : begin + _SHINGLES_AT_ONCE, None]
        np.minimum(least, (part * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).tobytes()


def signatures(keyed: DataFrame, size: int) -> DataFrame:
    """(key, node, n_shingles, signature); ``node`` is a hash of the shingle set, null if it is empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                nodes, sizes, signed = [], [], []
                for shingles in shingle_sets(data, bounds, size):
                    nodes.append(node_of(shingles) if len(shingles) else None)
                    sizes.append(len(shingles))
                    signed.append(signature(shingles) if len(shingles) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sizes)), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(signed, pa.binary())],
                    names=["key", "node", "n_shingles", "signature"],
                )

    return keyed.mapInArrow(of_batches, "key long, node long, n_shingles long, signature binary")


def bands(signed: DataFrame, rows: int) -> DataFrame:
    """(bucket, node) for each band of each signature."""
    count = HASHES // rows

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint32).reshape(-1, HASHES)
            buckets = np.broadcast_to(np.arange(count, dtype=np.uint64), (len(table), count)).copy()
            for place in range(rows):
                buckets = mix(buckets ^ table[:, place : count * rows : rows]) * np.uint64(0x9E3779B97F4A7C15)
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets.ravel().view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), count))], names=["bucket", "node"]
            )

    return signed.select("node", "signature").mapInArrow(of_batches, "bucket long, node long")


def likely(similarity: float):
    """Sequential test of signature pairs, a batch of hashes at a time."""
    limits = [(end, least_matches(similarity, end)) for end in range(BATCH, HASHES + 1, BATCH)]

    def test(left: pa.Array, right: pa.Array) -> pa.Array:
        stays = np.ones(len(left), dtype=bool)
        if len(left):
            one, other = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint32).reshape(-1, HASHES) for x in (left, right))
            equal = np.zeros(len(left), dtype=np.int64)
            for end, least in limits:
                rest = np.flatnonzero(stays)
                equal[rest] += (one[rest, end - BATCH : end] == other[rest, end - BATCH : end]).sum(axis=1)
                stays[rest] = equal[rest] >= least
        return pa.array(stays)

    return F.arrow_udf(test, "boolean")


def shared_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of shingles that two sorted sets share."""
    sets = ((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True))
    return pa.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in sets], pa.int64())


def cell_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(CELLS)).astype(np.int64)


def frequencies(sets: DataFrame) -> Broadcast:
    """How many shingles of ``sets`` (shingles) fall in each cell; at most CELLS rows reach the driver."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(cell_of(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)), minlength=CELLS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["cell", "times"])

    table = sets.select("shingles").mapInArrow(of_batches, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(CELLS, dtype=np.int64)
    counts[table["cell"].to_numpy()] = table["times"].to_numpy()
    return sets.sparkSession.sparkContext.broadcast(counts)


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, node, component, size, place) for the sets (node, component, shingles).

    Each set is ordered by the frequency of its shingles, rarest first.  It is listed by the first
    of them: as many as a similar set may lack, and one more.
    """
    known = frequencies(sets)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest, sizes = [np.zeros(0, dtype=np.uint64)], []
            for row in batch.column(2).to_pylist():
                shingles = np.frombuffer(row, np.uint64)
                order = np.lexsort((shingles, known.value[cell_of(shingles)]))
                rarest.append(shingles[order[: len(shingles) * (100 - percent) // 100 + 1]])
                sizes.append(len(shingles))
            counts = np.array([len(x) for x in rarest[1:]], dtype=np.int64)
            places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            columns = [np.concatenate(rarest).view(np.int64), *(np.repeat(x, counts) for x in (batch.column(0).to_numpy(), batch.column(1).to_numpy(), np.array(sizes, dtype=np.int64))), places]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["shingle", "node", "component", "size", "place"])

    return sets.select("node", "component", "shingles").mapInArrow(of_batches, "shingle long, node long, component long, size long, place long")


def near_duplicates(keyed: DataFrame, size: int, percent: int) -> DataFrame:
    """(key, n_shingles, node, component) for the rows (key, text) of ``keyed``.

    ``node`` names the text's shingle set, ``component`` the group of sets linked by a Jaccard
    similarity of at least ``percent`` / 100.  Both are null for texts without words.
    """
    scratch = Scratch(keyed.sparkSession, "near-dedup")
    texts = scratch.store("texts", signatures(keyed, size))
    sets = scratch.store(
        "sets",
        texts.where("node IS NOT NULL").groupBy("node").agg(F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
    )
    members = scratch.store("members", shared_buckets(bands(sets, band_size(percent / 100))))
    candidates = scratch.store("candidates", sets.join(members.select("node").distinct(), "node"))
    asked = keyed.where(may_be_in("key", member_filter(candidates, "key")))
    full = scratch.store("full", full_sets(asked.join(candidates.select("key", "node"), "key").select("key", "text", "node"), size).dropDuplicates(["node"]))
    survives = likely(percent / 100)
    shared = F.arrow_udf(shared_shingles, "long")

    def verify(pairs: DataFrame) -> DataFrame:
        one = candidates.select(F.col("node").alias("a"), F.col("signature").alias("one"), F.col("n_shingles").alias("n_one"))
        other = candidates.select(F.col("node").alias("b"), F.col("signature").alias("other"), F.col("n_shingles").alias("n_other"))
        sized = pairs.join(one, "a").join(other, "b").where(f"100 * least(n_one, n_other) >= {percent} * greatest(n_one, n_other)")
        likely_pairs = scratch.store("likely", sized.where(survives("one", "other")).select("a", "b", "n_one", "n_other"))
        common = (
            likely_pairs.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b").select("a", "b", "n_one", "n_other", shared("set_a", "set_b").alias("common"))
        )
        return common.where(f"100 * common >= {percent} * (n_one + n_other - common)").select("a", "b")

    def across(mixed: DataFrame) -> DataFrame:
        sets_left = scratch.store("left", full.join(mixed.select("node", "component").distinct(), "node"))
        listed = scratch.store("listed", rarest_shingles(sets_left, percent))
        one, other = listed.toDF("shingle", "a", "one", "n_one", "at_one"), listed.toDF("same", "b", "other", "n_other", "at_other")
        # All that two sets share comes at or after the first shingle they share.
        enough = F.expr(f"{100 + percent} * least(n_one - at_one, n_other - at_other) >= {percent} * (n_one + n_other)")
        return one.join(other, (F.col("shingle") == F.col("same")) & (F.col("one") < F.col("other")) & enough).select("a", "b")

    groups = linked_groups(members, verify, scratch, across)
    found = texts.select("key", "n_shingles", "node").join(groups, "node", "left")
    return scratch.finish("found", found.select("key", "n_shingles", "node", F.coalesce("component", "node").alias("component")))


def full_sets(asked: DataFrame, size: int) -> DataFrame:
    """(node, shingles): the sorted shingle hashes of the texts of (key, text, node) whose set is ``node``.

    Other texts may share the key.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                asked_for = batch.column(2).slice(row, len(bounds) - 1).to_pylist()
                sets = zip(asked_for, shingle_sets(data, bounds, size), strict=True)
                full = [(node, x.tobytes()) for node, x in sets if len(x) and node_of(x) == node]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([node for node, _ in full], pa.int64()), pa.array([x for _, x in full], pa.binary())], names=["node", "shingles"]
                )

    return asked.mapInArrow(of_batches, "node long, shingles binary")


def later_texts(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(__later): xxhash64(id, text) of the texts with a near-duplicate of smaller id, as a stored table."""
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    found = near_duplicates(docs.select(key.alias("key"), F.col(text_column).alias("text")), size, percent)
    scratch = Scratch(docs.sparkSession, "near-dedup-kept")
    named = scratch.store("named", docs.select(F.col(id_column).alias("id"), key.alias("key")).distinct().join(found.select("key", "component").distinct(), "key"))
    first = named.where("component IS NOT NULL").groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "key"))["key"].alias("key"))
    return scratch.store("later", named.where("component IS NOT NULL").join(first, "key", "left_anti").select(F.col("key").alias("__later")).distinct())


def mark_later_texts(docs: DataFrame, mark: str, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows of ``docs`` with the boolean column ``mark``: true for those that ``keep_one_of_each`` drops as near-duplicates."""
    later = later_texts(docs, size, percent, id_column, text_column)
    alone, others = parted(docs.withColumn("__key", F.xxhash64(F.col(id_column), F.col(text_column))), "__key", later)
    joined = others.join(later, F.col("__key") == F.col("__later"), "left").withColumn(mark, F.col("__later").isNotNull()).drop("__later")
    return alone.withColumn(mark, F.lit(False)).union(joined).drop("__key")


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the text with the smallest id stays.

    Rows that agree in id and text count as one and stay once.  Texts without words stay.
    """
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    later = later_texts(docs, size, percent, id_column, text_column)
    repeated = docs.groupBy(key.alias("key")).agg(F.count("*").alias("times")).where("times > 1").select("key")
    alone, others = parted(docs.withColumn("__key", key), "__key", Scratch(docs.sparkSession, "near-dedup-met").store("met", later.union(repeated).distinct()))
    return alone.union(others.join(later, F.col("__key") == F.col("__later"), "left_anti").dropDuplicates(["__key"])).drop("__key")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept), one row per row of ``docs``.

    Texts are compared by their distinct shingles of ``size`` words, ASCII case aside.
    ``component_id`` is the smallest id in a text's group, ``kept`` marks that text.  Texts
    without words, and null ones, are linked with nothing.  A null id is never the smallest.
    """
    id_ = F.col(id_column).cast("long")
    # The id is the key: equal sets share a node whatever their ids are.
    found = near_duplicates(docs.select(F.coalesce(id_, F.lit(-(2**63))).alias("key"), F.col(text_column).alias("text")), size, percent)
    found = found.withColumn("id", F.when(F.col("key") != -(2**63), F.col("key")))
    smallest = found.where("component IS NOT NULL").groupBy(F.col("component").alias("of")).agg(F.min("id").alias("smallest"))
    named = found.join(smallest, F.col("component") == F.col("of"), "left").withColumn("component_id", F.coalesce("smallest", "id"))
    return named.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
