"""Removal of repeated byte strings with a suffix order over many texts at once.

The suffix order is built column by column: every string of a collection adds one symbol per
round, from its end to its start.  A round updates the collection's Burrows-Wheeler transform
and the common prefixes of neighbours in it; no suffix is ever compared with another.  A string
of the threshold length repeats where two neighbours share a prefix that long.

Whole texts would need as many rounds as the longest text has bytes.  So winnowed seeds first
cut texts into short overlapping stretches such that equal strings lie in stretches of equal
seeds.  Stretches equal as a whole repeat as a whole; one example of each other stretch goes
into the suffix order.  Spark sorts these by seed into its shuffle files, and each task reads
them in sequence, a block of whole seeds at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.membership import may_be_in, member_filter
from emporium.llm.scratch import Scratch
from emporium.llm.seeds import as_bytes, regions, repeated_seeds, with_key
from emporium.llm.text_arrays import SLICE_BYTES, RollingHash, byte_symbols, covered, select_bytes, slices

SYMBOL_BYTES = 100


def stable_order(values: np.ndarray) -> np.ndarray:
    """Stable sort order of 32-bit values, by 16 bits at a time."""
    order = np.argsort((values & 0xFFFF).astype(np.uint16), kind="stable")
    return order[np.argsort((values >> 16).astype(np.uint16)[order], kind="stable")]


def smallest_between(values: np.ndarray, after: np.ndarray, to: np.ndarray) -> np.ndarray:
    """min(values[after + 1 : to + 1]) for each pair with after < to."""
    result = np.empty(len(after), dtype=values.dtype)
    levels = np.frexp(to - after)[1] - 1
    table = values
    for level in range(int(levels.max(initial=-1)) + 1):
        at = levels == level
        result[at] = np.minimum(table[after[at] + 1], table[to[at] + 1 - (1 << level)])
        table = np.minimum(table[: -(1 << level)], table[1 << level :])
    return result


def spread(values: np.ndarray, fresh: np.ndarray, missing: int) -> np.ndarray:
    """``values`` in their order, with ``missing`` wherever ``fresh`` holds."""
    result = np.full(len(fresh), missing, dtype=values.dtype)
    result[~fresh] = values
    return result


def repeated_starts(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions in ``data`` where a string of ``length`` bytes starts that also starts elsewhere.

    The strings lie within ``data[bounds[i]:bounds[i + 1]]``.  A symbol stands for several bytes, so
    a string with w bytes a symbol enters as w strings, one for each offset; this saves rounds.
    """
    width = max(w for w in range(1, min(length, SYMBOL_BYTES) + 1) if length % w == 0)
    size = np.diff(bounds)
    offsets = np.minimum(np.maximum(size - length + 1, 0), width)
    begin = np.repeat(bounds[:-1], offsets) + np.arange(offsets.sum()) - np.repeat(np.cumsum(offsets) - offsets, offsets)
    symbols_left = (np.repeat(bounds[1:], offsets) - begin) // width
    if not len(begin):
        return np.zeros(0, dtype=np.int64)
    place = np.arange(len(data) - width + 1)
    symbol = np.unique(RollingHash(byte_symbols(data)).of(place, place + width), return_inverse=True)[1].astype(np.int64) + 1

    empty = len(begin)  # the empty suffixes come first
    transform = np.zeros(empty, dtype=np.int64)  # the symbol before each suffix; 0: none yet
    enough = length // width  # longer prefixes count as this long
    common = np.zeros(empty, dtype=np.min_scalar_type(enough))  # symbols shared with the suffix before
    origin = np.full(empty, -1)
    at = np.arange(empty)  # each string's latest suffix in the order
    head = begin + symbols_left * width
    growing = np.arange(empty)
    while len(growing):
        head[growing] -= width
        transform[at[growing]] = symbol[head[growing]]
        order = stable_order(transform)[np.count_nonzero(transform == 0) :]
        rank = np.empty(len(transform), dtype=np.int64)
        rank[order] = np.arange(len(order))
        at[growing] = empty + rank[at[growing]]
        fresh = np.zeros(empty + len(order), dtype=bool)
        fresh[at[growing]] = True
        # Suffixes that stay neighbours keep their common prefix.
        renewed = np.flatnonzero(fresh[empty:] | np.concatenate(([False], fresh[empty:-1])))
        renewed = renewed[renewed > 0]
        same = renewed[transform[order[renewed]] == transform[order[renewed - 1]]]
        shared = np.minimum(smallest_between(common, order[same - 1], order[same]), enough - 1) + 1
        common = spread(common, fresh, 0)
        common[empty + renewed] = 0
        common[empty + same] = shared
        transform, origin = spread(transform, fresh, 0), spread(origin, fresh, -1)
        origin[at[growing]] = head[growing]
        growing = growing[head[growing] > begin[growing]]
    long = common >= enough
    return np.sort(origin[long | np.append(long[1:], False)])


def repeated_strings(docs: DataFrame, length: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(key, spans): the byte ranges [start, end) of each text that strings of ``length`` bytes cover
    which also start at any other place.  Texts without such strings have no row."""
    scratch = Scratch(docs.sparkSession, "suffix-dedup")
    keyed = with_key(docs, id_column, text_column)
    found = scratch.store("found", repeated_seeds(regions(keyed, as_bytes, length, max(1, length // 4)), scratch))
    distinct = scratch.store(
        "distinct",
        found.groupBy("seed", "region").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "windows")).alias("example")),
    )
    whole = found.join(distinct.where("copies > 1").select("seed", "region"), ["seed", "region"]).select(
        "key", "start", (F.col("start") + F.col("windows") + length - 1).alias("end")
    )
    differing = distinct.groupBy("seed").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).where("kinds > 1 AND fewest = 1")
    examples = scratch.store(
        "examples",
        distinct.join(differing.select("seed"), "seed")
        .select("example.*", "seed", (F.col("copies") == 1).alias("single"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "windows", "seed", "single")).alias("examples")),
    )
    asked = keyed.where(may_be_in("key", member_filter(examples, "key"))).join(examples, "key")
    stretches = cut_out(asked.select("key", "text", "examples"), length)
    matched = in_suffix_order(stretches.repartition("seed").sortWithinPartitions("seed"), length)
    return whole.unionByName(matched).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def cut_out(asked: DataFrame, length: int) -> DataFrame:
    """(seed, key, start, single, bytes): the stretches of each text that its examples name."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, data, _ in slices(batch.column(1), most=0):
                examples = batch.column(2).slice(row, 1).flatten()
                start = examples.field("start").to_numpy()
                end = start + examples.field("windows").to_numpy() + length - 1
                whole = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        examples.field("seed"),
                        pa.array(np.full(len(start), keys[row])),
                        examples.field("start"),
                        examples.field("single"),
                        pa.array([whole[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary()),
                    ],
                    names=["seed", "key", "start", "single", "bytes"],
                )

    return asked.mapInArrow(of_batches, "seed long, key long, start int, single boolean, bytes binary")


def in_suffix_order(stretches: DataFrame, length: int) -> DataFrame:
    """(key, start, end) of the repeated strings in single stretches; ``stretches`` come sorted by seed."""

    def matches(block: pa.Table) -> pa.RecordBatch:
        (_, data, bounds), *_ = slices(block["bytes"].combine_chunks(), most=1 << 62)
        found = repeated_starts(data, bounds, length)
        of = np.searchsorted(bounds, found, side="right") - 1
        single = block["single"].to_numpy()[of]
        found, of = found[single], of[single]
        first = np.append(True, (np.diff(found) > 1) | (np.diff(of) > 0))[: len(found)]
        last = np.append(first[1:], True)[: len(found)]
        starts = block["start"].to_numpy()[of] - bounds[of] + found
        return pa.RecordBatch.from_arrays(
            [
                pa.array(block["key"].to_numpy()[of[first]]),
                pa.array(starts[first].astype(np.int32)),
                pa.array((starts[last] + length).astype(np.int32)),
            ],
            names=["key", "start", "end"],
        )

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            seeds = batch.column(0).to_numpy()
            cuts = [*np.flatnonzero(seeds[1:] != seeds[:-1]) + 1, len(seeds)]
            ends = np.cumsum(pc.binary_length(batch.column(4)).to_numpy())
            if waiting and held >= SLICE_BYTES and waiting[-1].column(0)[-1].as_py() != seeds[0]:
                yield matches(pa.Table.from_batches(waiting))
                waiting, held = [], 0
            begin, before = 0, 0
            for cut in cuts[:-1]:
                if held + ends[cut - 1] - before >= SLICE_BYTES:
                    yield matches(pa.Table.from_batches([*waiting, batch.slice(begin, cut - begin)]))
                    waiting, held, begin, before = [], 0, cut, ends[cut - 1]
            waiting.append(batch.slice(begin))
            held += ends[-1] - before
        if waiting:
            yield matches(pa.Table.from_batches(waiting))

    return stretches.mapInArrow(of_batches, "key long, start int, end int")


def without_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes outside the spans."""
    kept, counts = [pa.array([], pa.large_binary())], [np.zeros((3, 0), dtype=np.int64)]
    for row, data, bounds in slices(texts):
        removed = covered(bounds, spans.slice(row, len(bounds) - 1))
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        edge = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[edge] = removed[edge]
        sums = (np.concatenate(([0], np.cumsum(x)))[bounds] for x in (removed, begins))
        counts.append(np.stack([np.diff(bounds), *map(np.diff, sums)]))
        kept.append(select_bytes(data, bounds, ~removed))
    return pa.StructArray.from_arrays(
        [pa.concat_arrays(kept).cast(pa.binary()), *map(pa.array, np.concatenate(counts, axis=1))],
        names=["kept", "n_bytes", "n_removed", "n_spans"],
    )


def remove_repeated_strings(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans, spans), one row per row of ``docs``.

    ``kept`` holds the UTF-8 bytes that remain.  Cuts fall between bytes, so a character at the
    edge of a cut may be split.  All copies of a repeated string go, the first included.  A null
    text counts as empty.  Rows that agree in id and text are copies of each other.  Other
    columns of ``docs`` are ignored.
    """
    spans = repeated_strings(docs, length, id_column, text_column)
    keyed = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(F.col(id_column), F.col(text_column)).alias("key")
    )
    cutter = F.arrow_udf(without_bytes, "struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>")
    cut = keyed.join(spans, "key", "left").select("id", "spans", cutter("text", "spans").alias("cut"))
    return cut.select(F.col("id").alias(id_column), "cut.*", "spans")
