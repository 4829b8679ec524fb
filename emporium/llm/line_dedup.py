"""Removal of lines that repeat exactly or but for a few edits, by a segment-partition join.

A line is split into one more segment than edits are allowed, so a line within that distance
holds at least one segment unchanged.  Each line is listed under its own segments, and under the
substrings of itself that could be such segments of a line up to that many bytes shorter.  Lines
that meet are verified with a banded bit-parallel edit distance over many pairs at once.

Short lines would meet too many others that way, so only their exact repeats count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.linking import linked_groups, shared_buckets
from emporium.llm.membership import member_filter, parted, passes
from emporium.llm.scratch import Scratch
from emporium.llm.text_arrays import RollingHash, byte_symbols, mix, select_bytes, slices, token_bounds

NEWLINE = 0x0A
#: Bytes of padded lines that the edit distance works on at once.
BLOCK_BYTES = 1 << 22


def long_lines(data: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, text numbers and line numbers of the lines of at least ``least`` bytes."""
    starts, ends, first = token_bounds(data, bounds, data != NEWLINE)
    breaks = np.concatenate(([0], np.cumsum(data == NEWLINE)))
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    number = breaks[starts] - breaks[bounds[text_of]]
    use = ends - starts >= least
    return starts[use], ends[use], text_of[use], number[use]


def lines_of(keyed: DataFrame) -> DataFrame:
    """(key, line, node) for each line that is not empty; ``node`` is a hash of its bytes."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, data, bounds in slices(batch.column(1)):
                starts, ends, text_of, number = long_lines(data, bounds, least=1)
                nodes = RollingHash(byte_symbols(data)).of(starts, ends).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys[row + text_of]), pa.array(number.astype(np.int32)), pa.array(nodes)], names=["key", "line", "node"])

    return keyed.mapInArrow(of_batches, "key long, line int, node long")


def segments(keyed: DataFrame, edits: int, least: int) -> DataFrame:
    """(bucket, node): the segments under which each long line is listed or looked up."""
    parts = edits + 1

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in slices(batch.column(1)):
                starts, ends, _, _ = long_lines(data, bounds, least)
                rolling = RollingHash(byte_symbols(data))
                nodes, once = np.unique(rolling.of(starts, ends), return_index=True)
                starts, size = starts[once], (ends - starts)[once]
                buckets, owners = [], []
                for shorter in range(parts):
                    length = size - shorter  # of the line that may match
                    for part in range(parts):
                        longer_parts = np.maximum(0, part - (parts - length % parts))
                        begin = part * (length // parts) + longer_parts
                        width = length // parts + (part >= parts - length % parts)
                        # Shifts for which the edits before and after the segment are still enough.
                        for shift in range(max(-part, shorter - (edits - part)), min(part, shorter + edits - part) + 1):
                            at = begin + shift
                            use = np.flatnonzero((length >= least) & (at >= 0) & (at + width <= size))
                            place = starts[use] + at[use]
                            label = (length[use] * parts + part).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                            buckets.append(mix(rolling.of(place, place + width[use]) ^ label))
                            owners.append(nodes[use])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (buckets, owners)], names=["bucket", "node"])

    return keyed.mapInArrow(of_batches, "bucket long, node long")


def within_distance(left: list[bytes], right: list[bytes], edits: int) -> np.ndarray:
    """Which pairs of byte strings are at most ``edits`` insertions, deletions and replacements apart.

    Each pair has a 64-bit word per column with the differences of vertical neighbours in the band
    of cells around the diagonal; all pairs advance together, column by column.
    """
    near = np.zeros(len(left), dtype=bool)
    pairs = [(a, b, i) if len(a) >= len(b) else (b, a, i) for i, (a, b) in enumerate(zip(left, right, strict=True)) if abs(len(a) - len(b)) <= edits]
    pairs.sort(key=lambda x: len(x[0]))
    while pairs:
        count = max(1, min(len(pairs), BLOCK_BYTES // (len(pairs[-1][0]) + 1)))
        block, pairs = pairs[-count:], pairs[:-count]
        near[[i for _, _, i in block]] = banded([a for a, _, _ in block], [b for _, b, _ in block], edits) <= edits
    return near


def banded(longer: list[bytes], shorter: list[bytes], edits: int) -> np.ndarray:
    """Edit distances of pairs whose lengths differ by at most ``edits``; values above it mean more."""
    rows, columns = (np.array(list(map(len, x))) for x in (longer, shorter))
    width = int(rows.max(initial=0)) + 2 * edits + 1
    # Rows are padded with a value that no byte of a column has, so the band may leave the string.
    table = np.full((len(longer), width), 256, dtype=np.int16)
    other = np.full((len(longer), int(columns.max(initial=0)) + 1), 257, dtype=np.int16)
    for i, (a, b) in enumerate(zip(longer, shorter, strict=True)):
        table[i, edits : edits + len(a)] = np.frombuffer(a, dtype=np.uint8)
        other[i, : len(b)] = np.frombuffer(b, dtype=np.uint8)
    one, top = np.uint64(1), np.uint64(63)
    positive = np.full(len(longer), (2**64 - 1) << (63 - edits) & (2**64 - 1), dtype=np.uint64)
    negative = np.zeros(len(longer), dtype=np.uint64)
    distance = np.full(len(longer), edits)
    for column in range(int(columns.max(initial=0))):
        equal = np.zeros(len(longer), dtype=np.uint64)
        for offset in range(2 * edits + 1):
            equal |= (table[:, column + offset] == other[:, column]).astype(np.uint64) << np.uint64(63 - 2 * edits + offset)
        diagonal = (((equal & positive) + positive) ^ positive) | equal | negative
        across_up = negative | ~(diagonal | positive)
        across_down = diagonal & positive
        # The count follows the band's lower edge down to the last row, and then runs along that row.
        active = column < columns
        down = column < rows - edits
        level = np.clip(top.astype(np.int64) - 1 - (column - (rows - edits)), 0, 63).astype(np.uint64)
        along = ((across_up >> level) & one).astype(np.int64) - ((across_down >> level) & one).astype(np.int64)
        distance += np.where(active, np.where(down, 1 - (diagonal >> top).astype(np.int64), along), 0)
        positive = across_down | ~((diagonal >> one) | across_up)
        negative = (diagonal >> one) & across_up
    return distance


def line_texts(keyed: DataFrame, least: int, wanted: Broadcast) -> DataFrame:
    """(node, bytes, profile) of the lines that pass the filter; ``profile`` counts bytes by their last five bits."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in slices(batch.column(1)):
                starts, ends, _, _ = long_lines(data, bounds, least)
                nodes, once = np.unique(RollingHash(byte_symbols(data)).of(starts, ends), return_index=True)
                use = passes(wanted.value, nodes)
                lines = [data[a:b] for a, b in zip(starts[once[use]], ends[once[use]], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(nodes[use].view(np.int64)),
                        pa.array([x.tobytes() for x in lines], pa.binary()),
                        pa.array([np.bincount(x & 31, minlength=32).astype(np.int32) for x in lines], pa.list_(pa.int32())),
                    ],
                    names=["node", "bytes", "profile"],
                )

    return keyed.mapInArrow(of_batches, "node long, bytes binary, profile array<int>")


def repeated_lines(docs: DataFrame, edits: int = 2, least: int = 30, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(key, lines): the numbers of the lines of each text that repeat an earlier one.

    Lines are linked if at most ``edits`` byte edits apart, and linked lines form groups.  The first
    line of a group, by id and then by line, is no repeat; null ids come last.  Lines of fewer than
    ``least`` bytes are linked only if equal, and empty lines never count.  ``key`` is xxhash64(id, text).
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    key = F.xxhash64(F.col(id_column), F.col(text_column)).alias("key")
    keyed = docs.select(key, F.col(text_column).alias("text"))
    lines = scratch.store("lines", lines_of(keyed))
    members = scratch.store("members", shared_buckets(segments(keyed, edits, least)))
    nodes = scratch.store("nodes", members.select("node").distinct())
    found = line_texts(keyed, least, member_filter(nodes, "node")).join(nodes, "node").dropDuplicates(["node"])
    texts = scratch.store("texts", found)
    # An edit changes two counts of a profile at most.
    alike = F.expr(f"aggregate(zip_with(one_traits, other_traits, (x, y) -> abs(x - y)), 0, (sum, x) -> sum + x) <= {2 * edits}")
    close = F.arrow_udf(lambda a, b: pa.array(within_distance(a.to_pylist(), b.to_pylist(), edits)), "boolean")

    bytes_of = texts.select("node", "bytes")

    def verify(pairs: DataFrame) -> DataFrame:
        return pairs.join(bytes_of.toDF("a", "one"), "a").join(bytes_of.toDF("b", "other"), "b").where(close("one", "other")).select("a", "b")

    def across(mixed: DataFrame) -> DataFrame:
        # Many lines may share a segment and nothing else, so their pairs are tested in the join itself.
        known = scratch.store("mixed", mixed.join(texts, "node").select("bucket", "node", "component", "profile"))
        one, other = known.toDF("bucket", "a", "one", "one_traits"), known.toDF("same_bucket", "b", "other", "other_traits")
        return one.join(other, (F.col("bucket") == F.col("same_bucket")) & (F.col("one") < F.col("other")) & alike).select("a", "b")

    groups = linked_groups(members, verify, scratch, across)
    ids = docs.select(key, F.struct(F.col(id_column).isNull().alias("missing"), F.col(id_column).alias("id")).alias("id")).distinct()
    placed = scratch.store(
        "placed", lines.distinct().join(groups, "node", "left").join(ids, "key").select("key", F.coalesce("component", "node").alias("of"), F.struct("id", "key", "line").alias("place"))
    )
    first = scratch.store("first", placed.groupBy("of").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1").select("of", "first"))
    later = placed.join(first, "of").where("place != first")
    return scratch.finish("repeated", later.groupBy("key").agg(F.sort_array(F.collect_list("place.line")).alias("lines")))


def without_lines(texts: pa.Array, lines: pa.Array) -> pa.Array:
    """Each text without the given lines and their line breaks."""
    kept = [pa.array([], pa.large_binary())]
    for row, data, bounds in slices(texts):
        breaks = data == NEWLINE
        number = np.cumsum(breaks) - breaks
        text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        number -= number[np.minimum(bounds[:-1], max(0, len(data) - 1))][text_of] if len(data) else 0
        lists = lines.slice(row, len(bounds) - 1)
        counts = np.array([len(x or ()) for x in lists.to_pylist()])
        gone = (np.repeat(np.arange(len(lists)), counts) << 32) | lists.flatten().to_numpy().astype(np.int64)
        kept.append(select_bytes(data, bounds, ~np.isin((text_of << 32) | number, gone)))
    return pa.concat_arrays(kept).cast(pa.large_string()).cast(pa.string())


def remove_repeated_lines(docs: DataFrame, edits: int = 2, least: int = 30, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat an earlier one (see ``repeated_lines``), in the same columns.

    Every row stays, also if its text is null, empty or repeated as a whole.
    """
    found = repeated_lines(docs, edits, least, id_column, text_column).select(F.col("key").alias("__found"), F.col("lines").alias("__lines"))
    text = F.col(text_column)
    whole, others = parted(docs.withColumn("__key", F.xxhash64(F.col(id_column), text)), "__key", found.select("__found"))
    cut = F.when(F.col("__lines").isNotNull(), F.arrow_udf(without_lines, "string")(text, F.col("__lines"))).otherwise(text)
    joined = others.join(found, F.col("__key") == F.col("__found"), "left").withColumn(text_column, cut)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return whole.select(*columns).union(joined.select(*columns))
