"""Removal of passages that occur more than once, by seed and extend.

1. Seeds: winnowed grams of every text; only those that occur again matter.
2. Extension: each seed is extended both ways as far as a passage of the threshold length
   can reach.  Equal extensions repeat as a whole.  Where extensions of one seed differ, one
   example of each is matched window by window.
3. Overlapping matches of a text merge into maximal repeats.

Nothing is compared in pairs: matches are counts of hashes, which Spark sums before it
shuffles, so a passage that a third of all texts share costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.scratch import Scratch
from emporium.llm.seeds import as_words, regions, repeated_seeds, with_key
from emporium.llm.text_arrays import RollingHash, covered, select_bytes, slices, word_hashes, words

SEED_WORDS = 8


def repeated_passages(docs: DataFrame, length: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(key, spans): the word ranges [start, end) of each text that repeat, merged where they overlap.

    A word belongs to a repeat if some window of ``length`` words around it also starts at any
    other place, in the same text or another.  Texts without repeats have no row.
    """
    if length < SEED_WORDS:
        raise ValueError(f"length must be at least {SEED_WORDS} words")
    scratch = Scratch(docs.sparkSession, "substring-dedup")
    keyed = with_key(docs, id_column, text_column)
    found = scratch.store("found", repeated_seeds(regions(keyed, as_words, length, SEED_WORDS), scratch))
    distinct = scratch.store(
        "distinct",
        found.groupBy("seed", "region").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "windows")).alias("example")),
    )
    whole = found.join(distinct.where("copies > 1").select("seed", "region"), ["seed", "region"]).select(
        "key", "start", (F.col("start") + F.col("windows") + length - 1).alias("end")
    )
    differing = distinct.groupBy("seed").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).where("kinds > 1 AND fewest = 1")
    examples = (
        distinct.join(differing.select("seed"), "seed")
        .select("example.*", (F.col("copies") == 1).alias("single"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "windows", "single")).alias("examples"))
    )
    windows = scratch.store("windows", extensions(keyed.join(examples, "key").select("key", "text", "examples"), length))
    again = scratch.store(
        "again", windows.groupBy("low", "high").agg(F.count("*").alias("times")).where("times > 1").select("low", "high")
    )
    matched = windows.where("single").join(again, ["low", "high"]).select("key", "start", (F.col("start") + length).alias("end"))
    return whole.unionByName(matched).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def extensions(asked: DataFrame, length: int) -> DataFrame:
    """(low, high, key, start, single): a 128-bit hash of each window that the examples cover."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, data, bounds in slices(batch.column(1)):
                starts, ends, first = words(data, bounds)
                values = word_hashes(data, starts, ends)
                lists = batch.column(2).slice(row, len(bounds) - 1)
                asked_for = lists.flatten()
                text_of = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
                count = asked_for.field("windows").to_numpy()
                start = np.repeat(asked_for.field("start").to_numpy(), count)
                start += (np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count)).astype(np.int32)
                at = start + np.repeat(first[text_of], count)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(RollingHash(values, salt).of(at, at + length).view(np.int64)) for salt in (0, 1)),
                        pa.array(keys[row + np.repeat(text_of, count)]),
                        pa.array(start),
                        pa.array(np.repeat(asked_for.field("single").to_numpy(zero_copy_only=False), count)),
                    ],
                    names=["low", "high", "key", "start", "single"],
                )

    return asked.mapInArrow(of_batches, "low long, high long, key long, start int, single boolean")


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The words outside the spans, joined by one space."""
    kept, n_words, n_removed = [pa.array([], pa.large_binary())], [], []
    for row, data, bounds in slices(texts):
        starts, ends, first = words(data, bounds)
        removed = covered(first, spans.slice(row, len(bounds) - 1))
        sums = np.concatenate(([0], np.cumsum(removed)))
        n_words.append(np.diff(first))
        n_removed.append(np.diff(sums[first]))
        stays = np.flatnonzero(~removed)
        text_of = np.searchsorted(first, stays, side="right")
        joined = np.append(text_of[1:] == text_of[:-1], False)[: len(stays)]
        change = np.zeros(len(data) + 2, dtype=np.int8)
        change[starts[stays]] += 1
        np.add.at(change, ends[stays] + joined, -1)
        data = data.copy()
        data[ends[stays][joined]] = 0x20
        kept.append(select_bytes(data, bounds, np.cumsum(change[: len(data)], dtype=np.int8) > 0))
    return pa.StructArray.from_arrays(
        [
            pa.concat_arrays(kept).cast(pa.large_string()).cast(pa.string()),
            *(pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *x]).astype(np.int64)) for x in (n_words, n_removed)),
        ],
        names=["text", "n_words", "n_removed"],
    )


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text, n_words, n_removed, spans), one row per row of ``docs``.

    ``text`` is what remains: the kept words joined by one space.  All copies of a repeated
    passage go, the first included.  A null text gives an empty one.  Rows that agree in id
    and text are copies of each other.  Other columns of ``docs`` are ignored.
    """
    spans = repeated_passages(docs, length, id_column, text_column)
    keyed = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(F.col(id_column), F.col(text_column)).alias("key")
    )
    cutter = F.arrow_udf(without_spans, "struct<text: string, n_words: long, n_removed: long>")
    cut = keyed.join(spans, "key", "left").select("id", "spans", cutter("text", "spans").alias("cut"))
    return cut.select(F.col("id").alias(id_column), "cut.*", "spans")
