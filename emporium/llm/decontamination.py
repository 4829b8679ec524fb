"""Search of training texts for benchmark items, tolerant of replaced words.

Spaced seeds hash some of the words in a short stretch and ignore the others, so a seed still
matches when an ignored word was replaced.  The two masks together match at least once in any
13 words of which 2 were replaced.  Items too short for that are hashed whole.  Seeds of texts
and items are joined, and each hit is verified on the words around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.membership import member_filter, passes
from emporium.llm.scratch import Scratch
from emporium.llm.text_arrays import lower_ascii, mix, slices, token_bounds, word_hashes

MASKS = ("11101011", "11001111")
OVERLAP_WORDS = 13
REPLACED_WORDS = 2
EQUAL_WORDS = OVERLAP_WORDS - REPLACED_WORDS

_INSIDE = np.zeros(256, dtype=bool)
_INSIDE[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

SEEDS = "seed long, id long, word int, words int, around binary"


def seeds_of(table: DataFrame, outside: int, stretches: list[int] | None = None, wanted: Broadcast | None = None) -> DataFrame:
    """(seed, id, word, words, around) for a table of (id, text); ``words`` is how many the text has.

    ``around`` holds the hashes of all words that an overlap through the seed can reach;
    ``outside`` stands for words beyond the text.  Besides the masks, every stretch of as many words
    as ``stretches`` lists is hashed; without it, whole texts of fewer than 11 words are.
    With the filter ``wanted``, most other seeds are left out.
    """
    lengths = range(1, EQUAL_WORDS) if stretches is None else stretches
    masks = [*MASKS, *("1" * length for length in lengths)]
    reach = OVERLAP_WORDS - 1
    span = max(map(len, MASKS))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, data, bounds in slices(batch.column(1)):
                data = lower_ascii(data)
                starts, ends, first = token_bounds(data, bounds, _INSIDE[data])
                values = word_hashes(data, starts, ends)
                sizes = np.diff(first)
                text_of = np.repeat(np.arange(len(sizes)), sizes)
                for mask in masks:
                    places = [i for i, bit in enumerate(mask) if bit == "1"]
                    count = len(values) - len(mask) + 1
                    if count <= 0:
                        continue
                    seeds = np.full(count, int(mask, 2), dtype=np.uint64)
                    for place in places:
                        seeds = mix(seeds ^ values[place : place + count]) * np.uint64(0x9E3779B97F4A7C15)
                    use = text_of[:count] == text_of[len(mask) - 1 :]
                    if stretches is None and mask not in MASKS:
                        use &= sizes[text_of[:count]] == len(mask)
                    if wanted is not None:
                        use &= passes(wanted.value, seeds)
                    at = np.flatnonzero(use)
                    if not len(at):
                        continue
                    near = at[:, None] + np.arange(-reach, span + reach)
                    within = (near >= first[text_of[at]][:, None]) & (near < first[text_of[at] + 1][:, None])
                    around = np.where(within, values[np.clip(near, 0, len(values) - 1)], np.uint64(outside))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(seeds[at].view(np.int64)),
                            ids.take(pa.array(row + text_of[at])),
                            pa.array((at - first[text_of[at]]).astype(np.int32)),
                            pa.array(sizes[text_of[at]].astype(np.int32)),
                            pa.array([x.tobytes() for x in around], pa.binary()),
                        ],
                        names=["seed", "id", "word", "words", "around"],
                    )

    return table.mapInArrow(of_batches, SEEDS)


def equal_words(texts: pa.Array, items: pa.Array) -> pa.Array:
    """Most equal words in any stretch of an overlap's length around a hit."""
    if not len(texts):
        return pa.array([], pa.int32())
    left, right = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint64).reshape(len(x), -1) for x in (texts, items))
    sums = np.cumsum(np.pad(left == right, ((0, 0), (1, 0))), axis=1, dtype=np.int32)
    return pa.array((sums[:, OVERLAP_WORDS:] - sums[:, :-OVERLAP_WORDS]).max(axis=1))


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """(id, item, first_word, equal_words): the benchmark items that each text overlaps.

    An overlap is 13 words in a row of which at least 11 are equal, case and punctuation
    aside.  Of an item with fewer than 11 words, all must be there in a row, so an item of one common
    word is found in many texts.  ``first_word`` is the place of the first hit in the text,
    ``equal_words`` the most equal words in 13.  Texts and items that are null or hold no word
    overlap with nothing.  Ids are integers.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = scratch.store("items", seeds_of(benchmark.select(F.col(item_column).cast("long"), text_column), outside=1))
    short = [r.words for r in items.where(F.col("words") < EQUAL_WORDS).select("words").distinct().collect()]
    hits = seeds_of(docs.select(F.col(id_column).cast("long"), text_column), outside=0, stretches=short, wanted=member_filter(items, "seed"))
    same = F.arrow_udf(equal_words, "int")
    sought = items.select("seed", F.col("id").alias("item"), F.least("words", F.lit(EQUAL_WORDS)).alias("needed"), F.col("around").alias("item_around"))
    pairs = hits.select("seed", "id", "word", "around").join(sought, "seed")
    return (
        pairs.select("id", "item", "word", "needed", same("around", "item_around").alias("equal"))
        .where(F.col("equal") >= F.col("needed"))
        .groupBy(F.col("id").alias(id_column), F.col("item").alias(item_column))
        .agg(F.min("word").alias("first_word"), F.max("equal").alias("equal_words"))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text overlaps no benchmark item, unchanged."""
    key = F.xxhash64(F.col(text_column))
    found = find_benchmark_overlaps(docs.select(key.alias("key"), text_column), benchmark, "key", text_column=text_column)
    found = Scratch(docs.sparkSession, "decontamination").store("found", found.select("key").distinct())
    return docs.join(found, key == found["key"], "left_anti")
