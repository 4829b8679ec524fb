"""Seeds shared by repeated passages, found without comparing passages with each other.

Every window of ``length`` symbols (words or bytes) picks one gram inside it by winnowing:
the one with the smallest hash.  Equal windows pick equal grams at the same place, so
windows need comparing only under the same gram, their seed.  Neighbouring windows mostly
pick the same seed and form one region, so a text of n symbols gives about
2 n / (length - gram) regions instead of n windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.scratch import Scratch
from emporium.llm.text_arrays import RollingHash, byte_symbols, slices, window_minima, word_hashes, words

#: Symbols of many texts and the first symbol of each text (one more entry ends the last).
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def as_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = words(data, bounds)
    return word_hashes(data, starts, ends), first


def as_bytes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_symbols(data), bounds


def with_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(key, text); rows that agree in id and text share a key and a fate."""
    return docs.select(F.xxhash64(F.col(id_column), F.col(text_column)).alias("key"), F.col(text_column).alias("text"))


def regions(keyed: DataFrame, symbols: Symbols, length: int, gram: int) -> DataFrame:
    """(key, start, windows, seed, region): ``region`` is a hash of all symbols that its windows cover."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, data, bounds in slices(batch.column(1)):
                values, first = symbols(data, bounds)
                if len(values) < length:
                    continue
                rolling = RollingHash(values)
                at = np.arange(len(values) - gram + 1)
                grams = rolling.of(at, at + gram)
                seeds = window_minima(grams, length - gram + 1)
                text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
                whole = np.flatnonzero(text_of[: len(seeds)] == text_of[length - 1 :])
                if not len(whole):
                    continue
                seeds = seeds[whole]
                breaks = np.flatnonzero(np.concatenate(([True], seeds[1:] != seeds[:-1])))
                starts = whole[breaks]
                count = np.diff(np.append(breaks, len(whole)))
                texts = text_of[starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[row + texts]),
                        pa.array((starts - first[texts]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(grams[seeds[breaks]].view(np.int64)),
                        pa.array(rolling.of(starts, starts + count + length - 1).view(np.int64)),
                    ],
                    names=["key", "start", "windows", "seed", "region"],
                )

    return keyed.mapInArrow(of_batches, "key long, start int, windows int, seed long, region long")


def repeated_seeds(found: DataFrame, scratch: Scratch) -> DataFrame:
    """The regions whose seed occurs more than once; in all others, no window repeats.

    The seeds are stored before the join, so that Spark can split a very common one over tasks.
    """
    seeds = found.groupBy("seed").agg(F.count("*").alias("times")).where("times > 1").select("seed")
    return found.join(scratch.store("seeds", seeds), "seed")
