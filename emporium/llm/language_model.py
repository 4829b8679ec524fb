"""Scores of texts under a word-pair language model with deleted interpolation.

A word's chance mixes three maximum-likelihood estimates: after the word before it, on its own,
and uniform.  The mixture weights depend on how often the word before was seen, and are learned by
expectation-maximisation on held-out counts: each training word in turn is deleted from the
counts that predict it.  After a word that was never seen, only the other two estimates count.

Counts are looked up in bulk.  Texts are packed into chunks of many words.  A chunk sends each of its
distinct words and pairs once to the task that sums them, and gets the totals back in the same
order.  So a very common word costs no more than others, and no table has to fit in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.scratch import Scratch
from emporium.llm.text_arrays import lower_ascii, mix, slices, word_hashes, words

#: A task works on one chunk at a time and needs about 150 bytes per word.
CHUNK_WORDS = 1 << 19
#: Stands for the end of a text, and before its first word.
END = np.uint64(0x5EED)
FREQUENCY_BUCKETS = 24
PROBABILITY_BINS = 96
ROUNDS = 50


def chunks(docs: DataFrame) -> DataFrame:
    """(chunk, ids, held_out, ends, vocabulary, tokens) of (id, held_out, text).

    ``vocabulary`` holds the sorted hashes of the chunk's words, ``tokens`` the place of each word in
    it, text after text, and ``ends`` where each text ends in ``tokens``.
    """

    def pack(parts: list[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, held_out, sizes, tokens = zip(*parts, strict=True)
        vocabulary, places = np.unique(np.concatenate(tokens), return_inverse=True)
        row = [
            pa.array([uuid.uuid4().int >> 65], pa.int64()),
            pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())),
            pa.array([pa.concat_arrays(held_out).to_pylist()], pa.list_(pa.bool_())),
            pa.array([np.cumsum(np.concatenate(sizes)).astype(np.int32)], pa.list_(pa.int32())),
            pa.array([vocabulary.tobytes()], pa.binary()),
            pa.array([places.astype(np.int32).tobytes()], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(row, names=["chunk", "ids", "held_out", "ends", "vocabulary", "tokens"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for row, data, bounds in slices(batch.column(2)):
                data = lower_ascii(data)
                starts, ends, first = words(data, bounds)
                tokens = np.insert(word_hashes(data, starts, ends), first[1:], END)
                count = len(bounds) - 1
                parts.append((batch.column(0).slice(row, count), batch.column(1).slice(row, count), np.diff(first) + 1, tokens))
                held += len(tokens)
                if held >= CHUNK_WORDS:
                    yield pack(parts)
                    parts, held = [], 0
        if parts:
            yield pack(parts)

    kinds = "chunk long, ids array<long>, held_out array<boolean>, ends array<int>, vocabulary binary, tokens binary"
    return docs.mapInArrow(of_batches, kinds)


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
    """The rows of all batches, each made when it is needed: a row holds a whole chunk."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


class Chunk:
    """One row of ``chunks``."""

    def __init__(self, row: dict[str, object]):
        self.ids, self.held_out = row["ids"], np.array(row["held_out"], dtype=bool)
        self.ends = np.array(row["ends"], dtype=np.int64)
        self.vocabulary = np.frombuffer(row["vocabulary"], dtype=np.uint64)
        self.tokens = np.frombuffer(row["tokens"], dtype=np.int32)
        before = np.roll(self.tokens, 1)
        before[np.concatenate(([0], self.ends[:-1]))] = np.searchsorted(self.vocabulary, END)
        self.before = before
        self.training = np.repeat(~self.held_out, np.diff(self.ends, prepend=0))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct hashes of word pairs, and the place of each token's pair."""
        return np.unique(mix(self.vocabulary[self.before] * np.uint64(3) ^ self.vocabulary[self.tokens]), return_inverse=True)


def totals(packed: DataFrame, pairs: bool, parts: int) -> DataFrame:
    """(chunk, part, counts, entries, sum): how often each word (or pair) of a chunk occurs in all training texts.

    Part i holds, in their sorted order, the hashes that leave i when divided by ``parts``.  A chunk has no
    row for parts without its words, so there are never more rows than words.  ``entries``
    and ``sum`` are given once per part: its number of different words and of tokens.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            chunk = Chunk(row)
            hashes, places = chunk.pairs() if pairs else (chunk.vocabulary, chunk.tokens)
            counts = np.bincount(places[chunk.training], minlength=len(hashes)).astype(np.int32)
            part = (hashes % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            filled, begins = np.unique(part[order], return_index=True)
            pieces = np.split(order, begins[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(filled),
                    pa.array(np.full(len(filled), row["chunk"])),
                    pa.array([hashes[x].tobytes() for x in pieces], pa.binary()),
                    pa.array([counts[x].tobytes() for x in pieces], pa.binary()),
                ],
                names=["part", "chunk", "hashes", "counts"],
            )

    def add(group: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, dtype=np.uint64) for x in group["hashes"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, dtype=np.int32) for x in group["counts"].to_pylist()])
        known, places = np.unique(np.concatenate(lists), return_inverse=True)
        sums = np.bincount(places, weights=counts, minlength=len(known)).astype(np.int64)
        answers = np.split(sums[places], np.cumsum([len(x) for x in lists])[:-1])
        once = [None] * (len(lists) - 1)
        return pa.table(
            {
                "chunk": group["chunk"],
                "part": group["part"],
                "counts": pa.array([x.tobytes() for x in answers], pa.binary()),
                "entries": pa.array([int(np.count_nonzero(sums)), *once], pa.int64()),
                "sum": pa.array([int(sums.sum()), *once], pa.int64()),
            }
        )

    sent = packed.mapInArrow(send, "part int, chunk long, hashes binary, counts binary")
    return sent.groupBy("part").applyInArrow(add, "chunk long, part int, counts binary, entries long, sum long")


def in_place(hashes: np.ndarray, answers: list[dict[str, object]], parts: int) -> np.ndarray:
    """The totals of a chunk's hashes, from the parts that came back."""
    counts = np.zeros(len(hashes), dtype=np.int64)
    part = hashes % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    counts[order] = np.concatenate([np.frombuffer(x["counts"], dtype=np.int64) for x in sorted(answers, key=lambda x: x["part"])])
    return counts


class Estimates:
    """For each token of a chunk: the totals of its pair, of the word before and of the word itself."""

    def __init__(self, row: dict[str, object], parts: int):
        self.chunk = Chunk(row)
        hashes, places = self.chunk.pairs()
        of_words = in_place(self.chunk.vocabulary, row["words"], parts)
        self.pair, self.before, self.word = in_place(hashes, row["pairs"], parts)[places], of_words[self.chunk.before], of_words[self.chunk.tokens]


def frequency_bucket(times: np.ndarray) -> np.ndarray:
    """Bucket of a context by how often it was seen; only those never seen are in bucket 0."""
    return np.minimum(np.frexp(times)[1], FREQUENCY_BUCKETS - 1)


def bins(p: np.ndarray) -> np.ndarray:
    """Bin of each probability, by its logarithm; bin 0 is for zero."""
    with np.errstate(divide="ignore"):
        return np.where(p > 0, np.clip(PROBABILITY_BINS - 1 + np.log2(p) * 3, 1, PROBABILITY_BINS - 1), 0).astype(np.int64)


def learn_weights(cells: dict[str, np.ndarray], uniform: float) -> np.ndarray:
    """Weights (pair, word, uniform) for each frequency bucket, by expectation-maximisation.

    A cell holds ``n`` held-out tokens of one bucket with the sums of their two estimates.
    """
    weights = np.full((FREQUENCY_BUCKETS, 3), 1 / 3)
    weights[0] = 0, 1 / 2, 1 / 2
    chances = np.stack([cells["pair"] / cells["n"], cells["word"] / cells["n"], np.full(len(cells["n"]), uniform)], axis=1)
    for _ in range(ROUNDS):
        share = weights[cells["bucket"]] * chances
        share *= (cells["n"] / share.sum(axis=1))[:, None]
        for source in range(3):
            weights[:, source] = np.bincount(cells["bucket"], weights=share[:, source], minlength=FREQUENCY_BUCKETS) + 1e-3
        weights[0, 0] = 0  # no pair starts with a word that was never seen
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, held_out, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score), one row per row of ``docs``.

    The model learns from the rows where ``held_out`` is false or null.  A text's tokens are its words,
    ASCII case aside, and one end; a null text has only the end.  ``n_known`` counts tokens seen in
    training, ``score`` is the text's log10 probability, and ``base_score`` that under single words
    with one added to each count.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    name = f"chunks_{uuid.uuid4().hex}"
    # Bucketed by chunk, the packed texts stay where they are when totals come back.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks(rows).write.bucketBy(buckets, "chunk").option("compression", "zstd").option("path", f"{scratch.folder}/chunks").saveAsTable(name)
    packed = spark.table(name)
    parts = max(16, packed.count())
    of_words = scratch.store("words", totals(packed, False, parts))
    of_pairs = scratch.store("pairs", totals(packed, True, parts))
    types, tokens = (x or 0 for x in of_words.agg(F.sum("entries"), F.sum("sum")).first())
    uniform = 1 / (types + 1)
    back = [x.groupBy("chunk").agg(F.collect_list(F.struct("part", "counts")).alias(n)) for x, n in ((of_words, "words"), (of_pairs, "pairs"))]
    looked_up = packed.join(back[0], "chunk").join(back[1], "chunk")

    def held_out_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            seen = Estimates(row, parts)
            use = seen.chunk.training
            before = seen.before[use] - 1
            pair = (seen.pair[use] - 1) / np.maximum(before, 1)
            word = (seen.word[use] - 1) / max(tokens - 1, 1)
            cell = (frequency_bucket(before) * PROBABILITY_BINS + bins(pair)) * PROBABILITY_BINS + bins(word)
            cells, places = np.unique(cell, return_inverse=True)
            sums = [np.bincount(places, weights=x, minlength=len(cells)) for x in (None, pair, word)]
            yield pa.RecordBatch.from_arrays([pa.array(cells), *(pa.array(x.astype(np.float64)) for x in sums)], names=["cell", "n", "pair", "word"])

    found = looked_up.mapInArrow(held_out_cells, "cell long, n double, pair double, word double")
    # At most FREQUENCY_BUCKETS * PROBABILITY_BINS ** 2 rows, whatever the number of texts.
    cells = {k: v.to_numpy() for k, v in zip(["cell", "n", "pair", "word"], found.groupBy("cell").agg(F.sum("n"), F.sum("pair"), F.sum("word")).toArrow().columns, strict=True)}
    weights = learn_weights(cells | {"bucket": cells["cell"] // PROBABILITY_BINS**2}, uniform)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            seen = Estimates(row, parts)
            weight = weights[frequency_bucket(seen.before)].T
            chance = weight[0] * seen.pair / np.maximum(seen.before, 1) + weight[1] * seen.word / max(tokens, 1) + weight[2] * uniform
            per_token = [np.ones(len(chance)), seen.word > 0, np.log10((seen.word + 1) / (tokens + types + 1)), np.log10(chance)]
            starts = np.concatenate(([0], seen.chunk.ends[:-1])).astype(np.int64)
            count, known, base, score = (np.add.reduceat(x.astype(np.float64), starts) for x in per_token)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(seen.chunk.ids, pa.int64()),
                    pa.array(seen.chunk.held_out),
                    pa.array(count.astype(np.int64)),
                    pa.array(known.astype(np.int64)),
                    pa.array(np.full(len(count), tokens, dtype=np.int64)),
                    pa.array(base),
                    pa.array(score),
                ],
                names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    kinds = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = scratch.store("scores", looked_up.mapInArrow(scores, kinds))
    spark.sql(f"DROP TABLE {name}")
    return scored.withColumnRenamed("id", id_column)
