"""Quality of texts by hierarchical empirical Bayes.

A logistic model on the words and the shape of a text gives its own evidence.  Sites and the
sections of a site add theirs: each has the mean of its other texts, shrunk toward the level above.
How strongly follows from how much the means of a level differ beyond chance, so a site with few
texts, or one of many alike, hardly moves its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.membership import parted
from emporium.llm.scratch import Scratch
from emporium.llm.text_arrays import lower_ascii, mix, slices, token_bounds, word_hashes, words

#: Most labelled texts that a model is fitted on.
SAMPLE_TEXTS = 20_000
LEAST_TEXTS = 5
LEAST_Z = 3.0
STEPS = 300
SHAPE_BINS = 20

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A") : ord("Z") + 1] = True


@dataclass(frozen=True)
class Model:
    """Log-odds weights of the features that tell two classes apart."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.features, features), max(0, len(self.features) - 1))
        values = np.where(self.features[at] == features, self.weights[at], 0.0) if len(self.features) else np.zeros(len(features))
        sums = np.concatenate(([0.0], np.cumsum(values)))
        return self.bias + sums[bounds[1:]] - sums[bounds[:-1]]


def features_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text and their bounds: words without punctuation, and shape.

    Shape is a set of binned shares: of letters and of capitals among the bytes, of distinct words
    among all, and of the most common word.
    """
    starts, ends, first = token_bounds(data, bounds, _LETTER[data])
    tokens = word_hashes(lower_ascii(data), starts, ends)
    _, _, spaced = words(data, bounds)
    letters, capitals = (np.concatenate(([0], np.cumsum(x[data]))) for x in (_LETTER, _UPPER))
    found, sizes = [], []
    for i in range(len(bounds) - 1):
        distinct, times = np.unique(tokens[first[i] : first[i + 1]], return_counts=True)
        begin, end, total = bounds[i], bounds[i + 1], max(1, first[i + 1] - first[i])
        n_letters = letters[end] - letters[begin]
        shares = np.array(
            [
                n_letters / max(1, end - begin),
                (capitals[end] - capitals[begin]) / max(1, n_letters),
                len(distinct) / total,
                times.max(initial=0) / total,
                (spaced[i + 1] - spaced[i]) / max(1, end - begin),
            ]
        )
        bins = (np.minimum(shares, 1) * SHAPE_BINS).astype(np.uint64)
        found += [distinct, mix(bins + np.arange(1, 6, dtype=np.uint64) * np.uint64(1000))]
        sizes.append(len(distinct) + len(shares))
    return np.concatenate([np.zeros(0, dtype=np.uint64), *found]), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def fit(known: np.ndarray, column: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> Model:
    """Logistic regression on the features that are significantly more common in one class.

    Text ``owner[i]`` has feature ``known[column[i]]``.
    """
    inside = np.bincount(column, weights=labels[owner], minlength=len(known))
    outside = np.bincount(column, minlength=len(known)) - inside
    positives = labels.sum()
    ratio = np.log((inside + 0.5) / (positives + 1)) - np.log((outside + 0.5) / (len(labels) - positives + 1))
    use = (inside + outside >= LEAST_TEXTS) & (np.abs(ratio) >= LEAST_Z * np.sqrt(1 / (inside + 0.5) + 1 / (outside + 0.5)))
    place = np.cumsum(use) - 1
    kept = use[column]
    owner, column = owner[kept], place[column[kept]]
    weights, bias = np.zeros(use.sum()), float(np.log((positives + 1) / (len(labels) - positives + 1)))
    squares, bias_squares = np.full(len(weights), 1e-8), 1e-8
    for _ in range(STEPS):
        odds = bias + np.bincount(owner, weights=weights[column], minlength=len(labels))
        error = labels - 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        slope = np.bincount(column, weights=error[owner], minlength=len(weights)) - 0.5 * weights
        squares += slope**2
        bias_squares += error.sum() ** 2
        weights += 0.3 * slope / np.sqrt(squares)
        bias += 0.3 * error.sum() / np.sqrt(bias_squares)
    return Model(known[use], weights, bias)


def telling_features(sample: DataFrame, targets: tuple[str, ...]) -> np.ndarray:
    """The sorted features of ``sample`` (features, one column per target) that ``fit`` may use for any target."""
    totals = sample.agg(*[x for t in targets for x in (F.count(t).alias(f"all_{t}"), F.sum(t).alias(f"in_{t}"))]).first()
    sums = [x for t in targets for x in (F.count(t).alias(f"all_{t}"), F.sum(t).alias(f"in_{t}"))]
    seen = sample.select(F.explode("features").alias("feature"), *targets).groupBy("feature").agg(*sums)
    telling = F.lit(False)
    for t in targets:
        positives = totals[f"in_{t}"] or 0
        inside, outside = F.coalesce(f"in_{t}", F.lit(0.0)), F.col(f"all_{t}") - F.coalesce(f"in_{t}", F.lit(0.0))
        ratio = F.log((inside + 0.5) / (positives + 1)) - F.log((outside + 0.5) / (totals[f"all_{t}"] - positives + 1))
        # A little less than needed, as sums may be rounded otherwise there.
        telling |= (inside + outside >= LEAST_TEXTS) & (F.abs(ratio) >= 0.999 * LEAST_Z * F.sqrt(1 / (inside + 0.5) + 1 / (outside + 0.5)))
    return np.sort(seen.where(telling).select("feature").toArrow()["feature"].to_numpy().view(np.uint64))


def fit_labelled(texts: DataFrame, labels: DataFrame, targets: tuple[str, ...], scratch: Scratch, sample: int = SAMPLE_TEXTS) -> list[Model]:
    """One model for each 0/1 column in ``targets``, from about ``sample`` labelled texts at most.

    The labels are drawn by a hash of their id, so every run fits the same models.  Executors count
    the features; the driver gets only those that tell classes apart.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(0)):
                features, ends = features_of(data, bounds)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(features.view(np.int64)))
                yield pa.RecordBatch.from_arrays([lists, *(c.slice(row, len(lists)) for c in batch.columns[1:])], names=["features", *targets])

    share = min(1.0, sample / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) < share * (1 << 20))
    rows = texts.join(F.broadcast(scratch.store("drawn", drawn)), F.col("id") == F.col("labelled")).where("text IS NOT NULL")
    rows = rows.select("text", *[F.col(t).cast("double").alias(t) for t in targets])
    found = scratch.store("features", rows.mapInArrow(of_batches, ", ".join(["features array<long>", *(f"{t} double" for t in targets)])))
    known = telling_features(found, targets)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [x.values.to_numpy().view(np.uint64) for x in batch.column(0)]
            at = [np.flatnonzero(np.isin(known, x, assume_unique=True)).astype(np.int32).tobytes() for x in lists]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.binary()), *batch.columns[1:]], names=["places", *targets])

    table = found.mapInArrow(places, ", ".join(["places binary", *(f"{t} double" for t in targets)])).toArrow()
    sizes = pc.binary_length(table["places"]).to_numpy() // 4
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    column = np.frombuffer(b"".join(x.as_py() for x in table["places"]), dtype=np.int32)
    models = []
    for target in targets:
        labels_of = table[target].to_numpy()
        labelled = ~np.isnan(labels_of)
        place, use = np.cumsum(labelled) - 1, labelled[owner]
        models.append(fit(known, column[use], place[owner[use]], labels_of[labelled]))
    return models


def text_log_odds(text: Column, models: Broadcast) -> Column:
    """The log-odds of each model for a text; a null text counts as empty."""

    def of(texts: pa.Array) -> pa.Array:
        odds = [np.zeros((0, len(models.value)))]
        for _, data, bounds in slices(texts):
            features, ends = features_of(data, bounds)
            odds.append(np.stack([m.log_odds(features, ends) for m in models.value], axis=1))
        odds = np.concatenate(odds)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(odds) + 1, dtype=np.int32) * odds.shape[1]), pa.array(odds.ravel()))

    return F.arrow_udf(of, "array<double>")(text)


def strength(level: DataFrame, above: str) -> float:
    """Number of texts that the level above counts for, from the groups' sizes ``n``, sums ``s`` and squares ``q``.

    It is the variance within groups over the variance between them (method of moments).
    """
    sums = level.agg(
        F.sum("n").alias("all"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - F.col(above), 2)).alias("between"),
        F.sum(F.col("q") - F.col("s") * F.col("s") / F.col("n")).alias("within"),
        F.count("*").alias("groups"),
    ).first()
    if not sums.groups:
        return 1.0
    within = max(sums.within / max(sums.all - sums.groups, 1), 1e-6)
    between = (sums.between - (sums.groups - 1) * within) / max(sums.all - sums.squares / sums.all, 1)
    return min(within / max(between, 1e-9), 1e9)


def site_posteriors(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``rows`` (host, path, p, ...) with ``prior``, the mean of all, and ``site``, that of the text's section.

    A text's own ``p`` is left out of its site's mean.
    """
    sums = [F.count("*").cast("double").alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("q")]
    paths = scratch.store("paths", rows.groupBy("host", "path").agg(*sums))
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in "nsq"])
    prior = hosts.agg(F.sum("s") / F.sum("n")).first()[0] or 0.5
    hosts = scratch.store("hosts", hosts.withColumn("prior", F.lit(prior)))
    weight = strength(hosts, "prior")
    host_mean = (F.col("s") + weight * F.col("prior")) / (F.col("n") + weight)
    hosts = scratch.store("host-means", hosts.select(F.col("host").alias("of"), "prior", host_mean.alias("host_mean")))
    paths = scratch.store("path-means", paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of").withColumnsRenamed({"host": "host_of", "path": "path_of"}))
    weight = strength(paths, "host_mean")
    joined = rows.join(paths, F.col("host").eqNullSafe(F.col("host_of")) & F.col("path").eqNullSafe(F.col("path_of")))
    return joined.withColumn("site", (F.col("s") - F.col("p") + weight * F.col("host_mean")) / (F.col("n") - 1 + weight))


def log_odds(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def judge(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(key, id, good, toxic, kept), one row per row of ``docs``; ``key`` is xxhash64(id, text).

    ``good`` and ``toxic`` are posterior probabilities, learned from the 0/1 columns ``quality`` and
    ``toxic`` of ``labels``, which names texts by id.  A text is kept if it is more likely good than
    not, and more likely harmless than toxic.  Null hosts and paths are sites of their own.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    targets = ("quality", "toxic")
    judged = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    models = fit_labelled(texts, judged, targets, scratch)
    evidence = text_log_odds(F.col(text_column), docs.sparkSession.sparkContext.broadcast(models))
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    rows = scratch.store("evidence", docs.select(key.alias("key"), F.col(id_column).alias("id"), host.alias("host"), path.alias("path"), evidence.alias("odds")))
    for place, target in enumerate(targets):
        own = rows.withColumn("own", F.col("odds")[place]).withColumn("p", 1 / (1 + F.exp(-F.col("own"))))
        posterior = F.col("own") + log_odds(F.col("site")) - log_odds(F.col("prior"))
        columns = [c for c in rows.columns]
        rows = site_posteriors(own, scratch).select(*columns, (1 / (1 + F.exp(-posterior))).alias(f"p_{target}"))
    rows = rows.withColumn("kept", F.expr("p_quality >= 0.5 AND p_toxic < 0.5"))
    return scratch.finish("judged", rows.select("key", "id", F.col("p_quality").alias("good"), F.col("p_toxic").alias("toxic"), "kept"))


def keep_good(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, unchanged."""
    found = judge(docs, labels, host, path, id_column, text_column).where("NOT kept").select(F.col("key").alias("__rejected")).distinct()
    rejected = Scratch(docs.sparkSession, "quality-rejected").store("rejected", found)
    good, unsure = parted(docs.withColumn("__key", F.xxhash64(F.col(id_column), F.col(text_column))), "__key", rejected)
    return good.union(unsure.join(rejected, F.col("__key") == F.col("__rejected"), "left_anti")).drop("__key")
