"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of all words by its weight.  It first gives whole epochs of its texts;
the rest comes from the texts with the smallest exponential keys, whose rates are the texts'
quality weights, up to the source's word budget.

Only sizes and keys take part in the draw, never texts.  Sums over ranges of keys tell in
which range a source's budget ends, and only the rows of that range are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.membership import may_be_in, member_filter
from emporium.llm.scratch import Scratch
from emporium.llm.text_arrays import WORD

MOST_EPOCHS = 3
#: Rows in a range of keys, about; one task puts such a range of one source in order.
RANGE_ROWS = 1 << 16
LEAST_RANGES = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, target) for one row (source, source_size) per source.

    Weights are given to the sources in code point order, null last, and repeat.  Targets share
    the sum of all sizes by weight, but none exceeds MOST_EPOCHS times its source's size; the
    excess goes to the others by weight.  Filling up the sources in the order of size per weight
    finds the share of one unit of weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - MOST_EPOCHS * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("unit", left / F.sum("weight").over(after))
        .withColumn("unit", F.max("unit").over(everything))
        .select("source", "source_size", F.least(MOST_EPOCHS * F.col("source_size").cast("double"), F.col("unit") * F.col("weight")).alias("target"))
    )


def sized_texts(docs: DataFrame, seed: int = 17, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """(id, source, size, uniform, key), one row per row of ``docs``: what the draw needs to know of a text.

    ``size`` counts words, ``uniform`` is drawn between 0 and 1 by seed, id and text, and ``key`` is xxhash64(id, text).
    """
    id_, text = F.col(id_column), F.col(text_column)
    return docs.select(
        id_.alias("id"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ((F.pmod(F.xxhash64(F.lit(seed), id_, text), F.lit(1 << 52)) + 0.5) / float(1 << 52)).alias("uniform"),
        F.xxhash64(id_, text).alias("key"),
    )


def mix_sources(texts: DataFrame, quality: Column, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """(id, key, source, size, source_size, target, copies), one row per row of ``texts`` (see ``sized_texts``).

    ``copies`` says how often the mix takes the text.  ``quality`` is a positive weight; null counts
    as 1.  Texts without words are never taken.  The same rows give the same mix on every run, and
    rows that agree in id and text are taken equally often.
    """
    scratch = Scratch(texts.sparkSession, "mixing")
    # 1 - exp(-key): in the order of the exponential keys, but between 0 and 1.
    drawn = 1 - F.pow("uniform", 1 / F.greatest(F.coalesce(quality.cast("double"), F.lit(1.0)), F.lit(1e-3)))
    rows = scratch.store("drawn", texts.select("id", "key", "source", "size", drawn.alias("drawn")))
    ranges = max(LEAST_RANGES, rows.count() // RANGE_ROWS)
    ranged = rows.withColumn("range", F.floor(F.col("drawn") * ranges))
    sums = scratch.store("sums", ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = scratch.store("targets", targets.withColumn("epochs", epochs).withColumn("budget", F.expr("target - epochs * source_size")).withColumnRenamed("source", "of"))
    same_source = F.col("source").eqNullSafe(F.col("of"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    last = before.join(targets, same_source).where("before <= budget AND before + range_size > budget").select("of", F.col("range").alias("last"), "before", "budget")
    in_order = Window.partitionBy("source", "range").orderBy("drawn", "size").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    # A text is taken if that brings the source's words nearer to the budget.
    beyond = F.when(ahead + F.col("size") / 2 > F.col("budget"), F.col("drawn"))
    ends = ranged.join(scratch.store("last", last), same_source & (F.col("range") == F.col("last"))).withColumn("beyond", beyond)
    ends = ends.groupBy(F.col("of").alias("ends")).agg(F.coalesce(F.min("beyond"), (F.first("last") + 1) / ranges).alias("end"))
    limits = scratch.store("limits", targets.join(ends, F.col("of").eqNullSafe(F.col("ends")), "left").select("of", "source_size", "target", "epochs", "end"))
    copies = F.when(F.col("size") > 0, F.col("epochs") + F.coalesce(F.col("drawn") < F.col("end"), F.lit(False)).cast("int")).otherwise(0)
    return scratch.finish("mix", rows.join(limits, same_source).select("id", "key", "source", "size", "source_size", "target", copies.cast("int").alias("copies")))


def taken_texts(docs: DataFrame, mixed: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the mix takes, with the column ``copies``, which replaces one of that name."""
    scratch = Scratch(docs.sparkSession, "mixed")
    taken = scratch.store("taken", mixed.where("copies > 0").groupBy(F.col("key").alias("__taken")).agg(F.max("copies").alias("__copies")))
    rows = docs.withColumn("__key", F.xxhash64(F.col(id_column), F.col(text_column))).where(may_be_in("__key", member_filter(taken, "__taken")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "copies"]
    return rows.join(taken, F.col("__key") == F.col("__taken")).select(*kept, F.col("__copies").alias("copies"))
