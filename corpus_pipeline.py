"""From raw documents to a training mix: five stages over the table ``documents``.

Each stage takes ``(spark, docs, source_dir)``.  ``run`` stores what a stage returns and hands the
stored table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import decontamination, line_dedup, mixing, near_dedup, quality
from emporium.llm.queries import source_mixture, table
from emporium.llm.scratch import Scratch


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Without texts of low quality and toxic ones."""
    return quality.keep_good(docs, table(spark, source_dir, "labels"), host=F.col("source"), path=F.col("lang"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every text without the lines that repeat earlier ones.

    ``near_duplicate`` marks near-duplicates of other whole texts, for the next stage to drop: without
    the lines they share, only a fragment of them is left to compare.  Their lines count as the last
    ones, so no other text loses a line to them.
    """
    marked = near_dedup.mark_later_texts(docs, "near_duplicate", size=5, percent=80)
    place = F.struct("near_duplicate", F.col("doc_id").isNull().alias("missing"), "doc_id")
    placed = Scratch(spark, "whole-texts").store("marked", marked.withColumn("place", place))
    return line_dedup.remove_repeated_lines(placed, id_column="place").drop("place")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One text of each group of near-duplicates, also of those that only common lines kept apart."""
    return near_dedup.keep_one_of_each(docs.where("NOT near_duplicate").drop("near_duplicate"), size=5, percent=80)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Without texts that hold a passage of a benchmark."""
    return decontamination.remove_contaminated(docs, table(spark, source_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The texts that the mix takes, with ``copies``: how often training should read each."""
    return mixing.taken_texts(docs, source_mixture(docs, table(spark, source_dir, "labels")))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", remove_common_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_texts),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents after all stages."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.store(name.replace(" ", "-"), stage(spark, docs, source_dir))
    return docs
