"""The corpus operators with production parameters, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    centroid_clustering,
    decontamination,
    embedding_dedup,
    fill_in_middle,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    nearest_neighbours,
    quality,
    substring_dedup,
    suffix_dedup,
    warc,
)
from emporium.llm.scratch import Scratch


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, what remains without passages of 35 words that occur more than once."""
    cut = substring_dedup.remove_repeated_passages(table(spark, source_dir, "documents"), length=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, what remains without strings of 400 bytes that occur more than once."""
    cut = suffix_dedup.remove_repeated_strings(table(spark, source_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A mix of all sources that prefers texts labelled as good to unknown ones, and those to bad ones."""
    judged = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    texts = mixing.sized_texts(docs).join(judged, F.col("id") == F.col("labelled"), "left")
    return mixing.mix_sources(texts, F.expr("CASE WHEN quality = 0 OR toxic = 1 THEN 0.25 WHEN labelled IS NOT NULL THEN 2 END"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the words that a mix of all sources takes from it."""
    mixed = source_mixture(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, replaced words tolerated."""
    return decontamination.find_benchmark_overlaps(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its log10 probability under a model that learns from six documents in seven."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_texts(table(spark, source_dir, "documents"), held_out)


def quality_judgements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its chances to be good and toxic, and whether it is kept."""
    docs, labels = (table(spark, source_dir, name) for name in ("documents", "labels"))
    judged = quality.judge(docs, labels, host=F.col("source"), path=F.col("lang"))
    return judged.select(F.col("id").alias("doc_id"), "good", "toxic", "kept")


def linked_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vector, its links to others with a cosine of at least 0.9, and its group."""
    return embedding_dedup.link_vectors(table(spark, source_dir, "embeddings"), cosine=0.9)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page, what reading back its web archive finds."""
    folder = f"{Scratch(spark, 'archives').folder}/warc"
    warc.write_archives(table(spark, source_dir, "pages"), folder)
    return warc.archive_index(spark, folder)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its group of documents that share 85% of their three-word shingles."""
    return near_dedup.near_duplicate_groups(table(spark, source_dir, "documents"), size=3, percent=85)


def repeated_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the numbers of its lines that repeat an earlier line but for two edits at most."""
    docs = table(spark, source_dir, "documents")
    found = line_dedup.repeated_lines(docs, edits=2).withColumnRenamed("key", "of")
    keyed = docs.select("doc_id", F.size(F.split("text", "\n")).alias("n_lines"), F.xxhash64("doc_id", "text").alias("key"))
    lines = F.coalesce("lines", F.expr("CAST(array() AS ARRAY<INT>)"))
    return keyed.join(found, F.col("key") == F.col("of"), "left").select("doc_id", "n_lines", F.size(lines).alias("n_removed"), lines.alias("removed_lines"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vector of 64 components, its cluster of 16 and how far it is from the centroid."""
    members, centroids = centroid_clustering.cluster_vectors(table(spark, source_dir, "embeddings"), clusters=16, rounds=3)
    total = centroids.agg(F.sum("inertia")).first()[0] or 0
    # One row per centroid.
    digests = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))
    found = members.join(F.broadcast(digests), "cluster")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product."""
    return nearest_neighbours.nearest_neighbours(table(spark, source_dir, "embeddings"), queries=F.col("vec_id") % 20 == 0, count=20)


def documents_with_middle_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its form for fill-in-the-middle training, and the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(table(spark, source_dir, "documents"))
    digests = [F.sha2(F.encode(text, "UTF-8"), 256).alias(name) for text, name in ((F.col("output"), "output_sha256"), (fill_in_middle.restored(F.col("output"), F.col("form")), "restored_sha256"))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
