"""Intermediate tables, stored where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emporium.session import warehouse_root


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, or one in its warehouse where none is set."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/scratch"


class Scratch:
    """A fresh folder for the intermediate tables of one run.

    A stored table cuts the lineage: a lost executor costs the tasks that it was
    running, not the steps before them.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._written = 0

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored table; names may repeat."""
        self._written += 1
        return self._stored(f"{self.folder}/{self._written:03}-{name}", df)

    def finish(self, name: str, df: DataFrame) -> DataFrame:
        """Store the result of the run and delete what led to it."""
        result = self._stored(f"{self.folder}-{name}", df)
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return result

    def _stored(self, path: str, df: DataFrame) -> DataFrame:
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
