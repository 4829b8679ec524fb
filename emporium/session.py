"""Where a job keeps what it stores: folders shared by every executor.

Stored tables go under the session's ``spark.sql.warehouse.dir``, the
folder a cluster already shares for managed tables.  Lineage is cut with
reliable checkpoints in the session's ``spark.checkpoint.dir``.  Neither is
ever a machine-local temporary folder chosen here: both come from the
session's configuration.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PRODUCT_FOLDER = "emporium"


def warehouse_root(spark: SparkSession) -> str:
    """The folder under the session's warehouse directory that holds stored tables."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{PRODUCT_FOLDER}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error when none is configured."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder



def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table in the session's checkpoint folder: computed once, and of a size the planner knows."""
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
