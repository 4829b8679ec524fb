"""Reading the nine raw tables from a folder of Parquet files.

A folder holds one ``<table>.parquet`` file or directory per raw table.
Every raw column is nullable text; the readers pass tables through as
stored so the quality checks see exactly what was delivered.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from emporium.contracts import CONTRACTS, RAW_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table as stored."""
    return spark.read.parquet(table_path(folder, name))


class RawTables(Mapping[str, DataFrame]):
    """The raw tables of a folder, each opened on first use.

    Opening a Parquet table lists its files and reads a footer, so a job
    that needs three tables opens only those three.
    """

    def __init__(self, spark: SparkSession, folder: str, names: tuple[str, ...]):
        self._spark = spark
        self._folder = folder
        self._names = names
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self._folder, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_raw_tables(spark: SparkSession, folder: str, names: tuple[str, ...] | None = None) -> RawTables:
    """The named raw tables (all nine by default), keyed by table name."""
    wanted = names or tuple(t.name for t in RAW_TABLES)
    unknown = [n for n in wanted if n not in CONTRACTS]
    if unknown:
        raise ValueError(f"unknown raw tables: {unknown}")
    return RawTables(spark, folder, wanted)


def try_read_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The raw table, or None when it does not exist."""
    try:
        df = read_table(spark, folder, name)
        df.schema  # resolves the path
        return df
    except Exception as error:  # a missing path is an AnalysisException
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return None
        raise
