"""A warehouse of Parquet tables whose new contents appear all at once.

Each run of a layer writes its tables into new partitions, named by the run.  A commit then adds one
small file that names the run of every table it makes current, over as many layers as needed.  Readers
look the current runs up there, so they see all tables of a commit or none.  A stopped or failed
run never shows, a rerun replaces rather than appends, and partitions are never changed.

Layout: ``<root>/<layer>/<table>/run=<run_id>/`` and ``<root>/commits/commit=<commit_id>/``.  Ids sort by
time.  Tables are also readable by name: their catalog views filter on the current run, so a
commit moves all names together without touching the catalog.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.cleaning import quote

COMMITS = "commits"
REFRESHING = "refreshing"
#: Catalog property of a view: the folder of the table that it shows.
FOLDER = "emporium.folder"


class RefreshRunning(RuntimeError):
    """Another refresh of the same warehouse folder has not ended."""


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@contextmanager
def only_refresh(spark: SparkSession, root: str, lease: float = 60) -> Iterator[None]:
    """Hold the warehouse folder for one refresh; a second one fails while the first is alive.

    A refresh has a file of its own and renews it four times per ``lease`` seconds.  A file that
    stays as it is for that long was left by a refresh that was killed and holds nobody up.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{REFRESHING}")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    own = spark._jvm.org.apache.hadoop.fs.Path(folder, new_run_id())
    ended = threading.Event()

    def renewed() -> dict[str, int]:
        return {status.getPath().getName(): status.getModificationTime() for status in files.listStatus(folder)}

    def renew() -> None:
        while not ended.wait(lease / 4):
            files.create(own, True).close()

    files.create(own, False).close()
    keeper = threading.Thread(target=renew, daemon=True)
    keeper.start()
    try:
        seen = renewed()
        now = seen.pop(own.getName())
        # Times come from the storage, so clocks of different machines don't matter.
        doubtful = {name: at for name, at in seen.items() if now - at < 1000 * lease}
        until = time.monotonic() + lease
        while doubtful and time.monotonic() < until:
            time.sleep(lease / 20)
            seen = renewed()
            doubtful = {name: at for name, at in doubtful.items() if name in seen}
            if any(seen[name] != at for name, at in doubtful.items()):
                raise RefreshRunning(f"a refresh of {root} is running: {', '.join(sorted(doubtful))}")
        yield
    finally:
        ended.set()
        keeper.join()
        files.delete(own, False)


@dataclass
class Run:
    """One run of one layer, writing its tables into partitions of its own."""

    spark: SparkSession
    root: str
    layer: str
    run_id: str
    row_counts: dict[str, int] = field(default_factory=dict)
    #: The run that wrote a table, where it wasn't this one.
    taken_from: dict[str, str] = field(default_factory=dict)

    def table_path(self, name: str) -> str:
        return f"{self.root}/{self.layer}/{name}/run={self.taken_from.get(name, self.run_id)}"

    def write(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as table ``name`` of this run and return its row count.

        The table is computed once, by the write; the count then comes from
        the row counts in the written Parquet footers, without reading data.
        """
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.table_path(name))
        rows = self.read(name).count()
        self.row_counts[name] = rows
        return rows

    def take(self, name: str, earlier: "Run") -> None:
        """Keep the table of an earlier run as it is, without a copy."""
        self.taken_from[name] = earlier.taken_from.get(name, earlier.run_id)
        self.row_counts[name] = earlier.row_counts[name]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def commit(self) -> None:
        """Make the run current."""
        commit(self)

    def publish(self, namespace: str) -> None:
        """Make the tables readable as ``namespace.<table>``: always those of the newest commit."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        for name in self.row_counts:
            view, folder = f"{namespace}.{name}", f"{self.root}/{self.layer}/{name}"
            if self.spark.catalog.tableExists(view):
                shown = self.spark.sql(f"SHOW TBLPROPERTIES {view}").where(F.col("key") == FOLDER).first()
                if shown and shown["value"] == folder:
                    continue
            columns = ", ".join(map(quote, self.read(name).columns))
            current = f"SELECT max_by(run_id, commit) FROM parquet.{quote(f'{self.root}/{COMMITS}')} WHERE layer = '{self.layer}' AND table_name = '{name}'"
            text = folder.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{FOLDER}' = '{text}') AS SELECT {columns} FROM parquet.{quote(folder)} WHERE run = ({current})")


def commit(*runs: Run) -> None:
    """Make the tables of all ``runs`` current at the same moment.

    The commit is one file, which storage shows whole or not at all.
    """
    rows = [(run.layer, name, run.taken_from.get(name, run.run_id), count) for run in runs for name, count in run.row_counts.items()]
    table = runs[0].spark.createDataFrame(rows, "layer string, table_name string, run_id string, row_count bigint")
    table.coalesce(1).write.parquet(f"{runs[0].root}/{COMMITS}/commit={new_run_id()}")


class Layer:
    """The runs of one warehouse layer (``raw`` or ``marts``) under ``root``."""

    def __init__(self, spark: SparkSession, root: str, layer: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layer = layer

    def begin(self) -> Run:
        return Run(self.spark, self.root, self.layer, new_run_id())

    def latest(self) -> Run | None:
        """What the newest commit of the layer made current, or None before the first one."""
        try:
            commits = self.spark.read.parquet(f"{self.root}/{COMMITS}").where(F.col("layer") == self.layer)
            newest = commits.agg(F.max("commit")).first()[0]
        except Exception as error:
            if any(reason in str(error) for reason in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
                return None
            raise
        if newest is None:
            return None
        tables = commits.where(F.col("commit") == newest).collect()
        run = Run(self.spark, self.root, self.layer, max(t.run_id for t in tables))
        for table in tables:
            run.row_counts[table.table_name] = table.row_count
            if table.run_id != run.run_id:
                run.taken_from[table.table_name] = table.run_id
        return run

    def open(self) -> dict[str, DataFrame]:
        """The current tables by name; empty before the first commit."""
        run = self.latest()
        if run is None:
            return {}
        return {name: run.read(name) for name in run.row_counts}

    def register(self, prefix: str = "") -> dict[str, DataFrame]:
        """Open the current tables and make them readable by bare name in this session's SQL."""
        tables = self.open()
        for name, df in tables.items():
            df.createOrReplaceTempView(f"{prefix}{name}")
        return tables
