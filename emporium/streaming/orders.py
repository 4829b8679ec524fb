"""Order streams: continuous staging and running daily counts.

Both jobs read order exports as a Structured Streaming file source, so new
files are picked up as they arrive, in arrival order, a bounded number per
micro-batch.  Progress lives in the checkpoint folder: a stopped job
restarts where its last committed batch ended, and its sink is written so
that a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.contracts import ORDERS
from emporium.operators.staging import stg_orders

DELIVERED = "delivered"


def order_stream(spark: SparkSession, source_dir: str, *, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """Raw order rows from the files arriving in ``source_dir``, all columns as text."""
    reader = spark.readStream.schema(ORDERS.raw_schema).option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        from emporium.sources.csv import CSV_OPTIONS

        reader = reader.options(**CSV_OPTIONS).option("mode", "FAILFAST")
    return reader.format(fmt).load(source_dir)


def ingest_orders(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int = 1,
    fmt: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Stage order rows as files arrive and append them to the Parquet table ``table_dir``.

    Rows are cleaned and typed exactly as in the batch staging; a value that
    fails conversion fails its batch and stops the stream.  The file sink
    records each committed batch in the table's own log, so a batch that
    is replayed after a crash is never written twice, and readers of
    ``table_dir`` only see committed files.
    """
    staged = stg_orders(order_stream(spark, source_dir, files_per_batch=files_per_batch, fmt=fmt))
    writer = staged.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_dir)


def daily_counts(staged_orders: DataFrame) -> DataFrame:
    """Per purchase day: orders and orders whose status is exactly 'delivered'."""
    return staged_orders.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.expr("count(1) AS order_count"),
        F.expr(f"count_if(order_status = '{DELIVERED}') AS delivered_count"),
    )


def _store_epoch(result_dir: str):
    def store(batch: DataFrame, epoch_id: int) -> None:
        # One folder per batch, replaced whole when a batch is replayed.
        batch.repartition(1).write.mode("overwrite").parquet(f"{result_dir}/epoch={epoch_id:012d}")

    return store


def run_daily_counts(
    spark: SparkSession,
    source_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int = 1,
    fmt: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running per-day order counts of an order stream in ``result_dir``.

    There is no watermark: a late row for a day seen long ago still updates
    that day, so no row is ever dropped.  The state holds one entry per
    purchase day, which grows with the calendar, not with the orders.  Each
    batch stores the complete, current result as a new version; readers use
    :func:`read_daily_counts`.
    """
    staged = stg_orders(order_stream(spark, source_dir, files_per_batch=files_per_batch, fmt=fmt))
    writer = (
        daily_counts(staged)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_store_epoch(result_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_daily_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest stored version of the running daily counts."""
    versions = spark.read.parquet(result_dir)
    newest = versions.agg(F.max("epoch").alias("epoch"))
    return versions.join(newest, "epoch").select("purchase_date", "order_count", "delivered_count")
