"""Load CSV extract files continuously as they land, with the batch load's parsing, rejects and ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payerlens.plans import loading
from payerlens.sources.tables import PAYER_TABLES

FEED_SCHEMA = "file_name string, line_no int, line string"


def start_feed_load(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start loading extract files (Parquet with ``file_name, line_no, line``) that land in ``landing``.

    A batch takes at most ``files_per_batch`` files or, better for many small files,
    as many as come to about ``bytes_per_batch``; only one of the two can be given.

    The file source and the checkpoint make each landed file part of exactly
    one batch; the loader's ledger of file names makes a file offered again
    under another path, or a batch replayed after a failure, load nothing twice.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    stream = reader.parquet(landing)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        loading.load_feed(batch.sparkSession, batch, target)

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def feed_load_summary(spark: SparkSession, target: str) -> DataFrame:
    """Per target table: distinct files loaded and the loaded and rejected lines summed over them."""
    ledger = loading.loaded_files(spark, target)
    per_file = ledger.groupBy("file_name").agg(F.min(F.struct("loaded_at", "tbl", "rows_loaded", "rows_rejected")).alias("_l"))
    per_table = per_file.groupBy(F.col("_l.tbl").alias("tbl")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_l.rows_loaded").alias("rows_loaded"),
        F.sum("_l.rows_rejected").alias("rows_rejected"),
    )
    tables = spark.createDataFrame([(t,) for t in PAYER_TABLES], "tbl string")
    return tables.join(per_table, "tbl", "left").select(
        "tbl",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
    )
