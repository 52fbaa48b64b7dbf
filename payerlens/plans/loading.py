"""Loading raw CSV extracts into the typed payer tables, and exporting the tables as CSV.

Each load run appends its typed rows and rejects under a fresh ``load_id``
partition, then commits by appending its files to a ledger.  Readers see only
rows of committed load ids, so a run that stops before its commit leaves
nothing visible, and a rerun skips every file the ledger already holds: no
file is ever loaded twice.  Appends write one file per task, never one per
source file, and a large extract file is spread over many tasks.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from payerlens.sources.csv_feed import classify, data_lines, file_counts, target_table
from payerlens.sources.tables import PAYER_COLUMNS, PAYER_TABLES
from payerlens.sources.text import list_files, read_text_lines

LEDGER = "_loaded_files"
REJECTS = "_rejects"
FILES = "_files"
ROW_COUNTS = "_row_counts"
LEDGER_SCHEMA = "file_name string, tbl string, rows_loaded bigint, rows_rejected bigint, loaded_at timestamp, load_id string"
REJECT_SCHEMA = "file_name string, line_no int, tbl string, reason string, line string, load_id string"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """The ledger of files already loaded into ``target``."""
    return _read_or_empty(spark, f"{target}/{LEDGER}", LEDGER_SCHEMA)


def _append(df: DataFrame, path: str) -> None:
    df.write.mode("append").partitionBy("load_id").parquet(path)


def load_feed(spark: SparkSession, feed_lines: DataFrame, target: str) -> DataFrame:
    """Load every file of ``feed_lines`` not yet in the ledger of ``target``; report per file.

    Typed rows go to ``<target>/<table>`` (with their ``source_file``), rejected
    lines with their reason to ``<target>/_rejects``, both under this run's
    ``load_id``; the ledger entry written last makes them visible.  The report
    lists every file of the input with the counts recorded when it was loaded,
    so a rerun reports the same numbers without loading twice.
    """
    load_id = uuid.uuid4().hex
    done = loaded_files(spark, target).select("file_name")
    fresh = feed_lines.join(done, "file_name", "left_anti")
    lines = data_lines(fresh)
    # Every table's lines are parsed once and kept while its rows, rejects and counts are written.
    parsed = {t: classify(lines, t).withColumn("load_id", F.lit(load_id)).persist(StorageLevel.DISK_ONLY) for t in PAYER_TABLES}
    try:
        for table, df in parsed.items():
            good = df.where(F.col("reason").isNull())
            _append(good.select(*[c for c, _, _ in PAYER_COLUMNS[table]], F.col("file_name").alias("source_file"), "load_id"), f"{target}/{table}")
        outcomes = reduce(DataFrame.unionByName, [df.select("file_name", "line_no", "tbl", "reason", "line", "load_id") for df in parsed.values()])
        _append(outcomes.where(F.col("reason").isNotNull()), f"{target}/{REJECTS}")
        counts = outcomes.groupBy("file_name").agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_loaded"), F.count(F.col("reason")).alias("rows_rejected")
        )
        files = fresh.select("file_name").distinct().withColumn("tbl", target_table(F.col("file_name")))
        entries = files.join(counts, "file_name", "left").select(
            "file_name",
            "tbl",
            F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
            F.current_timestamp().alias("loaded_at"),
            F.lit(load_id).alias("load_id"),
        )
        entries.write.mode("append").parquet(f"{target}/{LEDGER}")
    finally:
        for df in parsed.values():
            df.unpersist()
    ledger = loaded_files(spark, target)
    names = feed_lines.select("file_name").distinct()
    latest = ledger.groupBy("file_name").agg(F.min(F.struct("loaded_at", "tbl", "rows_loaded", "rows_rejected")).alias("_l"))
    return latest.join(names, "file_name", "left_semi").select(
        "file_name",
        F.col("_l.tbl").alias("tbl"),
        F.col("_l.rows_loaded").cast("bigint").alias("rows_loaded"),
        F.col("_l.rows_rejected").cast("bigint").alias("rows_rejected"),
    )


def _committed(spark: SparkSession, target: str, df: DataFrame) -> DataFrame:
    ids = loaded_files(spark, target).select("load_id").distinct()
    return df.join(ids, "load_id", "left_semi")


def typed_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The committed rows of one typed table under ``target`` (columns in file order plus source_file)."""
    schema = ", ".join(f"{n} {k}" for n, k, _ in PAYER_COLUMNS[table]) + ", source_file string, load_id string"
    return _committed(spark, target, _read_or_empty(spark, f"{target}/{table}", schema)).drop("load_id")


def rejects(spark: SparkSession, target: str) -> DataFrame:
    """Committed rejected lines with their reasons."""
    return _committed(spark, target, _read_or_empty(spark, f"{target}/{REJECTS}", REJECT_SCHEMA)).drop("load_id")


def table_row_counts(spark: SparkSession, target: str) -> DataFrame:
    """Row counts of the four typed tables under ``target`` after loading."""
    parts = []
    for table in PAYER_TABLES:
        df = typed_table(spark, target, table)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("tbl"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_row_counts(spark: SparkSession, target: str) -> DataFrame:
    """Count the rows of the four typed tables into ``<target>/_row_counts``, replacing the last counts."""
    table_row_counts(spark, target).write.mode("overwrite").parquet(f"{target}/{ROW_COUNTS}")
    return spark.read.parquet(f"{target}/{ROW_COUNTS}")


def load_report(feed_lines: DataFrame) -> DataFrame:
    """Per file: target table, loaded and rejected lines, without writing anything."""
    return file_counts(feed_lines).select(
        "file_name", "tbl", F.col("rows_loaded").cast("bigint"), F.col("rows_rejected").cast("bigint")
    )


def export_csv(spark: SparkSession, tables: dict[str, DataFrame], target: str, single: bool = False) -> DataFrame:
    """Write each table as quoted CSV with a header to ``<target>/<table>``, replacing earlier output.

    Rows are counted while they are written.  The written files are listed with
    their sizes in the table ``<target>/_files``.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; NULL is an empty field; leading and trailing spaces are kept.
    ``single`` writes one file per table (one task per table, so only for
    tables that fit one writer).  Returns tbl, row_count and files written.
    """
    summaries, listing = [], None
    for name, df in tables.items():
        path = f"{target}/{name}"
        counted = Observation()
        out = (df.coalesce(1) if single else df).observe(counted, F.count(F.lit(1)).alias("rows"))
        (
            out.write.mode("overwrite")
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", "")
            .option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path)
        )
        files = list_files(spark, path, "*.csv").select(F.lit(name).alias("tbl"), "path", "length")
        listing = files if listing is None else listing.unionByName(files)
        summaries.append((name, counted.get["rows"]))
    listing.write.mode("overwrite").parquet(f"{target}/{FILES}")
    files = exported_files(spark, target).groupBy("tbl").agg(F.count(F.lit(1)).alias("files"))
    return spark.createDataFrame(summaries, "tbl string, row_count bigint").join(files, "tbl").select("tbl", "row_count", "files")


def exported_files(spark: SparkSession, target: str) -> DataFrame:
    """The CSV files of the last export to ``target``: table, path and size in bytes."""
    return spark.read.parquet(f"{target}/{FILES}")


def load_policy_documents(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the text files of ``folder`` as numbered lines into ``<target>/lines``, and list them with their sizes in ``<target>/_files``."""
    read_text_lines(spark, folder).write.mode("overwrite").parquet(f"{target}/lines")
    name = F.element_at(F.split("path", "/"), -1)
    list_files(spark, folder).select(name.alias("doc_id"), "length").write.mode("overwrite").parquet(f"{target}/{FILES}")
    return spark.read.parquet(f"{target}/lines")
