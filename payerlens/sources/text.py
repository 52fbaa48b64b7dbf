"""Plain-text documents as numbered lines, and file listings of a storage location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every text file under ``path``: doc_id (file name), line_no (from 1), text.

    A line ends at a line feed only and is kept as it is.  Lines that are empty or
    hold only spaces and tabs are left out but counted.  Each file is read whole so that
    its lines can be numbered; this suits policy documents and similar files of bounded size.
    """
    raw = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("doc_id"), F.split("value", "\n", -1).alias("_lines"))
    lines = raw.select("doc_id", F.posexplode("_lines").alias("pos", "text"))
    return lines.where(~F.col("text").rlike(r"^[ \t]*\z")).select("doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "text")


def list_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Files under ``path`` matching ``glob`` with size in bytes and modification time; contents are not read."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return listing.select("path", "length", "modificationTime")
