"""Helpers the corpus operators share: scratch tables, labelled samples and text as bytes."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlens.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later steps then read files every executor can reach, so a lost executor
    costs only its own tasks.  Each call uses a folder of its own.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes empty.

    ``bytes.lower`` changes A-Z only and ``bytes.split`` cuts at the ASCII white
    space characters only, which is how the operators define words.
    """
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to fold ``fold`` of ``folds``, by the CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == fold


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """One 0/1 ``label`` per id; ids with two different labels are left out."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("_most"))
        .where(F.col("label") == F.col("_most"))
        .select("doc_id", "label")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, seed: int = 7) -> DataFrame:
    """At most about ``max_rows`` documents with a 0/1 label, as columns ``text`` and ``label``.

    Only the sample used for fitting is bounded; rows are chosen by a hash of the
    id, so the choice does not depend on partitioning.  Ids with two different
    labels are left out.
    """
    known = known_labels(labels, label)
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label")
