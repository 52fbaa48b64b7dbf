"""Turn a table of documents into packed training sequences.

Stages run in order; each is written as Parquet and read again as the next one's
documents.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlens.llm import decontamination, near_duplicates, packing, quality_ranking, secrets
from payerlens.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from payerlens.llm.shared import known_labels, stored


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The given columns with a new text, and its length where the table keeps one."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*(new[c].alias(c) if c in new else F.col(c) for c in columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality_ranking.fit(docs, known_labels(labels, "quality"))
    return docs.where(quality_ranking.quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Ids can repeat or be null, so a document is known by its id and text
    together.  Documents with an id go before those without.  Of rows that repeat
    an id and its text, one stays.
    """
    text_hash = F.coalesce(F.unhex(F.md5("text")), F.lit(b""))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), text_hash.alias("hash"))
    groups = near_duplicates.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    marked = stored(
        groups.groupBy("doc_id").agg(F.max(F.col("doc_id") != F.col("component_id")).alias("_copy"), (F.count("*") > 1).alias("_repeated"))
        .where(F.col("_copy") | F.col("_repeated")).select(F.col("doc_id.id").alias("_id"), F.col("doc_id.hash").alias("_key_hash"), "_copy", "_repeated"), "copies",
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_key_hash"))
    rest = docs.withColumn("_hash", text_hash).join(marked.where("_copy"), same, "left_anti")
    repeated = marked.where("_repeated AND NOT _copy")
    if repeated.isEmpty():
        return rest.select(docs.columns)
    again = rest.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_hash"])
    return rest.join(repeated, same, "left_anti").unionByName(again).select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; documents of nothing else go."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = docs.withColumn("_spans", decontamination.benchmark_matches(F.col("text"), benchmark)["spans"])
    hit = F.size("_spans") > 0
    cut = decontamination.without_spans(F.when(hit, F.col("text")), F.col("_spans"))
    cleaned = found.withColumn("_text", F.when(hit, cut).otherwise(F.col("text"))).where(~hit | F.col("_text").rlike("[0-9\\p{L}]"))
    return _with_text(cleaned, F.col("_text"), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return _with_text(secrets.without_secrets(docs), F.col("text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the texts in training sequences."""
    return packing.pack(docs, tokenizer_file(), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
