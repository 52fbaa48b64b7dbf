"""Corpus jobs over stored tables: each takes a session and the folder of the tables and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlens.llm import collocations, decontamination, embedding_duplicates, licenses, manifest, near_duplicates, packing, personal_data, quality_ranking, quality_rules, secrets, suffix_tree, toxicity
from payerlens.llm.shared import in_fold, known_labels, labelled_sample

SEQUENCE_TOKENS = 1024
TOXICITY_SAMPLE = 8_000


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _sha256(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place all documents in training sequences of 1024 tokens."""
    return packing.pack(_table(spark, base, "documents"), tokenizer_file(), SEQUENCE_TOKENS)


def scan_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and detected licenses of every document."""
    docs = _table(spark, base, "documents")
    return docs.select("doc_id", licenses.license_scan(F.col("text")).alias("s")).select(
        "doc_id", "s.n_words", "s.n_base", "s.first_word", "s.last_word",
        F.array_join("s.base_labels", ",").alias("base_labels"), F.array_join("s.labels", ",").alias("labels"), "s.score",
    )


def find_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts of the four plain kinds, their digest, and all spans."""
    found = _table(spark, base, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    plain = personal_data.KINDS[:4]
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    name = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in plain),
        _sha256(F.transform(F.filter("found", lambda s: s["kind"].isin(*plain)), name)).alias("base_sha256"),
        F.array_join(F.transform("found", name), ",").alias("spans"),
    )


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fifth."""
    docs = _table(spark, base, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.fit(labelled_sample(docs, _table(spark, base, "labels").where(~held_out), "toxic", TOXICITY_SAMPLE))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they belong to."""
    found = decontamination.benchmark_matches(F.col("text"), _table(spark, base, "benchmark"))
    hit = decontamination.covered_words(F.col("m.spans"))
    return _table(spark, base, "documents").select("doc_id", found.alias("m")).select(
        "doc_id", "m.n_words", hit.alias("n_hit"), F.size("m.items").cast("long").alias("n_items"),
        _sha256(F.col("m.items")).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def apply_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures of every document and whether it passes all rules."""
    return quality_rules.judge(_table(spark, base, "documents"))


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Likely credentials in all documents, one row per finding."""
    docs = _table(spark, base, "documents")
    return secrets.find_secrets(docs)


def score_language_model(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under models learned from four fifths of them."""
    held_out = in_fold(F.col("doc_id"), 5, 1)
    scored = suffix_tree.score_texts(_table(spark, base, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside the held-out third."""
    docs = _table(spark, base, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = quality_ranking.fit(docs.where(~held_out), known_labels(_table(spark, base, "labels").where(~held_out), "quality"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_ranking.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents over two-word shingles; the smallest id of a group is kept."""
    groups = near_duplicates.near_duplicates(_table(spark, base, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def prove_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digest, proof and verification of every document against the table's root.

    To show that changes are found, a third of the rows, chosen by the checksum of their
    id, are verified with their text in lower case.
    """
    docs = _table(spark, base, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    received = F.when(changed, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    digest = lambda text: manifest.leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    proved = manifest.prove(docs.select("doc_id", "lang", digest(F.col("text")).alias("digest"), digest(received).alias("received")))
    return proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        manifest.folded(F.col("received"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def group_near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels; the smallest id of a group is kept."""
    groups = embedding_duplicates.near_duplicate_vectors(_table(spark, base, "embeddings"), 0.93)
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def mine_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language."""
    return collocations.collocations(_table(spark, base, "documents"))
