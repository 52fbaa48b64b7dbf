"""Answer questions continuously as they arrive, with the batch job's BM25 ranking.

Answering a question needs only the question and the fixed index, so the
stream is stateless: a question that arrives weeks after it was asked is
answered like any other, with no watermark to drop it.  Answers are written
partitioned by batch id with dynamic overwrite, so a replayed batch replaces
its own answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payerlens.plans.search import ScoredIndex, best_passages, scored_index

QUESTION_SCHEMA = "question_id bigint, asked_at timestamp, channel string, member_id string, text string"


def start_policy_answers(
    spark: SparkSession,
    landing: str,
    passages: DataFrame,
    postings: DataFrame,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start answering questions (Parquet files of the questions table) that land in ``landing``.

    The scored index is written once to ``<target>/index`` and read back, so every
    batch joins against stored tables instead of recomputing it.  Answers go to
    ``<target>/answers``.
    """

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{target}/index/{name}")
        return spark.read.parquet(f"{target}/index/{name}")

    scored = scored_index(passages, postings)
    index = ScoredIndex(stored(scored.lists, "lists"), stored(scored.names, "names"))
    reader = spark.readStream.schema(QUESTION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        answers = best_passages(batch.dropDuplicates(["question_id"]), index).withColumn("batch_id", F.lit(batch_id))
        (
            answers.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{target}/answers")
        )

    writer = stream.writeStream.foreachBatch(answer_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_answers(spark: SparkSession, target: str) -> DataFrame:
    """Answers stored so far, one row per (question, rank); a question answered twice keeps one copy."""
    answers = spark.read.parquet(f"{target}/answers")
    latest = answers.groupBy("question_id", "rank").agg(F.max(F.struct("batch_id", "passage_id", "doc_id", "score")).alias("_a"))
    return latest.select(
        "question_id",
        F.col("rank").cast("int"),
        F.col("_a.passage_id").alias("passage_id"),
        F.col("_a.doc_id").alias("doc_id"),
        F.col("_a.score").alias("score"),
    )
