"""Policy document search: passages cut at headings, a BM25 posting table, answers and term tagging.

Lines are ordered within each document by a window over the document;
passages hold at most ``max_lines`` body lines, so collecting a passage's
lines is bounded.  The BM25 weights of each question's distinct terms are summed
block by block of passages, and the best passages of all blocks are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerlens.operators.joins import bounded_broadcast
from payerlens.operators.ranking import top_k_per_group
from payerlens.plans.model import DIMENSIONS, MEASURES
from payerlens.session import write_aside

MAX_LINES = 12
K1 = 1.2
B = 0.75
TOP_K = 3
# Passages and distinct queries that one task scores at a time.
BLOCK_PASSAGES = 10_000
SLICE_QUERIES = 10_000
TERM_PATTERN = r"[\p{L}\p{N}]+"
DASH_RULE = r"^-{3,}$"
EQUALS_RULE = r"^={3,}$"


def terms_of(text: Column) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def kept_lines(policy_lines: DataFrame) -> DataFrame:
    """Trimmed, non-empty lines; a repeated (doc_id, line_no) counts once."""
    return (
        policy_lines.dropDuplicates(["doc_id", "line_no"])
        .select("doc_id", "line_no", F.trim("text").alias("text"))
        .where(F.col("text") != "")
    )


def _sections(lines: DataFrame) -> DataFrame:
    w = Window.partitionBy("doc_id").orderBy("line_no")
    dash = F.col("text").rlike(DASH_RULE)
    rule = dash | F.col("text").rlike(EQUALS_RULE)
    staged = lines.withColumn("_rule", rule).withColumn("_next_dash", F.lead(dash).over(w))
    staged = staged.withColumn("_heading", ~F.col("_rule") & F.coalesce(F.col("_next_dash"), F.lit(False)))
    return staged.withColumn(
        "section", F.sum(F.col("_heading").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).where(~F.col("_rule"))


def _passage_frame(sec: DataFrame, max_lines: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(passages, body lines with their passage, heading lines with their section) of lines from :func:`_sections`."""
    headings = sec.where(F.col("_heading")).select("doc_id", "section", "line_no", F.col("text").alias("heading"))
    body = sec.where(~F.col("_heading"))
    body = body.withColumn(
        "run", F.floor((F.row_number().over(Window.partitionBy("doc_id", "section").orderBy("line_no")) - 1) / max_lines)
    )
    runs = body.groupBy("doc_id", "section", "run").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_lines")
    )
    runs = runs.select(
        "doc_id",
        "section",
        "run",
        F.array_join(F.transform("_lines", lambda x: x["text"]), "\n").alias("text"),
        F.size("_lines").cast("int").alias("n_lines"),
    )
    empty = headings.join(runs.select("doc_id", "section"), ["doc_id", "section"], "left_anti").select(
        "doc_id", "section", F.lit(0).cast("long").alias("run"), F.lit("").alias("text"), F.lit(0).alias("n_lines")
    )
    passages = runs.unionByName(empty).join(headings.select("doc_id", "section", "heading"), ["doc_id", "section"], "left")
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy("section", "run"))
    passages = passages.withColumn("passage_id", F.concat(F.col("doc_id"), F.lit("#"), number.cast("string")))
    return passages, body, headings


def chunk_policy_documents(policy_lines: DataFrame, max_lines: int = MAX_LINES) -> DataFrame:
    """Passages cut at underlined headings, each run of at most ``max_lines`` body lines one passage."""
    passages, _, _ = _passage_frame(_sections(kept_lines(policy_lines)), max_lines)
    return passages.select("doc_id", "passage_id", "heading", "text", "n_lines")


def build_index(policy_lines: DataFrame, max_lines: int = MAX_LINES) -> tuple[DataFrame, DataFrame]:
    """(passages, postings).

    ``passages``: doc_id, passage_id, heading, text, passage_len (terms in the
    heading plus the passage's lines).  ``postings``: doc_id, passage_id, term,
    tf, passage_len, df.  Terms are counted per line and summed per passage,
    so no passage text is re-tokenised whole.  Lines, passages and counts are
    written aside, as each is read several times.
    """
    passages, body, headings = _passage_frame(write_aside(_sections(kept_lines(policy_lines)), "policy-sections"), max_lines)
    passages = write_aside(passages, "passages")
    keys = passages.select("doc_id", "section", "run", "passage_id")
    body_terms = body.select("doc_id", "section", "run", F.explode(terms_of(F.col("text"))).alias("term")).join(
        keys, ["doc_id", "section", "run"]
    )
    heading_terms = headings.select("doc_id", "section", F.explode(terms_of(F.col("heading"))).alias("term")).join(
        keys, ["doc_id", "section"]
    )
    tf = (
        body_terms.select("doc_id", "passage_id", "term")
        .unionByName(heading_terms.select("doc_id", "passage_id", "term"))
        .groupBy("doc_id", "passage_id", "term")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"))
    )
    tf = write_aside(tf, "term-counts")
    lengths = tf.groupBy("passage_id").agg(F.sum("tf").cast("int").alias("passage_len"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    postings = tf.join(lengths, "passage_id").join(df, "term").select("doc_id", "passage_id", "term", "tf", "passage_len", "df")
    table = passages.join(lengths, "passage_id", "left").select(
        "doc_id", "passage_id", "heading", "text", F.coalesce("passage_len", F.lit(0)).alias("passage_len")
    )
    return table, postings


def bm25_weights(passages: DataFrame, postings: DataFrame, k1: float = K1, b: float = B) -> DataFrame:
    """Per (term, passage): idf(term) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len / avglen))."""
    stats = passages.agg(F.struct(F.count(F.lit(1)).alias("n"), F.avg("passage_len").alias("avglen")).alias("s")).scalar()
    n, avglen = stats.getField("n"), stats.getField("avglen")
    idf = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    tf = F.col("tf").cast("double")
    norm = tf + k1 * (1 - b + b * F.col("passage_len") / avglen)
    return postings.select("term", "passage_id", "doc_id", (idf * tf * (k1 + 1) / norm).alias("w"))


@dataclass(frozen=True)
class ScoredIndex:
    """What ranking needs of an index, in blocks of passages: ``lists`` (block, term, places, weights) and ``names`` (block, place, passage_id, doc_id)."""

    lists: DataFrame
    names: DataFrame


def scored_index(passages: DataFrame, postings: DataFrame, block_passages: int = BLOCK_PASSAGES) -> ScoredIndex:
    """BM25 weights as one list per term and block of about ``block_passages`` passages, numbered by ``passage_id`` within their block."""
    blocks = passages.agg(F.ceil(F.count(F.lit(1)) / block_passages)).scalar()
    names = passages.select("passage_id", "doc_id", F.pmod(F.xxhash64("passage_id"), blocks).alias("block"))
    place = F.row_number().over(Window.partitionBy("block").orderBy("passage_id")) - 1
    names = names.select("block", place.alias("place"), "passage_id", "doc_id")
    weights = bm25_weights(passages, postings).select("term", "passage_id", "w").join(names, "passage_id")
    held = weights.groupBy("block", "term").agg(F.collect_list(F.struct("place", "w")).alias("_held"))
    return ScoredIndex(held.select("block", "term", F.col("_held.place").alias("places"), F.col("_held.w").alias("weights")), names)


def _best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best passages of one block for every query; equal scores keep the order of their places."""

    def best(queries: pa.Table, lists: pa.Table) -> pa.Table:
        found = {"query": [], "block": [], "place": [], "score": []}
        if queries.num_rows and lists.num_rows:
            block = lists["block"][0].as_py()
            arrays = lambda name: [x.values.to_numpy() for x in lists[name]]
            held = dict(zip(lists["term"].to_pylist(), zip(arrays("places"), arrays("weights"))))
            size = 1 + max(int(places.max()) for places, _ in held.values())
            for query in queries["query"].to_pylist():
                score = np.zeros(size)
                # Terms are added in one order, so that equal passages get equal scores.
                for term in query.split(" "):
                    if term in held:
                        places, weights = held[term]
                        score[places] += weights
                least = np.partition(score, -k)[-k] if size > k else 0.0
                top = np.flatnonzero((score > 0) & (score >= least))
                top = top[np.argsort(-score[top], kind="stable")][:k]
                found["query"] += [query] * len(top)
                found["block"] += [block] * len(top)
                found["place"] += top.tolist()
                found["score"] += score[top].tolist()
        return pa.table(found, pa.schema([("query", pa.string()), ("block", pa.int64()), ("place", pa.int32()), ("score", pa.float64())]))

    return best


def best_passages(questions: DataFrame, index: ScoredIndex, k: int = TOP_K) -> DataFrame:
    """The ``k`` best passages with a positive BM25 score for every question with text.

    Questions with the same terms are scored once.  Slices of these queries meet every
    block of passages in a task of their own, which adds up the lists of each query's terms and keeps its ``k``
    best passages.  So no pair of query and passage is ever a row, and a task's memory depends
    on the size of a block and a slice only.
    """
    terms = F.array_sort(F.array_distinct(terms_of(F.col("text"))))
    asked = questions.where(F.col("text").isNotNull()).select("question_id", F.array_join(terms, " ").alias("query"))
    queries = asked.select("query").where("query != ''").distinct()
    slices = queries.agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / SLICE_QUERIES))).scalar()
    sliced = queries.select("query", F.pmod(F.xxhash64("query"), slices).alias("in_slice")).crossJoin(F.broadcast(index.names.select(F.col("block").alias("in_block")).distinct()))
    lists = index.lists.select("*", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"))
    found = sliced.groupBy("in_slice", "in_block").cogroup(lists.groupBy("slice", "block")).applyInArrow(_best_of_block(k), "query string, block long, place int, score double")
    ranked = top_k_per_group(found.join(index.names, ["block", "place"]), ["query"], [F.col("score").desc(), F.col("passage_id").asc()], k)
    return asked.join(ranked, "query").select("question_id", F.col("rank").cast("int"), "passage_id", "doc_id", "score")


def answer_questions(questions: DataFrame, passages: DataFrame, postings: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best passages for every question, see :func:`best_passages`."""
    return best_passages(questions, scored_index(passages, postings), k)


def normalise_text(text: Column) -> Column:
    """Lower-case, replace each run of non-letters/digits by one space, trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def vocabulary_rows() -> list[tuple[str, str]]:
    """(field, phrase) for every dimension and measure: its name with spaces and each synonym."""
    rows = []
    for item in (*DIMENSIONS, *MEASURES):
        rows.append((item.name, item.name.replace("_", " ")))
        rows.extend((item.name, s) for s in item.synonyms)
    return rows


def tag_question_terms(questions: DataFrame) -> DataFrame:
    """Tag each question with the model fields whose names or synonyms it mentions as whole words.

    Each question's normalised words are expanded into n-grams up to the
    longest phrase length and equi-joined to the broadcast vocabulary, so the
    work is linear in the text length.  A phrase listed under two fields tags both.
    """
    spark = questions.sparkSession
    vocab = spark.createDataFrame(vocabulary_rows(), "field string, phrase string").select(
        "field", normalise_text(F.col("phrase")).alias("phrase")
    ).distinct()
    longest = max(len(p.split()) for _, p in vocabulary_rows())
    words = F.split(F.col("_norm"), " ")
    grams = [
        F.when(
            F.size(words) >= n,
            F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " ")),
        ).otherwise(F.array().cast("array<string>"))
        for n in range(1, longest + 1)
    ]
    texts = questions.where(F.col("text").isNotNull()).select("question_id", normalise_text(F.col("text")).alias("_norm"))
    texts = texts.where(F.col("_norm") != "")
    found = texts.select("question_id", F.explode(F.array_distinct(F.flatten(F.array(*grams)))).alias("phrase"))
    tagged = found.join(bounded_broadcast(vocab), "phrase")
    return tagged.groupBy("question_id", "field").agg(F.count_distinct("phrase").cast("int").alias("matches"))
