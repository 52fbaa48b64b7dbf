"""Find credentials in texts, with a random forest that removes false alarms.

Patterns propose candidates: long strings of letters and digits, and values
assigned to words like "password".  The forest judges each by its length, how
often it changes between kinds of characters, how much of it is ordinary words,
where the document comes from and the words around it.  It learns from labelled
findings; without any given, findings in a well-known key format or assigned to
a credential are taken as true and the others as false alarms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlens.llm.shared import stored

_CHAR = r"A-Za-z0-9+/_-"
_NAMED = r"(?:passw(?:or)?d|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credentials?)"
LONG_STRING = rf"(?<![{_CHAR}])(?=[A-Za-z+/_-]*+[0-9])[{_CHAR}]{{16,}}+={{0,2}}"
ASSIGNED = rf"(?i){_NAMED}[\"']?\s{{0,4}}[:=]\s{{0,4}}[\"']?([^\s\"']{{6,}}+)"
# Key formats that providers publish.
KEY_FORMATS = {
    "aws_access_key": r"^(?:AKIA|ASIA)[0-9A-Z]{16}$",
    "github_token": r"^gh[opsu]_[A-Za-z0-9]{36}$",
    "google_api_key": r"^AIza[A-Za-z0-9_-]{35}$",
    "slack_token": r"^xox[abprs]-[A-Za-z0-9-]{10,}$",
    "stripe_key": r"^[rs]k_(?:live|test)_[A-Za-z0-9]{16,}$",
}
# Common parts of names and placeholders; what they cover of a candidate is not random.
ORDINARY = "(?i)password|example|default|changeme|secret|test|user|name|value|data|file|http|www|null|none|true|false|index|page|image|item|the|and|ing|tion|ment|er|on|an|in|or|es|en|de|le|ch"
FEATURES = ["size", "changes", "digits", "capitals", "ordinary", "distinct", "hex", "named_before", "assigned", "quoted", "example_near", "test_path"]
CONTEXT = 40
FIT_ROWS = 50_000


def candidates(text: Column) -> Column:
    """Distinct candidate strings of each whole text; none for null."""
    text = F.coalesce(text, F.lit(""))
    either = F.array_union(F.regexp_extract_all(text, F.lit(LONG_STRING), F.lit(0)), F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(1)))
    return F.when(text.rlike(f"{LONG_STRING}|{ASSIGNED}"), either).otherwise(F.array().cast("array<string>"))


def _findings(docs: DataFrame, path: str) -> DataFrame:
    """One row per document and candidate with its first place, number of places and features."""
    text = F.col("text")

    def around(c: Column) -> Column:
        at = F.position(c, text)
        first = F.greatest(F.lit(1), at - CONTEXT)
        return F.struct(
            c.alias("candidate"), (at - 1).cast("long").alias("start"),
            ((F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(c)).cast("long").alias("places"),
            F.substring(text, first, at - first).alias("before"), F.substring(text, at + F.length(c), F.lit(CONTEXT)).alias("after"),
        )

    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.explode(F.transform(candidates(text), around)).alias("f"))
    c, size = F.col("candidate"), F.length("candidate")
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / size
    flag = lambda condition: condition.cast("double")
    return found.select("doc_id", "text_hash", "path", "f.*").select(
        "doc_id", "text_hash", "candidate", "start", "places", size.cast("double").alias("size"),
        share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]").alias("changes"),
        share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"),
        (1 - F.length(F.regexp_replace(c, ORDINARY, "")) / size).alias("ordinary"),
        (F.size(F.array_distinct(F.split(c, ""))) / size).alias("distinct"),
        flag(c.rlike("^[0-9a-f]+$") & c.rlike("[a-f]")).alias("hex"),
        flag(F.col("before").rlike(f"(?i){_NAMED}")).alias("named_before"),
        flag(F.col("before").rlike(r"[:=]\s*[\"']?$")).alias("assigned"),
        flag(F.col("before").rlike("[\"']$")).alias("quoted"),
        flag(F.concat("before", "after").rlike("(?i)example|placeholder|dummy|sample")).alias("example_near"),
        flag(F.col("path").rlike("(?i)test|example|docs?/|mock|fixture")).alias("test_path"),
    )


def kind_of(candidate: Column) -> Column:
    """The published key format of a candidate, or "credential"."""
    return reduce(lambda other, k: F.when(candidate.rlike(KEY_FORMATS[k]), k).otherwise(other), KEY_FORMATS, F.lit("credential"))


def format_labels(findings: DataFrame) -> DataFrame:
    """Label findings by format and assignment; obvious placeholders are false alarms."""
    true = (kind_of(F.col("candidate")) != "credential") | ((F.col("named_before") == 1) & (F.col("assigned") == 1) & (F.col("digits") > 0.1))
    return findings.withColumn("label", (true & (F.col("example_near") == 0) & (F.col("ordinary") < 0.6)).cast("double"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source", least: float = 0.5) -> DataFrame:
    """Credentials in all rows of ``docs`` (``doc_id``, ``text`` and the column ``path`` that says where a text is from).

    One row per document and distinct credential: doc_id, text_hash (of the whole
    text), kind, secret, start of its first place in code points, places, and the
    forest's score.  The forest is fitted on at most about ``FIT_ROWS`` labelled
    findings (the columns ``FEATURES`` and a 0/1 ``label``); all findings are
    judged.  With labels of one kind only, they decide alone.
    """
    findings = stored(_findings(docs, path), "secret-findings")
    labelled = format_labels(findings) if labelled is None else labelled
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        scored = findings.withColumn("score", F.lit(float(max(counts, default=0.0))))
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        sample = labelled.sample(min(1.0, FIT_ROWS / sum(counts.values())), seed=7)
        forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=20, maxDepth=6, seed=7)
        model = forest.fit(assembler.transform(sample.select("label", *FEATURES)))
        scored = model.transform(assembler.transform(findings)).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= least).select("doc_id", "text_hash", kind_of(F.col("candidate")).alias("kind"), F.col("candidate").alias("secret"), "start", "places", "score")


def _places(text: Column, secret: Column) -> Column:
    """Where ``secret`` stands in ``text``, as structs of start and end in code points."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("out"))

    def add(a: Column, between: Column) -> Column:
        begin = a["at"] + F.length(between)
        end = begin + F.length(secret)
        return F.struct(end.alias("at"), F.concat(a["out"], F.array(F.struct(begin.alias("start"), end.alias("end")))).alias("out"))

    # What follows the last place is no gap before another one.
    gaps = F.split(text, quoted, -1)
    return F.aggregate(F.slice(gaps, 1, F.size(gaps) - 1), start, add, lambda a: a["out"])


def masked(text: Column, secrets: Column, mark: str) -> Column:
    """``text`` with every place of the ``secrets`` replaced by ``mark``; places that overlap are replaced as one."""
    spans = F.array_sort(F.flatten(F.transform(secrets, lambda s: _places(text, s))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(a: Column, s: Column) -> Column:
        before = F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(s["start"] < a["at"], a["out"]).otherwise(before).alias("out"))

    return F.aggregate(spans, start, cut, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))


def without_secrets(docs: DataFrame, path: str = "source", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every credential replaced by ``mark``; all rows and columns stay.

    Only documents with candidates are matched with the findings.
    """
    found = find_secrets(docs, path=path).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set("secret").alias("_secrets"))
    has = F.size(candidates(F.col("text"))) > 0
    held = docs.where(has)
    joined = held.join(found, held["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(held["text"]) == found["_hash"]), "left")
    clean = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("_secrets"), mark))
    return docs.where(~has).unionByName(joined.select(*(clean.alias(c) if c == "text" else held[c] for c in docs.columns)))
