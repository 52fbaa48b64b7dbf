"""Judge documents with a cascade of quality rules that stops at the first one failed.

The rules are ordered by what they reject for what they cost, both measured on a
sample: cheap rules that reject much come first, and later rules run only on the
documents left.  The order decides speed and which rule is named, never the
verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlens.llm.shared import stored

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"
WINDOW = 5
SAMPLE_ROWS = 2_000

# Each rule says in SQL when a document fails.  They use the measures below and the text.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * (regexp_count(text, '\n') + 1)",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "capitals": "regexp_count(text, '[A-Z]{2}') > 0.15 * length(text)",
    "few_letters": r"regexp_count(text, r'\p{L}') < 0.6 * word_chars",
    "exclamations": "regexp_count(text, '!') > 0.3 * n_words",
    "same_word_again": r"regexp_count(text, r'(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D]++(?=\1(?![^\x20\x09-\x0D]))') > 0.15 * n_words",
}


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once for all its uses in ``use``."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a five-word window found twice or more in the text, the first place included."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
        places = F.array_sort(F.transform(_let(placed, again), lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")), lambda a: a["n"])

    hashed = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))))
    repeats = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    return F.when(F.size(words) >= WINDOW, _let(hashed(words), repeats)).otherwise(0).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` (null as empty) with the measures of each whole text."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, _SPACE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD))
    counted = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return docs.select(
        "doc_id", text.alias("text"), counted.alias("w"),
        (F.length(text) - F.regexp_count(text, F.lit(_SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "text", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")


def ordered_rules(docs: DataFrame, rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by share rejected per second of work on a sample of about ``rows`` documents."""
    share = min(1.0, rows / max(1, docs.count()))
    sample = stored(measured(docs.sample(share, seed=7)), "rule-sample")

    def timed(condition: Column) -> tuple[float, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.avg(condition.cast("double"))).first()[0] or 0.0
        return rejected, time.perf_counter() - began

    idle = min(timed(F.col("n_words") < 0)[1] for _ in range(2))
    gain = {}
    for name, fails in RULES.items():
        rejected, seconds = timed(F.expr(fails))
        gain[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(gain, key=lambda name: (-gain[name], name))


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (``doc_id``, ``text``).

    ``base_failed`` marks texts with under ten words or over a fifth of their words
    in repeated windows.  ``failed_rule`` names the first rule of the cascade that
    rejects the document; ``kept`` means that none does.  Null counts as empty.
    """
    measures = measured(docs)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    failed = F.when(base_failed, F.lit("base"))
    for name in ordered_rules(docs):
        failed = failed.when(F.expr(RULES[name]), F.lit(name))
    return measures.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), failed.alias("failed_rule"),
    ).withColumn("kept", F.col("failed_rule").isNull())
