"""Matching claims against clinical code sets.

A code set row names a field (``icd10_code``, ``procedure_code`` or
``ndc_code``), a code, whether the code matches as a prefix, and a lookback in
years.  Prefix matching is turned into an equi-join: each claim contributes its
full code plus its prefixes of the (few) prefix lengths the code sets use, and
these candidates join the broadcast code set on (field, key, is_prefix).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlens.functions.columns import code_key, ndc_key, year_end
from payerlens.operators.joins import bounded_broadcast

CLAIM_FIELDS = ("icd10_code", "procedure_code")


def code_rules(code_sets: DataFrame, names: list[str], fields: tuple[str, ...] = CLAIM_FIELDS) -> DataFrame:
    """Distinct (code_set, field, key, is_prefix, lookback_years) rows of the named sets."""
    return (
        code_sets.where(F.col("code_set").isin(list(names)) & F.col("field").isin(list(fields)))
        .select(
            "code_set",
            "field",
            code_key("code").alias("key"),
            F.coalesce(F.col("is_prefix"), F.lit(False)).alias("is_prefix"),
            "lookback_years",
        )
        .distinct()
    )


def _prefix_lengths(rules: DataFrame) -> list[int]:
    # The distinct prefix lengths of a rule table: a handful of small integers.
    rows = rules.where(F.col("is_prefix")).select(F.length("key").alias("n")).distinct().collect()
    return sorted(int(r["n"]) for r in rows if r["n"])


def _candidates(fields: tuple[str, ...], lengths: list[int]) -> Column:
    parts = []
    for f in fields:
        k = F.col(f"_{f}")
        parts.append(F.struct(F.lit(f).alias("field"), k.alias("key"), F.lit(False).alias("is_prefix")))
        for n in lengths:
            parts.append(
                F.struct(
                    F.lit(f).alias("field"),
                    F.when(F.length(k) >= n, F.substring(k, 1, n)).alias("key"),
                    F.lit(True).alias("is_prefix"),
                )
            )
    return F.array(*parts)


def match_codes(claims: DataFrame, code_sets: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """Claims rows (columns ``keep``) paired with every named code set they match.

    Adds ``code_set`` and ``lookback_years``; a claim matching two sets appears
    once per set.  Codes compare trimmed and upper-cased.
    """
    rules = code_rules(code_sets, names)
    lengths = _prefix_lengths(rules)
    prepared = claims.select(*keep, *[code_key(f).alias(f"_{f}") for f in CLAIM_FIELDS])
    exploded = prepared.select(*keep, F.explode(_candidates(CLAIM_FIELDS, lengths)).alias("_c")).select(*keep, "_c.*")
    matched = exploded.where(F.col("key").isNotNull()).join(bounded_broadcast(rules), ["field", "key", "is_prefix"])
    return matched.select(*keep, "code_set", "lookback_years")


def coded_claims(medical_claims: DataFrame, code_sets: DataFrame, names: list[str], year: int) -> DataFrame:
    """Approved claims dated up to 31 December of ``year`` matched to the named code sets.

    Returns distinct (member_id, service_date, code_set, lookback_years); build
    it once and derive each set's evidence from it with :func:`evidence_from`.
    """
    claims = medical_claims.where(
        (F.col("claim_status") == "Approved")
        & F.col("member_id").isNotNull()
        & (F.col("service_date") <= year_end(year))
    )
    return match_codes(claims, code_sets, names, ["member_id", "service_date"]).distinct()


def evidence_from(coded: DataFrame, names: list[str], year: int, lookback: int | None = None) -> DataFrame:
    """Distinct member_id with evidence of any named set inside its lookback.

    0 means the year only, 99 any earlier date, and n the n calendar years
    ending with ``year``; ``lookback`` overrides the code set's own value.
    """
    return dated_evidence(coded, names, year, lookback).select("member_id").distinct()


def dated_evidence(coded: DataFrame, names: list[str], year: int, lookback: int | None = None) -> DataFrame:
    """The (member_id, service_date) rows behind :func:`evidence_from`."""
    lb = F.lit(lookback) if lookback is not None else F.col("lookback_years")
    first_year = F.when(lb == 0, F.lit(year)).when(lb >= 99, F.lit(None)).otherwise(F.lit(year) - lb + 1)
    inside = first_year.isNull() | (F.col("service_date") >= F.make_date(first_year, F.lit(1), F.lit(1)))
    return coded.where(F.col("code_set").isin(list(names)) & inside).select("member_id", "service_date")


def evidence(
    medical_claims: DataFrame,
    code_sets: DataFrame,
    names: list[str],
    year: int,
    lookback: int | None = None,
) -> DataFrame:
    """Distinct member_id with approved claim evidence of the named sets (see :func:`evidence_from`)."""
    return evidence_from(coded_claims(medical_claims, code_sets, names, year), names, year, lookback)


def ndc_groups(code_sets: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Dash-free NDC codes of the drug groups (code sets with field ``ndc_code``), broadcast after a size check."""
    groups = code_sets.where(F.col("field") == "ndc_code")
    if names is not None:
        groups = groups.where(F.col("code_set").isin(list(names)))
    return bounded_broadcast(groups.select(F.col("code_set").alias("drug_group"), ndc_key("code").alias("_ndc")).distinct())
