"""Medical cost by month, chronic condition and provider specialty, with every subtotal.

A member with several plan rows can carry several conditions, and a provider several
specialties.  A claim then belongs to each of them, but only once to any total.  So each
claim first gets the set of its conditions and the set of its specialties.  A level that
shows a field takes the claim apart by that set; a level that doesn't leaves it whole.
Distinct counts are exact at every level, as none is added up from another.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlens.functions.columns import DateLike, as_date
from payerlens.session import write_aside

FIELDS = ("month", "chronic_condition", "specialty")
LEVELS = tuple(c for n in range(len(FIELDS) + 1) for c in combinations(FIELDS, n))


def _values(parents: DataFrame, key: str, field: str) -> DataFrame:
    """For each key the distinct values of a field, NULL included; written aside so that a busy key can be split."""
    values = parents.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(field)).alias(field))
    return write_aside(values, f"values-{field}")


def monthly_cost_cube(members: DataFrame, providers: DataFrame, medical_claims: DataFrame, first: DateLike, last: DateLike) -> DataFrame:
    """Paid amount, distinct claims and distinct members of the claims dated ``first`` to ``last``, at all eight levels.

    ``level`` names the fields a row is broken down by, or is ``all``; the other
    fields are NULL.  Claims of every status count.  A claim without a known
    member or provider has the condition or specialty NULL.
    """
    claims = medical_claims.where(F.col("service_date").between(as_date(first), as_date(last))).select(
        "claim_id", "member_id", "provider_id", "paid_amt", F.trunc("service_date", "MM").alias("month")
    )
    unknown = lambda field: F.array(F.struct(F.lit(None).cast("string").alias(field)))
    based = (
        claims.join(_values(members, "member_id", "chronic_condition"), "member_id", "left")
        .join(_values(providers, "provider_id", "specialty"), "provider_id", "left")
        .select("claim_id", "member_id", "paid_amt", "month", *[F.coalesce(f, unknown(f)).alias(f) for f in FIELDS[1:]])
    )
    based = write_aside(based, "cube-claims")
    measures = [
        F.sum("paid_amt").cast("decimal(20,2)").alias("total_paid_amount"),
        F.count_distinct("claim_id").alias("claim_count"),
        F.count_distinct("member_id").alias("member_count"),
    ]
    out = None
    for level in LEVELS:
        rows = based
        for field in level:
            if field != "month":
                rows = rows.withColumn(field, F.explode(field)).withColumn(field, F.col(field)[field])
        totals = rows.groupBy(*level).agg(*measures) if level else rows.agg(*measures)
        kinds = {"month": "date"}
        shown = [F.col(f) if f in level else F.lit(None).cast(kinds.get(f, "string")).alias(f) for f in FIELDS]
        part = totals.select(F.lit(",".join(level) or "all").alias("level"), *shown, "total_paid_amount", "claim_count", "member_count")
        out = part if out is None else out.unionByName(part)
    return out
