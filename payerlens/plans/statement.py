"""What each member owes per month, over medical care and drugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payerlens.plans import benefits, formulary


def member_cost_statement(
    medical_claims: DataFrame, pharmacy_claims: DataFrame, providers: DataFrame, drugs: DataFrame, code_sets: DataFrame, benefit_schedule: DataFrame
) -> DataFrame:
    """One row per member and month with a cost: medical, pharmacy and total cost, and what is left of the yearly maximum.

    Members pay maintenance fills in full that they take to retail after the allowed ones.  Drug costs don't
    count towards the maximum.  Both tables are summed by month before they meet.
    """
    claims = benefits.applied_costs(medical_claims, providers, code_sets, benefit_schedule)
    fills = formulary.with_channel(formulary.with_cost_share(formulary.match_formulary(pharmacy_claims, drugs)))
    owed = F.when(F.col("retail_violation"), F.col("paid_amt")).otherwise(F.col("member_cost"))

    def by_month(rows: DataFrame, date: str, cost, name: str) -> DataFrame:
        known = rows.select("member_id", F.trunc(date, "MM").alias("month"), cost.alias("cost")).dropna()
        return known.groupBy("member_id", "month").agg(F.sum("cost").alias(name))

    months = by_month(claims, "service_date", F.col("applied_cost"), "medical_cost").unionByName(
        by_month(fills, "fill_date", owed, "pharmacy_cost"), allowMissingColumns=True)
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(20,2)")
    rows = months.groupBy("member_id", "month").agg(*[money(F.sum(c)).alias(c) for c in ("medical_cost", "pharmacy_cost")])
    so_far = F.sum("medical_cost").over(Window.partitionBy("member_id", F.year("month")).orderBy("month"))
    return rows.select(
        "member_id", "month", "medical_cost", "pharmacy_cost", money(F.col("medical_cost") + F.col("pharmacy_cost")).alias("total_cost"),
        money(F.lit(benefits.OUT_OF_POCKET_INDIVIDUAL) - so_far).alias("remaining_maximum"),
    )
