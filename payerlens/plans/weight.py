"""Weight after the start of GLP-1 treatment, with every member aligned on their own first fill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlens.functions.columns import ndc_key
from payerlens.operators.joins import bounded_broadcast

PERIOD_DAYS = 30


def glp1_weight_outcomes(pharmacy_claims: DataFrame, formulary: DataFrame, weights: DataFrame) -> DataFrame:
    """Per GLP-1 drug and 30-day period since the first fill: members weighed, their mean change, and how many lost 5%.

    The change is measured against the member's last weight up to the first fill;
    members without one are left out.  The latest weigh-in of a period stands for the
    member.  A member on two drugs counts under each.  Treatment that stops later plays no part.
    """
    drugs = bounded_broadcast(formulary.where(F.col("pa_category") == "GLP-1").select(ndc_key("ndc_code").alias("_ndc"), "drug_name").distinct())
    starts = (
        pharmacy_claims.where(F.col("member_id").isNotNull() & F.col("fill_date").isNotNull())
        .select("member_id", "fill_date", ndc_key("ndc_code").alias("_ndc"))
        .join(drugs, "_ndc")
        .groupBy("member_id", "drug_name")
        .agg(F.min("fill_date").alias("start"))
    )
    weighed = weights.where(F.col("weighed_on").isNotNull() & (F.col("weight_kg") > 0)).select("member_id", "weighed_on", "weigh_id", "weight_kg")
    # Copies of a weigh-in are equal, so the latest of a period is the same with and without them.
    days = F.datediff("weighed_on", "start")
    period = F.when(days > 0, F.floor(days / PERIOD_DAYS)).otherwise(-1).cast("int")
    latest = (
        starts.join(weighed, "member_id")
        .groupBy("drug_name", "member_id", period.alias("period"))
        .agg(F.max(F.struct("weighed_on", "weigh_id", "weight_kg"))["weight_kg"].alias("weight"))
    )
    baseline = latest.where("period = -1").select("drug_name", "member_id", F.col("weight").alias("baseline"))
    before = F.col("baseline").cast("double")
    change = (F.col("weight").cast("double") - before) / before
    return (
        latest.where("period >= 0")
        .join(baseline, ["drug_name", "member_id"])
        .groupBy("drug_name", "period")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.avg(change).alias("avg_change"),
            F.count(F.when(20 * F.col("weight") <= 19 * F.col("baseline"), 1)).alias("lost_5pct"),
        )
    )
