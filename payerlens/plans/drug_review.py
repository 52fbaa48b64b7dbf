"""Yearly review of the drug benefit: how long members stay on therapy, what another tier would cost them, which approvals lapse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payerlens.functions.columns import DateLike, as_date, ndc_key
from payerlens.operators.joins import bounded_broadcast, one_row_per_key
from payerlens.plans.formulary import FILL_COLUMNS, PA_VALID_MONTHS, prior_auth_flags, with_cost_share

PERIOD_DAYS = 30
TIERS = range(1, 6)


def therapy_persistence(pharmacy_claims: DataFrame, formulary: DataFrame, as_of: DateLike, gap: int = 60) -> DataFrame:
    """Share of members still on therapy per maintenance drug class and 30-day period after their first fill.

    Therapy stops on the first day without supply that no fill follows within ``gap`` days.  Members who have
    not stopped ``gap`` days before ``as_of`` are followed until then; they count as at risk up to their last
    period, but not as stopped.
    """
    end_of_view = F.date_sub(as_date(as_of), gap)
    classes = one_row_per_key(formulary.where("is_maintenance").withColumn("_ndc", ndc_key("ndc_code")), "_ndc", ["drug_class"])
    fills = pharmacy_claims.where((F.col("fill_date") <= as_date(as_of)) & F.col("member_id").isNotNull() & (F.col("days_supply") > 0))
    # One row a day is enough, so a member has no more rows than there are days.
    days = (
        fills.select("member_id", "fill_date", "days_supply", ndc_key("ndc_code").alias("_ndc"))
        .join(bounded_broadcast(classes), "_ndc")
        .groupBy("drug_class", "member_id", "fill_date")
        .agg(F.max("days_supply").alias("days_supply"))
    )
    member = Window.partitionBy("drug_class", "member_id").orderBy("fill_date")
    supplied = days.withColumn("_next", F.lead("fill_date").over(member)).withColumn("_out", F.max(F.expr("date_add(fill_date, days_supply)")).over(member))
    stops = F.col("_next").isNull() | (F.col("_next") > F.date_add("_out", gap))
    followed = (
        supplied.groupBy("drug_class", "member_id")
        .agg(F.min("fill_date").alias("start"), F.min(F.when(stops, F.col("_out"))).alias("stop"))
        .where(F.col("start") <= end_of_view)
        .withColumn("period", F.floor(F.datediff(F.least("stop", end_of_view), "start") / PERIOD_DAYS).cast("int"))
    )
    ended = followed.groupBy("drug_class", "period").agg(F.count("*").alias("members"), F.count_if(F.col("stop") <= end_of_view).alias("stopped"))
    periods = ended.groupBy("drug_class").agg(F.explode(F.sequence(F.lit(0), F.max("period"))).alias("period"))
    ended = periods.join(ended, ["drug_class", "period"], "left").fillna(0, ["members", "stopped"])
    in_order = Window.partitionBy("drug_class").orderBy("period")
    at_risk = F.sum("members").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    return ended.withColumn("at_risk", at_risk).select(
        "drug_class", "period", "at_risk", "stopped", F.product(1 - F.col("stopped") / F.col("at_risk")).over(in_order).alias("persistent")
    )


def formulary_tier_impact(pharmacy_claims: DataFrame, formulary: DataFrame, year: int) -> DataFrame:
    """What members would have paid for each drug's fills of the year in each of the five tiers.

    Fills without a paid amount or a positive supply have no price in some tier and are left out of all.  Every
    drug has a row per tier, also one without fills.  All five prices are summed in one pass over the fills.
    """
    drugs = formulary.select("ndc_code", "drug_name", F.col("tier").alias("current_tier"), "is_maintenance", ndc_key("ndc_code").alias("_ndc"))
    fills = pharmacy_claims.where((F.year("fill_date") == year) & F.col("paid_amt").isNotNull() & (F.col("days_supply") > 0))
    fills = fills.select(*FILL_COLUMNS).distinct().select("member_id", "days_supply", "paid_amt", ndc_key("ndc_code").alias("_ndc"))
    priced = fills.join(bounded_broadcast(drugs.select("_ndc", "ndc_code", "is_maintenance")), "_ndc").withColumn("_matched", F.lit(True))
    for tier in TIERS:
        priced = with_cost_share(priced.withColumn("tier", F.lit(tier))).withColumnRenamed("member_cost", f"_cost{tier}")
    sums = priced.groupBy("ndc_code").agg(
        F.count("*").alias("fills"), F.count_distinct("member_id").alias("members"), F.array(*[F.sum(f"_cost{t}") for t in TIERS]).alias("_costs")
    )
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(20,2)")
    cost = money(F.get("_costs", F.col("tier") - 1))
    rows = drugs.join(sums, "ndc_code", "left").withColumn("tier", F.explode(F.array(*map(F.lit, TIERS))))
    return rows.select(
        "ndc_code", "tier", "drug_name", "current_tier", F.coalesce("fills", F.lit(0)).alias("fills"), F.coalesce("members", F.lit(0)).alias("members"),
        cost.alias("member_cost"), (cost - money(F.get("_costs", F.col("current_tier") - 1))).cast("decimal(20,2)").alias("cost_change"),
    )


def prior_auth_renewals(pharmacy_claims: DataFrame, formulary: DataFrame, prior_auths: DataFrame, as_of: DateLike) -> DataFrame:
    """Every approval with its expiry, its renewal, and the fills that the member got after it without cover.

    A renewal is the next approval of a later day for the same member and drug group.
    """
    group = ["member_id", "drug_group"]
    approved = prior_auths.where((F.col("decision") == "Approved") & F.col("drug_group").isNotNull() & (F.col("decided_on") <= as_date(as_of)))
    spans = (
        approved.select(*group, "decided_on").distinct()
        .withColumn("renewed_on", F.lead("decided_on").over(Window.partitionBy(*group).orderBy("decided_on")))
        .withColumn("expires_on", F.add_months("decided_on", PA_VALID_MONTHS))
    )
    fills = (
        prior_auth_flags(pharmacy_claims, formulary, prior_auths)
        .where(F.col("needs_pa") & (F.col("fill_date") <= as_date(as_of)))
        .groupBy("member_id", F.col("pa_category").alias("drug_group"), "fill_date")
        .agg(F.count("*").alias("fills"))
    )
    open_fill = (F.col("fill_date") >= F.col("expires_on")) & (F.col("renewed_on").isNull() | (F.col("fill_date") < F.col("renewed_on")))
    uncovered = spans.join(fills, group).where(open_fill).groupBy(*group, "decided_on").agg(F.sum("fills").alias("uncovered_fills"))
    status = (
        F.when(F.col("renewed_on") <= F.col("expires_on"), "renewed").when(F.col("renewed_on").isNotNull(), "late")
        .when(F.col("expires_on") <= as_date(as_of), "lapsed").otherwise("active")
    )
    day = [*group, "decided_on"]
    return approved.select("auth_id", *day).join(spans, day).join(uncovered, day, "left").select(
        "auth_id", *group, "expires_on", "renewed_on", status.alias("status"), F.coalesce("uncovered_fills", F.lit(0)).alias("uncovered_fills")
    )
