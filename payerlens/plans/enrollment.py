"""Enrollment jobs: months enrolled, claims outside enrollment, and per-member-per-month cost by plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlens.operators.spans import merge_spans, valid_spans, whole_months


def measure_eligibility(members: DataFrame, year: int) -> DataFrame:
    """Per member: age at the end of ``year`` and the number of calendar months of ``year``
    lying wholly inside one of the member's enrollment spans.

    Each span contributes at most twelve month rows, so the work is linear in
    enrollment rows.  A member's rows can leave out what another one knows, so
    birth date and gender are each the smallest known value.
    """
    person = members.groupBy("member_id").agg(F.min("dob").alias("dob"), F.min("gender").alias("gender"))
    months = (
        whole_months(valid_spans(members).select("member_id", "_span_start", "_span_end"), year, year)
        .select("member_id", "month")
        .distinct()
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("months_enrolled"))
    )
    return person.join(months, "member_id", "left").select(
        "member_id",
        F.lit(year).cast("int").alias("year"),
        (F.lit(year) - F.year("dob")).cast("int").alias("age"),
        "gender",
        F.coalesce("months_enrolled", F.lit(0)).cast("int").alias("months_enrolled"),
    )


def claims_outside_enrollment(members: DataFrame, medical_claims: DataFrame, pharmacy_claims: DataFrame) -> DataFrame:
    """Medical claims and fills dated outside every enrollment span of their member, or naming no member.

    Every claim meets one row with its member's few spans.  Only claims that none of them covers are
    reduced to distinct rows, so the others are neither hashed nor joined a second time.
    """
    # A span that ends before it starts covers nothing, but its start still counts as the first one.
    known = members.groupBy("member_id").agg(F.min("enrollment_start").alias("_first_start")).withColumn("_known", F.lit(True))
    spans = valid_spans(members).groupBy("member_id").agg(F.collect_set(F.struct("_span_start", "_span_end")).alias("_spans"))
    enrolled = known.join(spans, "member_id", "left")

    def uncovered(claims: DataFrame, source: str, claim_id: str, date: str) -> DataFrame:
        covered = F.exists("_spans", lambda s: (s["_span_start"] <= F.col(date)) & (F.col(date) <= s["_span_end"]))
        reason = (
            F.when(F.col("_known").isNull(), "no_member")
            .when(F.coalesce(covered, F.lit(False)), None)
            .when(F.col(date) < F.col("_first_start"), "before_enrollment")
            .otherwise("outside_span")
        )
        met = claims.where(F.col(date).isNotNull()).join(enrolled, "member_id", "left").withColumn("reason", reason)
        rows = met.where(F.col("reason").isNotNull()).select(*claims.columns, "reason").distinct()
        return rows.select(F.lit(source).alias("source"), F.col(claim_id).alias("claim_id"), "member_id", F.col(date).alias("claim_date"), "reason")

    return uncovered(medical_claims, "medical", "claim_id", "service_date").unionByName(uncovered(pharmacy_claims, "pharmacy", "rx_id", "fill_date"))


def plan_pmpm_cost(
    members: DataFrame,
    medical_claims: DataFrame,
    pharmacy_claims: DataFrame,
    first_year: int = 2023,
    last_year: int = 2025,
) -> DataFrame:
    """Member months and approved medical plus pharmacy paid amount per member per month, by plan and year.

    A member's months under a plan are the calendar months wholly inside the
    union of its spans on that plan.  Claims are first summed per (member,
    month), which shrinks them to at most one row per member-month before the
    join to the member months.
    """
    months = whole_months(merge_spans(members, ["member_id", "plan_id"]), first_year, last_year).select(
        "member_id", "plan_id", "month"
    )
    med = (
        medical_claims.where((F.col("claim_status") == "Approved") & F.col("service_date").isNotNull())
        .groupBy("member_id", F.trunc("service_date", "MM").alias("month"))
        .agg(F.sum("paid_amt").alias("_med"))
    )
    rx = (
        pharmacy_claims.where(F.col("fill_date").isNotNull())
        .groupBy("member_id", F.trunc("fill_date", "MM").alias("month"))
        .agg(F.sum("paid_amt").alias("_rx"))
    )
    joined = months.join(med, ["member_id", "month"], "left").join(rx, ["member_id", "month"], "left")
    zero = F.lit(0).cast("decimal(20,2)")
    per_plan = joined.groupBy("plan_id", F.year("month").alias("year")).agg(
        F.count(F.lit(1)).alias("member_months"),
        F.coalesce(F.sum("_med"), zero).cast("decimal(20,2)").alias("medical_paid"),
        F.coalesce(F.sum("_rx"), zero).cast("decimal(20,2)").alias("pharmacy_paid"),
    )
    return per_plan.where(F.col("member_months") > 0).select(
        "plan_id",
        F.col("year").cast("int"),
        F.col("member_months").cast("bigint"),
        "medical_paid",
        "pharmacy_paid",
        ((F.col("medical_paid") + F.col("pharmacy_paid")).cast("double") / F.col("member_months")).alias("pmpm"),
    )
