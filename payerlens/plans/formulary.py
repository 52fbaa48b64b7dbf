"""Pharmacy rule audits: cost share, prior authorization, step therapy, channel and GLP-1 criteria.

Every rule works on distinct pharmacy claim rows matched to the formulary by
dash-free NDC.  The formulary is a fixed rule table, reduced to one row per
NDC and broadcast after a size check, so matching is a map-side hash join.
The rules are written as column-adding steps over the same matched rows, so
the combined audit computes them in one pass without joining rule outputs
back together.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerlens.functions.columns import ndc_key, year_end, year_start
from payerlens.operators.asof import asof_latest
from payerlens.operators.codes import match_codes, ndc_groups
from payerlens.operators.coverage import days_covered_by_any, fill_intervals
from payerlens.operators.joins import bounded_broadcast, one_row_per_key
from payerlens.operators.ranking import balanced_row_number
from payerlens.session import materialize

# Tier copays per 30-day unit for tiers 1-4; tier 5 is 25% coinsurance capped per unit.
TIER_COPAY = {1: 10, 2: 25, 3: 50, 4: 90}
TIER5_COINSURANCE = 0.25
TIER5_CAP_PER_UNIT = 250
DAYS_PER_UNIT = 30
MAIL_DAYS = 90
OPIOID_DAYS_WITHOUT_PA = 7
PA_VALID_MONTHS = 12
RETAIL_FILLS_ALLOWED = 2

FILL_COLUMNS = ["rx_id", "member_id", "drug_name", "ndc_code", "drug_class", "days_supply", "paid_amt", "fill_date", "prescriber_id"]


def match_formulary(pharmacy_claims: DataFrame, formulary: DataFrame) -> DataFrame:
    """Distinct fill rows with the formulary columns of their dash-free NDC (NULL when unmatched)."""
    form = one_row_per_key(
        formulary.withColumn("_ndc", ndc_key("ndc_code")),
        "_ndc",
        ["tier", "is_maintenance", "pa_category", "step_pathway", "step"],
    ).withColumn("_matched", F.lit(True))
    fills = pharmacy_claims.select(*FILL_COLUMNS).distinct().withColumn("_ndc", ndc_key("ndc_code"))
    return fills.join(bounded_broadcast(form), "_ndc", "left").withColumn("_matched", F.coalesce("_matched", F.lit(False)))


def with_cost_share(df: DataFrame) -> DataFrame:
    """Add ``units``, ``mail`` and ``member_cost`` to matched fills.

    Tiers 1-4 pay a copay per 30-day unit; a 90-day maintenance fill (mail)
    pays two copays.  Tier 5 pays 25% of the paid amount, at most 250 per unit,
    rounded half up to cents.
    """
    days = F.col("days_supply")
    units = F.floor((days + (DAYS_PER_UNIT - 1)) / DAYS_PER_UNIT)
    copay = F.element_at(F.create_map(*[x for k, v in TIER_COPAY.items() for x in (F.lit(k), F.lit(v))]), F.col("tier"))
    mail = F.when(~F.col("_matched") | days.isNull(), F.lit(None)).otherwise(
        (days == MAIL_DAYS) & F.coalesce(F.col("is_maintenance"), F.lit(False))
    )
    tier5 = F.round(
        F.least(F.col("paid_amt") * F.lit(TIER5_COINSURANCE).cast("decimal(3,2)"), (units * TIER5_CAP_PER_UNIT).cast("decimal(12,2)")), 2
    )
    cost = (
        F.when(~F.col("_matched") | days.isNull() | (days <= 0), F.lit(None))
        .when(F.col("tier").between(1, 4), copay * F.when(F.col("mail"), F.lit(2)).otherwise(units))
        .when((F.col("tier") == 5) & F.col("paid_amt").isNotNull(), tier5)
    )
    return df.withColumn("units", units).withColumn("mail", mail).withColumn("member_cost", cost.cast("decimal(10,2)"))


def with_prior_auth(df: DataFrame, prior_auths: DataFrame) -> DataFrame:
    """Add ``needs_pa`` and ``pa_approved``.

    An approval covers a fill when it is for the same member and drug group,
    decided on or before the fill date and less than twelve months earlier.
    Approval is decided once per distinct (member, group, date) with a join on
    (member, group) and a date-range filter, then joined back by that key.
    """
    days = F.col("days_supply")
    needs = (
        F.when(~F.col("_matched"), F.lit(None))
        .when(F.col("pa_category").isNull(), F.lit(False))
        .when(F.col("pa_category") == "Opioid", F.when(days.isNull(), F.lit(None)).otherwise(days > OPIOID_DAYS_WITHOUT_PA))
        .otherwise(F.lit(True))
    )
    staged = df.withColumn("needs_pa", needs)
    keys = staged.where(F.col("needs_pa") & F.col("fill_date").isNotNull()).select("member_id", "pa_category", "fill_date").distinct()
    approvals = prior_auths.where(F.col("decision") == "Approved").select(
        "member_id", F.col("drug_group").alias("pa_category"), "decided_on"
    )
    covered = (
        keys.join(approvals, ["member_id", "pa_category"])
        .where((F.col("decided_on") <= F.col("fill_date")) & (F.col("fill_date") < F.add_months("decided_on", PA_VALID_MONTHS)))
        .select("member_id", "pa_category", "fill_date")
        .distinct()
        .withColumn("_approved", F.lit(True))
    )
    out = staged.join(covered, ["member_id", "pa_category", "fill_date"], "left")
    approved = F.when(F.col("needs_pa").eqNullSafe(True), F.coalesce("_approved", F.lit(False)))
    return out.withColumn("pa_approved", approved).drop("_approved")


def with_step_therapy(df: DataFrame) -> DataFrame:
    """Add ``step_violation`` for step-2 fills: no step-1 fill of the pathway by the member on an earlier day.

    The earliest step-1 fill per (member, pathway) is a map-side-combined
    aggregate over the whole table, joined back on (member, pathway).
    """
    first_step1 = (
        df.where((F.col("step") == 1) & F.col("fill_date").isNotNull() & F.col("member_id").isNotNull())
        .groupBy("member_id", "step_pathway")
        .agg(F.min("fill_date").alias("_first_step1"))
    )
    out = df.join(first_step1, ["member_id", "step_pathway"], "left")
    violation = F.when(
        (F.col("step") == 2) & F.col("fill_date").isNotNull(),
        ~F.coalesce(F.col("_first_step1") < F.col("fill_date"), F.lit(False)),
    )
    return out.withColumn("step_violation", violation).drop("_first_step1")


def _channel_scope() -> Column:
    return (
        F.col("_matched")
        & F.col("member_id").isNotNull()
        & F.col("fill_date").isNotNull()
        & (F.coalesce(F.col("is_maintenance"), F.lit(False)) | (F.col("tier") == 5))
    )


def with_channel(df: DataFrame) -> DataFrame:
    """Add ``retail_seq``, ``retail_violation`` and ``specialty_violation``.

    The tables hold no dispensing channel: a 90-day fill counts as mail and
    any other supply as retail.  Retail fills of a maintenance drug are
    numbered per member and drug over the whole table; from the third on they
    violate the mail requirement.  The specialty-pharmacy rule cannot be
    checked without the dispensing pharmacy, so tier 5 fills get NULL.
    """
    in_scope = _channel_scope()
    retail_maint = in_scope & F.coalesce(F.col("is_maintenance"), F.lit(False)) & (
        F.col("days_supply").isNull() | (F.col("days_supply") != MAIL_DAYS)
    )
    staged = df.withColumn("_scope", in_scope).withColumn("_retail", retail_maint)
    # Of rows of one prescription and day the cheaper one comes first.
    order = ["fill_date", "rx_id", F.asc_nulls_last("paid_amt"), "days_supply", "drug_name", "ndc_code", "drug_class", "prescriber_id"]
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    # Fills outside the rule are numbered in groups of their own (the flag is part of the key) and get NULL.
    numbered = balanced_row_number(
        staged, ["member_id", "_ndc", "_retail"], order, "_seq", [F.coalesce(F.trunc("fill_date", "MM"), F.lit("0001-01-01").cast("date"))]
    )
    staged = numbered.withColumn("retail_seq", F.when(F.col("_retail"), F.col("_seq"))).drop("_seq")
    return (
        staged
        .withColumn("retail_violation", F.when(F.col("_retail"), F.col("retail_seq") > RETAIL_FILLS_ALLOWED))
        .withColumn("specialty_violation", F.when(F.col("_scope"), F.when(F.col("tier") == 5, F.lit(None).cast("boolean")).otherwise(F.lit(False))))
    )


def pharmacy_cost_share(pharmacy_claims: DataFrame, formulary: DataFrame) -> DataFrame:
    out = with_cost_share(match_formulary(pharmacy_claims, formulary))
    return out.select("rx_id", "member_id", "paid_amt", "days_supply", "tier", "mail", "member_cost")


def prior_auth_flags(pharmacy_claims: DataFrame, formulary: DataFrame, prior_auths: DataFrame) -> DataFrame:
    out = with_prior_auth(match_formulary(pharmacy_claims, formulary), prior_auths)
    return out.select("rx_id", "member_id", "fill_date", "pa_category", "needs_pa", "pa_approved")


def step_therapy_violations(pharmacy_claims: DataFrame, formulary: DataFrame) -> DataFrame:
    out = with_step_therapy(match_formulary(pharmacy_claims, formulary)).where(F.col("step") == 2)
    return out.select("rx_id", "member_id", "fill_date", "step_pathway", F.col("step_violation").alias("violation"))


def channel_violations(pharmacy_claims: DataFrame, formulary: DataFrame) -> DataFrame:
    out = with_channel(match_formulary(pharmacy_claims, formulary)).where(F.col("_scope"))
    return out.select("rx_id", "member_id", "fill_date", "retail_seq", "retail_violation", "specialty_violation")


def maintenance_retail_cost(pharmacy_claims: DataFrame, formulary: DataFrame) -> DataFrame:
    """Maintenance fills taken to retail after the allowed ones: what they cost in full, beside the usual cost share.

    The plan pays nothing for them, so the member owes the whole paid amount, the only price the tables hold.
    """
    out = with_channel(with_cost_share(match_formulary(pharmacy_claims, formulary))).where(F.col("retail_violation"))
    return out.select("rx_id", "member_id", "fill_date", "retail_seq", F.col("member_cost").alias("usual_cost"), F.col("paid_amt").alias("full_cost"))


def prior_auth_turnaround(pharmacy_claims: DataFrame, formulary: DataFrame, prior_auths: DataFrame, auth_requests: DataFrame) -> DataFrame:
    """Per drug group: decisions, mean days from first request to decision, and fills dispensed without or before approval."""
    groups = prior_auths.select("drug_group").union(formulary.select("pa_category")).dropna().distinct()
    requested = auth_requests.groupBy("auth_id").agg(F.min("requested_on").alias("requested_on"))
    decided = F.col("decision").isin("Approved", "Denied")
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    decisions = prior_auths.join(requested, "auth_id", "left").groupBy("drug_group").agg(
        *[count(F.col("decision") == d, d.lower()) for d in ("Approved", "Denied", "Pending")],
        F.avg(F.when(decided, F.datediff("decided_on", "requested_on"))).alias("avg_days_to_decision"),
    )
    # A later approval exists exactly if the latest one is later.
    latest = prior_auths.where(F.col("decision") == "Approved").groupBy("member_id", F.col("drug_group").alias("pa_category")).agg(F.max("decided_on").alias("_latest"))
    fills = with_prior_auth(match_formulary(pharmacy_claims, formulary), prior_auths).where(F.col("needs_pa"))
    fills = fills.join(latest, ["member_id", "pa_category"], "left")
    per_group = fills.groupBy(F.col("pa_category").alias("drug_group")).agg(
        F.count(F.lit(1)).alias("fills_needing_pa"),
        count(~F.col("pa_approved"), "uncovered_fills"),
        count(~F.col("pa_approved") & (F.col("_latest") > F.col("fill_date")), "fills_before_approval"),
    )
    counts = ["approved", "denied", "pending", "fills_needing_pa", "uncovered_fills", "fills_before_approval"]
    out = groups.join(decisions, "drug_group", "left").join(per_group, "drug_group", "left").fillna(0, counts)
    return out.select("drug_group", *counts[:3], "avg_days_to_decision", *counts[3:])


def pharmacy_adherence_by_class(pharmacy_claims: DataFrame, formulary: DataFrame, year: int) -> DataFrame:
    """Per maintenance drug class: members with two or more fills, those covered on 80% of the year's days, and the mean share.

    Early refills of one drug carry forward; a day covered by two drugs of the class counts once.
    """
    drugs = formulary.where("is_maintenance").select(ndc_key("ndc_code").alias("_ndc"), F.col("drug_class").alias("class")).distinct()
    fills = (
        pharmacy_claims.where(F.col("fill_date").between(year_start(year), year_end(year)) & F.col("member_id").isNotNull() & (F.col("days_supply") > 0))
        .select("rx_id", "member_id", ndc_key("ndc_code").alias("_ndc"), "fill_date", "days_supply")
        .distinct()
        .join(bounded_broadcast(drugs), "_ndc")
    )
    intervals = fill_intervals(fills, ["member_id", "class", "_ndc"], year)
    days = 366 if calendar.isleap(year) else 365
    covered = days_covered_by_any(intervals, ["member_id", "class"]).where("fills >= 2")
    return covered.groupBy(F.col("class").alias("drug_class"), F.lit(year).alias("year")).agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(5 * F.col("covered_days") >= 4 * days, 1)).alias("adherent"),
        F.avg(F.col("covered_days") / days).alias("avg_pdc"),
    )


def pharmacy_claim_audit(pharmacy_claims: DataFrame, formulary: DataFrame, prior_auths: DataFrame) -> DataFrame:
    """All four pharmacy rules on every distinct fill row, computed over one checkpointed copy of the matched fills."""
    matched = materialize(match_formulary(pharmacy_claims, formulary))
    audited = with_channel(with_step_therapy(with_prior_auth(with_cost_share(matched), prior_auths)))
    return audited.select(
        "rx_id",
        "member_id",
        "fill_date",
        "paid_amt",
        "member_cost",
        "needs_pa",
        "pa_approved",
        "step_violation",
        "retail_violation",
    )


# GLP-1 coverage criteria of the formulary guide.
GLP1_HBA1C_MIN = 7.5
GLP1_METFORMIN_DAYS = 90
GLP1_BMI_MIN = 30.0
GLP1_BMI_MIN_WITH_COMORBIDITY = 27.0
GLP1_INITIAL_MONTHS = 3
GLP1_INITIAL_SUPPLY_DAYS = 90
GLP1_WEIGHT_LOSS_FRACTION = 0.05


def _lab(labs: DataFrame, test: str) -> DataFrame:
    return labs.where(F.upper(F.trim("test")) == test).select("member_id", "result_date", "lab_id", "result_value")


def glp1_criteria(
    pharmacy_claims: DataFrame,
    medical_claims: DataFrame,
    labs: DataFrame,
    formulary: DataFrame,
    code_sets: DataFrame,
) -> DataFrame:
    """Judge each GLP-1 fill against the diabetes or weight-management coverage criteria.

    Route: weight management for GLP-1 drugs of class 'GLP-1/Obesity', the
    diabetes route for the other GLP-1 drugs.  The request date is the member's
    first fill on the route; the first three months from it are the initial
    authorization, later fills are renewals.

    * Diabetes route: an approved E11 (type 2 diabetes) claim on or before the
      request, the latest HbA1c on or before the request at least 7.5, and at
      least 90 days of metformin supplied before the request.
    * Weight route: the latest BMI on or before the request at least 30, or
      at least 27 with an obesity-related comorbidity claim in the year before;
      no eating-disorder claim in the year before.
    * Initial supply: the days supplied on the route inside the initial period,
      up to and including this fill, at most 90.
    * Renewal: latest BMI at least 5% below the request BMI (weight), or
      latest HbA1c below the request HbA1c (diabetes).

    Clauses the tables cannot show (prescriber attestation, a structured
    weight programme) are listed in ``pending_documentation``; a clause whose
    data is missing is NULL, so ``criteria_met`` is never true on absent data.
    """
    matched = match_formulary(pharmacy_claims, formulary).where(
        (F.col("pa_category") == "GLP-1") & F.col("member_id").isNotNull() & F.col("fill_date").isNotNull()
    )
    fills = matched.withColumn("route", F.when(F.col("drug_class") == "GLP-1/Obesity", "weight").otherwise("diabetes"))
    w_route = Window.partitionBy("member_id", "route")
    fills = fills.withColumn("first_fill_date", F.min("fill_date").over(w_route))
    fills = fills.withColumn(
        "phase", F.when(F.col("fill_date") < F.add_months("first_fill_date", GLP1_INITIAL_MONTHS), "initial").otherwise("renewal")
    )
    running = w_route.orderBy("fill_date", "rx_id", "days_supply", "paid_amt").rowsBetween(Window.unboundedPreceding, 0)
    initial_days = F.sum(F.when(F.col("phase") == "initial", F.coalesce("days_supply", F.lit(0)))).over(running)
    fills = fills.withColumn("initial_supply_days", F.when(F.col("phase") == "initial", initial_days).cast("int"))

    requests = fills.select("member_id", F.col("first_fill_date").alias("on")).distinct()
    hba1c, bmi = _lab(labs, "HBA1C"), _lab(labs, "BMI")
    at_request = (
        requests.join(asof_latest(requests, hba1c, "member_id", "on", "result_date", "result_value", "hba1c_at_request", "lab_id"), ["member_id", "on"], "left")
        .join(asof_latest(requests, bmi, "member_id", "on", "result_date", "result_value", "bmi_at_request", "lab_id"), ["member_id", "on"], "left")
    )
    latest = fills.select("member_id", F.col("fill_date").alias("on")).distinct()
    at_fill = latest.join(
        asof_latest(latest, hba1c, "member_id", "on", "result_date", "result_value", "hba1c_latest", "lab_id"), ["member_id", "on"], "left"
    ).join(asof_latest(latest, bmi, "member_id", "on", "result_date", "result_value", "bmi_latest", "lab_id"), ["member_id", "on"], "left")

    approved = medical_claims.where((F.col("claim_status") == "Approved") & F.col("service_date").isNotNull())
    coded = match_codes(approved, code_sets, ["diabetes", "obesity_comorbidity", "eating_disorder"], ["member_id", "service_date", "icd10_code"])
    t2d = coded.where(F.upper(F.trim("icd10_code")).startswith("E11")).select("member_id", "service_date").distinct()
    req_dx = requests.alias("r").join(coded.alias("c"), F.col("r.member_id") == F.col("c.member_id"), "left").where(
        F.col("c.service_date").isNull() | (F.col("c.service_date") <= F.col("r.on"))
    )
    flags = req_dx.groupBy(F.col("r.member_id").alias("member_id"), F.col("r.on").alias("on")).agg(
        F.max(F.col("c.code_set") == "obesity_comorbidity").alias("_como_any"),
        F.max((F.col("c.code_set") == "obesity_comorbidity") & (F.col("c.service_date") >= F.add_months(F.col("r.on"), -12))).alias("obesity_comorbidity"),
        F.max((F.col("c.code_set") == "eating_disorder") & (F.col("c.service_date") >= F.add_months(F.col("r.on"), -12))).alias("eating_disorder"),
    ).drop("_como_any")
    t2d_flag = requests.join(t2d, "member_id", "left").groupBy("member_id", "on").agg(
        F.max(F.coalesce(F.col("service_date") <= F.col("on"), F.lit(False))).alias("t2d_diagnosis")
    )
    metformin = (
        pharmacy_claims.select("rx_id", "member_id", "fill_date", "days_supply", ndc_key("ndc_code").alias("_ndc"))
        .distinct()
        .join(ndc_groups(code_sets, ["metformin"]), "_ndc", "left_semi")
    )
    met_days = requests.join(metformin, "member_id", "left").groupBy("member_id", "on").agg(
        F.coalesce(F.sum(F.when(F.col("fill_date") < F.col("on"), F.col("days_supply"))), F.lit(0)).cast("int").alias("metformin_days_before")
    )
    req = at_request.join(flags, ["member_id", "on"], "left").join(t2d_flag, ["member_id", "on"], "left").join(met_days, ["member_id", "on"], "left")
    req = req.withColumn("obesity_comorbidity", F.coalesce("obesity_comorbidity", F.lit(False))).withColumn(
        "eating_disorder", F.coalesce("eating_disorder", F.lit(False))
    )

    out = fills.join(req.withColumnRenamed("on", "first_fill_date"), ["member_id", "first_fill_date"], "left").join(
        at_fill.withColumnRenamed("on", "fill_date"), ["member_id", "fill_date"], "left"
    )
    hba1c_req = F.col("hba1c_at_request").cast("double")
    bmi_req = F.col("bmi_at_request").cast("double")
    diabetes_ok = F.col("t2d_diagnosis") & (hba1c_req >= GLP1_HBA1C_MIN) & (F.col("metformin_days_before") >= GLP1_METFORMIN_DAYS)
    weight_ok = ((bmi_req >= GLP1_BMI_MIN) | ((bmi_req >= GLP1_BMI_MIN_WITH_COMORBIDITY) & F.col("obesity_comorbidity"))) & ~F.col(
        "eating_disorder"
    )
    initial_ok = F.when(F.col("route") == "weight", weight_ok).otherwise(diabetes_ok)
    supply_ok = F.col("initial_supply_days") <= GLP1_INITIAL_SUPPLY_DAYS
    renewal_ok = F.when(
        F.col("route") == "weight", F.col("bmi_latest").cast("double") <= bmi_req * (1 - GLP1_WEIGHT_LOSS_FRACTION)
    ).otherwise(F.col("hba1c_latest").cast("double") < hba1c_req)
    met = F.when(F.col("phase") == "initial", initial_ok & supply_ok).otherwise(renewal_ok)
    pending = F.when(F.col("route") == "weight", F.array(F.lit("weight_programme"))).otherwise(F.array(F.lit("prescriber_attestation")))
    return out.select(
        "rx_id",
        "member_id",
        "fill_date",
        "drug_name",
        "route",
        "phase",
        "first_fill_date",
        "t2d_diagnosis",
        F.col("hba1c_at_request").cast("decimal(5,1)").alias("hba1c_at_request"),
        "metformin_days_before",
        F.col("bmi_at_request").cast("decimal(5,1)").alias("bmi_at_request"),
        "obesity_comorbidity",
        "eating_disorder",
        "initial_supply_days",
        F.when(F.col("phase") == "initial", supply_ok).alias("supply_within_limit"),
        F.when(F.col("phase") == "renewal", renewal_ok).alias("renewal_improved"),
        met.alias("criteria_met"),
        pending.alias("pending_documentation"),
    )
