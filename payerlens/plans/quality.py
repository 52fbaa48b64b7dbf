"""Quality measures, scorecards and care-gap reports for a measurement year.

Seven measures share one shape: an eligible population built from
:func:`measure_eligibility` (age at year end, whole months enrolled) and code
set evidence, and a numerator closing the member's gap.  Each returns one row
per eligible member with ``member_id, measure, year, in_numerator, open_gap``
(plus ``pdc`` or ``latest_value`` where the measure defines one).  Evidence and
exclusions are semi and anti joins on member_id, so no step multiplies
members.  Code sets are small rule tables, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerlens.functions.columns import ndc_key, year_end, year_start
from payerlens.operators.codes import coded_claims, dated_evidence, evidence_from, ndc_groups
from payerlens.operators.coverage import covered_by_month, covered_days
from payerlens.operators.joins import one_row_per_key
from payerlens.operators.ranking import balanced_row_number
from payerlens.plans.enrollment import measure_eligibility
from payerlens.session import materialize

MEASURE_CODES = ("COL", "EED", "HBD", "MAD", "MAH", "BCS", "SPC")

# Four-star targets of the seven measures; HBD (poor control) is lower-is-better.
TARGETS = {"COL": 0.72, "EED": 0.79, "HBD": 0.21, "MAD": 0.87, "MAH": 0.87, "BCS": 0.78, "SPC": 0.88}
LOWER_IS_BETTER = frozenset({"HBD"})


def _result(df: DataFrame, code: str, year: int, numerator: Column, extra: list[Column] = ()) -> DataFrame:
    return df.select(
        "member_id",
        F.lit(code).alias("measure"),
        F.lit(year).cast("int").alias("year"),
        *extra,
        numerator.alias("in_numerator"),
        (~numerator if code not in LOWER_IS_BETTER else numerator).alias("open_gap"),
    )


def _has(df: DataFrame, members_with: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the member appears in ``members_with`` (member_id only)."""
    marks = members_with.select("member_id").distinct().withColumn(flag, F.lit(True))
    return df.join(marks, "member_id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# Claim-field code sets the seven measures read as evidence or exclusions.
EVIDENCE_SETS = (
    "colorectal_cancer",
    "colectomy",
    "colonoscopy",
    "sigmoidoscopy",
    "ct_colonography",
    "stool_dna",
    "fobt_fit",
    "diabetes",
    "eye_exam",
    "hypertension",
    "bilateral_mastectomy",
    "mammogram",
    "vascular_disease",
)


# Code sets whose claims close a gap, inside their lookback.
CLOSING_SETS = {
    "COL": ["colonoscopy", "sigmoidoscopy", "ct_colonography", "stool_dna", "fobt_fit"],
    "BCS": ["mammogram"],
    "EED": ["eye_exam"],
}
# Drug groups whose fills count toward a measure.
FILL_GROUPS = {"MAD": "oral_diabetes_drug", "MAH": "ace_arb", "SPC": "statin"}
HIGHEST_CONTROLLED_HBA1C = 9.0


class MeasureInputs:
    """Inputs the seven measures share for one year, each built once on first use.

    Eligibility, coded claim evidence and days-covered results are each
    computed once and checkpointed to the shared checkpoint folder; every
    measure then reads the checkpointed copy.
    """

    def __init__(self, members, medical_claims, pharmacy_claims, providers, labs, code_sets, year: int):
        self.members = members
        self.medical_claims = medical_claims
        self.pharmacy_claims = pharmacy_claims
        self.providers = providers
        self.labs = labs
        self.code_sets = code_sets
        self.year = year
        self._cache: dict[str, DataFrame] = {}

    def _get(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def eligibility(self) -> DataFrame:
        return self._get("elig", lambda: materialize(measure_eligibility(self.members, self.year)))

    @property
    def coded(self) -> DataFrame:
        return self._get(
            "coded", lambda: materialize(coded_claims(self.medical_claims, self.code_sets, list(EVIDENCE_SETS), self.year))
        )

    @property
    def pdc(self) -> DataFrame:
        return self._get(
            "pdc",
            lambda: materialize(member_pdc(self.pharmacy_claims, self.code_sets, self.year, ["oral_diabetes_drug", "ace_arb"])),
        )

    def evidence(self, names: list[str], lookback: int | None = None) -> DataFrame:
        return evidence_from(self.coded, names, self.year, lookback)


def _inputs(inputs, members, medical_claims, pharmacy_claims, providers, labs, code_sets, year) -> MeasureInputs:
    return inputs if inputs is not None else MeasureInputs(members, medical_claims, pharmacy_claims, providers, labs, code_sets, year)


def colorectal_screening(
    members: DataFrame, medical_claims: DataFrame, code_sets: DataFrame, year: int, inputs: MeasureInputs | None = None
) -> DataFrame:
    """COL: ages 45-75, enrolled all year, no colorectal cancer or colectomy; any screening inside its lookback."""
    inp = _inputs(inputs, members, medical_claims, None, None, None, code_sets, year)
    elig = inp.eligibility.where(F.col("age").between(45, 75) & (F.col("months_enrolled") == 12))
    elig = elig.join(inp.evidence(["colorectal_cancer", "colectomy"], lookback=99), "member_id", "left_anti")
    screens = inp.evidence(CLOSING_SETS["COL"])
    return _result(_has(elig, screens, "_hit"), "COL", year, F.col("_hit"))


def eye_doctor_visits(medical_claims: DataFrame, providers: DataFrame) -> DataFrame:
    """(member_id, service_date) of approved claims from ophthalmologists."""
    eye_doctors = providers.where(F.col("specialty") == "Ophthalmology").select("provider_id").distinct()
    approved = medical_claims.where(F.col("claim_status") == "Approved")
    return approved.join(eye_doctors, "provider_id", "left_semi").select("member_id", "service_date")


def hba1c_results(labs: DataFrame) -> DataFrame:
    """HbA1c results with a value and a date."""
    return labs.where((F.upper(F.trim("test")) == "HBA1C") & F.col("result_value").isNotNull() & F.col("result_date").isNotNull())


def diabetes_eye_exam(
    members: DataFrame,
    medical_claims: DataFrame,
    providers: DataFrame,
    code_sets: DataFrame,
    year: int,
    inputs: MeasureInputs | None = None,
) -> DataFrame:
    """EED: diabetes evidence in the year, ages 18-75, 11+ months enrolled; an ophthalmology or eye-exam claim."""
    inp = _inputs(inputs, members, medical_claims, None, providers, None, code_sets, year)
    elig = (
        inp.eligibility.where(F.col("age").between(18, 75) & (F.col("months_enrolled") >= 11))
        .join(inp.evidence(["diabetes"], lookback=0), "member_id", "left_semi")
    )
    by_specialty = eye_doctor_visits(inp.medical_claims, inp.providers).where(F.col("service_date").between(year_start(year), year_end(year)))
    by_specialty = by_specialty.select("member_id")
    by_code = inp.evidence(CLOSING_SETS["EED"], lookback=0)
    return _result(_has(elig, by_specialty.unionByName(by_code), "_hit"), "EED", year, F.col("_hit"))


def hba1c_poor_control(
    members: DataFrame,
    medical_claims: DataFrame,
    labs: DataFrame,
    code_sets: DataFrame,
    year: int,
    inputs: MeasureInputs | None = None,
) -> DataFrame:
    """HBD: diabetic members aged 18-75 with an HbA1c result in the year; poor control when the latest exceeds 9.0."""
    inp = _inputs(inputs, members, medical_claims, None, None, labs, code_sets, year)
    results = hba1c_results(inp.labs).where(F.col("result_date").between(year_start(year), year_end(year)))
    latest = results.groupBy("member_id").agg(
        F.max(F.struct("result_date", "lab_id", "result_value")).getField("result_value").alias("latest_value")
    )
    elig = (
        inp.eligibility.where(F.col("age").between(18, 75))
        .join(inp.evidence(["diabetes"], lookback=0), "member_id", "left_semi")
        .join(latest, "member_id", "inner")
    )
    return _result(elig, "HBD", year, F.col("latest_value") > F.lit(HIGHEST_CONTROLLED_HBA1C).cast("decimal(5,1)"), [F.col("latest_value")])


def member_pdc(pharmacy_claims: DataFrame, code_sets: DataFrame, year: int, groups: list[str] | None = None) -> DataFrame:
    """Proportion of days covered in ``year`` per member and drug group, early refills carried forward.

    A fill is a distinct (rx_id, member_id, fill_date, days_supply) dated in
    the year with a member and a positive supply, whose dash-free NDC is in a
    drug group.  ``adherent`` compares ``5 * covered_days >= 4 * days_in_year``
    in integers.
    """
    cov = covered_days(group_fills(pharmacy_claims, code_sets, year, groups), ["member_id", "drug_group"], year)
    return cov.select(
        "member_id",
        "drug_group",
        F.lit(year).cast("int").alias("year"),
        F.col("fills").cast("bigint"),
        "covered_days",
        (F.col("covered_days") / F.col("days_in_year")).cast("double").alias("pdc"),
        (5 * F.col("covered_days") >= 4 * F.col("days_in_year")).alias("adherent"),
        "days_in_year",
    )


def group_fills(pharmacy_claims: DataFrame, code_sets: DataFrame, year: int, groups: list[str] | None = None) -> DataFrame:
    """The distinct fills of ``year`` that count toward days covered, with their ``drug_group``."""
    return (
        pharmacy_claims.where(
            F.col("fill_date").between(year_start(year), year_end(year))
            & F.col("member_id").isNotNull()
            & (F.col("days_supply") > 0)
        )
        .select("rx_id", "member_id", "fill_date", "days_supply", ndc_key("ndc_code").alias("_ndc"))
        .join(ndc_groups(code_sets, groups), "_ndc")
        .select("rx_id", "member_id", "fill_date", "days_supply", "drug_group")
        .distinct()
    )


def _adherence(elig: DataFrame, pdc: DataFrame, group: str, code: str, year: int) -> DataFrame:
    rows = elig.join(pdc.where((F.col("drug_group") == group) & (F.col("fills") >= 2)), "member_id", "inner")
    return _result(rows, code, year, F.col("adherent"), [F.col("pdc"), F.col("covered_days"), F.col("days_in_year")])


def diabetes_adherence(
    members: DataFrame, pharmacy_claims: DataFrame, code_sets: DataFrame, year: int, inputs: MeasureInputs | None = None
) -> DataFrame:
    """MAD: ages 18-75 with two or more oral diabetes fills; adherent at a PDC of 0.80.

    Carries ``covered_days`` and ``days_in_year`` for the outreach report.
    """
    inp = _inputs(inputs, members, None, pharmacy_claims, None, None, code_sets, year)
    elig = inp.eligibility.where(F.col("age").between(18, 75)).select("member_id")
    return _adherence(elig, inp.pdc, "oral_diabetes_drug", "MAD", year)


def hypertension_adherence(
    members: DataFrame,
    medical_claims: DataFrame,
    pharmacy_claims: DataFrame,
    code_sets: DataFrame,
    year: int,
    inputs: MeasureInputs | None = None,
) -> DataFrame:
    """MAH: ages 18-85 with hypertension evidence and two or more ACE inhibitor or ARB fills; adherent at 0.80."""
    inp = _inputs(inputs, members, medical_claims, pharmacy_claims, None, None, code_sets, year)
    elig = (
        inp.eligibility.where(F.col("age").between(18, 85))
        .join(inp.evidence(["hypertension"], lookback=0), "member_id", "left_semi")
        .select("member_id")
    )
    return _adherence(elig, inp.pdc, "ace_arb", "MAH", year)


def breast_screening(
    members: DataFrame, medical_claims: DataFrame, code_sets: DataFrame, year: int, inputs: MeasureInputs | None = None
) -> DataFrame:
    """BCS: women 50-74 enrolled all year without bilateral mastectomy; a mammogram in the two-year lookback."""
    inp = _inputs(inputs, members, medical_claims, None, None, None, code_sets, year)
    elig = inp.eligibility.where(
        (F.col("gender") == "F") & F.col("age").between(50, 74) & (F.col("months_enrolled") == 12)
    )
    elig = elig.join(inp.evidence(["bilateral_mastectomy"], lookback=99), "member_id", "left_anti")
    return _result(_has(elig, inp.evidence(CLOSING_SETS["BCS"]), "_hit"), "BCS", year, F.col("_hit"))


def statin_use(
    members: DataFrame,
    medical_claims: DataFrame,
    pharmacy_claims: DataFrame,
    code_sets: DataFrame,
    year: int,
    inputs: MeasureInputs | None = None,
) -> DataFrame:
    """SPC: cardiovascular disease evidence in the year, ages 21-75, enrolled all year; a statin fill in the year."""
    inp = _inputs(inputs, members, medical_claims, pharmacy_claims, None, None, code_sets, year)
    elig = (
        inp.eligibility.where(F.col("age").between(21, 75) & (F.col("months_enrolled") == 12))
        .join(inp.evidence(["vascular_disease"], lookback=0), "member_id", "left_semi")
    )
    statin_fills = (
        inp.pharmacy_claims.where(F.col("fill_date").between(year_start(year), year_end(year)))
        .select("member_id", ndc_key("ndc_code").alias("_ndc"))
        .join(ndc_groups(inp.code_sets, ["statin"]), "_ndc", "left_semi")
    )
    return _result(_has(elig, statin_fills, "_hit"), "SPC", year, F.col("_hit"))


RESULT_COLUMNS = ["member_id", "measure", "year", "in_numerator", "open_gap", "pdc", "latest_value"]


def all_measures(
    members: DataFrame,
    medical_claims: DataFrame,
    pharmacy_claims: DataFrame,
    providers: DataFrame,
    labs: DataFrame,
    code_sets: DataFrame,
    year: int,
    inputs: MeasureInputs | None = None,
) -> DataFrame:
    """Per-member results of the seven measures in one table (``RESULT_COLUMNS``)."""
    inp = _inputs(inputs, members, medical_claims, pharmacy_claims, providers, labs, code_sets, year)
    parts = [
        colorectal_screening(members, medical_claims, code_sets, year, inp),
        diabetes_eye_exam(members, medical_claims, providers, code_sets, year, inp),
        hba1c_poor_control(members, medical_claims, labs, code_sets, year, inp),
        diabetes_adherence(members, pharmacy_claims, code_sets, year, inp),
        hypertension_adherence(members, medical_claims, pharmacy_claims, code_sets, year, inp),
        breast_screening(members, medical_claims, code_sets, year, inp),
        statin_use(members, medical_claims, pharmacy_claims, code_sets, year, inp),
    ]
    out = None
    for p in parts:
        cols = [
            F.col(c) if c in p.columns else F.lit(None).cast("double" if c == "pdc" else "decimal(5,1)").alias(c)
            for c in RESULT_COLUMNS
        ]
        p = p.select(*cols)
        out = p if out is None else out.unionByName(p)
    return out


def _target(measure: Column) -> Column:
    return F.element_at(F.create_map(*[x for k, v in TARGETS.items() for x in (F.lit(k), F.lit(v))]), measure)


def _meets(rate: Column, measure: Column) -> Column:
    target = _target(measure)
    return F.when(rate.isNull(), F.lit(None)).when(
        measure.isin(list(LOWER_IS_BETTER)), rate < target
    ).otherwise(rate >= target)


def measure_summary(results: DataFrame) -> DataFrame:
    """Per measure and year: eligible rows, numerator, rate, target and target attainment."""
    agg = results.groupBy("measure", "year").agg(
        F.count(F.lit(1)).alias("eligible"), F.count(F.when(F.col("in_numerator"), 1)).alias("numerator")
    )
    rate = F.try_divide(F.col("numerator").cast("double"), F.nullif(F.col("eligible"), F.lit(0)).cast("double"))
    return agg.select(
        "measure",
        F.col("year").cast("int"),
        F.col("eligible").cast("bigint"),
        F.col("numerator").cast("bigint"),
        rate.alias("rate"),
        _target(F.col("measure")).alias("target"),
        _meets(rate, F.col("measure")).alias("meets_target"),
    )


def quality_scorecard(results: DataFrame, members: DataFrame) -> DataFrame:
    """Numerator, denominator, rate and four-star attainment per measure and plan.

    A member counts under every distinct plan_id among its members rows.
    """
    plans = members.select("member_id", "plan_id").distinct()
    rows = results.select("member_id", "measure", "in_numerator").join(plans, "member_id", "inner")
    agg = rows.groupBy("measure", "plan_id").agg(
        F.count_distinct("member_id").alias("eligible"),
        F.count_distinct(F.when(F.col("in_numerator"), F.col("member_id"))).alias("numerator"),
    )
    rate = (F.col("numerator") / F.col("eligible")).cast("double")
    return agg.select(
        "measure",
        "plan_id",
        F.col("eligible").cast("bigint"),
        F.col("numerator").cast("bigint"),
        rate.alias("rate"),
        _target(F.col("measure")).alias("target"),
        _meets(rate, F.col("measure")).alias("meets_target"),
    )


def care_gap_worklist(results: DataFrame, members: DataFrame) -> DataFrame:
    """Members with open gaps, their sorted gap codes, and a rank within their PCP (most gaps first).

    The set of codes per member holds at most seven values, so collecting it
    is bounded.
    """
    gaps = (
        results.where(F.col("open_gap"))
        .groupBy("member_id")
        .agg(F.sort_array(F.collect_set("measure")).alias("open_gaps"))
        .withColumn("gap_count", F.size("open_gaps").cast("int"))
    )
    pcp = one_row_per_key(members, "member_id", ["pcp"])
    listed = gaps.join(pcp, "member_id", "left").select("member_id", "pcp", "gap_count", "open_gaps")
    return rank_worklist(listed)


MEMBER_BLOCK_PREFIX = 9


def rank_worklist(worklist: DataFrame) -> DataFrame:
    """Add ``rank_in_pcp``: members numbered within each PCP by gap count (most first), then member id.

    A PCP panel (and the group of members without a PCP) can be large, so the
    numbering runs per chunk of (gap count, member-id block) and the chunk
    sizes are added up, instead of numbering a whole panel in one task.
    """
    order = [F.col("gap_count").desc(), F.col("member_id").asc()]
    # Chunks of a panel: gap count (most first), then blocks of member ids sharing all but their last three characters.
    bucket = [F.lit(0) - F.col("gap_count"), F.substring("member_id", 1, MEMBER_BLOCK_PREFIX)]
    ranked = balanced_row_number(worklist, ["pcp"], order, "rank_in_pcp", bucket)
    return ranked.select("member_id", "pcp", "gap_count", "open_gaps", "rank_in_pcp")


def adherence_outreach(adherence_results: DataFrame) -> DataFrame:
    """Members with 0.60 <= PDC < 0.80 in MAD or MAH and the extra covered days that would make them adherent."""
    cov, n = F.col("covered_days"), F.col("days_in_year")
    near = adherence_results.where((5 * cov >= 3 * n) & (5 * cov < 4 * n))
    return near.select(
        "member_id",
        "measure",
        cov.cast("int").alias("covered_days"),
        "pdc",
        (F.floor((4 * n + 4) / 5) - cov).cast("int").alias("days_to_adherent"),
    )


def age_band(age: Column) -> Column:
    return (
        F.when(age < 18, "<18")
        .when(age < 45, "18-44")
        .when(age < 65, "45-64")
        .when(age < 75, "65-74")
        .when(age >= 75, "75+")
    )


def gap_closure_by_cohort(results: DataFrame, members: DataFrame, year: int) -> DataFrame:
    """Closure rates per measure overall, by age band and by chronic condition.

    A member whose rows carry several conditions counts under each; 'None'
    and NULL are separate conditions.
    """
    base = results.select("member_id", "measure", (~F.col("open_gap")).alias("closed"))
    ages = measure_eligibility(members, year).select("member_id", age_band(F.col("age")).alias("age_band"))
    conditions = members.select("member_id", "chronic_condition").distinct()

    def summarise(df: DataFrame, cohort: str, band: Column, condition: Column, keys: list[str]) -> DataFrame:
        agg = df.groupBy("measure", *keys).agg(
            F.count_distinct("member_id").alias("eligible"),
            F.count_distinct(F.when(F.col("closed"), F.col("member_id"))).alias("closed"),
        )
        return agg.select(
            "measure",
            F.lit(cohort).alias("cohort"),
            band.alias("age_band"),
            condition.alias("chronic_condition"),
            F.col("eligible").cast("bigint"),
            F.col("closed").cast("bigint"),
            (F.col("closed") / F.col("eligible")).cast("double").alias("closure_rate"),
        )

    null = F.lit(None).cast("string")
    overall = summarise(base, "all", null, null, [])
    by_age = summarise(base.join(ages, "member_id", "left"), "age_band", F.col("age_band"), null, ["age_band"])
    by_condition = summarise(
        base.join(conditions, "member_id", "left"), "condition", null, F.col("chronic_condition"), ["chronic_condition"]
    )
    return overall.unionByName(by_age).unionByName(by_condition)


def _closing_months(inp: MeasureInputs) -> DataFrame:
    """(member_id, measure, month): the month of the year in which a member's gap closes, January for earlier evidence.

    Poor HbA1c control is not among them, as such a gap can open again.
    """
    year = inp.year
    closed = [dated_evidence(inp.coded, CLOSING_SETS[m], year).withColumn("measure", F.lit(m)) for m in ("COL", "BCS")]
    eye = dated_evidence(inp.coded, CLOSING_SETS["EED"], year, lookback=0).unionByName(eye_doctor_visits(inp.medical_claims, inp.providers))
    closed.append(eye.where(F.col("service_date").between(year_start(year), year_end(year))).withColumn("measure", F.lit("EED")))
    statins = inp.pharmacy_claims.where(F.col("fill_date").between(year_start(year), year_end(year))).withColumn("_ndc", ndc_key("ndc_code"))
    statins = statins.join(ndc_groups(inp.code_sets, [FILL_GROUPS["SPC"]]), "_ndc", "left_semi")
    closed.append(statins.select("member_id", F.col("fill_date").alias("service_date"), F.lit("SPC").alias("measure")))
    dated = closed[0]
    for c in closed[1:]:
        dated = dated.unionByName(c)
    month = F.when(F.col("service_date") < year_start(year), 1).otherwise(F.month("service_date"))
    dated = dated.groupBy("member_id", "measure").agg(F.min(month).alias("month"))

    # Later fills never change the days that earlier ones cover, so adherence is reached in one month and kept.
    adherence = {FILL_GROUPS[m]: m for m in ("MAD", "MAH")}
    fills = group_fills(inp.pharmacy_claims, inp.code_sets, year, list(adherence))
    by_month = covered_by_month(fills, ["member_id", "drug_group"], year)
    so_far = F.sum("covered_days").over(Window.partitionBy("member_id", "drug_group").orderBy("fill_month"))
    reached = by_month.withColumn("_covered", so_far).where(5 * F.col("_covered") >= 4 * F.col("days_in_year"))
    measure = F.when(F.col("drug_group") == FILL_GROUPS["MAD"], "MAD").otherwise("MAH")
    return dated.unionByName(reached.groupBy("member_id", measure.alias("measure")).agg(F.min("fill_month").alias("month")))


def _control_changes(inp: MeasureInputs, eligible: DataFrame) -> DataFrame:
    """(measure, month, change): how many members enter or leave poor HbA1c control in each month."""
    year = inp.year
    results = hba1c_results(inp.labs).where(F.col("result_date").between(year_start(year), year_end(year)))
    latest = results.groupBy("member_id", F.month("result_date").alias("month")).agg(
        F.max(F.struct("result_date", "lab_id", "result_value"))["result_value"].alias("value")
    )
    poor = (F.col("value") > F.lit(HIGHEST_CONTROLLED_HBA1C).cast("decimal(5,1)")).cast("int")
    before = F.lag("poor", 1, 0).over(Window.partitionBy("member_id").orderBy("month"))
    known = latest.join(eligible.where(F.col("measure") == "HBD").select("member_id"), "member_id", "left_semi").withColumn("poor", poor)
    return known.select(F.lit("HBD").alias("measure"), "month", (F.col("poor") - before).alias("change"))


def gap_trend_by_month(
    members: DataFrame,
    medical_claims: DataFrame,
    pharmacy_claims: DataFrame,
    providers: DataFrame,
    labs: DataFrame,
    code_sets: DataFrame,
    year: int,
) -> DataFrame:
    """Eligible members and open gaps per measure at each of the twelve month ends of ``year``.

    The measures run once.  Each gap closes in one month, so a running sum over the
    months gives the open gaps, instead of a run of the measures for every month.  Poor HbA1c
    control can come and go; there the changes of each member's latest result are summed.
    """
    inp = MeasureInputs(members, medical_claims, pharmacy_claims, providers, labs, code_sets, year)
    results = materialize(all_measures(members, medical_claims, pharmacy_claims, providers, labs, code_sets, year, inp).select("member_id", "measure"))
    closings = results.join(_closing_months(inp), ["member_id", "measure"]).select("measure", "month", F.lit(-1).alias("change"))
    changes = closings.unionByName(_control_changes(inp, results)).groupBy("measure", "month").agg(F.sum("change").alias("change"))
    eligible = results.groupBy("measure").agg(F.count(F.lit(1)).alias("eligible"))
    months = members.sparkSession.createDataFrame([(m, k) for m in MEASURE_CODES for k in range(1, 13)], "measure string, month int")
    filled = months.join(eligible, "measure", "left").join(changes, ["measure", "month"], "left").fillna(0, ["eligible", "change"])
    at_first = F.when(F.col("measure").isin(list(LOWER_IS_BETTER)), 0).otherwise(F.col("eligible"))
    so_far = F.sum("change").over(Window.partitionBy("measure").orderBy("month"))
    return filled.select(
        "measure", F.last_day(F.make_date(F.lit(year), "month", F.lit(1))).alias("month_end"), "eligible", (at_first + so_far).cast("bigint").alias("open_gaps")
    )


def star_bands(scorecard: DataFrame) -> DataFrame:
    """Star band of each plan's measure rate by percentile among the plans present.

    rank = 1 + plans strictly worse; percentile = (rank - 1) / (n - 1), 1.0
    for a single plan; 5 stars from the 90th percentile, 4 from the 75th.
    The window is per measure over plan rows, a table bounded by the number of plans.
    """
    rows = scorecard.where(F.col("plan_id").isNotNull())
    better_high = Window.partitionBy("measure").orderBy(F.col("rate").asc())
    better_low = Window.partitionBy("measure").orderBy(F.col("rate").desc())
    rank = F.when(F.col("measure").isin(list(LOWER_IS_BETTER)), F.rank().over(better_low)).otherwise(F.rank().over(better_high))
    n = F.count(F.lit(1)).over(Window.partitionBy("measure"))
    pct = F.when(n == 1, F.lit(1.0)).otherwise((rank - 1).cast("double") / (n - 1))
    staged = rows.withColumn("percentile", pct)
    band = F.when(F.col("percentile") >= 0.90, 5).when(F.col("percentile") >= 0.75, 4)
    return staged.select("measure", "plan_id", "rate", "percentile", band.cast("int").alias("band"))


def run_and_store(
    spark,
    members: DataFrame,
    medical_claims: DataFrame,
    pharmacy_claims: DataFrame,
    providers: DataFrame,
    labs: DataFrame,
    code_sets: DataFrame,
    year: int,
    target: str,
) -> DataFrame:
    """Evaluate the seven measures for ``year`` and store them under ``target``.

    Per-member results go to ``<target>/results/year=<year>``; a rerun of the
    same year replaces that folder, also when no member is eligible any more.
    The plan scorecard goes to ``<target>/scorecard`` the same way.  The per-measure summary is
    computed from the stored results, so the measures are evaluated once and
    the stored table cuts the lineage.
    """
    results = all_measures(members, medical_claims, pharmacy_claims, providers, labs, code_sets, year)
    results = results.drop("year")
    results_path = f"{target}/results/year={year}"
    results.write.mode("overwrite").parquet(results_path)
    stored = spark.read.schema(results.schema).parquet(results_path).withColumn("year", F.lit(year).cast("int"))
    quality_scorecard(stored, members).drop("year").write.mode("overwrite").parquet(f"{target}/scorecard/year={year}")
    summary = measure_summary(stored)
    codes = spark.createDataFrame([(c,) for c in MEASURE_CODES], "measure string")
    filled = codes.join(summary, "measure", "left").select(
        "measure",
        F.lit(year).cast("int").alias("year"),
        F.coalesce("eligible", F.lit(0)).cast("bigint").alias("eligible"),
        F.coalesce("numerator", F.lit(0)).cast("bigint").alias("numerator"),
        "rate",
        _target(F.col("measure")).alias("target"),
        "meets_target",
    )
    return filled
