"""Outreach: how likely a member with open care gaps is to close one, and what followed past attempts.

Scores learn from the response that every member's record shows: a gap left open at the end of one year that the member
closed in the next.  The model is a table of smoothed closure rates, one per
cell of (measure, age band, chronic condition, plan type, open-gap count,
engaged), learned from last year's open gaps and this year's results.  Each
cell's rate is shrunk toward its measure's rate by ``prior_weight``
pseudo-gaps, so a sparse cell scores near its measure and an unseen cell
scores exactly at it; the measure's rate itself has one closed and one open
pseudo-gap added.  This year's open gaps take the rate of their cell.  A
member's ``score`` is the chance of closing at least one gap, treating the
gaps as independent.

Everything is a groupBy or a join: the rate table has one row per cell of a
few categorical features and is broadcast after a row-count check; member
features are reduced to one row per member before they join the gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlens.functions.columns import ndc_key
from payerlens.operators.asof import asof_next
from payerlens.operators.codes import match_codes, ndc_groups
from payerlens.operators.joins import bounded_broadcast, one_row_per_key
from payerlens.plans.quality import CLOSING_SETS, FILL_GROUPS, HIGHEST_CONTROLLED_HBA1C, age_band, eye_doctor_visits, hba1c_results
from payerlens.session import materialize

CELL = ["measure", "age_band", "chronic_condition", "plan_type", "gap_band", "engaged"]


def _gap_band(count: Column) -> Column:
    return F.when(count >= 3, "3+").otherwise(count.cast("string"))


def gap_features(results: DataFrame, members: DataFrame, medical_claims: DataFrame, year: int) -> DataFrame:
    """Open gaps of ``year`` (one row per member and measure) with the member's features in that year.

    ``engaged`` tells whether the member had any medical claim dated in the
    year; ``gap_band`` is the member's number of open gaps (1, 2 or 3+).
    Members without a members row keep NULL age band, condition and plan type.
    """
    gaps = results.where(F.col("open_gap") & F.col("member_id").isNotNull()).select("member_id", "measure").distinct()
    counts = gaps.groupBy("member_id").agg(F.count(F.lit(1)).alias("gap_count"))
    person = one_row_per_key(members, "member_id", ["dob", "chronic_condition", "plan_type", "pcp"])
    in_year = (F.col("service_date") >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (
        F.col("service_date") <= F.make_date(F.lit(year), F.lit(12), F.lit(31))
    )
    engaged = medical_claims.where(in_year).select("member_id").distinct().withColumn("engaged", F.lit(True))
    return (
        gaps.join(counts, "member_id", "inner")
        .join(person, "member_id", "left")
        .join(engaged, "member_id", "left")
        .select(
            "member_id",
            "measure",
            "pcp",
            age_band(F.lit(year) - F.year("dob")).alias("age_band"),
            "chronic_condition",
            "plan_type",
            F.col("gap_count").cast("int").alias("gap_count"),
            _gap_band(F.col("gap_count")).alias("gap_band"),
            F.coalesce("engaged", F.lit(False)).alias("engaged"),
        )
    )


def closure_rates(prior_gaps: DataFrame, next_results: DataFrame, prior_weight: float = 10.0) -> DataFrame:
    """Smoothed rate at which last year's open gaps were closed in the next year, per feature cell.

    ``prior_gaps`` comes from :func:`gap_features` of the earlier year and
    ``next_results`` holds the next year's measure results.  A gap counts only
    when its member is measured again for it: closed when the gap is no
    longer open, kept open otherwise.  Returns the cell columns with
    ``trained`` (gaps seen), ``closed`` and ``rate``, plus one row per measure
    with NULL cell features holding the measure's own rate.
    """
    outcome = (
        next_results.where(F.col("member_id").isNotNull())
        .groupBy("member_id", "measure")
        .agg(F.max(F.col("open_gap").cast("int")).alias("_still_open"))
    )
    labelled = prior_gaps.join(outcome, ["member_id", "measure"], "inner").select(
        *CELL, (1 - F.col("_still_open")).alias("_closed")
    )
    cells = labelled.groupBy(*CELL).agg(F.count(F.lit(1)).alias("trained"), F.sum("_closed").alias("closed"))
    per_measure = cells.groupBy("measure").agg(F.sum("trained").alias("_m_n"), F.sum("closed").alias("_m_c"))
    # The measure's own rate carries one closed and one open pseudo-gap, so no rate is exactly 0 or 1.
    base_rate = (F.col("_m_c") + 1) / (F.col("_m_n") + 2)
    w = F.lit(float(prior_weight))
    shrunk = cells.join(per_measure, "measure", "inner").select(
        *CELL,
        F.col("trained").cast("bigint").alias("trained"),
        F.col("closed").cast("bigint").alias("closed"),
        ((F.col("closed") + w * base_rate) / (F.col("trained") + w)).cast("double").alias("rate"),
    )
    measure_rows = per_measure.select(
        "measure",
        *[F.lit(None).cast("boolean" if c == "engaged" else "string").alias(c) for c in CELL[1:]],
        F.col("_m_n").cast("bigint").alias("trained"),
        F.col("_m_c").cast("bigint").alias("closed"),
        base_rate.cast("double").alias("rate"),
    )
    return shrunk.unionByName(measure_rows)


def score_gaps(current_gaps: DataFrame, rates: DataFrame) -> DataFrame:
    """Each current open gap with the closure rate of its cell, or of its measure for an unseen cell.

    Gaps of a measure that was never open last year get a NULL rate.
    """
    table = bounded_broadcast(rates)
    cell_rates = table.where(F.col("gap_band").isNotNull()).select(
        *[F.col(c).alias(f"_r_{c}") for c in CELL], F.col("rate").alias("_cell_rate")
    )
    measure_rates = table.where(F.col("gap_band").isNull()).select(
        F.col("measure").alias("_r_m"), F.col("rate").alias("_measure_rate")
    )
    on = F.lit(True)
    for c in CELL:
        on = on & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    joined = current_gaps.join(cell_rates, on, "left").join(measure_rates, F.col("measure") == F.col("_r_m"), "left")
    return joined.select(*current_gaps.columns, F.coalesce("_cell_rate", "_measure_rate").alias("rate"))


def outreach_risk_score(
    prior_results: DataFrame,
    current_results: DataFrame,
    members: DataFrame,
    medical_claims: DataFrame,
    year: int,
    prior_weight: float = 10.0,
) -> DataFrame:
    """Members with open gaps in ``year`` scored by their chance of closing at least one.

    ``prior_results`` are the measure results of ``year - 1`` and train the
    rates against ``current_results``; the open gaps of ``current_results`` are
    then scored.  Columns: member_id, pcp, gap_count, open_gaps (sorted
    measure codes), expected_closures (sum of gap rates) and score
    (1 minus the product of the gaps' chances of staying open).
    """
    # Both years' results are read more than once (gaps, gap counts, outcomes), and the rate
    # table by its size check and the scoring, so each is checkpointed and computed once.
    prior_results, current_results = materialize(prior_results), materialize(current_results)
    rates = materialize(
        closure_rates(gap_features(prior_results, members, medical_claims, year - 1), current_results, prior_weight)
    )
    scored = score_gaps(gap_features(current_results, members, medical_claims, year), rates)
    return scored.groupBy("member_id").agg(
        F.first("pcp").alias("pcp"),
        F.first("gap_count").alias("gap_count"),
        F.sort_array(F.collect_list("measure")).alias("open_gaps"),
        F.sum("rate").cast("double").alias("expected_closures"),
        (1 - F.product(1 - F.coalesce("rate", F.lit(0.0)))).cast("double").alias("score"),
    )


def closing_events(
    medical_claims: DataFrame, pharmacy_claims: DataFrame, labs: DataFrame, providers: DataFrame, code_sets: DataFrame
) -> DataFrame:
    """(member_id, measure, event_date) of all care that closes a gap of a quality measure, at any time."""
    approved = medical_claims.where(F.col("claim_status") == "Approved")
    measure_of = [(m, s) for m, sets in CLOSING_SETS.items() for s in sets]
    coded = match_codes(approved, code_sets, [s for _, s in measure_of], ["member_id", "service_date"])
    measure = F.element_at(F.create_map(*[F.lit(x) for m, s in measure_of for x in (s, m)]), F.col("code_set"))
    by_code = coded.select("member_id", measure.alias("measure"), F.col("service_date").alias("event_date"))
    eyes = eye_doctor_visits(medical_claims, providers).select("member_id", F.lit("EED").alias("measure"), F.col("service_date").alias("event_date"))
    controlled = hba1c_results(labs).where(F.col("result_value") <= F.lit(HIGHEST_CONTROLLED_HBA1C).cast("decimal(5,1)"))
    tests = controlled.select("member_id", F.lit("HBD").alias("measure"), F.col("result_date").alias("event_date"))
    fills = pharmacy_claims.withColumn("_ndc", ndc_key("ndc_code")).join(ndc_groups(code_sets, list(FILL_GROUPS.values())), "_ndc")
    measure = F.element_at(F.create_map(*[F.lit(x) for m, g in FILL_GROUPS.items() for x in (g, m)]), F.col("drug_group"))
    taken = fills.select("member_id", measure.alias("measure"), F.col("fill_date").alias("event_date"))
    return by_code.unionByName(eyes).unionByName(tests).unionByName(taken)


def outreach_conversion(
    outreach_responses: DataFrame,
    medical_claims: DataFrame,
    pharmacy_claims: DataFrame,
    labs: DataFrame,
    providers: DataFrame,
    code_sets: DataFrame,
    days: int,
) -> DataFrame:
    """Attempts per channel and measure, with those answered, those followed by the care they asked for, and both.

    An attempt is followed if care that closes a gap of its measure is dated 1 to
    ``days`` days later.  Only the first such event matters, so each attempt looks up
    one date instead of meeting all events of its member.  One event may follow several attempts.
    """
    attempts = outreach_responses.dropDuplicates(["attempt_id"]).select(
        F.lower(F.trim("channel")).alias("channel"), "measure", "member_id", "attempted_on", "responded"
    )
    events = closing_events(medical_claims, pharmacy_claims, labs, providers, code_sets)
    next_care = asof_next(attempts, events, ["member_id", "measure"], "attempted_on", "event_date", "next_on")
    judged = attempts.join(next_care, ["member_id", "measure", "attempted_on"], "left")
    followed = F.coalesce(F.datediff("next_on", "attempted_on") <= days, F.lit(False))
    answered = F.coalesce(F.col("responded") == 1, F.lit(False))
    count = lambda condition: F.count(F.when(condition, 1))
    return judged.groupBy("channel", "measure").agg(
        F.count(F.lit(1)).alias("attempts"),
        count(answered).alias("responses"),
        count(followed).alias("followed"),
        count(answered & followed).alias("followed_responses"),
    )
