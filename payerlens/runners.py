"""Runnable jobs: each takes a session and the folder holding the stored tables.

These are the entry points a scheduler or notebook calls.  Each reads the
tables it needs from ``base`` (one Parquet dataset per table, named after the
table), passes them to the DataFrame function that does the work and returns
the result DataFrame without collecting it.  Jobs that store tables write under
:func:`payerlens.session.output_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payerlens.plans import answers, benefits, cost_cube, drug_review, enrollment, formulary, generation, loading, model, outreach, profile, quality, refresh, reports, search, statement, weight
from payerlens.sources.csv_feed import accepted_rows, rejected_lines
from payerlens.session import output_dir
from payerlens.sources.tables import PAYER_TABLES, Tables

# Parameters of the stored runs: the trailing-year reports look back from
# ``AS_OF`` and the quality measures use measurement year ``YEAR``.
AS_OF = "2025-12-31"
YEAR = 2024


def top_conditions_by_cost(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.top_conditions_by_cost(t.members, t.medical_claims)


def pharmacy_spend_by_drug_class(spark: SparkSession, base: str) -> DataFrame:
    return reports.pharmacy_spend_by_drug_class(Tables(spark, base).pharmacy_claims)


def members_without_preventive_visit(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.members_without_preventive_visit(t.members, t.medical_claims, AS_OF)


def provider_avg_cost_by_specialty_in_network(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.provider_avg_cost_by_specialty_in_network(t.providers, t.medical_claims)


def provider_efficiency(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.provider_efficiency(t.providers, t.medical_claims)


def monthly_pharmacy_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_pharmacy_trend(Tables(spark, base).pharmacy_claims, AS_OF)


def monthly_medical_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_medical_trend(Tables(spark, base).medical_claims, AS_OF)


def diabetes_members_top_pharmacy_spend(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.diabetes_members_top_pharmacy_spend(t.members, t.pharmacy_claims)


def top_providers_by_claim_volume(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_providers_by_claim_volume(Tables(spark, base).medical_claims)


def paid_quantiles_by_drug_class(spark: SparkSession, base: str) -> DataFrame:
    return reports.paid_quantiles_by_drug_class(Tables(spark, base).pharmacy_claims)


def monthly_utilizers_approx(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_utilizers_approx(Tables(spark, base).medical_claims)


def row_count_audit(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.row_count_audit(t.members, t.medical_claims, t.pharmacy_claims, t.providers)


def measure_totals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return model.measure_totals(t.members, t.medical_claims, t.pharmacy_claims, t.providers)


def cost_by_plan_type(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return model.cost_by_plan_type(t.members, t.medical_claims, t.pharmacy_claims)


def member_360(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return model.member_360(t.members, t.medical_claims, t.pharmacy_claims)


def claim_detail_view(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return model.claim_detail_view(t.medical_claims, t.members, t.providers)


def fill_detail_view(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return model.fill_detail_view(t.pharmacy_claims, t.members, t.providers, t.formulary)


def members_without_claims(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return model.members_without_claims(t.members, t.medical_claims, t.pharmacy_claims)


def active_member_roster(spark: SparkSession, base: str) -> DataFrame:
    return model.active_member_roster(Tables(spark, base).members)


def key_violations(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return model.key_violations(t.members, t.providers, t.medical_claims, t.pharmacy_claims)


def metric_query(spark: SparkSession, base: str) -> DataFrame:
    """Medical cost next to pharmacy spend and members by plan type and chronic condition."""
    t = Tables(spark, base)
    tables = {"members": t.members, "medical_claims": t.medical_claims, "pharmacy_claims": t.pharmacy_claims, "providers": t.providers}
    return model.metric_query(
        tables,
        ["member_count", "total_paid_amount", "claim_count", "avg_paid_per_claim", "total_pharmacy_spend", "rx_count"],
        ["plan_type", "chronic_condition"],
        order=[("total_paid_amount", True), ("plan_type", False), ("chronic_condition", False)],
    )


def measure_eligibility(spark: SparkSession, base: str) -> DataFrame:
    return enrollment.measure_eligibility(Tables(spark, base).members, YEAR)


def claims_outside_enrollment(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return enrollment.claims_outside_enrollment(t.members, t.medical_claims, t.pharmacy_claims)


def plan_pmpm_cost(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return enrollment.plan_pmpm_cost(t.members, t.medical_claims, t.pharmacy_claims)


def _results(t: Tables) -> DataFrame:
    return quality.all_measures(t.members, t.medical_claims, t.pharmacy_claims, t.providers, t.labs, t.code_sets, YEAR)


def member_pdc(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.member_pdc(t.pharmacy_claims, t.code_sets, YEAR).drop("days_in_year")


def colorectal_screening(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.colorectal_screening(t.members, t.medical_claims, t.code_sets, YEAR)


def diabetes_eye_exam(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.diabetes_eye_exam(t.members, t.medical_claims, t.providers, t.code_sets, YEAR)


def hba1c_poor_control(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.hba1c_poor_control(t.members, t.medical_claims, t.labs, t.code_sets, YEAR)


def diabetes_adherence(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    out = quality.diabetes_adherence(t.members, t.pharmacy_claims, t.code_sets, YEAR)
    return out.select("member_id", "measure", "year", "pdc", "in_numerator", "open_gap")


def hypertension_adherence(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    out = quality.hypertension_adherence(t.members, t.medical_claims, t.pharmacy_claims, t.code_sets, YEAR)
    return out.select("member_id", "measure", "year", "pdc", "in_numerator", "open_gap")


def breast_screening(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.breast_screening(t.members, t.medical_claims, t.code_sets, YEAR)


def statin_use(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.statin_use(t.members, t.medical_claims, t.pharmacy_claims, t.code_sets, YEAR)


def quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.quality_scorecard(_results(t), t.members)


def care_gap_worklist(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.care_gap_worklist(_results(t), t.members)


def adherence_outreach(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    inp = quality.MeasureInputs(t.members, t.medical_claims, t.pharmacy_claims, t.providers, t.labs, t.code_sets, YEAR)
    mad = quality.diabetes_adherence(t.members, t.pharmacy_claims, t.code_sets, YEAR, inp)
    mah = quality.hypertension_adherence(t.members, t.medical_claims, t.pharmacy_claims, t.code_sets, YEAR, inp)
    return quality.adherence_outreach(mad.unionByName(mah))


def gap_closure_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.gap_closure_by_cohort(_results(t), t.members, YEAR)


def star_bands(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.star_bands(quality.quality_scorecard(_results(t), t.members))


def outreach_risk_score(spark: SparkSession, base: str) -> DataFrame:
    """Members with open gaps in the year, scored by closure rates learned from the year before."""
    t = Tables(spark, base)
    prior = quality.all_measures(t.members, t.medical_claims, t.pharmacy_claims, t.providers, t.labs, t.code_sets, YEAR - 1)
    return outreach.outreach_risk_score(prior, _results(t), t.members, t.medical_claims, YEAR)


def quality_measure_run(spark: SparkSession, base: str) -> DataFrame:
    """Run the seven measures for the year, store per-member results and the plan scorecard, report per measure."""
    t = Tables(spark, base)
    return quality.run_and_store(spark, t.members, t.medical_claims, t.pharmacy_claims, t.providers, t.labs, t.code_sets, YEAR,
                                 f"{output_dir(spark)}/quality")


def pharmacy_cost_share(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return formulary.pharmacy_cost_share(t.pharmacy_claims, t.formulary)


def prior_auth_flags(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return formulary.prior_auth_flags(t.pharmacy_claims, t.formulary, t.prior_auths)


def step_therapy_violations(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return formulary.step_therapy_violations(t.pharmacy_claims, t.formulary)


def channel_violations(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return formulary.channel_violations(t.pharmacy_claims, t.formulary)


def pharmacy_claim_audit(spark: SparkSession, base: str) -> DataFrame:
    """Audit every fill against the four pharmacy rules and store the audit table, replacing the previous run."""
    t = Tables(spark, base)
    audit = formulary.pharmacy_claim_audit(t.pharmacy_claims, t.formulary, t.prior_auths)
    return _store(spark, audit, "pharmacy_claim_audit")


def glp1_criteria(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return formulary.glp1_criteria(t.pharmacy_claims, t.medical_claims, t.labs, t.formulary, t.code_sets)


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` under the output folder, replacing the previous run, and read it back."""
    path = f"{output_dir(spark)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def medical_cost_share(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return benefits.medical_cost_share(t.medical_claims, t.providers, t.code_sets, t.benefit_schedule)


def out_of_pocket(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return benefits.out_of_pocket(t.medical_claims, t.providers, t.code_sets, t.benefit_schedule)


def therapy_visit_accumulator(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return benefits.therapy_visit_accumulator(t.medical_claims, t.providers, t.code_sets)


def preventive_frequency(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return benefits.preventive_frequency(t.medical_claims, t.members, t.code_sets)


def referral_and_auth_flags(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return benefits.referral_and_auth_flags(t.medical_claims, t.members, t.providers, t.code_sets)


def medical_claim_audit(spark: SparkSession, base: str) -> DataFrame:
    """Audit every claim line against the benefit rules and store the audit table, replacing the previous run."""
    t = Tables(spark, base)
    audit = benefits.medical_claim_audit(t.medical_claims, t.members, t.providers, t.code_sets, t.benefit_schedule)
    return _store(spark, audit, "medical_claim_audit")


def chunk_policy_documents(spark: SparkSession, base: str) -> DataFrame:
    return search.chunk_policy_documents(Tables(spark, base).policy_lines)


def index_policy_documents(spark: SparkSession, base: str) -> DataFrame:
    """Build the passage and posting tables of the policy documents and store both."""
    passages, postings = search.build_index(Tables(spark, base).policy_lines)
    _store(spark, passages, "policy_index/passages")
    return _store(spark, postings, "policy_index/postings")


def answer_policy_questions(spark: SparkSession, base: str) -> DataFrame:
    """Answer every question with its best policy passages and store the answers."""
    t = Tables(spark, base)
    passages, postings = search.build_index(t.policy_lines)
    passages = _store(spark, passages, "policy_answers/passages")
    postings = _store(spark, postings, "policy_answers/postings")
    return _store(spark, search.answer_questions(t.questions, passages, postings), "policy_answers/answers")


def tag_question_terms(spark: SparkSession, base: str) -> DataFrame:
    return search.tag_question_terms(Tables(spark, base).questions)


def _store_for(spark: SparkSession, job: str, base: str) -> str:
    """A store folder for ``job`` fed from ``base``; different sources never share a ledger."""
    import hashlib

    tag = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_dir(spark)}/{job}/{tag}"


def load_payer_csv(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw CSV extract lines into the typed tables and count their rows; files already loaded are skipped."""
    target = _store_for(spark, "payer_load", base)
    report = loading.load_feed(spark, Tables(spark, base).feed_lines, target)
    loading.store_row_counts(spark, target)
    return report


def csv_load_rejects(spark: SparkSession, base: str) -> DataFrame:
    return rejected_lines(Tables(spark, base).feed_lines)


def export_payer_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export the four payer tables as CSV, one folder per table, replacing earlier output."""
    t = Tables(spark, base)
    tables = {n: getattr(t, n) for n in ("members", "providers", "medical_claims", "pharmacy_claims")}
    return loading.export_csv(spark, tables, _store_for(spark, "payer_export", base))


def _payer_tables(t: Tables) -> dict[str, DataFrame]:
    return {n: getattr(t, n) for n in PAYER_TABLES}


def generate_payer_tables(spark: SparkSession, base: str) -> DataFrame:
    """Generate payer tables with twice the given members and providers, and compare their distributions with the given ones."""
    given = _payer_tables(Tables(spark, base))
    wanted = {n: 2 * given[n].select(key).distinct().count() for n, key in (("members", "member_id"), ("providers", "provider_id"))}
    generated = generation.generate(spark, given, wanted["members"], wanted["providers"], _store_for(spark, "generated", base))
    return generation.compare_distributions(given, generated)


def refresh_payer_tables(spark: SparkSession, base: str) -> DataFrame:
    """Merge the delivered extracts into the payer tables and publish what keeps every key and relationship."""
    t = Tables(spark, base)
    return refresh.refresh_payer_tables(spark, _payer_tables(t), accepted_rows(t.feed_lines), _store_for(spark, "payer_refresh", base))


def monthly_cost_cube(spark: SparkSession, base: str) -> DataFrame:
    """Medical cost of the year by month, condition and specialty, with every subtotal."""
    t = Tables(spark, base)
    return cost_cube.monthly_cost_cube(t.members, t.providers, t.medical_claims, f"{YEAR}-01-01", f"{YEAR}-12-31")


def gap_trend_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Open care gaps of the seven measures at each month end of the year."""
    t = Tables(spark, base)
    return quality.gap_trend_by_month(t.members, t.medical_claims, t.pharmacy_claims, t.providers, t.labs, t.code_sets, YEAR)


def outreach_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Outreach attempts by channel and measure, with responses and the care that followed within 90 days."""
    t = Tables(spark, base)
    return outreach.outreach_conversion(t.outreach_responses, t.medical_claims, t.pharmacy_claims, t.labs, t.providers, t.code_sets, days=90)


def glp1_weight_outcomes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return weight.glp1_weight_outcomes(t.pharmacy_claims, t.formulary, t.weights)


def answer_question_log(spark: SparkSession, base: str) -> DataFrame:
    """Answer every logged question from the payer tables or the policy documents."""
    t = Tables(spark, base)
    return answers.answer_question_log(t.questions, t.policy_lines, _payer_tables(t), AS_OF)


def maintenance_retail_cost(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return formulary.maintenance_retail_cost(t.pharmacy_claims, t.formulary)


def prior_auth_turnaround(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return formulary.prior_auth_turnaround(t.pharmacy_claims, t.formulary, t.prior_auths, t.auth_requests)


def pharmacy_adherence_by_class(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return formulary.pharmacy_adherence_by_class(t.pharmacy_claims, t.formulary, YEAR)


def therapy_persistence(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return drug_review.therapy_persistence(t.pharmacy_claims, t.formulary, AS_OF)


def formulary_tier_impact(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return drug_review.formulary_tier_impact(t.pharmacy_claims, t.formulary, YEAR)


def prior_auth_renewals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return drug_review.prior_auth_renewals(t.pharmacy_claims, t.formulary, t.prior_auths, AS_OF)


def dimension_sample_values(spark: SparkSession, base: str) -> DataFrame:
    return profile.dimension_sample_values(_payer_tables(Tables(spark, base)))


def member_cost_statement(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return statement.member_cost_statement(t.medical_claims, t.pharmacy_claims, t.providers, t.formulary, t.code_sets, t.benefit_schedule)
