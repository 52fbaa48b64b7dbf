import pytest
from pyspark.sql import functions as F

from payerlens import runners
from payerlens.plans import model, reference_sql
from payerlens.sources.tables import Tables
from tests.oracle import assert_same

MODEL_JOBS = [
    "measure_totals",
    "cost_by_plan_type",
    "member_360",
    "members_without_claims",
    "active_member_roster",
    "key_violations",
    "claim_detail_view",
    "fill_detail_view",
]


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_model_job_matches_sql(spark, sf001, name):
    df = getattr(runners, name)(spark, sf001)
    assert_same(df, sf001, reference_sql(name))


def _tables(spark, base):
    t = Tables(spark, base)
    return {n: getattr(t, n) for n in ("members", "medical_claims", "pharmacy_claims", "providers")}


def test_additive_measures_sum_to_totals(spark, sf001):
    tables = _tables(spark, sf001)
    totals = model.metric_query(tables, ["total_paid_amount", "total_pharmacy_spend"]).first()
    by_status = model.metric_query(tables, ["total_paid_amount"], ["claim_status"])
    assert by_status.agg(F.sum("total_paid_amount")).first()[0] == totals["total_paid_amount"]
    by_class = model.metric_query(tables, ["total_pharmacy_spend"], ["drug_class"])
    assert by_class.agg(F.sum("total_pharmacy_spend")).first()[0] == totals["total_pharmacy_spend"]


def test_member_count_sliced_by_claim_dimension_reproduces_top_conditions(spark, sf001):
    tables = _tables(spark, sf001)
    sliced = model.metric_query(
        tables, ["member_count", "claim_count"], ["chronic_condition"], filters={"claim_status": "Approved"}
    )
    direct = runners.top_conditions_by_cost(spark, sf001)
    expected = {r["chronic_condition"]: (r["member_count"], r["claim_count"]) for r in direct.collect()}
    got = {r["chronic_condition"]: (r["member_count"], r["claim_count"]) for r in sliced.collect()}
    for condition, counts in expected.items():
        assert got[condition] == counts


def test_pharmacy_measure_by_medical_dimension_is_rejected(spark, sf001):
    tables = _tables(spark, sf001)
    with pytest.raises(ValueError):
        model.metric_query(tables, ["total_pharmacy_spend"], ["service_type"])


def test_provider_benchmark_by_specialty_is_one_weight_per_provider_row(spark, sf001):
    tables = _tables(spark, sf001)
    out = model.metric_query(tables, ["avg_cost_benchmark", "provider_count", "claim_count"], ["specialty"])
    assert out.count() == tables["providers"].select("specialty").distinct().count()
