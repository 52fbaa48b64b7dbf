import datetime as dt
import re

import pytest

from payerlens import runners
from payerlens.plans import enrollment, reference_sql
from payerlens.sources.tables import payer_schema
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["measure_eligibility", "claims_outside_enrollment", "plan_pmpm_cost"])
def test_enrollment_job_matches_sql(spark, sf001, name):
    df = getattr(runners, name)(spark, sf001)
    assert_same(df, sf001, reference_sql(name))


def _member(mid, start, end, plan="PLN001", dob=dt.date(1970, 6, 1)):
    return (mid, "A B", dob, "F", plan, "Plan", "HMO", None, "None", False, start, end)


def test_months_enrolled_boundaries(spark):
    d = dt.date
    rows = [
        _member("M10", d(2024, 3, 1), None),
        _member("M11", d(2024, 1, 15), d(2024, 12, 31)),
        _member("M12", d(2023, 5, 1), d(2024, 12, 30)),
        _member("M00", d(2024, 6, 1), d(2024, 5, 1)),
        _member("MNS", None, None),
        # two spans that only cover a month together do not make it a whole month of one span
        _member("MJ", d(2024, 1, 1), d(2024, 1, 15)),
        _member("MJ", d(2024, 1, 16), d(2024, 2, 29)),
    ]
    members = spark.createDataFrame(rows, payer_schema("members"))
    got = {r["member_id"]: r["months_enrolled"] for r in enrollment.measure_eligibility(members, 2024).collect()}
    assert got == {"M10": 10, "M11": 11, "M12": 11, "M00": 0, "MNS": 0, "MJ": 1}


def test_member_months_use_the_union_of_spans(spark):
    d = dt.date
    rows = [_member("MJ", d(2024, 1, 1), d(2024, 1, 15)), _member("MJ", d(2024, 1, 16), d(2024, 2, 29))]
    members = spark.createDataFrame(rows, payer_schema("members"))
    empty_med = spark.createDataFrame([], payer_schema("medical_claims"))
    empty_rx = spark.createDataFrame([], payer_schema("pharmacy_claims"))
    out = enrollment.plan_pmpm_cost(members, empty_med, empty_rx).collect()
    assert [(r["plan_id"], r["year"], r["member_months"]) for r in out] == [("PLN001", 2024, 2)]


def test_reason_uses_the_start_of_spans_that_end_before_they_start(spark):
    members = spark.createDataFrame(
        [("M1", "2024-03-01", "2024-01-01"), ("M1", "2024-06-01", None), ("M2", None, None)],
        "member_id string, enrollment_start string, enrollment_end string",
    ).selectExpr("member_id", "date(enrollment_start) enrollment_start", "date(enrollment_end) enrollment_end")
    claims = spark.createDataFrame(
        [("C1", "M1", "2024-02-01"), ("C2", "M1", "2024-04-01"), ("C3", "M1", "2024-07-01"), ("C4", "M2", "2024-07-01"), ("C5", "M9", "2024-07-01")],
        "claim_id string, member_id string, service_date string",
    ).selectExpr("claim_id", "member_id", "date(service_date) service_date")
    fills = spark.createDataFrame([], "rx_id string, member_id string, fill_date date")
    got = {r["claim_id"]: r["reason"] for r in enrollment.claims_outside_enrollment(members, claims, fills).collect()}
    assert got == {"C1": "before_enrollment", "C2": "outside_span", "C4": "outside_span", "C5": "no_member"}


def test_only_uncovered_claims_are_reduced_to_distinct_rows(spark):
    members, medical, pharmacy = (spark.createDataFrame([], payer_schema(t)) for t in ("members", "medical_claims", "pharmacy_claims"))
    plan = enrollment.claims_outside_enrollment(members, medical, pharmacy)._jdf.queryExecution().analyzed().toString()
    assert re.search(r"Deduplicate|Distinct", plan).start() < plan.index("Join")
