import datetime as dt
from decimal import Decimal

import pytest

from payerlens import runners
from payerlens.plans import formulary, reference_sql
from payerlens.sources.tables import payer_schema
from tests.oracle import assert_same

FORMULARY_JOBS = [
    "pharmacy_cost_share",
    "prior_auth_flags",
    "step_therapy_violations",
    "channel_violations",
    "maintenance_retail_cost",
    "prior_auth_turnaround",
    "pharmacy_adherence_by_class",
    "pharmacy_claim_audit",
]


@pytest.mark.parametrize("name", FORMULARY_JOBS)
def test_formulary_job_matches_sql(spark, sf001, name):
    df = getattr(runners, name)(spark, sf001)
    assert_same(df, sf001, reference_sql(name))


FORM_SCHEMA = (
    "ndc_code string, drug_name string, drug_class string, tier int, is_maintenance boolean,"
    " pa_category string, step_pathway string, step int"
)


@pytest.fixture()
def small_formulary(spark):
    return spark.createDataFrame(
        [
            ("11111-0001-01", "metformin", "Diabetes", 1, True, None, "diabetes", 1),
            ("22222-0002-02", "glp1 pen", "GLP-1/Diabetes", 5, True, "GLP-1", "diabetes", 2),
            ("33333-0003-03", "oxy", "Opioid Analgesic", 2, False, "Opioid", None, None),
            ("44444-0004-04", "statin", "Cardiovascular", 4, True, None, None, None),
        ],
        FORM_SCHEMA,
    )


def _fills(spark, rows):
    full = [(rx, m, "drug", ndc, "cls", days, Decimal(paid) if paid is not None else None, date, "P1") for rx, m, ndc, days, paid, date in rows]
    return spark.createDataFrame(full, payer_schema("pharmacy_claims"))


def test_cost_share_tiers_cap_and_mail(spark, small_formulary):
    d = dt.date(2024, 5, 1)
    fills = _fills(
        spark,
        [
            ("R1", "M1", "11111-0001-01", 30, "10.00", d),
            ("R2", "M1", "1111100010 1", 30, "10.00", d),
            ("R3", "M1", "22222000202", 30, "2000.00", d),
            ("R4", "M1", "22222-0002-02", 30, "999.99", d),
            ("R5", "M1", "44444-0004-04", 90, "300.00", d),
            ("R6", "M1", "33333-0003-03", 60, "40.00", d),
            ("R7", "M1", "22222-0002-02", 30, None, d),
            ("R8", "M1", "22222-0002-02", 90, "4000.00", d),
        ],
    )
    got = {r["rx_id"]: r["member_cost"] for r in formulary.pharmacy_cost_share(fills, small_formulary).collect()}
    assert got["R1"] == Decimal("10.00")
    assert got["R2"] is None
    assert got["R3"] == Decimal("250.00")
    assert got["R4"] == Decimal("250.00")
    assert got["R5"] == Decimal("180.00")
    assert got["R6"] == Decimal("50.00")
    assert got["R7"] is None
    assert got["R8"] == Decimal("750.00")


def test_step_therapy_needs_an_earlier_day(spark, small_formulary):
    fills = _fills(
        spark,
        [
            ("A1", "M1", "11111-0001-01", 30, "5.00", dt.date(2024, 1, 1)),
            ("A2", "M1", "22222-0002-02", 30, "900.00", dt.date(2024, 1, 1)),
            ("A3", "M1", "22222-0002-02", 30, "900.00", dt.date(2024, 1, 2)),
            ("B1", "M2", "22222-0002-02", 30, "900.00", dt.date(2024, 1, 2)),
        ],
    )
    got = {r["rx_id"]: r["violation"] for r in formulary.step_therapy_violations(fills, small_formulary).collect()}
    assert got == {"A2": True, "A3": False, "B1": True}


def test_third_retail_fill_violates(spark, small_formulary):
    rows = [(f"R{i}", "M1", "44444-0004-04", 30, "20.00", dt.date(2024, 1, 1) + dt.timedelta(days=30 * i)) for i in range(4)]
    rows.append(("RM", "M1", "44444-0004-04", 90, "50.00", dt.date(2024, 6, 1)))
    got = {r["rx_id"]: (r["retail_seq"], r["retail_violation"]) for r in formulary.channel_violations(_fills(spark, rows), small_formulary).collect()}
    assert got == {"R0": (1, False), "R1": (2, False), "R2": (3, True), "R3": (4, True), "RM": (None, None)}


def test_opioid_and_approval_window(spark, small_formulary):
    fills = _fills(
        spark,
        [
            ("O1", "M1", "33333-0003-03", 7, "5.00", dt.date(2024, 1, 1)),
            ("O2", "M1", "33333-0003-03", 8, "5.00", dt.date(2024, 1, 1)),
            ("G1", "M1", "22222-0002-02", 30, "900.00", dt.date(2024, 3, 1)),
            ("G2", "M1", "22222-0002-02", 30, "900.00", dt.date(2025, 3, 1)),
        ],
    )
    auths = spark.createDataFrame(
        [(1, "M1", "GLP-1", "Approved", dt.date(2024, 3, 1)), (2, "M1", "Opioid", "Denied", dt.date(2023, 12, 1))],
        "auth_id bigint, member_id string, drug_group string, decision string, decided_on date",
    )
    got = {r["rx_id"]: (r["needs_pa"], r["pa_approved"]) for r in formulary.prior_auth_flags(fills, small_formulary, auths).collect()}
    assert got == {"O1": (False, None), "O2": (True, False), "G1": (True, True), "G2": (True, False)}


def test_glp1_criteria_runs_over_the_tables(spark, sf001):
    df = runners.glp1_criteria(spark, sf001)
    rows = df.collect()
    assert rows
    assert {r["route"] for r in rows} <= {"diabetes", "weight"}
    assert all(r["criteria_met"] is not True or r["phase"] in ("initial", "renewal") for r in rows)
    fills = runners.prior_auth_flags(spark, sf001).where("pa_category = 'GLP-1' and member_id is not null and fill_date is not null")
    assert df.count() == fills.count()
