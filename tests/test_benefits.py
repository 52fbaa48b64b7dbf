import datetime as dt
import re
from decimal import Decimal

import pytest

from payerlens import runners
from payerlens.plans import reference_sql
from payerlens.sources.tables import payer_schema
from tests.oracle import assert_same

BENEFIT_JOBS = [
    "medical_cost_share",
    "out_of_pocket",
    "therapy_visit_accumulator",
    "preventive_frequency",
    "referral_and_auth_flags",
    "medical_claim_audit",
]


@pytest.mark.parametrize("name", BENEFIT_JOBS)
def test_benefit_job_matches_sql(spark, sf001, name):
    df = getattr(runners, name)(spark, sf001)
    assert_same(df, sf001, reference_sql(name))


def _claims(spark, rows):
    full = []
    for claim_id, member, date, provider, icd, proc, allowed, status, stype in rows:
        a = Decimal(allowed) if allowed is not None else None
        full.append((claim_id, member, date, provider, icd, proc, a, a, a, status, stype))
    return spark.createDataFrame(full, payer_schema("medical_claims"))


def _providers(spark):
    return spark.createDataFrame(
        [
            ("P1", "Dr A", "Physical Therapy", "1", "In-Network", "X, ST", Decimal("100.00")),
            ("P2", "Dr B", "Cardiology", "2", "In-Network", "X, ST", Decimal("100.00")),
            ("P3", "Dr C", "Cardiology", "3", "Out-of-Network", "X, ST", Decimal("100.00")),
        ],
        payer_schema("providers"),
    )


CODES = "code_set string, field string, code string, is_prefix boolean, lookback_years int"


SCHEDULE = "category string, copay decimal(10,2), coinsurance_pct int, after_deductible boolean, visit_limit int, auth_after_visits int"


def _distinct_by_all_columns(df):
    """Whether whole claim rows are shuffled by all their columns, which no later step can use."""
    return re.search(r"hashpartitioning\(claim_id#\d+L?, member_id#", df._jdf.queryExecution().executedPlan().toString()) is not None


def _rule_tables(spark):
    row = ("C1", "M1", dt.date(2024, 1, 5), "P2", "I10", "99213", "90.00", "Approved", "Office Visit")
    schedule = spark.createDataFrame([("specialist", Decimal("40.00"), None, False, None, None)], SCHEDULE)
    code_sets = spark.createDataFrame([("cpap", "procedure_code", "E0601", False, 0)], CODES)
    return _claims(spark, [row, row]), _providers(spark), code_sets, schedule
