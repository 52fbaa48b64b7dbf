import pytest

from payerlens import runners
from payerlens.plans import reference_sql
from tests.oracle import assert_same

REPORTS = [
    "top_conditions_by_cost",
    "pharmacy_spend_by_drug_class",
    "members_without_preventive_visit",
    "provider_avg_cost_by_specialty_in_network",
    "provider_efficiency",
    "monthly_pharmacy_trend",
    "monthly_medical_trend",
    "diabetes_members_top_pharmacy_spend",
    "top_providers_by_claim_volume",
    "row_count_audit",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    df = getattr(runners, name)(spark, sf001)
    assert_same(df, sf001, reference_sql(name))
