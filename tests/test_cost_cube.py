"""The monthly cost cube, and metric queries by month over a range of dates."""

import datetime as dt
from decimal import Decimal

import pytest

from payerlens import runners
from payerlens.plans import model, reference_sql, reports
from payerlens.plans.cost_cube import monthly_cost_cube
from payerlens.sources.tables import Tables, payer_schema
from tests.oracle import assert_same


def test_cube_matches_sql(spark, sf001):
    assert_same(runners.monthly_cost_cube(spark, sf001), sf001, reference_sql("monthly_cost_cube"))


def test_a_claim_counts_once_in_every_total(spark):
    """One member with two conditions and a claim sent twice, and a claim of nobody."""
    member = lambda condition: ("M1", None, None, None, None, None, None, None, condition, None, None, None)
    claim = lambda i, m, day, paid: (i, m, day, "P1", None, None, None, None, Decimal(paid), "Denied", None)
    day = dt.date(2024, 3, 31)
    members = spark.createDataFrame([member("COPD"), member(None), member(None)], payer_schema("members"))
    providers = spark.createDataFrame([], payer_schema("providers"))
    claims = spark.createDataFrame([claim("C1", "M1", day, "5.00"), claim("C1", "M1", day, "5.00"), claim("C2", None, day, "1.00"), claim("C3", "M1", dt.date(2025, 1, 1), "9.00")], payer_schema("medical_claims"))
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in monthly_cost_cube(members, providers, claims, "2024-01-01", "2024-12-31").collect()}
    assert rows["all", None, None, None] == (Decimal("11.00"), 2, 1)
    assert rows["chronic_condition", None, "COPD", None] == (Decimal("10.00"), 1, 1)
    assert rows["chronic_condition", None, None, None] == (Decimal("11.00"), 2, 1)
    assert rows["month,specialty", dt.date(2024, 3, 1), None, None] == (Decimal("11.00"), 2, 1)
    nothing = monthly_cost_cube(members, providers, claims, "2020-01-01", "2020-12-31").collect()
    assert [tuple(r) for r in nothing] == [("all", None, None, None, None, 0, 0)]


def test_metric_query_gives_the_monthly_trend(spark, sf001):
    t = Tables(spark, sf001)
    tables = {"members": t.members, "medical_claims": t.medical_claims, "pharmacy_claims": t.pharmacy_claims, "providers": t.providers}
    year = model.Between(dt.date(2024, 12, 31))
    found = model.metric_query(
        tables, ["total_pharmacy_spend", "rx_count"], ["fill_date"], {"fill_date": year}, [("fill_date", False)], grains={"fill_date": "month"}
    )
    trend = reports.monthly_pharmacy_trend(t.pharmacy_claims, "2025-12-31")
    assert [tuple(r) for r in found.collect()] == [tuple(r) for r in trend.collect()]


def test_metric_filters_take_lists_and_ranges(spark, sf001):
    t = Tables(spark, sf001)
    count = lambda **filters: model.metric_query({"members": t.members}, ["member_count"], filters=filters).first()[0]
    known = count(plan_type=["PPO", "HMO"])
    assert known == t.members.where("plan_type in ('PPO', 'HMO')").select("member_id").distinct().count()
    either = t.members.where("plan_type = 'PPO' or plan_type is null").select("member_id").distinct().count()
    assert count(plan_type=["PPO", None]) == either
    born = model.Between(dt.date(1960, 1, 1), dt.date(1969, 12, 31))
    assert count(date_of_birth=born) == t.members.where("year(dob) between 1960 and 1969").select("member_id").distinct().count()
    with pytest.raises(ValueError):
        model.metric_query({"members": t.members}, ["member_count"], grains={"date_of_birth": "month"})
