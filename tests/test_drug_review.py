import datetime as dt
import os
from collections import Counter

import pytest

from payerlens import runners
from payerlens.plans import drug_review, reference_sql
from payerlens.plans.model import DIMENSIONS
from payerlens.sources.tables import payer_schema
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["therapy_persistence", "formulary_tier_impact", "prior_auth_renewals"])
def test_review_matches_sql(spark, sf001, name):
    assert_same(getattr(runners, name)(spark, sf001), sf001, reference_sql(name))


def _day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(n)


def test_therapy_stops_after_a_gap_and_late_starters_are_left_out(spark):
    drugs = spark.createDataFrame([("1-1", "Statin", True), ("2-2", "Other", False)], "ndc_code string, drug_class string, is_maintenance boolean")
    fills = [
        ("a", "11", 30, 0), ("a", "11", 30, 90), ("a", "11", 30, 181),  # a gap of 60 days, then one of 61: stops on day 120
        ("b", "1-1", 360, 0), ("b", "11", 5, 10),  # supplied until after the last day seen
        ("c", "11", 30, 320), ("d", "22", 30, 0), (None, "11", 30, 0), ("e", "11", 0, 0), ("e", "11", None, 0),
    ]
    claims = spark.createDataFrame([("r", m, "x", ndc, "c", days, None, _day(at), "p") for m, ndc, days, at in fills], payer_schema("pharmacy_claims"))
    got = drug_review.therapy_persistence(claims, drugs, "2025-12-31", 60).orderBy("period").collect()
    assert [tuple(r)[1:] for r in got if r["stopped"]] == [(4, 2, 1, 0.5)]
    assert [r["period"] for r in got] == list(range(11)) and got[-1]["at_risk"] == 1 and {r["drug_class"] for r in got} == {"Statin"}


def test_tier_costs_rise_and_the_current_tier_changes_nothing(spark, sf001):
    rows = runners.formulary_tier_impact(spark, sf001).orderBy("ndc_code", "tier").collect()
    assert all(r["cost_change"] == 0 for r in rows if r["tier"] == r["current_tier"])
    assert all(a["member_cost"] <= b["member_cost"] for a, b in zip(rows, rows[1:]) if a["tier"] < b["tier"] <= 4)


def test_sample_values_equal_plain_counts(spark, sf0001):
    got = {}
    for r in runners.dimension_sample_values(spark, sf0001).orderBy("dimension", "value_rank").collect():
        got.setdefault(r["dimension"], []).append(tuple(r)[1:])
    text = lambda v: str(v).lower() if isinstance(v, bool) else str(v)
    for table in {d.table for d in DIMENSIONS}:
        rows = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).collect()
        for d in (d for d in DIMENSIONS if d.table == table):
            counts = Counter(text(r[d.column]) for r in rows if r[d.column] is not None)
            top = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]
            assert got[d.name] == [(i, v, n, len(counts), len(rows) - sum(counts.values())) for i, (v, n) in enumerate(top, 1)]
    assert len(got) == len(DIMENSIONS)


def test_a_dimension_without_values_keeps_a_row(spark):
    tables = {t: spark.createDataFrame([], payer_schema(t)) for t in ("members", "providers", "medical_claims", "pharmacy_claims")}
    got = runners.profile.dimension_sample_values(tables).collect()
    assert len(got) == len(DIMENSIONS) and {tuple(r)[1:] for r in got} == {(1, None, 0, 0, 0)}
