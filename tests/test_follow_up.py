"""What follows over time: open gaps by month, care after outreach, and weight after a first fill."""

import datetime as dt
from decimal import Decimal

import pytest

from payerlens import runners
from payerlens.operators.asof import asof_next
from payerlens.plans import reference_sql
from payerlens.plans.weight import glp1_weight_outcomes
from payerlens.sources.tables import payer_schema
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["gap_trend_by_month", "outreach_conversion", "glp1_weight_outcomes"])
def test_job_matches_sql(spark, sf001, name):
    assert_same(getattr(runners, name)(spark, sf001), sf001, reference_sql(name))


def test_gap_trend_ends_at_the_yearly_result(spark, sf0001):
    rows = runners.gap_trend_by_month(spark, sf0001).collect()
    assert len(rows) == 84
    by_measure = {}
    for r in sorted(rows, key=lambda r: r.month_end):
        by_measure.setdefault(r.measure, []).append(r)
    yearly = {r.measure: r for r in runners.quality_measure_run(spark, sf0001).collect()}
    for measure, months in by_measure.items():
        y = yearly[measure]
        assert months[-1].eligible == y.eligible
        assert months[-1].open_gaps == (y.numerator if measure == "HBD" else y.eligible - y.numerator)
        if measure != "HBD":
            assert all(a.open_gaps >= b.open_gaps for a, b in zip(months, months[1:]))


def test_next_event_after_a_day(spark):
    day = lambda n: dt.date(2024, 1, n) if n else None
    probes = spark.createDataFrame([("a", day(1)), ("a", day(3)), ("a", day(3)), ("a", day(9)), ("b", day(1)), (None, day(1)), ("a", None)], "who string, asked date")
    events = spark.createDataFrame([("a", day(3)), ("a", day(5)), ("a", day(5)), ("b", None), (None, day(2))], "who string, seen date")
    found = asof_next(probes, events, ["who"], "asked", "seen", "next")
    assert sorted(map(tuple, found.collect())) == [("a", day(1), day(3)), ("a", day(3), day(5)), ("a", day(9), None), ("b", day(1), None)]


def test_weight_is_followed_from_the_first_fill(spark):
    """A made-up member weighed before, on and after the first fill; the last weigh-in of a period counts."""
    start = dt.date(2024, 2, 1)
    fill = lambda i, day: (i, "M1", "x", "11-22", None, 30, None, day, None)
    fills = spark.createDataFrame([fill("R1", start), fill("R2", dt.date(2024, 3, 1))], payer_schema("pharmacy_claims"))
    drugs = spark.createDataFrame([("1122", "Drug A", "GLP-1"), ("33", "Drug B", None)], "ndc_code string, drug_name string, pa_category string")
    weigh = lambda i, days, kg: (i, "M1", start + dt.timedelta(days), Decimal(kg))
    weights = spark.createDataFrame(
        [weigh(1, -9, "120.0"), weigh(2, 0, "100.0"), weigh(3, 1, "99.0"), weigh(5, 29, "95.0"), weigh(4, 29, "97.0"), weigh(5, 29, "95.0"), weigh(6, 60, "96.0"), weigh(7, 70, "0.0")],
        "weigh_id long, member_id string, weighed_on date, weight_kg decimal(5,1)",
    )
    found = sorted(map(tuple, glp1_weight_outcomes(fills, drugs, weights).collect()))
    assert found == [("Drug A", 0, 1, pytest.approx(-0.05), 1), ("Drug A", 2, 1, pytest.approx(-0.04), 0)]
