"""Outreach scores against a plain-Python computation of the same smoothed closure rates."""

import datetime as dt
import math

from pyspark.sql import Row

from payerlens.plans import outreach

W = 10.0


def _band(age):
    if age is None:
        return None
    return "<18" if age < 18 else "18-44" if age < 45 else "45-64" if age < 65 else "65-74" if age < 75 else "75+"


def _features(results, members, claims, year):
    gaps = sorted({(m, q) for m, q, y, o in results if o and m is not None})
    counts = {}
    for m, _ in gaps:
        counts[m] = counts.get(m, 0) + 1
    person = {}
    for r in members:
        key = (r["dob"] is not None, r["dob"], r["chronic_condition"] is not None, r["chronic_condition"],
               r["plan_type"] is not None, r["plan_type"], r["pcp"] is not None, r["pcp"])
        if r["member_id"] not in person or key < person[r["member_id"]][0]:
            person[r["member_id"]] = (key, r)
    engaged = {m for m, d in claims if d is not None and d.year == year}
    out = []
    for m, q in gaps:
        p = person.get(m, (None, {}))[1]
        dob = p.get("dob")
        n = counts[m]
        out.append(dict(member_id=m, measure=q, pcp=p.get("pcp"), age_band=_band(year - dob.year if dob else None),
                        chronic_condition=p.get("chronic_condition"), plan_type=p.get("plan_type"), gap_count=n,
                        gap_band="3+" if n >= 3 else str(n), engaged=m in engaged))
    return out


def _expected(prior, current, members, claims, year):
    cell = lambda f: tuple(f[c] for c in outreach.CELL)
    nxt = {}
    for m, q, y, o in current:
        nxt[(m, q)] = max(nxt.get((m, q), 0), int(o))
    cells, per_measure = {}, {}
    for f in _features(prior, members, claims, year - 1):
        if (f["member_id"], f["measure"]) not in nxt:
            continue
        closed = 1 - nxt[(f["member_id"], f["measure"])]
        n, c = cells.get(cell(f), (0, 0))
        cells[cell(f)] = (n + 1, c + closed)
        n, c = per_measure.get(f["measure"], (0, 0))
        per_measure[f["measure"]] = (n + 1, c + closed)
    base = {q: (c + 1) / (n + 2) for q, (n, c) in per_measure.items()}
    by_member = {}
    for f in _features(current, members, claims, year):
        if cell(f) in cells:
            n, c = cells[cell(f)]
            rate = (c + W * base[f["measure"]]) / (n + W)
        else:
            rate = base.get(f["measure"])
        by_member.setdefault(f["member_id"], []).append((f, rate))
    out = {}
    for m, items in by_member.items():
        rates = [r for _, r in items if r is not None]
        out[m] = dict(pcp=items[0][0]["pcp"], gap_count=items[0][0]["gap_count"],
                      open_gaps=sorted(f["measure"] for f, _ in items),
                      expected_closures=sum(rates) if rates else None,
                      score=1 - math.prod(1 - (r or 0.0) for _, r in items))
    return out


def test_outreach_scores_match_plain_computation(spark):
    # Made-up members, claims and measure results; includes a repeated member row, NULL fields,
    # a member absent from members, a measure never open before and a result with NULL member.
    d = dt.date
    members = [
        dict(member_id="M1", dob=d(1950, 5, 1), chronic_condition="Diabetes", plan_type="HMO", pcp="P1"),
        dict(member_id="M1", dob=d(1950, 5, 1), chronic_condition="Diabetes", plan_type="HMO", pcp="P1"),
        dict(member_id="M2", dob=d(1980, 1, 1), chronic_condition=None, plan_type="PPO", pcp=None),
        dict(member_id="M3", dob=None, chronic_condition="None", plan_type="HMO", pcp="P2"),
        dict(member_id="M4", dob=d(1950, 2, 2), chronic_condition="Diabetes", plan_type="HMO", pcp="P1"),
        dict(member_id="M6", dob=d(1970, 3, 3), chronic_condition="Hypertension", plan_type="PPO", pcp="P3"),
    ]
    claims = [("M1", d(2023, 3, 1)), ("M2", d(2024, 6, 1)), ("M4", d(2023, 1, 5)), ("M6", None), ("M1", d(2024, 2, 2))]
    prior = [
        ("M1", "COL", 2023, True), ("M1", "EED", 2023, True), ("M1", "HBD", 2023, False),
        ("M2", "COL", 2023, True), ("M3", "COL", 2023, True), ("M4", "COL", 2023, True),
        ("M4", "EED", 2023, False), ("M5", "EED", 2023, True), ("M6", "BCS", 2023, True),
        (None, "COL", 2023, True),
    ]
    current = [
        ("M1", "COL", 2024, False), ("M1", "EED", 2024, True), ("M1", "HBD", 2024, True),
        ("M2", "COL", 2024, True), ("M3", "COL", 2024, False), ("M4", "COL", 2024, True),
        ("M4", "EED", 2024, True), ("M5", "EED", 2024, False), ("M6", "SPC", 2024, True),
        ("M6", "BCS", 2024, True), (None, "COL", 2024, True),
    ]
    schema_r = "member_id string, measure string, year int, open_gap boolean"
    got = outreach.outreach_risk_score(
        spark.createDataFrame(prior, schema_r),
        spark.createDataFrame(current, schema_r),
        spark.createDataFrame([Row(**m) for m in members],
                              "member_id string, dob date, chronic_condition string, plan_type string, pcp string"),
        spark.createDataFrame(claims, "member_id string, service_date date"),
        2024,
        W,
    ).collect()
    expected = _expected(prior, current, members, claims, 2024)
    assert {r.member_id for r in got} == set(expected)
    for r in got:
        e = expected[r.member_id]
        assert (r.pcp, r.gap_count, list(r.open_gaps)) == (e["pcp"], e["gap_count"], e["open_gaps"])
        assert math.isclose(r.score, e["score"], rel_tol=1e-12, abs_tol=1e-12)
        if e["expected_closures"] is None:
            assert r.expected_closures is None
        else:
            assert math.isclose(r.expected_closures, e["expected_closures"], rel_tol=1e-12)
        assert 0.0 <= r.score < 1.0
