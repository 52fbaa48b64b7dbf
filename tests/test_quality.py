import datetime as dt

import pytest
from pyspark.sql import functions as F

from payerlens import runners
from payerlens.operators.coverage import covered_days
from payerlens.plans import quality, reference_sql
from payerlens.sources.tables import Tables
from tests.oracle import assert_same

QUALITY_JOBS = [
    "member_pdc",
    "colorectal_screening",
    "diabetes_eye_exam",
    "hba1c_poor_control",
    "diabetes_adherence",
    "hypertension_adherence",
    "breast_screening",
    "statin_use",
    "quality_scorecard",
    "care_gap_worklist",
    "adherence_outreach",
    "gap_closure_by_cohort",
    "star_bands",
    "quality_measure_run",
]


@pytest.mark.parametrize("name", QUALITY_JOBS)
def test_quality_job_matches_sql(spark, sf001, name):
    df = getattr(runners, name)(spark, sf001)
    assert_same(df, sf001, reference_sql(name))


def test_measures_have_members(spark, sf001):
    out = runners.quality_measure_run(spark, sf001).collect()
    assert {r["measure"] for r in out if r["eligible"] > 0} == {"COL", "EED", "HBD", "MAD", "MAH", "BCS", "SPC"}


def test_rerun_replaces_the_year(spark, sf001):
    first = sorted(tuple(r) for r in runners.quality_measure_run(spark, sf001).collect())
    second = sorted(tuple(r) for r in runners.quality_measure_run(spark, sf001).collect())
    assert first == second


def _day_by_day(fills, year):
    covered = set()
    end = None
    n = 366 if year % 4 == 0 else 365
    for d, s in sorted(fills):
        start = d if end is None else max(d, end)
        covered.update(x for x in range(start, start + s) if x < n)
        end = start + s
    return len(covered)


@pytest.mark.parametrize(
    "fills",
    [
        [(0, 30)],
        [(0, 30), (10, 30)],
        [(0, 30), (0, 30), (100, 90)],
        [(300, 90), (350, 30)],
        [(5, 7), (40, 14), (41, 28), (200, 84), (250, 60)],
        [(0, 292)],
        [(0, 293)],
    ],
)
def test_pdc_matches_day_by_day_count(spark, fills):
    year = 2024
    jan1 = dt.date(year, 1, 1)
    rows = [("M1", f"RX{i:03d}", jan1 + dt.timedelta(days=d), s) for i, (d, s) in enumerate(fills)]
    df = spark.createDataFrame(rows, "member_id string, rx_id string, fill_date date, days_supply int")
    got = covered_days(df, ["member_id"], year).first()
    assert got["covered_days"] == _day_by_day(fills, year)
    assert got["fills"] == len(fills)
    assert got["days_in_year"] == 366


def test_hba1c_latest_result_decides(spark):
    from payerlens.plans import quality
    from payerlens.sources.tables import payer_schema

    d = dt.date
    members = spark.createDataFrame(
        [
            ("M1", "A", d(1970, 1, 1), "F", "P1", "P", "HMO", None, "Diabetes", False, d(2020, 1, 1), None),
            ("M2", "B", d(1970, 1, 1), "M", "P1", "P", "HMO", None, "Diabetes", False, d(2020, 1, 1), None),
        ],
        payer_schema("members"),
    )
    claims = spark.createDataFrame(
        [
            ("C1", "M1", d(2024, 3, 1), "P", "E11.9", "99213", None, None, None, "Approved", "Office Visit"),
            ("C2", "M2", d(2024, 3, 1), "P", "e11.65 ", "99213", None, None, None, "Approved", "Office Visit"),
        ],
        payer_schema("medical_claims"),
    )
    labs = spark.createDataFrame(
        [
            (1, "M1", d(2024, 2, 1), "HBA1C", 9.5, "%"),
            (2, "M1", d(2024, 6, 1), " hba1c", 9.0, "%"),
            (3, "M2", d(2024, 6, 1), "HBA1C", 8.0, "%"),
            (4, "M2", d(2024, 6, 1), "HBA1C", 9.1, "%"),
        ],
        "lab_id bigint, member_id string, result_date date, test string, result_value double, unit string",
    ).withColumn("result_value", F.col("result_value").cast("decimal(5,1)"))
    code_sets = spark.createDataFrame(
        [("diabetes", "icd10_code", "E10", True, 0), ("diabetes", "icd10_code", "E11", True, 0)],
        "code_set string, field string, code string, is_prefix boolean, lookback_years int",
    )
    got = {r["member_id"]: (float(r["latest_value"]), r["in_numerator"]) for r in quality.hba1c_poor_control(members, claims, labs, code_sets, 2024).collect()}
    assert got == {"M1": (9.0, False), "M2": (9.1, True)}


def test_balanced_row_number_equals_window_with_a_hot_group(spark):
    from pyspark.sql import Window

    from payerlens.operators.ranking import balanced_row_number

    # One group (NULL) holds most rows; the numbering must still match a plain window.
    rows = [(None if i % 3 else f"P{i % 7}", i % 5, f"M{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "pcp string, gap_count int, member_id string")
    order = [F.col("gap_count").desc(), F.col("member_id").asc()]
    got = balanced_row_number(df, ["pcp"], order, "rn", [F.lit(0) - F.col("gap_count"), F.substring("member_id", 1, 4)])
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("pcp").orderBy(*order)).cast("int"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_pdc_for_one_member_split_over_many_partitions(spark):
    import random

    rnd = random.Random(7)
    fills = [(rnd.randrange(0, 366), rnd.choice([7, 14, 30, 60, 90])) for _ in range(300)]
    jan1 = dt.date(2024, 1, 1)
    rows = [("M1", f"RX{i:04d}", jan1 + dt.timedelta(days=d), s) for i, (d, s) in enumerate(fills)]
    df = spark.createDataFrame(rows, "member_id string, rx_id string, fill_date date, days_supply int")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = covered_days(df, ["member_id"], 2024).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    ordered = sorted(zip(fills, [f"RX{i:04d}" for i in range(len(fills))]), key=lambda x: (x[0][0], x[1], x[0][1]))
    covered, end = set(), None
    for (d, s), _ in ordered:
        start = d if end is None else max(d, end)
        covered.update(x for x in range(start, start + s) if x < 366)
        end = start + s
    assert got["covered_days"] == len(covered)


def test_rerun_without_eligible_members_leaves_no_old_results(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)

    def run(members):
        return quality.run_and_store(
            spark, members, t.medical_claims, t.pharmacy_claims, t.providers, t.labs, t.code_sets, 2024, str(tmp_path)
        ).collect()

    assert sum(r["eligible"] for r in run(t.members)) > 0
    assert sum(r["eligible"] for r in run(t.members.limit(0))) == 0
    assert spark.read.parquet(f"{tmp_path}/scorecard/year=2024").count() == 0
