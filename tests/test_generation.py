"""Generated payer tables keep the given distributions and the rules of the model."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from payerlens.operators.numbering import dense_index
from payerlens.plans import generation
from payerlens.sources.tables import PAYER_TABLES, Tables, payer_schema


@pytest.fixture(scope="module")
def given(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    return {n: getattr(t, n) for n in PAYER_TABLES}


@pytest.mark.parametrize("factor", [2, 40])
def test_distributions_hold_at_any_size(spark, given, tmp_path, factor):
    members = factor * given["members"].select("member_id").distinct().count()
    made = generation.generate(spark, given, members, 60 * factor, str(tmp_path))
    assert made["members"].count() == members == made["members"].select("member_id").distinct().count()
    assert made["providers"].select("provider_id").distinct().count() == 60 * factor

    rows = generation.compare_distributions(given, made).collect()
    source, generated = defaultdict(int), defaultdict(int)
    for r in rows:
        source[r.tbl, r.field] += r.source_rows
        generated[r.tbl, r.field] += r.generated_rows
    for r in rows:
        expected = generated[r.tbl, r.field] * r.source_rows / source[r.tbl, r.field]
        assert abs(r.generated_rows - expected) <= 5 * expected**0.5 + 5, r


def test_generated_claims_keep_the_rules(spark, given, tmp_path):
    made = generation.generate(spark, given, 700, 50, str(tmp_path))
    claims, fills = made["medical_claims"], made["pharmacy_claims"]
    for table in PAYER_TABLES:
        assert [(f.name, f.dataType) for f in made[table].schema] == [(f.name, f.dataType) for f in payer_schema(table)]
        key = payer_schema(table)[0].name
        assert made[table].count() == made[table].select(key).distinct().count()
        assert made[table].join(given[table], key, "left_semi").count() == 0
    rules = (F.col("billed_amt") >= F.col("allowed_amt")) & (F.col("allowed_amt") >= F.col("paid_amt")) & (F.col("paid_amt") >= 0)
    assert claims.where(~rules | rules.isNull()).count() == 0
    assert claims.where((F.upper(F.trim("claim_status")) == "DENIED") & (F.col("paid_amt") != 0)).count() == 0
    assert claims.join(made["members"], "member_id", "left_anti").count() == fills.join(made["members"], "member_id", "left_anti").count() == 0
    assert claims.join(made["providers"], "provider_id", "left_anti").count() == 0
    assert fills.join(made["providers"], F.col("prescriber_id") == F.col("provider_id"), "left_anti").count() == 0
    busiest = lambda df: df.groupBy("provider_id").count().agg(F.max("count")).first()[0] / df.count()
    assert busiest(claims) > 0.3 * busiest(given["medical_claims"])


def test_numbers_have_no_gaps(spark):
    df = spark.range(1000, numPartitions=7).select((F.col("id") * 37 % 1000).alias("x"), F.lit("same").alias("y"))
    rows = dense_index(df, [F.col("y"), -F.col("x")], "n").collect()
    assert sorted((r.n, r.x) for r in rows) == [(i, 999 - i) for i in range(1000)]
    assert dense_index(df.where("x < 0"), [F.col("x")], "n").count() == 0


def test_donors_are_found_in_one_shuffle(spark):
    donors = spark.range(5000, numPartitions=3).select(F.col("id").alias("key"), (F.col("id") * 7).alias("value"))
    places = spark.range(20000, numPartitions=3).select(F.col("id").alias("number"), (F.col("id") * 13 % 5000).alias("donor"))
    drawn = generation.with_donors(places, donors, ["key"])
    order = [r.value for r in donors.orderBy(F.xxhash64("key")).collect()]
    assert sorted((r.number, r.value) for r in drawn.collect()) == [(n, order[n * 13 % 5000]) for n in range(20000)]
    plan = drawn._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning(_slice") == 2  # of the rows, and of the slices' sizes
    assert "SortMergeJoin" not in plan
