import re
from decimal import Decimal

from payerlens import runners
from payerlens.plans import reference_sql
from tests.oracle import assert_same


def test_statement_matches_sql_and_never_passes_the_maximum(spark, sf001):
    statement = runners.member_cost_statement(spark, sf001).cache()
    assert_same(statement, sf001, reference_sql("member_cost_statement"))
    assert statement.where("remaining_maximum < 0").isEmpty()


def test_full_price_of_repeated_retail_fills_is_in_the_statement(spark, sf001):
    """Where a member's only fills of a month are such fills, the statement holds their paid amounts."""
    full = runners.maintenance_retail_cost(spark, sf001).where("member_id is not null").selectExpr("member_id", "trunc(fill_date, 'MM') as month", "full_cost", "usual_cost")
    extra = full.selectExpr("sum(coalesce(full_cost, 0) - coalesce(usual_cost, 0))").first()[0]
    usual = runners.pharmacy_cost_share(spark, sf001).where("member_id is not null")
    dated = usual.selectExpr("sum(member_cost)").first()[0] - _undated(spark, sf001)
    total = runners.member_cost_statement(spark, sf001).selectExpr("sum(pharmacy_cost)").first()[0]
    assert total == Decimal(dated) + Decimal(extra)


def _undated(spark, base):
    """Usual cost of fills without a date, which belong to no month."""
    t = runners.Tables(spark, base)
    fills = t.pharmacy_claims.where("fill_date is null and member_id is not null")
    return runners.formulary.pharmacy_cost_share(fills, t.formulary).selectExpr("coalesce(sum(member_cost), 0)").first()[0]


def test_claims_are_not_shuffled_by_all_their_columns(spark, sf0001):
    plan = runners.member_cost_statement(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(claim_id#\d+L?, member_id#", plan)
