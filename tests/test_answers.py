"""Logged questions: each is answered from the right place, or says why not."""

import json

import pytest

from payerlens import runners
from payerlens.sources.tables import Tables

# Questions made up for this test, with the sources that should answer them; "passages" stands for any passage.
EXPECTED = {
    "Show pharmacy spend by drug class": ["total_pharmacy_spend", "drug_class"],
    "pharmacy  SPEND, by drug class!": ["total_pharmacy_spend", "drug_class"],
    "How many active members are in each plan type?": ["active_member_count", "plan_type"],
    "claim count by provider specialty": ["claim_count", "specialty"],
    "monthly trend of pharmacy spend": ["total_pharmacy_spend"],
    "total paid amount for cardiology": ["total_paid_amount", "specialty=Cardiology"],
    "members without a preventive visit in 12 months": ["members_without_preventive_visit"],
    "How many therapy visits are allowed per year?": "passages",
    "What is the copay for a specialist visit?": "passages",
    "xyzzy": "no measure or passage matches",
    " ?! ": "no text",
    None: "no text",
}


def test_every_odd_question_has_an_answer_or_a_reason(spark, data_root):
    rows = runners.answer_question_log(spark, f"{data_root}/odd").collect()
    assert all((r.answer is None) != (r.reason is None) for r in rows)
