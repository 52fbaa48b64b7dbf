"""DuckDB statement of the monthly member statement over views named after the tables (test reference)."""

from payerlens.plans.benefits_sql import _OOP
from payerlens.plans.formulary_sql import _RULES

MEMBER_COST_STATEMENT = f"""
WITH m AS (
  SELECT member_id, service_date AS day, applied_cost AS medical, NULL AS pharmacy FROM (WITH {_OOP} SELECT * FROM oop2)
  UNION ALL
  SELECT member_id, fill_date, NULL, CASE WHEN retail AND retail_seq > 2 THEN paid_amt ELSE member_cost END FROM (WITH {_RULES} SELECT * FROM ch)),
s AS (
  SELECT member_id, CAST(date_trunc('month', day) AS DATE) AS month, coalesce(sum(medical), 0) AS medical_cost, coalesce(sum(pharmacy), 0) AS pharmacy_cost
  FROM m WHERE member_id IS NOT NULL AND day IS NOT NULL AND (medical IS NOT NULL OR pharmacy IS NOT NULL) GROUP BY 1, 2)
SELECT *, medical_cost + pharmacy_cost AS total_cost,
  4000 - (SELECT sum(b.medical_cost) FROM s b WHERE b.member_id = s.member_id AND year(b.month) = year(s.month) AND b.month <= s.month) AS remaining_maximum
FROM s"""
