-- Member months (months wholly inside the union of a member's spans on a plan, 2023-2025) and PMPM cost.
WITH spans AS (
  SELECT member_id, plan_id, enrollment_start AS s, coalesce(enrollment_end, DATE '9999-12-31') AS e FROM members
  WHERE enrollment_start IS NOT NULL AND coalesce(enrollment_end, DATE '9999-12-31') >= enrollment_start),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
cd AS (SELECT DISTINCT member_id, plan_id, d FROM spans JOIN days ON days.d BETWEEN spans.s AND spans.e),
mm AS (
  SELECT member_id, plan_id, CAST(date_trunc('month', d) AS DATE) AS m FROM cd
  GROUP BY 1, 2, 3 HAVING count(*) = day(last_day(min(d)))),
med AS (
  SELECT member_id, CAST(date_trunc('month', service_date) AS DATE) AS m, sum(paid_amt) AS p FROM medical_claims
  WHERE claim_status = 'Approved' AND service_date IS NOT NULL GROUP BY 1, 2),
rx AS (
  SELECT member_id, CAST(date_trunc('month', fill_date) AS DATE) AS m, sum(paid_amt) AS p FROM pharmacy_claims
  WHERE fill_date IS NOT NULL GROUP BY 1, 2),
agg AS (
  SELECT mm.plan_id, year(mm.m) AS yr, count(*) AS member_months,
         coalesce(sum(med.p), 0) AS medical_paid, coalesce(sum(rx.p), 0) AS pharmacy_paid
  FROM mm LEFT JOIN med ON med.member_id = mm.member_id AND med.m = mm.m
          LEFT JOIN rx ON rx.member_id = mm.member_id AND rx.m = mm.m
  GROUP BY 1, 2)
SELECT plan_id, yr AS year, member_months, medical_paid, pharmacy_paid,
       CAST(medical_paid + pharmacy_paid AS DOUBLE) / member_months AS pmpm
FROM agg
