-- Age at the end of 2024 and months of 2024 wholly inside one enrollment span, per member.
WITH person AS (
  SELECT member_id, min(dob) AS dob, min(gender) AS gender FROM members GROUP BY member_id),
spans AS (
  SELECT member_id, enrollment_start AS s, coalesce(enrollment_end, DATE '9999-12-31') AS e FROM members
  WHERE enrollment_start IS NOT NULL AND coalesce(enrollment_end, DATE '9999-12-31') >= enrollment_start),
months AS (SELECT CAST(m AS DATE) AS m FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
cov AS (
  SELECT spans.member_id, count(DISTINCT months.m) AS n FROM spans
  JOIN months ON spans.s <= months.m AND spans.e >= last_day(months.m) GROUP BY 1)
SELECT p.member_id, 2024 AS year, 2024 - year(p.dob) AS age, p.gender, coalesce(cov.n, 0) AS months_enrolled
FROM person p LEFT JOIN cov ON cov.member_id = p.member_id
