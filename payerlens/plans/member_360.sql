-- One row per member: medical and pharmacy paid and counts summarised separately, then combined.
WITH people AS (
  SELECT member_id,
         min({'n0': name IS NOT NULL, 'n': name, 'p0': plan_id IS NOT NULL, 'p': plan_id,
              'c0': chronic_condition IS NOT NULL, 'c': chronic_condition}) AS r
  FROM members GROUP BY member_id),
med AS (SELECT member_id, sum(paid_amt) AS medical_paid, count(DISTINCT claim_id) AS medical_claims FROM medical_claims GROUP BY 1),
rx AS (SELECT member_id, sum(paid_amt) AS pharmacy_paid, count(DISTINCT rx_id) AS fills FROM pharmacy_claims GROUP BY 1)
SELECT p.member_id, p.r.n AS name, p.r.p AS plan_id, p.r.c AS chronic_condition,
       med.medical_paid, coalesce(med.medical_claims, 0) AS medical_claims,
       rx.pharmacy_paid, coalesce(rx.fills, 0) AS fills,
       CASE WHEN med.medical_paid IS NULL AND rx.pharmacy_paid IS NULL THEN NULL
            ELSE coalesce(med.medical_paid, 0) + coalesce(rx.pharmacy_paid, 0) END AS total_paid
FROM people p LEFT JOIN med ON med.member_id = p.member_id LEFT JOIN rx ON rx.member_id = p.member_id
