-- Members, medical and pharmacy totals by plan type; a claim counts once under each distinct plan type of its member.
WITH mp AS (SELECT DISTINCT member_id, plan_type FROM members),
m AS (SELECT plan_type, count(DISTINCT member_id) AS member_count FROM members GROUP BY 1),
med AS (
  SELECT mp.plan_type, sum(c.paid_amt) AS total_paid_amount, count(DISTINCT c.claim_id) AS claim_count
  FROM medical_claims c LEFT JOIN mp ON mp.member_id = c.member_id GROUP BY 1),
rx AS (
  SELECT mp.plan_type, sum(f.paid_amt) AS total_pharmacy_spend, count(DISTINCT f.rx_id) AS rx_count
  FROM pharmacy_claims f LEFT JOIN mp ON mp.member_id = f.member_id GROUP BY 1),
k AS (SELECT plan_type FROM m UNION SELECT plan_type FROM med UNION SELECT plan_type FROM rx)
SELECT k.plan_type,
       coalesce(m.member_count, 0) AS member_count,
       med.total_paid_amount,
       coalesce(med.claim_count, 0) AS claim_count,
       rx.total_pharmacy_spend,
       coalesce(rx.rx_count, 0) AS rx_count
FROM k
LEFT JOIN m ON m.plan_type IS NOT DISTINCT FROM k.plan_type
LEFT JOIN med ON med.plan_type IS NOT DISTINCT FROM k.plan_type
LEFT JOIN rx ON rx.plan_type IS NOT DISTINCT FROM k.plan_type
