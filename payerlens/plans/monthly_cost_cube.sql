-- Medical cost in 2024 by month, chronic condition and specialty, with every subtotal.
WITH c AS (
  SELECT row_number() OVER () AS n, claim_id, member_id, provider_id, paid_amt, CAST(date_trunc('month', service_date) AS DATE) AS month
  FROM medical_claims WHERE service_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
x AS (
  SELECT c.*, m.chronic_condition, p.specialty
  FROM c LEFT JOIN (SELECT DISTINCT member_id, chronic_condition FROM members) m ON m.member_id = c.member_id
  LEFT JOIN (SELECT DISTINCT provider_id, specialty FROM providers) p ON p.provider_id = c.provider_id),
levels AS (SELECT * FROM (VALUES (false, false, false), (true, false, false), (false, true, false), (false, false, true),
                                 (true, true, false), (true, false, true), (false, true, true), (true, true, true)) t(m, c, s)),
once AS (
  SELECT DISTINCT l.m, l.c, l.s, x.n, claim_id, member_id, paid_amt, CASE WHEN l.m THEN month END AS month,
         CASE WHEN l.c THEN chronic_condition END AS chronic_condition, CASE WHEN l.s THEN specialty END AS specialty
  FROM x, levels l),
counted AS (
  SELECT m, c, s, month, chronic_condition, specialty, CAST(sum(paid_amt) AS DECIMAL(20,2)) AS total_paid_amount,
         count(DISTINCT claim_id) AS claim_count, count(DISTINCT member_id) AS member_count
  FROM once GROUP BY ALL)
SELECT CASE WHEN m OR c OR s THEN concat_ws(',', CASE WHEN m THEN 'month' END, CASE WHEN c THEN 'chronic_condition' END,
                                            CASE WHEN s THEN 'specialty' END) ELSE 'all' END AS level,
       month, chronic_condition, specialty, total_paid_amount, claim_count, member_count
FROM counted
