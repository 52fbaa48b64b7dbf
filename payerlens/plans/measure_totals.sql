-- The thirteen model measures over whole tables; decimal means rounded half up to six places.
WITH m AS (
  SELECT count(DISTINCT member_id) AS member_count,
         count(DISTINCT CASE WHEN enrollment_end IS NULL THEN member_id END) AS active_member_count
  FROM members),
c AS (
  SELECT sum(paid_amt) AS total_paid_amount, sum(billed_amt) AS total_billed_amount,
         sum(allowed_amt) AS total_allowed_amount, count(DISTINCT claim_id) AS claim_count,
         CAST((2 * CAST(sum(paid_amt) * 100 AS HUGEINT) * 10000 + count(paid_amt)) // nullif(2 * count(paid_amt), 0) AS DECIMAL(18,0))
           * CAST(0.000001 AS DECIMAL(7,6)) AS avg_paid_per_claim
  FROM medical_claims),
p AS (
  SELECT sum(paid_amt) AS total_pharmacy_spend, count(DISTINCT rx_id) AS rx_count,
         avg(days_supply) AS avg_days_supply,
         CAST((2 * CAST(sum(paid_amt) * 100 AS HUGEINT) * 10000 + count(paid_amt)) // nullif(2 * count(paid_amt), 0) AS DECIMAL(18,0))
           * CAST(0.000001 AS DECIMAL(7,6)) AS avg_pharmacy_cost_per_fill
  FROM pharmacy_claims),
v AS (
  SELECT CAST((2 * CAST(sum(avg_cost_per_visit) * 100 AS HUGEINT) * 10000 + count(avg_cost_per_visit))
              // nullif(2 * count(avg_cost_per_visit), 0) AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS avg_cost_benchmark,
         count(DISTINCT provider_id) AS provider_count
  FROM providers)
SELECT m.member_count, m.active_member_count, c.total_paid_amount, c.total_billed_amount, c.total_allowed_amount,
       c.claim_count, c.avg_paid_per_claim, p.total_pharmacy_spend, p.rx_count, p.avg_days_supply,
       p.avg_pharmacy_cost_per_fill, v.avg_cost_benchmark, v.provider_count
FROM m, c, p, v
