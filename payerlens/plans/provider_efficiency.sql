-- Per provider: distinct approved claims, half-up mean paid, specialty mean cost per visit, ratio and rank in specialty.
-- One providers row per key (the smallest, NULL fields first); means are rounded half up on exact integers.
WITH prv AS (
  SELECT provider_id, min({'a0': specialty IS NOT NULL, 'a': specialty,
                           'b0': avg_cost_per_visit IS NOT NULL, 'b': avg_cost_per_visit}) AS r
  FROM providers GROUP BY provider_id),
profile AS (SELECT provider_id, r.a AS specialty, r.b AS cost FROM prv),
clm AS (
  SELECT provider_id, count(DISTINCT claim_id) AS claim_count,
         CAST((2 * CAST(sum(paid_amt) * 100 AS HUGEINT) + count(paid_amt)) // nullif(2 * count(paid_amt), 0) AS DECIMAL(18,0))
           * CAST(0.01 AS DECIMAL(3,2)) AS avg_paid
  FROM medical_claims WHERE claim_status = 'Approved' GROUP BY provider_id),
bench AS (
  SELECT specialty,
         CAST((2 * CAST(sum(cost) * 1000000 AS HUGEINT) + count(cost)) // nullif(2 * count(cost), 0) AS DECIMAL(24,0))
           * CAST(0.000001 AS DECIMAL(7,6)) AS specialty_benchmark
  FROM profile GROUP BY specialty),
scored AS (
  SELECT p.provider_id, p.specialty, coalesce(c.claim_count, 0) AS claim_count,
         CAST(c.avg_paid AS DECIMAL(14,2)) AS avg_paid, CAST(b.specialty_benchmark AS DECIMAL(14,6)) AS specialty_benchmark
  FROM profile p
  LEFT JOIN clm c ON c.provider_id = p.provider_id
  LEFT JOIN bench b ON b.specialty IS NOT DISTINCT FROM p.specialty)
SELECT provider_id, specialty, CAST(claim_count AS BIGINT) AS claim_count, avg_paid, specialty_benchmark,
       CASE WHEN specialty_benchmark <> 0 THEN CAST(avg_paid AS DOUBLE) / CAST(specialty_benchmark AS DOUBLE) END AS ratio,
       CAST(rank() OVER (PARTITION BY specialty ORDER BY avg_paid DESC NULLS LAST) AS INTEGER) AS rank_in_specialty
FROM scored
