-- Medical paid and distinct claims per month and status since 2024-12-31.
SELECT CAST(date_trunc('month', service_date) AS DATE) AS month,
       claim_status,
       sum(paid_amt) AS total_paid_amt,
       count(DISTINCT claim_id) AS claim_count
FROM medical_claims
WHERE service_date >= DATE '2025-12-31' - INTERVAL 1 YEAR
GROUP BY 1, 2
