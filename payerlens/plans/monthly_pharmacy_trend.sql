-- Pharmacy spend and distinct fills per month since 2024-12-31.
SELECT CAST(date_trunc('month', fill_date) AS DATE) AS month,
       sum(paid_amt) AS total_pharmacy_spend,
       count(DISTINCT rx_id) AS fill_count
FROM pharmacy_claims
WHERE fill_date >= DATE '2025-12-31' - INTERVAL 1 YEAR
GROUP BY 1
