-- Spend, distinct fills and half-up mean cost per fill by drug class (mean via integer cents).
SELECT drug_class,
       sum(paid_amt) AS total_pharmacy_spend,
       count(DISTINCT rx_id) AS fill_count,
       CAST((2 * CAST(sum(paid_amt) * 100 AS HUGEINT) + count(paid_amt)) // nullif(2 * count(paid_amt), 0) AS DECIMAL(18,0))
         * CAST(0.01 AS DECIMAL(3,2)) AS avg_cost_per_fill
FROM pharmacy_claims
GROUP BY drug_class
