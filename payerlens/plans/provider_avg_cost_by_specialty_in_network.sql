-- Half-up mean approved paid per claim by specialty of in-network providers.
SELECT p.specialty,
       CAST((2 * CAST(sum(c.paid_amt) * 100 AS HUGEINT) + count(c.paid_amt)) // nullif(2 * count(c.paid_amt), 0) AS DECIMAL(18,0))
         * CAST(0.01 AS DECIMAL(3,2)) AS avg_paid_per_claim,
       count(DISTINCT c.claim_id) AS claim_count,
       count(DISTINCT p.provider_id) AS provider_count
FROM providers p
JOIN medical_claims c ON c.provider_id = p.provider_id
WHERE p.network_status = 'In-Network' AND c.claim_status = 'Approved'
GROUP BY p.specialty
