-- Twenty providers with the most distinct claims and their share of all distinct claims.
SELECT provider_id,
       count(DISTINCT claim_id) AS claim_count,
       sum(paid_amt) AS total_paid,
       CAST(count(DISTINCT claim_id) AS DOUBLE) / (SELECT count(DISTINCT claim_id) FROM medical_claims) AS share
FROM medical_claims
WHERE provider_id IS NOT NULL
GROUP BY provider_id
ORDER BY claim_count DESC, provider_id ASC
LIMIT 20
