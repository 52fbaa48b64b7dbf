-- Top five chronic conditions by approved paid amount, every members-claims pairing counted.
SELECT m.chronic_condition,
       sum(c.paid_amt) AS total_paid_amt,
       count(DISTINCT c.claim_id) AS claim_count,
       count(DISTINCT m.member_id) AS member_count
FROM members m
JOIN medical_claims c ON c.member_id = m.member_id
WHERE c.claim_status = 'Approved'
GROUP BY m.chronic_condition
ORDER BY total_paid_amt DESC NULLS LAST, m.chronic_condition ASC NULLS LAST
LIMIT 5
