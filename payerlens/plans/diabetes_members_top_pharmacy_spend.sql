-- Ten diabetes-flagged members with the largest pharmacy spend.
SELECT m.member_id, m.name, m.chronic_condition,
       sum(p.paid_amt) AS total_pharmacy_spend,
       count(DISTINCT p.rx_id) AS fill_count
FROM members m
JOIN pharmacy_claims p ON p.member_id = m.member_id
WHERE m.chronic_condition = 'Diabetes'
GROUP BY 1, 2, 3
ORDER BY total_pharmacy_spend DESC NULLS LAST, m.member_id ASC, m.name ASC NULLS LAST
LIMIT 10
