-- Row counts of the four payer tables.
SELECT 'members' AS tbl, count(*) AS row_count FROM members
UNION ALL SELECT 'medical_claims', count(*) FROM medical_claims
UNION ALL SELECT 'pharmacy_claims', count(*) FROM pharmacy_claims
UNION ALL SELECT 'providers', count(*) FROM providers
