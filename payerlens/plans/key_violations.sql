-- Duplicate keys and orphan foreign keys of the four payer tables.
WITH d AS (
  SELECT 'members_duplicate_key' AS chk, n FROM (SELECT count(*) n FROM members GROUP BY member_id HAVING count(*) > 1)
  UNION ALL SELECT 'providers_duplicate_key', n FROM (SELECT count(*) n FROM providers GROUP BY provider_id HAVING count(*) > 1)
  UNION ALL SELECT 'medical_claims_duplicate_key', n FROM (SELECT count(*) n FROM medical_claims GROUP BY claim_id HAVING count(*) > 1)
  UNION ALL SELECT 'pharmacy_claims_duplicate_key', n FROM (SELECT count(*) n FROM pharmacy_claims GROUP BY rx_id HAVING count(*) > 1)),
names AS (SELECT * FROM (VALUES ('members_duplicate_key'), ('providers_duplicate_key'),
                                ('medical_claims_duplicate_key'), ('pharmacy_claims_duplicate_key')) t(chk)),
o AS (
  SELECT 'medical_claims_orphan_member' AS chk, member_id AS fk FROM medical_claims c
    WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = c.member_id)
  UNION ALL SELECT 'medical_claims_orphan_provider', provider_id FROM medical_claims c
    WHERE provider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = c.provider_id)
  UNION ALL SELECT 'pharmacy_claims_orphan_member', member_id FROM pharmacy_claims f
    WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = f.member_id)
  UNION ALL SELECT 'pharmacy_claims_orphan_prescriber', prescriber_id FROM pharmacy_claims f
    WHERE prescriber_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = f.prescriber_id)),
onames AS (SELECT * FROM (VALUES ('medical_claims_orphan_member'), ('medical_claims_orphan_provider'),
                                 ('pharmacy_claims_orphan_member'), ('pharmacy_claims_orphan_prescriber')) t(chk))
SELECT names.chk AS "check", count(d.n) AS keys, coalesce(sum(d.n), 0)::BIGINT AS rows
FROM names LEFT JOIN d ON d.chk = names.chk GROUP BY names.chk
UNION ALL
SELECT onames.chk, count(DISTINCT o.fk), count(o.fk) FROM onames LEFT JOIN o ON o.chk = onames.chk GROUP BY onames.chk
