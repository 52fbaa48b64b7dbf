-- Members missing medical claims, pharmacy fills or both.
WITH ids AS (SELECT DISTINCT member_id FROM members),
f AS (
  SELECT i.member_id,
         EXISTS (SELECT 1 FROM medical_claims c WHERE c.member_id = i.member_id) AS has_medical,
         EXISTS (SELECT 1 FROM pharmacy_claims p WHERE p.member_id = i.member_id) AS has_pharmacy
  FROM ids i)
SELECT member_id, has_medical, has_pharmacy FROM f WHERE NOT (has_medical AND has_pharmacy)
