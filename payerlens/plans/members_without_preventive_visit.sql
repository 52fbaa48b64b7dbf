-- Active members with no preventive claim on or after 2024-12-31 (as_of 2025-12-31 minus a year).
SELECT count(*) AS members_without_preventive_visit
FROM (SELECT DISTINCT member_id FROM members WHERE enrollment_end IS NULL) a
WHERE NOT EXISTS (
  SELECT 1 FROM medical_claims c
  WHERE c.member_id = a.member_id
    AND c.service_type = 'Preventive'
    AND c.service_date >= DATE '2025-12-31' - INTERVAL 1 YEAR)
