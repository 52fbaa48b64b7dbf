-- Outreach attempts followed within 90 days by the care that closes the gap.
WITH a AS (
  SELECT DISTINCT ON (attempt_id) attempt_id, lower(trim(channel)) AS channel, measure, member_id, attempted_on, responded FROM outreach_responses),
sets AS (
  SELECT *, CASE WHEN code_set = 'mammogram' THEN 'BCS' WHEN code_set = 'eye_exam' THEN 'EED' ELSE 'COL' END AS measure FROM code_sets
  WHERE code_set IN ('colonoscopy', 'sigmoidoscopy', 'ct_colonography', 'stool_dna', 'fobt_fit', 'mammogram', 'eye_exam')),
coded AS (
  SELECT member_id, service_date, code_key, field
  FROM (SELECT member_id, service_date, upper(trim(icd10_code)) AS code_key, 'icd10_code' AS field FROM medical_claims WHERE claim_status = 'Approved'
        UNION ALL
        SELECT member_id, service_date, upper(trim(procedure_code)), 'procedure_code' FROM medical_claims WHERE claim_status = 'Approved')),
ev AS (
  SELECT c.member_id, s.measure, c.service_date AS d FROM coded c JOIN sets s ON s.field = c.field
    AND CASE WHEN s.is_prefix THEN starts_with(c.code_key, upper(trim(s.code))) ELSE c.code_key = upper(trim(s.code)) END
  UNION ALL
  SELECT member_id, 'EED', service_date FROM medical_claims
  WHERE claim_status = 'Approved' AND provider_id IN (SELECT provider_id FROM providers WHERE specialty = 'Ophthalmology')
  UNION ALL
  SELECT member_id, 'HBD', result_date FROM labs WHERE upper(trim(test)) = 'HBA1C' AND result_value <= 9.0
  UNION ALL
  SELECT f.member_id, CASE g.code_set WHEN 'oral_diabetes_drug' THEN 'MAD' WHEN 'ace_arb' THEN 'MAH' ELSE 'SPC' END, f.fill_date
  FROM pharmacy_claims f JOIN code_sets g ON g.field = 'ndc_code' AND g.code_set IN ('oral_diabetes_drug', 'ace_arb', 'statin')
    AND replace(g.code, '-', '') = replace(f.ndc_code, '-', '')),
j AS (
  SELECT a.*, EXISTS (SELECT 1 FROM ev WHERE ev.member_id = a.member_id AND ev.measure = a.measure
                        AND ev.d > a.attempted_on AND ev.d <= a.attempted_on + 90) AS followed
  FROM a)
SELECT channel, measure, count(*) AS attempts, count(CASE WHEN responded = 1 THEN 1 END) AS responses,
       count(CASE WHEN followed THEN 1 END) AS followed, count(CASE WHEN followed AND responded = 1 THEN 1 END) AS followed_responses
FROM j GROUP BY 1, 2
