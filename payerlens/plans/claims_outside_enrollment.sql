-- Distinct claim and fill rows dated outside every enrollment span of their member.
WITH c AS (
  SELECT 'medical' AS source, claim_id, member_id, service_date AS claim_date
  FROM (SELECT DISTINCT * FROM medical_claims) WHERE service_date IS NOT NULL
  UNION ALL
  SELECT 'pharmacy', rx_id, member_id, fill_date FROM (SELECT DISTINCT * FROM pharmacy_claims) WHERE fill_date IS NOT NULL),
spans AS (
  SELECT member_id, enrollment_start AS s, coalesce(enrollment_end, DATE '9999-12-31') AS e FROM members
  WHERE enrollment_start IS NOT NULL AND coalesce(enrollment_end, DATE '9999-12-31') >= enrollment_start),
r AS (
  SELECT c.*,
         EXISTS (SELECT 1 FROM members m WHERE m.member_id = c.member_id) AS known,
         EXISTS (SELECT 1 FROM spans s WHERE s.member_id = c.member_id AND s.s <= c.claim_date AND c.claim_date <= s.e) AS covered,
         (SELECT min(m.enrollment_start) FROM members m WHERE m.member_id = c.member_id) AS first_start
  FROM c)
SELECT source, claim_id, member_id, claim_date,
       CASE WHEN NOT known THEN 'no_member' WHEN claim_date < first_start THEN 'before_enrollment' ELSE 'outside_span' END AS reason
FROM r WHERE NOT covered
