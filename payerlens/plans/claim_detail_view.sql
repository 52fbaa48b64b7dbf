-- Claim lines with one members row and one providers row per key (the smallest, NULL fields first), left joined.
WITH mem AS (
  SELECT member_id, min({'a0': name IS NOT NULL, 'a': name, 'b0': gender IS NOT NULL, 'b': gender,
                         'c0': plan_type IS NOT NULL, 'c': plan_type,
                         'd0': chronic_condition IS NOT NULL, 'd': chronic_condition}) AS r
  FROM members GROUP BY member_id),
prv AS (
  SELECT provider_id, min({'a0': name IS NOT NULL, 'a': name, 'b0': specialty IS NOT NULL, 'b': specialty,
                           'c0': network_status IS NOT NULL, 'c': network_status}) AS r
  FROM providers GROUP BY provider_id)
SELECT c.claim_id, c.member_id, c.provider_id, c.service_date, c.icd10_code, c.procedure_code, c.claim_status,
       c.service_type, c.paid_amt, mem.r.a AS member_name, mem.r.b AS gender, mem.r.c AS plan_type,
       mem.r.d AS chronic_condition, prv.r.a AS provider_name, prv.r.b AS specialty, prv.r.c AS network_status
FROM medical_claims c
LEFT JOIN mem ON mem.member_id = c.member_id
LEFT JOIN prv ON prv.provider_id = c.provider_id
