-- Fills with one members row, the prescriber's specialty and the formulary tier by dash-free NDC.
WITH mem AS (
  SELECT member_id, min({'a0': name IS NOT NULL, 'a': name, 'b0': plan_type IS NOT NULL, 'b': plan_type,
                         'c0': chronic_condition IS NOT NULL, 'c': chronic_condition}) AS r
  FROM members GROUP BY member_id),
prv AS (SELECT provider_id, min({'a0': specialty IS NOT NULL, 'a': specialty}) AS r FROM providers GROUP BY provider_id),
frm AS (
  SELECT replace(ndc_code, '-', '') AS k, min({'a0': tier IS NOT NULL, 'a': tier, 'b0': is_maintenance IS NOT NULL, 'b': is_maintenance}) AS r
  FROM formulary GROUP BY 1)
SELECT f.rx_id, f.member_id, f.drug_name, f.ndc_code, f.drug_class, f.days_supply, f.paid_amt, f.fill_date, f.prescriber_id,
       mem.r.a AS member_name, mem.r.b AS plan_type, mem.r.c AS chronic_condition, prv.r.a AS prescriber_specialty,
       frm.r.a AS tier, frm.r.b AS is_maintenance
FROM pharmacy_claims f
LEFT JOIN mem ON mem.member_id = f.member_id
LEFT JOIN prv ON prv.provider_id = f.prescriber_id
LEFT JOIN frm ON frm.k = replace(f.ndc_code, '-', '')
