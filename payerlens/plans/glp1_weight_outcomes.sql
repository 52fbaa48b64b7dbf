-- Weight after the first GLP-1 fill, by drug and 30-day period.
WITH s AS (
  SELECT p.member_id, f.drug_name, min(p.fill_date) AS start
  FROM pharmacy_claims p JOIN formulary f ON replace(f.ndc_code, '-', '') = replace(p.ndc_code, '-', '')
  WHERE f.pa_category = 'GLP-1' AND p.member_id IS NOT NULL AND p.fill_date IS NOT NULL GROUP BY 1, 2),
w AS (SELECT DISTINCT * FROM weights WHERE weighed_on IS NOT NULL AND weight_kg > 0),
b AS (
  SELECT s.*, (SELECT w.weight_kg FROM w WHERE w.member_id = s.member_id AND w.weighed_on <= s.start
               ORDER BY w.weighed_on DESC, w.weigh_id DESC LIMIT 1) AS baseline
  FROM s),
a AS (
  SELECT b.drug_name, b.member_id, CAST(floor((w.weighed_on - b.start) / 30) AS INTEGER) AS period, b.baseline, w.weight_kg,
         row_number() OVER (PARTITION BY b.drug_name, b.member_id, floor((w.weighed_on - b.start) / 30)
                            ORDER BY w.weighed_on DESC, w.weigh_id DESC) AS rn
  FROM b JOIN w ON w.member_id = b.member_id AND w.weighed_on > b.start WHERE b.baseline IS NOT NULL)
SELECT drug_name, period, count(*) AS members,
       avg((CAST(weight_kg AS DOUBLE) - CAST(baseline AS DOUBLE)) / CAST(baseline AS DOUBLE)) AS avg_change,
       count(CASE WHEN 20 * weight_kg <= 19 * baseline THEN 1 END) AS lost_5pct
FROM a WHERE rn = 1 GROUP BY 1, 2
