"""DuckDB statements stating the drug benefit reviews over views named after the tables (test references)."""

from payerlens.plans.formulary_sql import PRIOR_AUTH_FLAGS

# Therapy can only stop where the supply of some fill ends.
THERAPY_PERSISTENCE = """
WITH f AS (
  SELECT DISTINCT p.member_id, m.drug_class, p.fill_date AS d, p.fill_date + p.days_supply AS e
  FROM pharmacy_claims p JOIN formulary m ON replace(m.ndc_code, '-', '') = replace(p.ndc_code, '-', '')
  WHERE m.is_maintenance AND p.fill_date <= DATE '2025-12-31' AND p.member_id IS NOT NULL AND p.days_supply > 0),
stops AS (
  SELECT member_id, drug_class, min(e) AS stop FROM f a
  WHERE e <= DATE '2025-12-31' - 60 AND NOT EXISTS (
    SELECT 1 FROM f b WHERE b.member_id = a.member_id AND b.drug_class = a.drug_class AND b.d <= a.e + 60 AND b.e > a.e)
  GROUP BY 1, 2),
m AS (
  SELECT drug_class, (coalesce(stop, DATE '2025-12-31' - 60) - start) // 30 AS period, stop IS NOT NULL AS stopped
  FROM (SELECT member_id, drug_class, min(d) AS start FROM f GROUP BY 1, 2) LEFT JOIN stops USING (member_id, drug_class)
  WHERE start <= DATE '2025-12-31' - 60),
p AS (SELECT drug_class, unnest(range(max(period) + 1)) AS period FROM m GROUP BY 1),
r AS (
  SELECT drug_class, period, (SELECT count(*) FROM m WHERE m.drug_class = p.drug_class AND m.period >= p.period) AS at_risk,
    (SELECT count(*) FROM m WHERE m.drug_class = p.drug_class AND m.period = p.period AND stopped) AS stopped
  FROM p)
SELECT *, product(1 - stopped / at_risk) OVER (PARTITION BY drug_class ORDER BY period) AS persistent FROM r"""

FORMULARY_TIER_IMPACT = """
WITH f AS (SELECT DISTINCT * FROM pharmacy_claims WHERE year(fill_date) = 2024 AND paid_amt IS NOT NULL AND days_supply > 0),
t AS (
  SELECT m.ndc_code, t.tier, m.drug_name, m.tier AS current_tier, count(f.rx_id) AS fills, count(DISTINCT f.member_id) AS members,
    CAST(coalesce(sum(CASE WHEN f.rx_id IS NULL THEN 0 WHEN t.tier = 5 THEN round(least(f.paid_amt * 0.25, 250 * CAST(ceil(f.days_supply / 30.0) AS INTEGER)), 2)
      ELSE [10, 25, 50, 90][t.tier] * CASE WHEN m.is_maintenance AND f.days_supply = 90 THEN 2 ELSE ceil(f.days_supply / 30.0) END END), 0) AS DECIMAL(20,2)) AS member_cost
  FROM formulary m CROSS JOIN (SELECT unnest([1, 2, 3, 4, 5]) AS tier) t
  LEFT JOIN f ON replace(f.ndc_code, '-', '') = replace(m.ndc_code, '-', '')
  GROUP BY ALL)
SELECT t.*, t.member_cost - c.member_cost AS cost_change FROM t JOIN t c ON c.ndc_code = t.ndc_code AND c.tier = t.current_tier"""

PRIOR_AUTH_RENEWALS = f"""
WITH flags AS ({PRIOR_AUTH_FLAGS}),
a AS (SELECT *, CAST(decided_on + INTERVAL 12 MONTH AS DATE) AS expires_on FROM prior_auths
      WHERE decision = 'Approved' AND drug_group IS NOT NULL AND decided_on <= DATE '2025-12-31'),
r AS (SELECT *, (SELECT min(b.decided_on) FROM a b WHERE b.member_id = a.member_id AND b.drug_group = a.drug_group AND b.decided_on > a.decided_on) AS renewed_on FROM a)
SELECT auth_id, member_id, drug_group, expires_on, renewed_on,
  CASE WHEN renewed_on <= expires_on THEN 'renewed' WHEN renewed_on > expires_on THEN 'late'
       WHEN expires_on <= DATE '2025-12-31' THEN 'lapsed' ELSE 'active' END AS status,
  (SELECT count(*) FROM flags f WHERE f.needs_pa AND f.member_id = r.member_id AND f.pa_category = r.drug_group AND f.fill_date >= r.expires_on
     AND f.fill_date <= DATE '2025-12-31' AND f.fill_date < coalesce(r.renewed_on, DATE '9999-01-01')) AS uncovered_fills
FROM r"""
