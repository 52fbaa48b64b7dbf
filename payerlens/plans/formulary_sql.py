"""DuckDB statements stating the pharmacy rule audits over views named after the tables (test references)."""

_MATCHED = """
f AS (SELECT DISTINCT * FROM pharmacy_claims),
frm AS (
  SELECT replace(ndc_code, '-', '') AS k,
         min({'a0': tier IS NOT NULL, 'a': tier, 'b0': is_maintenance IS NOT NULL, 'b': is_maintenance,
              'c0': pa_category IS NOT NULL, 'c': pa_category, 'd0': step_pathway IS NOT NULL, 'd': step_pathway,
              'e0': step IS NOT NULL, 'e': step}) AS r
  FROM formulary GROUP BY 1),
j AS (
  SELECT f.*, replace(f.ndc_code, '-', '') AS nk, frm.k IS NOT NULL AS matched,
         frm.r.a AS tier, frm.r.b AS is_maintenance, frm.r.c AS pa_category, frm.r.d AS step_pathway, frm.r.e AS step,
         CAST(ceil(f.days_supply / 30.0) AS INTEGER) AS units
  FROM f LEFT JOIN frm ON frm.k = replace(f.ndc_code, '-', ''))"""

_RULES = _MATCHED + """,
cs AS (
  SELECT *,
    CASE WHEN NOT matched OR days_supply IS NULL THEN NULL ELSE days_supply = 90 AND coalesce(is_maintenance, false) END AS mail,
    CAST(CASE WHEN NOT matched OR days_supply IS NULL OR days_supply <= 0 THEN NULL
         WHEN tier BETWEEN 1 AND 4 THEN (CASE tier WHEN 1 THEN 10 WHEN 2 THEN 25 WHEN 3 THEN 50 WHEN 4 THEN 90 END)
              * (CASE WHEN days_supply = 90 AND coalesce(is_maintenance, false) THEN 2 ELSE units END)
         WHEN tier = 5 AND paid_amt IS NOT NULL THEN round(least(paid_amt * 0.25, 250 * units), 2) END AS DECIMAL(10,2)) AS member_cost,
    CASE WHEN NOT matched THEN NULL WHEN pa_category IS NULL THEN false
         WHEN pa_category = 'Opioid' THEN (CASE WHEN days_supply IS NULL THEN NULL ELSE days_supply > 7 END)
         ELSE true END AS needs_pa
  FROM j),
pa AS (
  SELECT *,
    CASE WHEN needs_pa IS TRUE THEN EXISTS (
      SELECT 1 FROM prior_auths a WHERE a.member_id = cs.member_id AND a.drug_group = cs.pa_category
        AND a.decision = 'Approved' AND a.decided_on <= cs.fill_date AND cs.fill_date < a.decided_on + INTERVAL 12 MONTH) END AS pa_approved,
    CASE WHEN step = 2 THEN (CASE WHEN fill_date IS NULL THEN NULL ELSE NOT EXISTS (
      SELECT 1 FROM j s WHERE s.step = 1 AND s.member_id = cs.member_id AND s.step_pathway = cs.step_pathway
        AND s.fill_date < cs.fill_date) END) END AS step_violation,
    matched AND member_id IS NOT NULL AND fill_date IS NOT NULL AND (coalesce(is_maintenance, false) OR tier = 5) AS in_scope,
    matched AND member_id IS NOT NULL AND fill_date IS NOT NULL AND coalesce(is_maintenance, false)
      AND (days_supply IS NULL OR days_supply <> 90) AS retail
  FROM cs),
ch AS (
  SELECT *,
    CASE WHEN retail THEN CAST(row_number() OVER (
      PARTITION BY member_id, nk, retail
      ORDER BY fill_date NULLS FIRST, rx_id NULLS FIRST, paid_amt NULLS LAST, days_supply NULLS FIRST, drug_name NULLS FIRST,
               ndc_code NULLS FIRST, drug_class NULLS FIRST, prescriber_id NULLS FIRST) AS INTEGER) END AS retail_seq
  FROM pa)"""

PHARMACY_COST_SHARE = "WITH" + _RULES + """
SELECT rx_id, member_id, paid_amt, days_supply, tier, mail, member_cost FROM ch"""

PRIOR_AUTH_FLAGS = "WITH" + _RULES + """
SELECT rx_id, member_id, fill_date, pa_category, needs_pa, pa_approved FROM ch"""

STEP_THERAPY_VIOLATIONS = "WITH" + _RULES + """
SELECT rx_id, member_id, fill_date, step_pathway, step_violation AS violation FROM ch WHERE step = 2"""

CHANNEL_VIOLATIONS = "WITH" + _RULES + """
SELECT rx_id, member_id, fill_date, retail_seq, CASE WHEN retail THEN retail_seq > 2 END AS retail_violation,
       CASE WHEN tier = 5 THEN NULL ELSE false END AS specialty_violation
FROM ch WHERE in_scope"""

PHARMACY_CLAIM_AUDIT = "WITH" + _RULES + """
SELECT rx_id, member_id, fill_date, paid_amt, member_cost, needs_pa, pa_approved, step_violation,
       CASE WHEN retail THEN retail_seq > 2 END AS retail_violation
FROM ch"""

MAINTENANCE_RETAIL_COST = "WITH" + _RULES + """
SELECT rx_id, member_id, fill_date, retail_seq, member_cost AS usual_cost, paid_amt AS full_cost FROM ch WHERE retail AND retail_seq > 2"""

PRIOR_AUTH_TURNAROUND = "WITH" + _RULES + """,
g AS (SELECT drug_group FROM prior_auths WHERE drug_group IS NOT NULL UNION SELECT pa_category FROM formulary WHERE pa_category IS NOT NULL)
SELECT drug_group,
  (SELECT count(*) FROM prior_auths a WHERE a.drug_group = g.drug_group AND decision = 'Approved') AS approved,
  (SELECT count(*) FROM prior_auths a WHERE a.drug_group = g.drug_group AND decision = 'Denied') AS denied,
  (SELECT count(*) FROM prior_auths a WHERE a.drug_group = g.drug_group AND decision = 'Pending') AS pending,
  (SELECT avg(a.decided_on - r.d) FROM prior_auths a JOIN (SELECT auth_id, min(requested_on) AS d FROM auth_requests GROUP BY 1) r ON r.auth_id = a.auth_id
   WHERE a.drug_group = g.drug_group AND decision IN ('Approved', 'Denied')) AS avg_days_to_decision,
  (SELECT count(*) FROM ch WHERE needs_pa AND pa_category = g.drug_group) AS fills_needing_pa,
  (SELECT count(*) FROM ch WHERE needs_pa AND NOT pa_approved AND pa_category = g.drug_group) AS uncovered_fills,
  (SELECT count(*) FROM ch WHERE needs_pa AND NOT pa_approved AND pa_category = g.drug_group
     AND EXISTS (SELECT 1 FROM prior_auths a WHERE a.decision = 'Approved' AND a.drug_group = ch.pa_category
                   AND a.member_id = ch.member_id AND a.decided_on > ch.fill_date)) AS fills_before_approval
FROM g"""

# Every covered day of the year is listed, then counted once per class.
PHARMACY_ADHERENCE_BY_CLASS = """
WITH RECURSIVE f AS (
  SELECT DISTINCT p.rx_id, p.member_id, replace(p.ndc_code, '-', '') AS k, p.fill_date, p.days_supply, m.drug_class
  FROM pharmacy_claims p JOIN formulary m ON replace(m.ndc_code, '-', '') = replace(p.ndc_code, '-', '')
  WHERE m.is_maintenance AND year(p.fill_date) = 2024 AND p.member_id IS NOT NULL AND p.days_supply > 0),
o AS (SELECT *, fill_date - DATE '2024-01-01' AS d, row_number() OVER (PARTITION BY member_id, k, drug_class ORDER BY fill_date, rx_id, days_supply) AS rn FROM f),
c AS (
  SELECT member_id, k, drug_class, rn, d AS s, d + days_supply AS e FROM o WHERE rn = 1
  UNION ALL
  SELECT o.member_id, o.k, o.drug_class, o.rn, greatest(o.d, c.e), greatest(o.d, c.e) + o.days_supply
  FROM c JOIN o ON o.member_id = c.member_id AND o.k = c.k AND o.drug_class = c.drug_class AND o.rn = c.rn + 1),
days AS (SELECT DISTINCT member_id, drug_class, unnest(range(s, least(e, 366))) AS day FROM c WHERE s < 366),
n AS (SELECT member_id, drug_class, count(*) AS fills FROM f GROUP BY 1, 2 HAVING count(*) >= 2),
p AS (SELECT n.member_id, n.drug_class, count(days.day) AS covered FROM n LEFT JOIN days USING (member_id, drug_class) GROUP BY 1, 2)
SELECT drug_class, 2024 AS year, count(*) AS members, count(CASE WHEN 5 * covered >= 4 * 366 THEN 1 END) AS adherent, avg(covered / 366.0) AS avg_pdc
FROM p GROUP BY 1"""
