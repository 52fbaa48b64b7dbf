"""DuckDB statements stating the quality measures for measurement year 2024 over views named after the tables.

They are written independently of the Spark jobs (coverage is walked fill by
fill with a recursive query) and serve as the test suite's reference results.
"""

_ELIGIBILITY = """
person AS (
  SELECT member_id, min(dob) AS dob, min(gender) AS gender FROM members GROUP BY member_id),
spans AS (
  SELECT member_id, enrollment_start AS s, coalesce(enrollment_end, DATE '9999-12-31') AS e FROM members
  WHERE enrollment_start IS NOT NULL AND coalesce(enrollment_end, DATE '9999-12-31') >= enrollment_start),
months AS (SELECT CAST(m AS DATE) AS m FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
cov AS (
  SELECT spans.member_id, count(DISTINCT months.m) AS n FROM spans
  JOIN months ON spans.s <= months.m AND spans.e >= last_day(months.m) GROUP BY 1),
elig AS (
  SELECT p.member_id, 2024 - year(p.dob) AS age, p.gender, coalesce(cov.n, 0) AS months_enrolled
  FROM person p LEFT JOIN cov ON cov.member_id = p.member_id)"""


def _evidence(name: str, sets: tuple[str, ...], lookback: str = "r.lookback_years", columns: str = "c.member_id") -> str:
    names = ", ".join(f"'{s}'" for s in sets)
    return f"""
{name} AS (
  SELECT DISTINCT {columns} FROM medical_claims c JOIN code_sets r ON r.code_set IN ({names}) AND (
      (r.field = 'icd10_code' AND ((NOT r.is_prefix AND upper(trim(c.icd10_code)) = upper(trim(r.code)))
                                OR (r.is_prefix AND starts_with(upper(trim(c.icd10_code)), upper(trim(r.code))))))
   OR (r.field = 'procedure_code' AND ((NOT r.is_prefix AND upper(trim(c.procedure_code)) = upper(trim(r.code)))
                                OR (r.is_prefix AND starts_with(upper(trim(c.procedure_code)), upper(trim(r.code)))))))
  WHERE c.claim_status = 'Approved' AND c.member_id IS NOT NULL AND c.service_date <= DATE '2024-12-31'
    AND ({lookback} >= 99 OR c.service_date >= make_date(CASE WHEN {lookback} = 0 THEN 2024 ELSE 2024 - {lookback} + 1 END, 1, 1)))"""


def _pdc(groups: tuple[str, ...]) -> str:
    names = ", ".join(f"'{g}'" for g in groups)
    return f"""
fills AS (
  SELECT DISTINCT f.rx_id, f.member_id, f.fill_date, f.days_supply, g.code_set AS drug_group
  FROM pharmacy_claims f JOIN code_sets g
    ON g.field = 'ndc_code' AND g.code_set IN ({names}) AND replace(g.code, '-', '') = replace(f.ndc_code, '-', '')
  WHERE f.fill_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND f.member_id IS NOT NULL AND f.days_supply > 0),
ordered AS (
  SELECT *, datediff('day', DATE '2024-01-01', fill_date) AS d,
         row_number() OVER (PARTITION BY member_id, drug_group ORDER BY fill_date, rx_id, days_supply) AS rn
  FROM fills),
chain AS (
  SELECT member_id, drug_group, rn, d + days_supply AS e, days_supply AS s FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.member_id, o.drug_group, o.rn, greatest(o.d, c.e) + o.days_supply, o.days_supply
  FROM chain c JOIN ordered o ON o.member_id = c.member_id AND o.drug_group = c.drug_group AND o.rn = c.rn + 1),
pdc AS (
  SELECT member_id, drug_group, count(*) AS fills,
         CAST(sum(greatest(0, least(e, 366) - (e - s))) AS INTEGER) AS covered_days
  FROM chain GROUP BY 1, 2)"""


MEMBER_PDC = "WITH RECURSIVE" + _pdc(("oral_diabetes_drug", "ace_arb", "statin", "metformin")) + """
SELECT member_id, drug_group, 2024 AS year, fills, covered_days, covered_days / 366.0 AS pdc,
       5 * covered_days >= 4 * 366 AS adherent
FROM pdc"""

COLORECTAL_SCREENING = "WITH" + _ELIGIBILITY + "," + _evidence("excl", ("colorectal_cancer", "colectomy"), "99") + "," + _evidence(
    "screen", ("colonoscopy", "sigmoidoscopy", "ct_colonography", "stool_dna", "fobt_fit")
) + """
SELECT e.member_id, 'COL' AS measure, 2024 AS year, s.member_id IS NOT NULL AS in_numerator, s.member_id IS NULL AS open_gap
FROM elig e LEFT JOIN screen s ON s.member_id = e.member_id
WHERE e.age BETWEEN 45 AND 75 AND e.months_enrolled = 12 AND e.member_id NOT IN (SELECT member_id FROM excl)"""

DIABETES_EYE_EXAM = "WITH" + _ELIGIBILITY + "," + _evidence("dm", ("diabetes",), "0") + "," + _evidence("eye", ("eye_exam",), "0") + """,
oph AS (
  SELECT DISTINCT c.member_id FROM medical_claims c
  WHERE c.claim_status = 'Approved' AND c.service_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = c.provider_id AND p.specialty = 'Ophthalmology')),
hit AS (SELECT member_id FROM oph UNION SELECT member_id FROM eye)
SELECT e.member_id, 'EED' AS measure, 2024 AS year, h.member_id IS NOT NULL AS in_numerator, h.member_id IS NULL AS open_gap
FROM elig e LEFT JOIN hit h ON h.member_id = e.member_id
WHERE e.age BETWEEN 18 AND 75 AND e.months_enrolled >= 11 AND e.member_id IN (SELECT member_id FROM dm)"""

HBA1C_POOR_CONTROL = "WITH" + _ELIGIBILITY + "," + _evidence("dm", ("diabetes",), "0") + """,
res AS (
  SELECT member_id, result_value,
         row_number() OVER (PARTITION BY member_id ORDER BY result_date DESC, lab_id DESC, result_value DESC) AS rn
  FROM labs
  WHERE upper(trim(test)) = 'HBA1C' AND result_value IS NOT NULL
    AND result_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT e.member_id, 'HBD' AS measure, 2024 AS year, r.result_value AS latest_value,
       r.result_value > 9.0 AS in_numerator, r.result_value > 9.0 AS open_gap
FROM elig e JOIN res r ON r.member_id = e.member_id AND r.rn = 1
WHERE e.age BETWEEN 18 AND 75 AND e.member_id IN (SELECT member_id FROM dm)"""

DIABETES_ADHERENCE = "WITH RECURSIVE" + _ELIGIBILITY + "," + _pdc(("oral_diabetes_drug",)) + """
SELECT e.member_id, 'MAD' AS measure, 2024 AS year, p.covered_days / 366.0 AS pdc,
       5 * p.covered_days >= 4 * 366 AS in_numerator, NOT (5 * p.covered_days >= 4 * 366) AS open_gap
FROM elig e JOIN pdc p ON p.member_id = e.member_id
WHERE e.age BETWEEN 18 AND 75 AND p.fills >= 2"""

HYPERTENSION_ADHERENCE = "WITH RECURSIVE" + _ELIGIBILITY + "," + _evidence("htn", ("hypertension",), "0") + "," + _pdc(("ace_arb",)) + """
SELECT e.member_id, 'MAH' AS measure, 2024 AS year, p.covered_days / 366.0 AS pdc,
       5 * p.covered_days >= 4 * 366 AS in_numerator, NOT (5 * p.covered_days >= 4 * 366) AS open_gap
FROM elig e JOIN pdc p ON p.member_id = e.member_id
WHERE e.age BETWEEN 18 AND 85 AND p.fills >= 2 AND e.member_id IN (SELECT member_id FROM htn)"""

BREAST_SCREENING = "WITH" + _ELIGIBILITY + "," + _evidence("excl", ("bilateral_mastectomy",), "99") + "," + _evidence("mam", ("mammogram",)) + """
SELECT e.member_id, 'BCS' AS measure, 2024 AS year, m.member_id IS NOT NULL AS in_numerator, m.member_id IS NULL AS open_gap
FROM elig e LEFT JOIN mam m ON m.member_id = e.member_id
WHERE e.gender = 'F' AND e.age BETWEEN 50 AND 74 AND e.months_enrolled = 12 AND e.member_id NOT IN (SELECT member_id FROM excl)"""

STATIN_USE = "WITH" + _ELIGIBILITY + "," + _evidence("cvd", ("vascular_disease",), "0") + """,
st AS (
  SELECT DISTINCT f.member_id FROM pharmacy_claims f JOIN code_sets g
    ON g.field = 'ndc_code' AND g.code_set = 'statin' AND replace(g.code, '-', '') = replace(f.ndc_code, '-', '')
  WHERE f.fill_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT e.member_id, 'SPC' AS measure, 2024 AS year, s.member_id IS NOT NULL AS in_numerator, s.member_id IS NULL AS open_gap
FROM elig e LEFT JOIN st s ON s.member_id = e.member_id
WHERE e.age BETWEEN 21 AND 75 AND e.months_enrolled = 12 AND e.member_id IN (SELECT member_id FROM cvd)"""


_MEASURE_SQL = {
    "COL": COLORECTAL_SCREENING,
    "EED": DIABETES_EYE_EXAM,
    "HBD": HBA1C_POOR_CONTROL,
    "MAD": DIABETES_ADHERENCE,
    "MAH": HYPERTENSION_ADHERENCE,
    "BCS": BREAST_SCREENING,
    "SPC": STATIN_USE,
}

ALL_MEASURE_RESULTS = "\nUNION ALL\n".join(
    f"SELECT member_id, measure, in_numerator, open_gap FROM ({sql})" for sql in _MEASURE_SQL.values()
)

_TARGET = """CASE measure WHEN 'COL' THEN 0.72 WHEN 'EED' THEN 0.79 WHEN 'HBD' THEN 0.21 WHEN 'MAD' THEN 0.87
  WHEN 'MAH' THEN 0.87 WHEN 'BCS' THEN 0.78 WHEN 'SPC' THEN 0.88 END"""

QUALITY_SCORECARD = f"""
WITH res AS ({ALL_MEASURE_RESULTS}),
plans AS (SELECT DISTINCT member_id, plan_id FROM members),
agg AS (
  SELECT r.measure, p.plan_id, count(DISTINCT r.member_id) AS eligible,
         count(DISTINCT CASE WHEN r.in_numerator THEN r.member_id END) AS numerator
  FROM res r JOIN plans p ON p.member_id = r.member_id GROUP BY 1, 2)
SELECT measure, plan_id, eligible, numerator, CAST(numerator AS DOUBLE) / eligible AS rate,
       CAST({_TARGET} AS DOUBLE) AS target,
       CASE WHEN measure = 'HBD' THEN CAST(numerator AS DOUBLE) / eligible < {_TARGET}
            ELSE CAST(numerator AS DOUBLE) / eligible >= {_TARGET} END AS meets_target
FROM agg"""

QUALITY_MEASURE_RUN = f"""
WITH res AS ({ALL_MEASURE_RESULTS}),
codes AS (SELECT * FROM (VALUES ('COL'), ('EED'), ('HBD'), ('MAD'), ('MAH'), ('BCS'), ('SPC')) t(measure)),
agg AS (
  SELECT c.measure, count(r.member_id) AS eligible, count(CASE WHEN r.in_numerator THEN 1 END) AS numerator
  FROM codes c LEFT JOIN res r ON r.measure = c.measure GROUP BY 1)
SELECT measure, 2024 AS year, eligible, numerator,
       CASE WHEN eligible > 0 THEN CAST(numerator AS DOUBLE) / eligible END AS rate,
       CAST({_TARGET} AS DOUBLE) AS target,
       CASE WHEN eligible = 0 THEN NULL
            WHEN measure = 'HBD' THEN CAST(numerator AS DOUBLE) / eligible < {_TARGET}
            ELSE CAST(numerator AS DOUBLE) / eligible >= {_TARGET} END AS meets_target
FROM agg"""

CARE_GAP_WORKLIST = f"""
WITH res AS ({ALL_MEASURE_RESULTS}),
gaps AS (SELECT member_id, list_sort(list(DISTINCT measure)) AS open_gaps FROM res WHERE open_gap GROUP BY 1),
pcp AS (SELECT member_id, min({{'a0': pcp IS NOT NULL, 'a': pcp}}).a AS pcp FROM members GROUP BY 1)
SELECT g.member_id, p.pcp, CAST(len(g.open_gaps) AS INTEGER) AS gap_count, g.open_gaps,
       CAST(row_number() OVER (PARTITION BY p.pcp ORDER BY len(g.open_gaps) DESC, g.member_id ASC) AS INTEGER) AS rank_in_pcp
FROM gaps g LEFT JOIN pcp p ON p.member_id = g.member_id"""

ADHERENCE_OUTREACH = "WITH RECURSIVE" + _ELIGIBILITY + "," + _evidence("htn", ("hypertension",), "0") + "," + _pdc(
    ("oral_diabetes_drug", "ace_arb")
) + """,
near AS (
  SELECT e.member_id, 'MAD' AS measure, p.covered_days FROM elig e JOIN pdc p ON p.member_id = e.member_id
  WHERE p.drug_group = 'oral_diabetes_drug' AND e.age BETWEEN 18 AND 75 AND p.fills >= 2
  UNION ALL
  SELECT e.member_id, 'MAH', p.covered_days FROM elig e JOIN pdc p ON p.member_id = e.member_id
  WHERE p.drug_group = 'ace_arb' AND e.age BETWEEN 18 AND 85 AND p.fills >= 2 AND e.member_id IN (SELECT member_id FROM htn))
SELECT member_id, measure, covered_days, covered_days / 366.0 AS pdc, CAST(ceil(0.8 * 366) AS INTEGER) - covered_days AS days_to_adherent
FROM near WHERE 5 * covered_days >= 3 * 366 AND 5 * covered_days < 4 * 366"""

GAP_CLOSURE_BY_COHORT = "WITH" + _ELIGIBILITY + f""",
res AS ({ALL_MEASURE_RESULTS}),
band AS (
  SELECT member_id, CASE WHEN age < 18 THEN '<18' WHEN age < 45 THEN '18-44' WHEN age < 65 THEN '45-64'
                         WHEN age < 75 THEN '65-74' WHEN age >= 75 THEN '75+' END AS age_band FROM elig),
cond AS (SELECT DISTINCT member_id, chronic_condition FROM members)
SELECT measure, 'all' AS cohort, CAST(NULL AS VARCHAR) AS age_band, CAST(NULL AS VARCHAR) AS chronic_condition,
       count(DISTINCT member_id) AS eligible, count(DISTINCT CASE WHEN NOT open_gap THEN member_id END) AS closed,
       count(DISTINCT CASE WHEN NOT open_gap THEN member_id END) / count(DISTINCT member_id) AS closure_rate
FROM res GROUP BY measure
UNION ALL
SELECT r.measure, 'age_band', b.age_band, NULL, count(DISTINCT r.member_id),
       count(DISTINCT CASE WHEN NOT r.open_gap THEN r.member_id END),
       count(DISTINCT CASE WHEN NOT r.open_gap THEN r.member_id END) / count(DISTINCT r.member_id)
FROM res r LEFT JOIN band b ON b.member_id = r.member_id GROUP BY r.measure, b.age_band
UNION ALL
SELECT r.measure, 'condition', NULL, c.chronic_condition, count(DISTINCT r.member_id),
       count(DISTINCT CASE WHEN NOT r.open_gap THEN r.member_id END),
       count(DISTINCT CASE WHEN NOT r.open_gap THEN r.member_id END) / count(DISTINCT r.member_id)
FROM res r LEFT JOIN cond c ON c.member_id = r.member_id GROUP BY r.measure, c.chronic_condition"""

STAR_BANDS = f"""
WITH sc AS ({QUALITY_SCORECARD}),
ranked AS (
  SELECT measure, plan_id, rate,
         1 + (SELECT count(*) FROM sc o WHERE o.measure = s.measure AND o.plan_id IS NOT NULL
                AND CASE WHEN s.measure = 'HBD' THEN o.rate > s.rate ELSE o.rate < s.rate END) AS rnk,
         (SELECT count(*) FROM sc o WHERE o.measure = s.measure AND o.plan_id IS NOT NULL) AS n
  FROM sc s WHERE plan_id IS NOT NULL),
pct AS (SELECT measure, plan_id, rate, CASE WHEN n = 1 THEN 1.0 ELSE (rnk - 1) / (n - 1) END AS percentile FROM ranked)
SELECT measure, plan_id, rate, percentile,
       CASE WHEN percentile >= 0.90 THEN 5 WHEN percentile >= 0.75 THEN 4 END AS band
FROM pct"""

_DATED = "c.member_id, c.service_date"

# Coverage is walked anew for every month end over the fills dated up to it.
GAP_TREND_BY_MONTH = "WITH RECURSIVE" + _evidence(
    "scr", ("colonoscopy", "sigmoidoscopy", "ct_colonography", "stool_dna", "fobt_fit"), columns=_DATED
) + "," + _evidence("mam", ("mammogram",), columns=_DATED) + "," + _evidence("eye", ("eye_exam",), "0", _DATED) + f""",
res AS ({ALL_MEASURE_RESULTS}),
mon AS (SELECT last_day(CAST(m AS DATE)) AS m FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
hits AS (
  SELECT member_id, service_date AS d, 'COL' AS measure FROM scr
  UNION ALL SELECT member_id, service_date, 'BCS' FROM mam
  UNION ALL SELECT member_id, service_date, 'EED' FROM eye
  UNION ALL SELECT c.member_id, c.service_date, 'EED' FROM medical_claims c JOIN providers p ON p.provider_id = c.provider_id
    WHERE c.claim_status = 'Approved' AND p.specialty = 'Ophthalmology' AND year(c.service_date) = 2024
  UNION ALL SELECT f.member_id, f.fill_date, 'SPC' FROM pharmacy_claims f JOIN code_sets g
    ON g.field = 'ndc_code' AND g.code_set = 'statin' AND replace(g.code, '-', '') = replace(f.ndc_code, '-', '')
    WHERE year(f.fill_date) = 2024),
ordered AS (
  SELECT *, datediff('day', DATE '2024-01-01', fill_date) AS d,
         row_number() OVER (PARTITION BY member_id, measure, m ORDER BY fill_date, rx_id, days_supply) AS rn
  FROM (SELECT DISTINCT f.rx_id, f.member_id, f.fill_date, f.days_supply, mon.m, CASE g.code_set WHEN 'ace_arb' THEN 'MAH' ELSE 'MAD' END AS measure
        FROM pharmacy_claims f JOIN code_sets g ON g.field = 'ndc_code' AND g.code_set IN ('oral_diabetes_drug', 'ace_arb')
          AND replace(g.code, '-', '') = replace(f.ndc_code, '-', '')
        JOIN mon ON f.fill_date BETWEEN DATE '2024-01-01' AND mon.m WHERE f.member_id IS NOT NULL AND f.days_supply > 0)),
chain AS (
  SELECT member_id, measure, m, rn, d + days_supply AS e, days_supply AS s FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.member_id, o.measure, o.m, o.rn, greatest(o.d, c.e) + o.days_supply, o.days_supply
  FROM chain c JOIN ordered o ON o.member_id = c.member_id AND o.measure = c.measure AND o.m = c.m AND o.rn = c.rn + 1),
adherent AS (
  SELECT member_id, measure, m FROM chain GROUP BY 1, 2, 3 HAVING 5 * sum(greatest(0, least(e, 366) - (e - s))) >= 4 * 366),
poor AS (
  SELECT member_id, m FROM (
    SELECT l.member_id, mon.m, l.result_value,
           row_number() OVER (PARTITION BY l.member_id, mon.m ORDER BY l.result_date DESC, l.lab_id DESC, l.result_value DESC) AS rn
    FROM labs l JOIN mon ON l.result_date BETWEEN DATE '2024-01-01' AND mon.m
    WHERE upper(trim(l.test)) = 'HBA1C' AND l.result_value IS NOT NULL) WHERE rn = 1 AND result_value > 9.0),
closed AS (
  SELECT DISTINCT h.member_id, h.measure, mon.m FROM hits h JOIN mon ON h.d <= mon.m
  UNION ALL SELECT member_id, measure, m FROM adherent
  UNION ALL SELECT member_id, 'HBD', m FROM poor),
codes AS (SELECT * FROM (VALUES ('COL'), ('EED'), ('HBD'), ('MAD'), ('MAH'), ('BCS'), ('SPC')) t(measure))
SELECT k.measure, mon.m AS month_end, count(r.member_id) AS eligible,
       count(CASE WHEN (k.measure = 'HBD') = (c.member_id IS NOT NULL) THEN r.member_id END) AS open_gaps
FROM codes k CROSS JOIN mon LEFT JOIN res r ON r.measure = k.measure
LEFT JOIN closed c ON c.member_id = r.member_id AND c.measure = r.measure AND c.m = mon.m
GROUP BY 1, 2"""
