"""DuckDB statements stating the medical benefit rules over views named after the tables (test references)."""

_ORDER = (
    "service_date NULLS FIRST, claim_id NULLS FIRST, icd10_code NULLS FIRST, procedure_code NULLS FIRST, billed_amt NULLS FIRST,"
    " allowed_amt NULLS FIRST, paid_amt NULLS FIRST, claim_status NULLS FIRST, service_type NULLS FIRST, provider_id NULLS FIRST"
)

_BASE = """
c AS (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM medical_claims)),
prv AS (
  SELECT provider_id, min({'a0': specialty IS NOT NULL, 'a': specialty, 'b0': network_status IS NOT NULL, 'b': network_status}) AS r
  FROM providers GROUP BY 1),
sets AS (SELECT upper(trim(code)) AS k, list(DISTINCT code_set) AS s FROM code_sets WHERE field = 'procedure_code' GROUP BY 1),
j AS (
  SELECT c.*, prv.provider_id IS NOT NULL AS provider_known, prv.r.a AS specialty, prv.r.b AS network_status,
         coalesce(sets.s, []) AS s
  FROM c LEFT JOIN prv ON prv.provider_id = c.provider_id LEFT JOIN sets ON sets.k = upper(trim(c.procedure_code)))"""

_COST = _BASE + """,
adm AS (
  SELECT DISTINCT member_id, service_date FROM medical_claims
  WHERE service_type = 'Inpatient' AND member_id IS NOT NULL AND service_date IS NOT NULL),
cat AS (
  SELECT *, CASE
    WHEN service_type = 'Preventive' THEN 'preventive'
    WHEN service_type = 'ER' THEN 'emergency_room'
    WHEN list_contains(s, 'ambulance') THEN 'ambulance'
    WHEN list_contains(s, 'durable_equipment') THEN 'durable_equipment'
    WHEN list_contains(s, 'physical_therapy') THEN 'physical_therapy'
    WHEN list_contains(s, 'speech_therapy') THEN 'speech_therapy'
    WHEN specialty = 'Physical Therapy' THEN 'physical_therapy'
    WHEN specialty = 'Psychiatry' AND service_type IN ('Office Visit', 'Outpatient') THEN 'mental_health_outpatient'
    WHEN service_type = 'Office Visit' AND specialty IS NOT NULL AND specialty NOT IN ('Family Medicine', 'Internal Medicine')
      THEN 'specialist' END AS category
  FROM j),
sh AS (
  SELECT cat.*, coalesce(b.copay, round(cat.allowed_amt * b.coinsurance_pct * 0.01, 2)) AS share,
         EXISTS (SELECT 1 FROM adm WHERE adm.member_id = cat.member_id AND adm.service_date = cat.service_date) AS admitted
  FROM cat LEFT JOIN benefit_schedule b ON b.category = cat.category),
cost AS (
  SELECT *, CAST(CASE WHEN network_status = 'In-Network' THEN
      CASE WHEN category = 'preventive' THEN CASE WHEN starts_with(upper(trim(icd10_code)), 'Z') THEN share END
           WHEN category = 'emergency_room' THEN CASE WHEN admitted THEN 0 ELSE share END
           WHEN category IS NOT NULL THEN share END END AS DECIMAL(10,2)) AS member_cost
  FROM sh)"""

_OOP = _COST + f""",
oop AS (
  SELECT *, sum(member_cost) OVER (PARTITION BY member_id, year(service_date)
                                   ORDER BY {_ORDER}, member_cost NULLS FIRST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM cost WHERE member_cost IS NOT NULL AND service_date IS NOT NULL),
oop2 AS (
  SELECT *, CAST(least(cum, 4000) - least(cum - member_cost, 4000) AS DECIMAL(10,2)) AS applied_cost,
         CAST(least(cum, 4000) AS DECIMAL(20,2)) AS cumulative_applied
  FROM oop)"""

_THERAPY = """,
t AS (
  SELECT claim_id, member_id, service_date, list_contains(s, 'speech_therapy') AS sp FROM j
  WHERE (list_contains(s, 'speech_therapy') OR list_contains(s, 'physical_therapy') OR specialty = 'Physical Therapy')
    AND service_date IS NOT NULL),
pc AS (
  SELECT claim_id, min({'a': service_date, 'b0': member_id IS NOT NULL, 'b': member_id}) AS f, bool_or(sp) AS sp
  FROM t GROUP BY 1),
v AS (
  SELECT claim_id, f.b AS member_id, f.a AS service_date, CASE WHEN sp THEN 'speech' ELSE 'physical' END AS therapy,
         year(f.a) AS yr FROM pc),
tv AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY member_id, therapy, yr ORDER BY service_date, claim_id) AS INTEGER) AS visit_no
  FROM v)"""

_REFERRAL = f""",
mem AS (SELECT member_id, min({{'a0': plan_type IS NOT NULL, 'a': plan_type}}).a AS plan_type FROM members GROUP BY 1),
fp AS (
  SELECT member_id, min({{'d': service_date, 'c': claim_id}}) AS f FROM j
  WHERE specialty = 'Psychiatry' AND service_date IS NOT NULL GROUP BY 1),
ss AS (SELECT member_id, min(service_date) AS d FROM j WHERE list_contains(s, 'sleep_study') AND service_date IS NOT NULL GROUP BY 1),
q AS (
  SELECT j.*, mem.member_id IS NOT NULL AS member_known, mem.plan_type, fp.f, ss.d AS first_study,
         list_contains(j.s, 'durable_equipment') AS dme
  FROM j LEFT JOIN mem ON mem.member_id = j.member_id LEFT JOIN fp ON fp.member_id = j.member_id
         LEFT JOIN ss ON ss.member_id = j.member_id),
q2 AS (
  SELECT *, sum(coalesce(allowed_amt, 0)) OVER (PARTITION BY member_id, year(service_date), dme ORDER BY {_ORDER}
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dme_total
  FROM q),
ra AS (
  SELECT rid, claim_id, member_id, service_date,
    CASE WHEN NOT member_known OR NOT provider_known THEN NULL
         WHEN service_type IN ('Office Visit', 'Outpatient') AND plan_type = 'HMO' AND specialty IS NOT NULL
              AND specialty NOT IN ('Family Medicine', 'Internal Medicine', 'Obstetrics/Gynecology', 'Emergency Medicine')
              AND NOT coalesce(specialty = 'Psychiatry' AND f.d = service_date AND f.c = claim_id, false) THEN true
         ELSE false END AS needs_referral,
    coalesce(list_contains(s, 'intensive_programme') OR list_contains(s, 'orthotic_prosthetic')
             OR (dme AND coalesce(dme_total > 500, false))
             OR (list_contains(s, 'cpap') AND NOT coalesce(first_study <= service_date, false)), false) AS needs_auth
  FROM q2)"""

MEDICAL_COST_SHARE = "WITH" + _COST + """
SELECT claim_id, member_id, service_date, category, member_cost FROM cost"""

OUT_OF_POCKET = "WITH" + _OOP + """
SELECT claim_id, member_id, year(service_date) AS year, member_cost, applied_cost, cumulative_applied FROM oop2"""

THERAPY_VISIT_ACCUMULATOR = "WITH" + _BASE + _THERAPY + """
SELECT claim_id, member_id, therapy, yr AS year, visit_no, visit_no > 12 AS needs_auth, visit_no > 30 AS over_limit FROM tv"""

REFERRAL_AND_AUTH_FLAGS = "WITH" + _BASE + _REFERRAL + """
SELECT claim_id, member_id, service_date, needs_referral, needs_auth FROM ra"""

PREVENTIVE_FREQUENCY = """
WITH c AS (SELECT DISTINCT * FROM medical_claims),
sv AS (
  SELECT DISTINCT upper(trim(code)) AS k, code_set AS service FROM code_sets
  WHERE field = 'procedure_code' AND code_set IN ('wellness_visit', 'colonoscopy', 'fobt_fit', 'mammogram', 'pap_test')),
r AS (SELECT c.*, sv.service FROM c JOIN sv ON sv.k = upper(trim(c.procedure_code))),
p AS (SELECT member_id, min({'a0': dob IS NOT NULL, 'a': dob, 'b0': gender IS NOT NULL, 'b': gender}) AS x FROM members GROUP BY 1),
q AS (
  SELECT r.*, p.member_id IS NOT NULL AS known, p.x.a AS dob, p.x.b AS gender,
         year(r.service_date) - year(p.x.a)
           - CASE WHEN month(r.service_date) < month(p.x.a)
                    OR (month(r.service_date) = month(p.x.a) AND day(r.service_date) < day(p.x.a)) THEN 1 ELSE 0 END AS age
  FROM r LEFT JOIN p ON p.member_id = r.member_id),
chk AS (
  SELECT claim_id, member_id, service_date, service,
    CASE WHEN NOT known OR dob IS NULL OR service_date IS NULL THEN NULL
         WHEN service IN ('colonoscopy', 'fobt_fit') THEN age BETWEEN 45 AND 75
         WHEN service = 'mammogram' THEN age >= 40
         WHEN service = 'pap_test' THEN age BETWEEN 21 AND 65 ELSE true END AS age_ok,
    CASE WHEN NOT known OR gender IS NULL THEN NULL
         WHEN service IN ('mammogram', 'pap_test') THEN gender = 'F' ELSE true END AS sex_ok,
    CASE WHEN service_date IS NULL OR member_id IS NULL THEN NULL ELSE NOT EXISTS (
      SELECT 1 FROM r o WHERE o.member_id = q.member_id AND o.service = q.service AND o.claim_id <> q.claim_id
        AND (o.service_date < q.service_date OR (o.service_date = q.service_date AND o.claim_id < q.claim_id))
        AND CASE q.service WHEN 'colonoscopy' THEN o.service_date > q.service_date - INTERVAL 10 YEAR
                           WHEN 'pap_test' THEN o.service_date > q.service_date - INTERVAL 3 YEAR
                           ELSE year(o.service_date) = year(q.service_date) END) END AS frequency_ok
  FROM q)
SELECT claim_id, member_id, service_date, service, age_ok, sex_ok, frequency_ok, age_ok AND sex_ok AND frequency_ok AS covered
FROM chk"""

MEDICAL_CLAIM_AUDIT = "WITH" + _OOP + _THERAPY + _REFERRAL + """
SELECT k.claim_id, k.member_id, k.service_date, k.category, k.member_cost, o.applied_cost,
       tv.visit_no, tv.visit_no > 30 AS over_limit, tv.visit_no > 12 AS therapy_needs_auth,
       ra.needs_referral, ra.needs_auth
FROM cost k
LEFT JOIN oop2 o ON o.rid = k.rid
LEFT JOIN tv ON tv.claim_id = k.claim_id
LEFT JOIN ra ON ra.rid = k.rid"""
