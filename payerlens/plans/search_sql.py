"""DuckDB statements stating the policy-document search jobs over views named after the tables (test references)."""

from payerlens.plans.search import vocabulary_rows

_PASSAGES = r"""
l AS (
  SELECT doc_id, line_no, trim(text) AS t FROM (SELECT DISTINCT ON (doc_id, line_no) * FROM policy_lines)
  WHERE trim(text) <> ''),
s0 AS (
  SELECT *, regexp_matches(t, '^-{3,}$') AS dash, regexp_matches(t, '^-{3,}$') OR regexp_matches(t, '^={3,}$') AS is_rule FROM l),
s1 AS (SELECT *, NOT is_rule AND coalesce(lead(dash) OVER (PARTITION BY doc_id ORDER BY line_no), false) AS heading FROM s0),
s2 AS (
  SELECT *, sum(CASE WHEN heading THEN 1 ELSE 0 END)
              OVER (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
  FROM s1),
h AS (SELECT doc_id, section, t AS heading FROM s2 WHERE heading),
b AS (
  SELECT doc_id, section, line_no, t,
         (row_number() OVER (PARTITION BY doc_id, section ORDER BY line_no) - 1) // 12 AS run
  FROM s2 WHERE NOT is_rule AND NOT heading),
r AS (SELECT doc_id, section, run, string_agg(t, chr(10) ORDER BY line_no) AS text, count(*) AS n_lines FROM b GROUP BY 1, 2, 3),
e AS (
  SELECT doc_id, section, 0 AS run, '' AS text, 0 AS n_lines FROM h
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.doc_id = h.doc_id AND r.section = h.section)),
p AS (SELECT * FROM r UNION ALL SELECT * FROM e),
pn AS (
  SELECT p.doc_id, p.section, p.run, p.text, p.n_lines, h.heading,
         p.doc_id || '#' || row_number() OVER (PARTITION BY p.doc_id ORDER BY p.section, p.run) AS passage_id
  FROM p LEFT JOIN h ON h.doc_id = p.doc_id AND h.section = p.section)"""

_POSTINGS = _PASSAGES + r""",
bt AS (
  SELECT pn.doc_id, pn.passage_id, unnest(regexp_extract_all(lower(b.t), '[\p{L}\p{N}]+')) AS term
  FROM b JOIN pn ON pn.doc_id = b.doc_id AND pn.section = b.section AND pn.run = b.run),
ht AS (
  SELECT pn.doc_id, pn.passage_id, unnest(regexp_extract_all(lower(h.heading), '[\p{L}\p{N}]+')) AS term
  FROM h JOIN pn ON pn.doc_id = h.doc_id AND pn.section = h.section),
tf AS (SELECT doc_id, passage_id, term, count(*) AS tf FROM (SELECT * FROM bt UNION ALL SELECT * FROM ht) GROUP BY 1, 2, 3),
plen AS (SELECT passage_id, sum(tf) AS passage_len FROM tf GROUP BY 1),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY 1)"""

CHUNK_POLICY_DOCUMENTS = "WITH" + _PASSAGES + """
SELECT doc_id, passage_id, heading, text, n_lines FROM pn"""

INDEX_POLICY_DOCUMENTS = "WITH" + _POSTINGS + """
SELECT tf.doc_id, tf.passage_id, tf.term, tf.tf, plen.passage_len, dfs.df
FROM tf JOIN plen ON plen.passage_id = tf.passage_id JOIN dfs ON dfs.term = tf.term"""

ANSWER_POLICY_QUESTIONS = "WITH" + _POSTINGS + r""",
st AS (SELECT count(*) AS n, avg(coalesce(plen.passage_len, 0)) AS avglen FROM pn LEFT JOIN plen ON plen.passage_id = pn.passage_id),
qt AS (
  SELECT DISTINCT question_id, term FROM (
    SELECT question_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM questions WHERE text IS NOT NULL)),
sc AS (
  SELECT qt.question_id, tf.passage_id, tf.doc_id,
         sum(ln(1 + (st.n - dfs.df + 0.5) / (dfs.df + 0.5)) * tf.tf * 2.2
             / (tf.tf + 1.2 * (1 - 0.75 + 0.75 * plen.passage_len / st.avglen))) AS score
  FROM qt JOIN tf ON tf.term = qt.term JOIN plen ON plen.passage_id = tf.passage_id JOIN dfs ON dfs.term = tf.term, st
  GROUP BY 1, 2, 3),
rk AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, passage_id) AS rnk FROM sc WHERE score > 0)
SELECT question_id, CAST(rnk AS INTEGER) AS rank, passage_id, doc_id, score FROM rk WHERE rnk <= 3"""


def _vocabulary_values() -> str:
    return ",\n".join("('{}', '{}')".format(f.replace("'", "''"), p.replace("'", "''")) for f, p in vocabulary_rows())


TAG_QUESTION_TERMS = (
    r"""
WITH v AS (
  SELECT DISTINCT field, trim(regexp_replace(lower(phrase), '[^\p{L}\p{N}]+', ' ', 'g')) AS phrase
  FROM (VALUES """
    + _vocabulary_values()
    + r""") t(field, phrase)),
q AS (
  SELECT question_id, trim(regexp_replace(lower(text), '[^\p{L}\p{N}]+', ' ', 'g')) AS t FROM questions WHERE text IS NOT NULL),
m AS (
  SELECT q.question_id, v.field, v.phrase FROM q JOIN v ON q.t <> '' AND contains(' ' || q.t || ' ', ' ' || v.phrase || ' '))
SELECT question_id, field, CAST(count(DISTINCT phrase) AS INTEGER) AS matches FROM m GROUP BY 1, 2"""
)
