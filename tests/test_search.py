import itertools

import pytest

from payerlens import runners
from payerlens.plans import reference_sql, search
from tests.oracle import assert_same

SEARCH_JOBS = ["chunk_policy_documents", "index_policy_documents", "answer_policy_questions", "tag_question_terms"]


@pytest.mark.parametrize("name", SEARCH_JOBS)
def test_search_job_matches_sql(spark, sf001, name):
    df = getattr(runners, name)(spark, sf001)
    assert_same(df, sf001, reference_sql(name))


def _lines(spark, docs):
    rows = [(doc, i + 1, text) for doc, lines in docs.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "doc_id string, line_no int, text string")


def test_chunking_headings_and_long_sections(spark):
    body = [f"line {i}" for i in range(14)]
    lines = _lines(
        spark,
        {
            "d1": ["Title", "=====", "intro text", "", "   ", "FIRST", "-----", *body, "EMPTY", "---", "LAST", "------", "  end  "],
        },
    )
    got = [tuple(r) for r in search.chunk_policy_documents(lines).orderBy("passage_id").collect()]
    by_id = {r[1]: r for r in got}
    assert by_id["d1#1"][2] is None and by_id["d1#1"][3] == "Title\nintro text"
    assert by_id["d1#2"][2] == "FIRST" and by_id["d1#2"][4] == 12
    assert by_id["d1#3"][3] == "line 12\nline 13" and by_id["d1#3"][4] == 2
    assert by_id["d1#4"][2] == "EMPTY" and by_id["d1#4"][3] == "" and by_id["d1#4"][4] == 0
    assert by_id["d1#5"][3] == "end"
    assert len(got) == 5


def test_index_cuts_the_lines_once(spark):
    tables = search.build_index(_lines(spark, {"a": ["H", "---", "copay specialist"]}))
    # Sections are found with windows, so an index that still has one in its plan would cut the lines again on every read.
    assert not any("Window" in t._jdf.queryExecution().optimizedPlan().toString() for t in tables)


def test_unknown_terms_give_no_answer_and_ties_break_by_passage(spark):
    lines = _lines(spark, {"a": ["H", "---", "copay specialist"], "b": ["H", "---", "copay specialist"]})
    passages, postings = search.build_index(lines)
    questions = spark.createDataFrame(
        [(1, "zzz qqq"), (2, "Specialist COPAY?"), (3, None)], "question_id bigint, text string"
    )
    got = [tuple(r) for r in search.answer_questions(questions, passages, postings).orderBy("question_id", "rank").collect()]
    assert [(q, r, p) for q, r, p, _, _ in got] == [(2, 1, "a#1"), (2, 2, "b#1")]


def test_blocks_and_slices_do_not_change_the_best_passages(spark, monkeypatch):
    words = ["copay", "visit", "referral", "generic", "brand", "therapy", "screening"]
    lines = _lines(spark, {f"d{i}": ["H", "---", " ".join(words[i % 5 : i % 5 + 1 + i % 3])] for i in range(30)})
    passages, postings = search.build_index(lines)
    # Questions below are made up for the test.
    questions = spark.createDataFrame([(i, " ".join(words[i % 7 :])) for i in range(14)], "question_id bigint, text string")
    ranked = lambda index: sorted(tuple(r) for r in search.best_passages(questions, index).collect())
    whole = ranked(search.scored_index(passages, postings))
    monkeypatch.setattr(search, "SLICE_QUERIES", 2)
    assert ranked(search.scored_index(passages, postings, block_passages=4)) == whole

    weight = {(r.term, r.passage_id): r.w for r in search.bm25_weights(passages, postings).collect()}
    ids = {p for _, p in weight}
    for i in range(14):
        score = dict.fromkeys(ids, 0.0)
        for t, p in itertools.product(sorted(words[i % 7 :]), ids):
            score[p] += weight.get((t, p), 0.0)
        best = sorted((p for p in ids if score[p] > 0), key=lambda p: (-score[p], p))[:3]
        assert [(r, p, s) for q, r, p, _, s in whole if q == i] == [(n, p, score[p]) for n, p in enumerate(best, 1)]


def test_tagging_ignores_case_and_spacing_and_reports_ambiguity(spark):
    # Questions below are made up for the test.
    q = spark.createDataFrame(
        [(1, "Total  PAID amount by PLAN"), (2, "total paid amount by plan"), (3, ""), (4, None)],
        "question_id bigint, text string",
    )
    got = {}
    for r in search.tag_question_terms(q).collect():
        got.setdefault(r["question_id"], {})[r["field"]] = r["matches"]
    assert got[1] == got[2]
    assert {"plan_type", "plan_name", "total_paid_amount"} <= set(got[1])
    assert 3 not in got and 4 not in got
