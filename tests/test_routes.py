"""Routing of requests by their session's history, and what of a request it moves."""

from datetime import datetime, timedelta

from tablecairn.operators import questions as q
from tablecairn.plans import questions
from tablecairn.sources.tables import SERVICE_SCHEMAS

NOON = datetime(2024, 1, 1, 12)


def _at(minutes):
    return NOON + timedelta(minutes=minutes)


def test_routes_with_copies_and_without_sessions(spark):
    # made-up chat turns and requests
    turns = [("a", 1, "user", "hi", _at(0)), ("a", 1, "user", "hi", _at(0)), ("", 1, "user", "hi", _at(0)), (None, 1, "user", "hi", _at(0)),
             ("b", 1, "user", "hi", _at(0)), ("b", 2, "reset", None, _at(5)), ("c", 1, "system", "hi", _at(0)), ("d", 1, "user", "hi", None)]
    asked = [(1, "a", "How many?", 9), (1, "a", "How many?", 9), (2, "a", "How many?", -9), (3, None, "How many?", 9), (4, "", "How many?", 9),
             (5, "b", "How many?", 9), (6, "b", "How many?", 3), (7, "c", "How many?", 9), (8, "a", " ", 9), (9, "a", None, 9),
             (10, "unknown", "How many?", 9), (11, "d", "How many?", 9)]
    requests = spark.createDataFrame([(n, 1, session, n, text, None, None, _at(at)) for n, session, text, at in asked],
                                     SERVICE_SCHEMAS["question_requests"])
    turns = spark.createDataFrame([(*turn, NOON) for turn in turns], SERVICE_SCHEMAS["chat_turns"])
    sources, cache = (spark.createDataFrame([], SERVICE_SCHEMAS[name]) for name in ("catalog_sources", "sql_cache_entries"))
    routes = sorted((r.request_id, r.route) for r in q.cache_routes(requests, sources, cache, turns).collect())
    assert routes == [(n, "bypass" if n in (1, 6) else "miss") for n in (1, 2, 3, 4, 5, 6, 7, 10, 11)]


def test_texts_of_questions_are_moved_once(spark, tiny):
    plan = questions.routes(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("first(question#") == 1


def test_regressions_need_no_texts(spark, tiny, monkeypatch):
    given, trace = [], q.repair_trace
    monkeypatch.setattr(q, "repair_trace", lambda routes, *logs: given.append(routes) or trace(routes, *logs))
    questions.answer_regressions(spark, tiny)
    assert given and not {"question", "session_id"} & set(given[0].columns)
