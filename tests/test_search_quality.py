"""What searchers meant and what they opened, against plain Python over the same logs."""

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from termweave.operators import search
from termweave.plans import corpus
from termweave.plans.corpus_sql import SEARCH_MISS_REPORT, TOP_TERMS
from tests.support import duck


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_suggestions(queries, labels):
    pages = Counter(term for _, term in set(labels))
    found = {}
    for query in queries:
        word = query.lower().strip()
        options = [(int(t != word), -n, t) for t, n in pages.items() if word and (t == word or one_edit(t, word))]
        if options:
            edits, n, term = min(options)
            found[query] = (term, edits, -n)
    return found


def plain_clicks(searches, opened, labels):
    by_session = defaultdict(list)
    for request, ts, session, query in set(searches):
        by_session[session].append((ts, request, query))
    report = {q: [0, set(), 0, 0] for _, _, _, q in searches if q is not None}
    for _, _, _, q in set(searches):
        if q is not None:
            report[q][0] += 1
    pages = {(term, str(doc)) for doc, term in labels}
    for _, ts, session, ref in set(opened):
        before = max((s for s in by_session[session] if s[0] <= ts), key=lambda s: s[:2], default=None)
        if before and before[2] is not None:
            row = report[before[2]]
            row[1].add(before[1])
            row[2] += 1
            row[3] += (before[2], ref) in pages
    return {q: (n, len(followed), opens, hits) for q, (n, followed, opens, hits) in report.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duck(path)
    return path, con, [(r[0], r[2]) for r in con.execute(TOP_TERMS).fetchall()]


def test_suggestions(spark, folder):
    path, con, labels = folder
    missed = {r[0]: r[1] for r in con.execute(SEARCH_MISS_REPORT).fetchall()}
    want = {q: (*found, missed[q]) for q, found in plain_suggestions(missed, labels).items()}
    assert {r[0]: tuple(r)[1:] for r in corpus.search_suggestions(spark, path).collect()} == want
    assert want


def test_clicks(spark, folder):
    path, con, labels = folder
    log = lambda name, value: con.execute(f"SELECT request_id, ts, session_id, {value} FROM {name}").fetchall()
    want = plain_clicks(log("search_requests", "query"), log("page_requests", "page_ref"), labels)
    assert {r[0]: tuple(r)[1:] for r in corpus.search_click_report(spark, path).collect()} == want
    assert any(r[3] for r in want.values())


def test_suggestions_for_odd_queries(spark):
    # made-up queries for the test: swapped letters, wide space, letters outside ASCII, a pasted paragraph
    labels = [(1, "house"), (2, "house"), (3, "mouse"), (4, "a"), (5, "hous")]
    queries = ["Hose", " HOUSES\n", "ohuse", "hauſe", "b", "", " ", "h𝒳use", "horse", "house " * 5000, "aa", "nouse"]
    got = search.suggestions(
        spark.createDataFrame([(q, 1) for q in queries], "query string, n int"), spark.createDataFrame(labels, "doc_id long, term string")
    )
    assert {r[0]: tuple(r)[1:4] for r in got.collect()} == plain_suggestions(queries, labels)
