"""Links between pages and their rank, against a plain reading of the texts and a direct solution."""

import os
import re

import numpy as np
import pytest

from termweave.operators import links
from termweave.plans import corpus
from termweave.plans.corpus_sql import CURRENT_PAGES
from tests.support import duck


def plain_links(pages):
    """{page_id: ids that it links to} from (page_id, title, text) rows."""
    first_upper = lambda s: s[:1].upper() + s[1:]
    ids = {}
    for page, title, _ in sorted(pages, reverse=True):
        ids[first_upper(title)] = page
    found = {}
    for page, _, text in pages:
        names = (first_upper(t.split("#")[0].strip()) for t in re.findall(r"\[\[([^\[\]|\r\n]+)(?=\]\]|\|)", text or ""))
        found[page] = {ids[n] for n in names if n and n in ids} - {page}
    return found


def check(result, pages):
    to = plain_links(pages)
    order = {page: k for k, page in enumerate(to)}
    matrix = np.zeros((len(to), len(to)))
    for page, targets in to.items():
        for t in targets or order:
            matrix[order[t], order[page]] = 1 / len(targets or order)
    score = np.linalg.solve(np.eye(len(to)) - 0.85 * matrix, np.full(len(to), 0.15 / len(to)))
    got = {r["page_id"]: r for r in result.collect()}
    assert got.keys() == to.keys()
    for page, r in got.items():
        assert (r["n_in"], r["n_out"]) == (sum(page in t for t in to.values()), len(to[page]))
        assert r["score"] == pytest.approx(score[order[page]], rel=1e-9)
    assert sum(r["score"] for r in got.values()) == pytest.approx(1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rank_of_current_pages(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    pages = duck(path).execute(f"SELECT page_id, title, text FROM ({CURRENT_PAGES})").fetchall()
    check(corpus.page_link_rank(spark, path), pages)


def test_forms_of_links(spark):
    # made-up pages for the test: a ring, repeated and broken links, titles alike but for their first letter
    pages = [
        (1, "Tea", "[[cup#Handles|a cup]] [[ cup ]] [[Tea]] [[nowhere]] [[#here]] [[\ncup]] [[[milk]]"), (2, "Cup", "[[Milk|]] [[a|b"),
        (3, "milk", "[[tea]][[Tea|x]]"), (4, "Milk", None), (5, "éclair", "[[Éclair]] [[Cup"), (6, "Oven", "[[Éclair]] [[cup]]"),
    ]
    table = spark.createDataFrame(pages, "page_id long, title string, text string")
    found = links.page_links(table)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2), (1, 3), (2, 3), (3, 1), (6, 2), (6, 5)]
    check(links.link_rank(table, found), pages)
    check(links.link_rank(table.where("page_id > 3"), found.limit(0)), [p[:2] + (None,) for p in pages[3:]])


def plain_redirects(pages):
    first_upper = lambda s: s[:1].upper() + s[1:]
    ids = {first_upper(title): page for page, title, _ in sorted(pages, reverse=True)}
    to, titles = {}, {page: title for page, title, _ in pages}
    for page, _, text in pages:
        link = re.match(r"\s*#(?i:redirect)\s*\[\[([^\[\]|\r\n]+)(?=\]\]|\|)", text or "")
        if link:
            to[page] = ids.get(first_upper(link[1].split("#")[0].strip()))
    found = {}
    for page in to:
        way, at = [], page
        while at in to and at not in way:
            way.append(at)
            at = to[at]
        status = "missing" if at is None else "loop" if at in to else "found"
        final = at if status == "found" else None
        found[page] = (titles[page], status, final, titles.get(final), len(way))
    return found


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_redirects_of_current_pages(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    pages = duck(path).execute(f"SELECT page_id, title, text FROM ({CURRENT_PAGES})").fetchall()
    want = plain_redirects(pages)
    assert {r[0]: tuple(r)[1:] for r in corpus.resolve_redirects(spark, path).collect()} == want and want


def test_chains_and_loops_of_redirects(spark):
    # made-up redirects for the test: a long chain, a dead end, a page to itself, a loop of five with ways into it
    to = {**{i: i + 1 for i in range(40)}, 50: 51, 51: 999, 60: 60, **{70 + i: 70 + (i + 1) % 5 for i in range(5)}, 80: 81, 81: 82, 82: 72, 83: 81, 84: 60}
    pages = [(i, f"p{i}", f"\n#Redirect [[P{t}#part|x]]") for i, t in to.items()] + [(40, "p40", "text #REDIRECT [[p1]]"), (41, "p41", None)]
    table = spark.createDataFrame(pages, "page_id long, title string, text string")
    assert {r[0]: tuple(r)[1:] for r in links.resolve_redirects(table).collect()} == plain_redirects(pages)
    assert links.resolve_redirects(table.where("page_id in (40, 41)")).collect() == []
