import hashlib
import os
import random
import re

import pytest

from termweave.llm.decontamination import benchmark_hits, contaminated_documents
from termweave.sources.tables import load

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, benchmark, window):
    """{(id, text): (words, hit words, items)} by comparing every window with every window."""
    passages = {}
    for item, text in benchmark:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            passages.setdefault(tuple(w[i : i + size]), set()).add("" if item is None else str(item))
    found = {}
    for doc, text in docs:
        w, hit, items = words(text), set(), set()
        for size in {len(p) for p in passages}:
            for i in range(len(w) - size + 1):
                if (of := passages.get(tuple(w[i : i + size]))) is not None:
                    hit |= set(range(i, i + size))
                    items |= of
        found[doc, text] = (len(w), len(hit), sorted(items))
    return found


@pytest.mark.parametrize("window,gram", [(10, 4), (5, 3), (3, 4)])
def test_hits_agree_with_a_plain_comparison(spark, window, gram):
    draw = random.Random(window)
    # made-up texts for the test: few different words, so passages repeat, overlap and tie
    text = lambda n: " ".join(draw.choices(["ab", "AB", "c", "É", "é", "x1"], k=n)).replace(" x1", ", x1")
    benchmark = [(i, text(draw.choice([2, 4, 7, 12, 20]))) for i in range(12)] + [(None, text(6)), (99, None), (98, ""), (5, text(11))]
    docs = [(i, text(draw.choice([0, 1, 3, 9, 30, 80]))) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "a " * 5000), (103, benchmark[3][1]), (103, "another text"), (None, benchmark[4][1])]
    docs += docs[:3]
    got = benchmark_hits(
        spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, item string"),
        spark.createDataFrame([(i, t, 1) for i, t in benchmark], "item_id long, text string, key int"), window, gram,
    ).collect()
    want = expected(docs, benchmark, window)
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in got) == sorted(
        (str(d), *want[d, t]) for d, t in docs
    )


def test_no_benchmark_means_no_hits(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    got = benchmark_hits(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, 3, 0, [])]
    assert benchmark_hits(docs.limit(0), spark.createDataFrame([(1, "one")], "item_id long, text string")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_against_the_benchmark(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = [tuple(r) for r in load(spark, path, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in load(spark, path, "benchmark").select("item_id", "text").collect()]
    digest = lambda ids: hashlib.sha256(",".join(ids).encode()).hexdigest()
    want = expected(docs, items, 10)
    got = contaminated_documents(spark, path).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        (d, n, hit, len(ids), digest(ids), hit > 0) for (d, _), (n, hit, ids) in ((k, want[k]) for k in docs)
    )
    assert any(r["contaminated"] for r in got)
