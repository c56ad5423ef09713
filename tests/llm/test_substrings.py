"""Repeated passages against a brute-force search for the first place of every window."""

import re

import numpy as np

from termweave.llm.substrings import cut_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    """(id, words, words kept) of each (id, text), in order of id."""
    first, out = {}, []
    texts = [(i, WORD.findall(t or "")) for i, t in sorted(rows, key=lambda r: r[0])]
    for i, words in texts:
        cut = set()
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            if first.setdefault(key, (i, s)) != (i, s):
                cut.update(range(s, s + window))
        out.append((i, len(words), [w for k, w in enumerate(words) if k not in cut]))
    return out


def check(spark, texts, window=20, seed=8):
    rows = [(i, t, i * 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, count long").repartition(5)
    got = {r["row"]["doc_id"]: r for r in cut_repeats(docs, window, seed).collect()}
    assert len(got) == len(texts)
    for i, n, kept in brute_force([r[:2] for r in rows], window):
        assert (got[i]["n_words"], got[i]["n_removed"]) == (n, n - len(kept))
        assert WORD.findall(got[i]["text"] or "") == kept
        assert got[i]["row"]["count"] == i * 2
        if len(kept) == n:
            assert got[i]["text"] == texts[i]


def test_shared_passages(spark):
    rng = np.random.default_rng(2)
    word = lambda n, v=300: [f"w{x}" for x in rng.integers(0, v, n)]
    passage, texts = word(70), []
    for k in range(60):
        a, b = sorted(rng.integers(0, 71, 2))
        texts.append(" ".join(word(int(rng.integers(0, 40))) + passage[a:b] + word(5) + passage[: int(rng.integers(0, 70))]))
    texts += texts[:5] + [None, "", " \n\t ", "é x \x1c y\n" * 15, "the " * 90, "the " * 19, "a b " * 40, "long " + "q" * 50_000]
    check(spark, texts)


def test_small_alphabet(spark):
    """With three words nearly all seeds repeat, and anchors tie often."""
    rng = np.random.default_rng(4)
    check(spark, [" ".join(rng.choice(["a", "b", "c"], int(n))) for n in rng.integers(0, 60, 80)], window=7, seed=3)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert cut_repeats(spark.createDataFrame([], schema)).count() == 0
    one, two = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    rows = [(1, one), (1, one), (1, two), (None, two), (2, one)]
    got = sorted((r["row"]["doc_id"] or 0, r["n_removed"]) for r in cut_repeats(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (1, 30), (2, 30)]
