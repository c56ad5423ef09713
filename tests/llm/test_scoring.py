"""Byte probabilities follow the whole context tree, and the unigram score matches plain counting."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termweave.llm.scoring import DEPTH, Tree, joined, score_texts, sequences


def codes_of(texts):
    runs = [next(joined(pa.array([t], pa.string()))) for t in texts]
    return [np.concatenate([-1 - np.delete(codes, between) for _, codes, between in sequences(*run[1:])]) for run in runs]


def logs(codes, counts):
    """The whole tree in one piece: log10 probability of each sequence's last byte."""
    tree = Tree(codes, counts, range(DEPTH + 1))
    tree.weigh()
    return np.log10(tree.mix()[0]).reshape(8, -1).sum(axis=0)


def test_probabilities_of_all_bytes_sum_to_one():
    codes, counts = np.unique(np.concatenate(codes_of(["the cat and the dog and the bird " * 50])), return_counts=True)
    for context in (codes[7] >> 8, codes[7] >> 8 ^ 1 << 30, 0):
        every = (context << 8) + np.arange(256)
        new = every[~np.isin(every, codes)]
        both = np.r_[codes, new]
        chance = 10 ** logs(both, np.r_[counts, 0 * new])
        assert chance[np.isin(both, every)].sum() == pytest.approx(1)


@pytest.mark.parametrize("frequent", [(3, 5), (1 << 17, 1 << 20)])
def test_scores_match_counting(spark, monkeypatch, frequent):
    monkeypatch.setattr("termweave.llm.scoring.FREQUENT", frequent)
    monkeypatch.setattr("termweave.llm.scoring.STEP", 50)
    texts = ["A b c a", "b b\x1cx  b\n", None, "", "new word É é", "q " * 3_000]
    docs = spark.createDataFrame([(i % 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    seen = Counter(w for t in texts[:3] for w in split(t))
    n = sum(seen.values())
    codes = codes_of(texts)
    every, learned = np.unique(np.concatenate(codes)), Counter(np.concatenate(codes[:3]).tolist())
    log = dict(zip(every.tolist(), logs(every, np.array([learned[c] for c in every.tolist()]))))
    want = sorted(
        (len(split(t)), sum(seen[w] > 0 for w in split(t)), sum(math.log10((seen[w] + 1) / (n + len(seen) + 1)) for w in split(t)), sum(log[c] for c in own.tolist()))
        for t, own in zip(texts, codes)
    )
    got = score_texts(docs, F.expr("doc_id < 3 and length(coalesce(text, '')) < 100")).collect()
    assert all(r["train_tokens"] == n for r in got) and len(got) == len(want)
    for a, b in zip(sorted((r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in got), want):
        assert a == pytest.approx(b)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(empty, F.lit(True)).count() == 0
    assert score_texts(spark.createDataFrame([(1, "a")], empty.schema), F.lit(None).cast("boolean")).first()["n_known"] == 0
