"""Toxicity and quality learnt from small made-up corpora, judged on ids never learnt from."""

import numpy as np
import pyarrow as pa
import pytest

from termweave.llm import quality, toxicity
from termweave.llm.labelled import held_out, labelled

SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: toxic ones hold forms of an invented stem, poor ones shout or repeat themselves."""
    rng = np.random.default_rng(8)
    syllables = ["ba", "ki", "lo", "mu", "re", "sa", "ti", "vo"]
    docs, labels = [], []
    for i in range(1200):
        words = ["".join(rng.choice(syllables, 3)) for _ in range(int(rng.integers(20, 90)))]
        toxic, poor = i % 6 == 0, i % 5 == 0
        if toxic:
            for at in rng.integers(0, len(words), 3):
                words[at] = "zarg" + rng.choice(syllables)
        if poor:
            words = [w.upper() + "!!" for w in words] if i % 2 else [w for w in words for _ in range(4)]
        docs.append((i, " ".join(words), "xy"[i % 2], "clash"))
        labels.append((i, int(not poor), int(toxic)))
    odd = [(None, None, None, "x"), (5000, "", "x", "x"), (5001, " \n", None, "x"), (5002, "kilomu " * 60_000, "x", "x")]
    labels += [(7000, 1, 1), (None, 1, 0), (3, None, None)]
    return spark.createDataFrame(docs + odd * 2, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(scored, labels, label, cut):
    rows = scored.where(held_out("row.doc_id")).selectExpr("row.doc_id", "score").join(labels, "doc_id").collect()
    return np.mean([(r["score"] >= cut) == (r[label] == 1) for r in rows])


def test_toxicity(corpus):
    docs, labels = corpus
    net, thresholds = toxicity.fit(docs, labels)
    scored = toxicity.score(docs, net)
    assert scored.count() == docs.count() and scored.where("score between 0 and 1").count() == docs.count()
    assert accuracy(scored, labels, "toxic", 0.3) > 0.97 and {None, "x", "y"} >= set(thresholds)
    clean = toxicity.clean_documents(docs, labels)
    assert clean.columns == docs.columns
    left = {r["doc_id"] for r in clean.collect()}
    assert len(left & set(range(0, 1200, 6))) < 10 and len(left) > 980 and {None, 5000, 5001, 5002} <= left


def test_toxicity_learnt_in_shares(corpus, monkeypatch):
    docs, labels = corpus
    monkeypatch.setattr(toxicity, "SHARE", 250)
    assert accuracy(toxicity.score(docs, toxicity.fit(docs, labels)[0]), labels, "toxic", 0.3) > 0.97


def test_every_labelled_row_is_learnt_from(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "'some words' AS text")
    labels = spark.range(9000).selectExpr("id AS doc_id", "0 AS toxic")
    assert labelled(docs, labels, "toxic").count() == labels.where(~held_out()).count() > 6000


def test_weights_and_thresholds_come_from_all_labelled_rows(corpus, monkeypatch):
    docs, labels = corpus
    learnt, judged = [], []
    train_shares, thresholds = toxicity._train_shares, toxicity._thresholds
    monkeypatch.setattr(toxicity, "_train_shares", lambda rows, *a: learnt.append(rows.count()) or train_shares(rows, *a))
    monkeypatch.setattr(toxicity, "_thresholds", lambda scored, *a: judged.append(scored.count()) or thresholds(scored, *a))
    toxicity.fit(docs, labels)
    assert {*learnt, *judged} == {labelled(docs, labels, "toxic").count()}


def test_quality(corpus):
    docs, labels = corpus
    scored = quality.score(docs, quality.fit(docs, labels))
    assert scored.where("score between 0 and 1").count() == docs.count()
    assert accuracy(scored, labels, "quality", 0.7) > 0.97


@pytest.mark.parametrize("share", [0.005, 0.1, 0.5, 0.9])
def test_quality_cut_at_any_share_of_good_documents(share):
    x = np.random.default_rng(2).normal(size=(4000, 4))
    good = x[:, 0] > np.quantile(x[:, 0], 1 - share)
    predicted = quality.train(x, good).score(x) >= quality.THRESHOLD
    assert (predicted != good).mean() < min(0.02, share / 2)


def test_without_rows_or_labels(corpus, spark):
    docs, labels = corpus
    for d, l in ((docs, labels.limit(0)), (docs.limit(0), labels)):
        assert toxicity.score(d, toxicity.fit(d, l)[0]).count() == d.count()
        assert quality.score(d, quality.fit(d, l)).count() == d.count()


def test_max_pooling_stays_inside_a_document():
    docs = [toxicity.words_of(pa.scalar(t)) for t in ("good words here", "", "bad stem words", "words", "good")]
    known = np.unique(np.concatenate(docs))
    net = toxicity.untrained(known, np.full(len(known), 40.0), np.arange(len(known)) % 40.0, 0.2)
    numbers = [net.numbers(d) for d in docs]
    toxicity.train(net, numbers * 40, np.array([0, 0, 1, 0, 0] * 40, dtype=float))
    together = net.score(numbers, net.shares())
    assert together == pytest.approx([net.score([d], net.shares())[0] for d in numbers])
    assert together.argmax() == 2


def test_words_outside_the_vocabulary_are_learnt():
    docs = [toxicity.words_of(pa.scalar(t)) for t in ("plain text", "plain zargmu text")]
    net = toxicity.untrained(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), 0.5)
    numbers = [net.numbers(d) for d in docs]
    toxicity.train(net, numbers * 100, np.array([0, 1] * 100, dtype=float), epochs=40, rate=0.5)
    plain, toxic = net.score(numbers, net.shares())
    assert plain < 0.3 < 0.7 < toxic


def test_each_text_is_sent_to_the_toxicity_network_once(spark):
    words = np.unique(toxicity.words_of(pa.scalar("some words")))
    net = toxicity.untrained(words, np.full(len(words), 9.0), np.zeros(len(words)), 0.1)
    docs = spark.createDataFrame([(1, "some words", "x"), (2, None, "y"), (2, "", None)], "doc_id long, text string, lang string")
    scored = toxicity.score(docs, net)
    assert sorted(r["row"]["doc_id"] for r in scored.collect()) == [1, 2, 2] and scored.where("score > 0 AND score < 1").count() == 3
    sent = scored._jdf.queryExecution().optimizedPlan().children().apply(0)
    assert sent.output().size() == 1
