"""Approximate statistics stay within their error bounds of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F
from termweave.operators.search import distinct_requests
from termweave.plans import corpus, sketch_jobs
from termweave.sources.tables import load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_vocabulary_size_within_two_percent(spark, folder):
    est = sketch_jobs.approx_vocabulary_size(spark, folder).first()["n_terms_est"]
    truth = corpus.document_frequency(spark, folder).count()
    assert abs(est - truth) <= 0.02 * truth


def test_page_length_quantiles_rank_error(spark, folder):
    values = sorted(r["n_tokens"] for r in corpus.page_lengths(spark, folder).collect())
    m = len(values)
    for row in sketch_jobs.approx_page_length_quantiles(spark, folder).collect():
        lo, hi = row["q"] * m - 0.001 * m, row["q"] * m + 0.001 * m
        ranks = [i + 1 for i, v in enumerate(values) if v == row["n_tokens"]]
        assert ranks and any(min(lo, round(row["q"] * m)) <= r <= max(hi, round(row["q"] * m)) for r in ranks), (row, m)


def test_document_frequency_never_below_and_mostly_close(spark, folder):
    truth = {r["term"]: r["df"] for r in corpus.document_frequency(spark, folder).collect()}
    pairs = corpus.term_frequency(spark, folder).count()
    est = {r["term"]: r["df_est"] for r in sketch_jobs.approx_document_frequency(spark, folder).collect()}
    assert est.keys() == truth.keys()
    assert all(est[t] >= truth[t] for t in truth)
    close = sum(1 for t in truth if est[t] <= truth[t] + 0.001 * pairs)
    assert close >= 0.99 * len(truth)


def test_top_search_keywords(spark, folder):
    asked = distinct_requests(load(spark, folder, "search_requests")).where(
        F.col("query").isNotNull() & (F.col("query") != "")
    )
    r = asked.count()
    truth = {row["query"]: row["count"] for row in asked.groupBy("query").count().collect()}
    rows = sketch_jobs.approx_top_search_keywords(spark, folder).orderBy("rank").collect()
    assert len(rows) <= 20
    reported = {row["query"]: row["n_est"] for row in rows}
    for q, n in truth.items():
        if n > 0.05 * r:
            assert q in reported
    for q, n in reported.items():
        assert abs(n - truth[q]) <= 0.001 * r
    keys = [(-row["n_est"], row["query"]) for row in rows]
    assert keys == sorted(keys)
