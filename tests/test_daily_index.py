"""The index of every day and month, against indexes built anew."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from termweave import storage
from termweave.operators import revisions as rv
from termweave.operators import scoring
from termweave.plans import corpus, daily_index, incremental
from termweave.sources.tables import load
from tests.support import assert_same_rows


def built_anew(revisions):
    return scoring.Index(rv.current_texts(revisions))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_state_after_any_day(spark, data_root, folder):
    revisions = load(spark, os.path.join(data_root, folder), "revisions")
    days = [key.split()[0] for key in incremental.batch_keys(revisions)]
    until = lambda k: revisions.where(F.to_date("ingested_at") <= F.lit(days[k]).cast("date"))
    half = len(days) // 2
    index = daily_index.DailyIndex(spark, storage.scratch_path(spark, "daily-test"))
    index.update(until(half))  # a stopped feed goes on below
    index.update(revisions)
    assert index.log.latest()[0] == len(days)
    for k in (0, half // 2, half, half + 3, len(days) - 1):
        fresh = built_anew(until(k))
        assert_same_rows(index.document_frequency(k + 1), fresh.document_frequency.toPandas())
        assert index.corpus_size(k + 1).first() == fresh.corpus_size.first()
        assert_same_rows(index.labels(k + 1), fresh.labels.toPandas())
    index.update(revisions)
    assert index.log.latest()[0] == len(days)


def test_labels_after_the_last_day(spark, sf001):
    assert_same_rows(daily_index.incremental_index_update(spark, sf001), corpus.top_terms(spark, sf001).toPandas())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_label_history(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    revisions = load(spark, path, "revisions")
    first, last = (f(revisions.select("rev_ts").toPandas()["rev_ts"]) for f in (min, max))
    history = daily_index.label_history(spark, path).toPandas()
    number = lambda d: d.year * 12 + d.month - 1
    held = {}
    for row in history.itertuples():
        for month in range(number(row.from_month), number(row.to_month) + 1):
            assert (row.doc_id, row.term) not in held.setdefault(month, set())
            held[month].add((row.doc_id, row.term))
    for month in (number(first), number(first) + 7, number(last) - 11, number(last)):
        end = dt.date((month + 1) // 12, (month + 1) % 12 + 1, 1)
        labels = built_anew(revisions.where(F.col("rev_ts") < F.lit(end).cast("timestamp"))).labels
        assert held.get(month, set()) == {(r["doc_id"], r["term"]) for r in labels.collect()}
    runs = {(r.doc_id, r.term, number(r.to_month) + 1) for r in history.itertuples()}
    assert not runs & {(r.doc_id, r.term, number(r.from_month)) for r in history.itertuples()}


def test_only_terms_that_can_label_a_page_are_followed_by_month(spark):
    # Made-up terms with the same scores all the time, on one page for 30 months.
    tf = spark.range(40).selectExpr("1L AS doc_id", "5L AS step", "CAST(NULL AS bigint) AS until", "concat('t', id) AS term", "(id + 1) / 820D AS tf")
    idf = spark.range(5, 35).crossJoin(tf.select("term")).selectExpr("id AS month", "term", "2D AS idf")
    found = daily_index._contenders(tf, idf, spark.range(34, 35).selectExpr("id AS step")).collect()
    assert {r["term"] for r in found} == {"t37", "t38", "t39"}
    assert sorted((r["step"], r["until"]) for r in found if r["term"] == "t39") == [(5, 12), (12, 24), (24, 35)]
