"""Batch upserts: final state equals the whole-table answer; re-applying and restarting change nothing."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from termweave import storage
from termweave.plans import corpus, incremental, incremental_sql
from termweave.sources.tables import load
from tests.support import assert_same_rows, duck


def test_ingest_matches_reference_and_rerun_adds_nothing(spark, sf001):
    root = storage.scratch_path(spark, "ingest-test")
    revisions = load(spark, sf001, "revisions")
    first = incremental.ingest_into(revisions, root)
    expected = duck(sf001).execute(incremental_sql.INGEST_REVISIONS).df()
    assert_same_rows(first, expected)
    again = incremental.ingest_into(revisions, root)
    assert again.count() == len(expected)
    assert spark.read.parquet(os.path.join(root, "quarantine")).select("rev_id").distinct().count() == \
        spark.read.parquet(os.path.join(root, "quarantine")).count()


def test_merge_day_by_day_equals_current_pages(spark, sf0001):
    revisions = load(spark, sf0001, "revisions")
    root = storage.scratch_path(spark, "merge-test")
    merged = incremental.merge_batches(revisions, root)
    cols = ["page_id", "rev_id", "rev_ts", "title", "text"]
    assert_same_rows(merged.select(*cols), corpus.current_pages(spark, sf0001).select(*cols).toPandas())
    log = storage.CommitLog(spark, root)
    n, applied = log.latest()
    assert n == len(incremental.batch_keys(revisions))
    # re-applying changes nothing: no new commit is written
    incremental.merge_batches(revisions, root)
    assert log.latest()[0] == n


def test_merge_restart_resumes_from_first_unapplied_batch(spark, sf0001):
    revisions = load(spark, sf0001, "revisions")
    days = [key.split()[0] for key in incremental.batch_keys(revisions)]
    root = storage.scratch_path(spark, "merge-restart")
    early = revisions.where(F.to_date("ingested_at") <= F.lit(days[len(days) // 2]).cast("date"))
    incremental.merge_batches(early, root)
    stopped_at = storage.CommitLog(spark, root).latest()[1]
    merged = incremental.merge_batches(revisions, root)
    assert storage.CommitLog(spark, root).latest()[1][: len(stopped_at)] == stopped_at
    cols = ["page_id", "rev_id", "rev_ts", "title", "text"]
    assert_same_rows(merged.select(*cols), corpus.current_pages(spark, sf0001).select(*cols).toPandas())


def test_incremental_labels_equal_full_rebuild(spark, sf001):
    revisions = load(spark, sf001, "revisions")
    root = storage.scratch_path(spark, "incremental-test")
    labels = incremental.update_index(revisions, root, days_per_commit=None)
    assert_same_rows(labels.select("doc_id", "rank", "term", "tfidf"), corpus.top_terms(spark, sf001).toPandas())


def test_incremental_day_by_day_keeps_df_and_n_exact(spark, sf0001):
    revisions = load(spark, sf0001, "revisions")
    root = storage.scratch_path(spark, "incremental-daily")
    labels = incremental.update_index(revisions, root, days_per_commit=1)
    log = storage.CommitLog(spark, root)
    n, _ = log.latest()
    assert n == len(incremental.batch_keys(revisions))
    df = {r["term"]: r["df"] for r in spark.read.parquet(log.snapshot(n, "df")).collect()}
    assert df == {r["term"]: r["df"] for r in corpus.document_frequency(spark, sf0001).collect()}
    stored_n = spark.read.parquet(log.snapshot(n, "corpus_size")).first()["n_docs"]
    assert stored_n == corpus.corpus_size(spark, sf0001).first()["n_docs"]
    assert_same_rows(labels.select("doc_id", "rank", "term", "tfidf"), corpus.top_terms(spark, sf0001).toPandas())


REVISION = "page_id long, rev_id long, title string, ns int, rev_ts timestamp, text string, ingested_at timestamp"


def _revision(page, rev, day, text):
    at = datetime(2024, 5, day, 12, tzinfo=timezone.utc)
    return page, rev, f"page {page}", 0, at, text, at


def test_rows_arriving_on_an_applied_day_are_applied(spark):
    first = [_revision(1, 1, 1, "old words"), _revision(2, 2, 2, "other words")]
    late = [*first, _revision(1, 3, 1, "newer words"), _revision(3, 4, 1, "a new page")]
    pages, index = storage.scratch_path(spark, "late-pages"), storage.scratch_path(spark, "late-index")
    for rows, want in ((first, {1: "old words", 2: "other words"}), (late, {1: "newer words", 2: "other words", 3: "a new page"})):
        revisions = spark.createDataFrame(rows, REVISION)
        assert {r["page_id"]: r["text"] for r in incremental.merge_batches(revisions, pages).collect()} == want
        incremental.update_index(revisions, index)
        stored = incremental.stored_pages(spark, storage.CommitLog(spark, index))
        assert {r["page_id"]: r["text"] for r in stored.collect()} == want
