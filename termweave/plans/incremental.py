"""Stored tables kept current by applying the revision feed in daily batches.

A batch is the set of revisions ingested on one UTC day. Upserts keep, per
page, the revision with the greater (rev_ts, rev_id), so late rows older than
the stored revision change nothing. A commit names the batches applied, each
with its number of rows: re-applying a batch is a no-op, a stopped job
continues with the first unapplied batch, and a day that has received more
rows since is applied again.

The page table reduces all pending days in one job and then commits them one by
one in date order. ``update_index`` refreshes the labels with every commit, for
``days_per_commit`` days at once; ``daily_index`` keeps the index of every day.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import storage
from termweave.functions.text import has_token, non_empty
from termweave.operators import logs, scoring
from termweave.operators import revisions as rv
from termweave.sources.tables import load

PAGE_SCHEMA = "page_id bigint, rev_id bigint, title string, ns int, rev_ts timestamp, text string"
PAGE_COLUMNS = ["page_id", "rev_id", "title", "ns", "rev_ts", "text"]


def ingest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean revision table: each valid row once; checksum failures go to a quarantine table.

    Rows already in the stored table (by rev_id) are not appended again, so a
    rerun over the same input adds nothing.
    """
    root = storage.stable_path(spark, "clean-revisions", os.path.join(data_dir, "revisions.parquet"))
    return ingest_into(load(spark, data_dir, "revisions"), root)


def ingest_into(revisions: DataFrame, root: str) -> DataFrame:
    spark = revisions.sparkSession
    clean, rejected = rv.split_valid_revisions(revisions)
    for name, rows in (("clean", clean), ("quarantine", rejected)):
        path = os.path.join(root, name)
        if storage.table_exists(spark, path):  # a first write that was cut short left no table
            rows = rows.join(spark.read.parquet(path).select("rev_id"), "rev_id", "left_anti")
        rows.write.mode("append").parquet(path)
    return spark.read.parquet(os.path.join(root, "clean"))


def batch_keys(revisions: DataFrame) -> list[str]:
    """Every UTC ingest day of the feed with its number of rows, as '2024-05-01 17', in date order."""
    days = revisions.groupBy(logs.utc_day("ingested_at").alias("day")).count().orderBy("day")
    return [f"{r['day']} {r['count']}" for r in days.collect()]


def _batch(revisions: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of some days; the span of the days is a plain range, which the scan can use to skip row groups."""
    days = [date.fromisoformat(key.split()[0]) for key in keys]
    first, last = ((day - date(1970, 1, 1)).days * 86400 for day in (min(days), max(days)))
    at = F.col("ingested_at")
    span = (at >= F.timestamp_seconds(F.lit(first))) & (at < F.timestamp_seconds(F.lit(last + 86400)))
    return revisions.where(span & logs.utc_day("ingested_at").isin(days))


def _winners(rows: DataFrame) -> DataFrame:
    """Per page, its greatest (rev_ts, rev_id) revision among ``rows``."""
    return rows.groupBy("page_id").agg(
        F.max_by(F.struct(*PAGE_COLUMNS), rv.revision_order()).alias("w")
    ).select("w.*")


def _pending(revisions: DataFrame, log: storage.CommitLog) -> list[str]:
    """Keys of the days that are not applied, or have other rows than when they were."""
    applied = set(log.latest()[1])
    return [key for key in batch_keys(revisions) if key not in applied]


# Deltas written between two full rewrites of the current-page table.
COMPACT_EVERY = 8


def _current_with_deltas(spark: SparkSession, log: storage.CommitLog, n: int) -> tuple[DataFrame | None, int]:
    """The union of the last full page table and later deltas, and how many tables that is."""
    paths = log.tables_since_base(n)
    if not paths:
        return None, 0
    merged = spark.read.parquet(paths[0])
    for path in paths[1:]:
        merged = merged.unionByName(spark.read.parquet(path))
    return merged, len(paths)


def upsert_pages(log: storage.CommitLog, rows: DataFrame, keys: list[str],
                 compact_every: int = COMPACT_EVERY) -> None:
    """Apply one batch of revision rows to the stored current-page table (skipped if committed).

    A commit writes only the batch's winning revisions as a delta, so its cost
    follows the batch, not the table; every ``compact_every`` commits the
    deltas are folded into a new full table. Readers take, per page, the
    greatest (rev_ts, rev_id) over the last full table and later deltas.
    """
    spark = rows.sparkSession
    n, applied = log.latest()
    if keys and all(k in applied for k in keys):
        return
    batch = _winners(rows)
    current, n_tables = _current_with_deltas(spark, log, n)
    if current is None or n_tables >= compact_every:
        full = batch if current is None else _winners(current.unionByName(batch))
        full.write.mode("overwrite").parquet(log.snapshot(n + 1, "pages"))
    else:
        batch.write.mode("overwrite").parquet(log.snapshot(n + 1, "delta"))
    log.commit(n + 1, keys)


def stored_pages(spark: SparkSession, log: storage.CommitLog) -> DataFrame:
    """The current-page table: the last full table merged with the deltas after it."""
    n, _ = log.latest()
    current, n_tables = _current_with_deltas(spark, log, n)
    if current is None:
        return spark.createDataFrame([], PAGE_SCHEMA)
    return current if n_tables == 1 else _winners(current)


def merge_batches(revisions: DataFrame, root: str) -> DataFrame:
    """Upsert the feed into the stored current-page table under ``root``; return the table.

    One job reduces the pending days to each day's last revision of every page;
    then the days are committed in date order, and a day counts from its commit.
    After ``COMPACT_EVERY`` days the table is written anew in full.
    """
    log = storage.CommitLog(revisions.sparkSession, root)
    keys = _pending(revisions, log)
    if keys:
        n, _ = log.latest()
        daily = _batch(revisions, keys).groupBy(logs.utc_day("ingested_at").alias("day"), "page_id").agg(
            F.max_by(F.struct(*PAGE_COLUMNS), rv.revision_order()).alias("w")
        )
        number = F.create_map(*[F.lit(x) for i, key in enumerate(keys, n + 1) for x in (date.fromisoformat(key.split()[0]), i)])
        daily.select(number[F.col("day")].alias("commit"), "w.*").write.mode("overwrite").parquet(log.snapshot(n + 1, "days"))
        log.commit_each(n + 1, keys)
    return merged_pages(log)


def merged_pages(log: storage.CommitLog) -> DataFrame:
    """The current-page table of ``merge_batches`` after its last commit."""
    spark, (n, _) = log.spark, log.latest()
    base = max(log.stored("pages"), default=0)
    parts = [log.snapshot(i, "days") for i in log.stored("days", after=base)]
    pages = spark.read.parquet(log.snapshot(base, "pages")) if base else spark.createDataFrame([], PAGE_SCHEMA)
    if n == base:
        return pages
    if parts:
        pages = pages.unionByName(spark.read.parquet(*parts).where(F.col("commit") <= n).drop("commit"))
    pages = _winners(pages)
    return storage.store(pages, log.snapshot(n, "pages")) if n - base >= COMPACT_EVERY else pages


def merge_revision_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-page table after upserting every daily batch of the feed."""
    pages = merge_batches(load(spark, data_dir, "revisions"), storage.scratch_path(spark, "current-pages-store"))
    return pages.select("page_id", "rev_id", "rev_ts", "title", "text")


def _stored_postings(spark: SparkSession, log: storage.CommitLog, n: int) -> tuple[DataFrame | None, int]:
    """Term counts after commit ``n``: the last full table, with pages re-counted later replaced.

    Each delta holds the new counts of the pages a commit changed and the ids
    of those pages (a page whose new text has no token has ids but no counts);
    for every page the newest version wins. Returns the table and how many
    stored tables it reads.
    """
    b = n
    while b > 0 and not storage.table_exists(spark, log.snapshot(b, "term_counts")):
        b -= 1
    if b == 0:
        return None, 0
    base = spark.read.parquet(log.snapshot(b, "term_counts"))
    if b == n:
        return base, 1
    versions = range(b + 1, n + 1)
    changed = None
    counts = None
    for i in versions:
        ids = spark.read.parquet(log.snapshot(i, "changed_pages")).withColumn("v", F.lit(i))
        rows = spark.read.parquet(log.snapshot(i, "term_counts_delta")).withColumn("v", F.lit(i))
        changed = ids if changed is None else changed.unionByName(ids)
        counts = rows if counts is None else counts.unionByName(rows)
    newest = changed.groupBy("doc_id").agg(F.max("v").alias("v"))
    recounted = counts.join(newest, ["doc_id", "v"], "left_semi").drop("v")
    kept = base.join(newest.select("doc_id"), "doc_id", "left_anti")
    return kept.unionByName(recounted), 1 + len(versions)


def update_index_batch(log: storage.CommitLog, rows: DataFrame, keys: list[str], k: int = 3) -> None:
    """Apply one batch of revision rows to a stored index (skipped if committed).

    Only pages whose current revision changed are re-tokenized; df and N
    change by the difference between their old and new term sets, and labels
    are recomputed for every page, because a new N or df moves every page's
    scores.
    """
    spark = rows.sparkSession
    n, applied = log.latest()
    if keys and all(key in applied for key in keys):
        return
    incoming = _winners(rows)
    stored, n_tables = _current_with_deltas(spark, log, n)
    if n > 0:
        # only the current versions of the pages in this batch are needed
        current = _winners(stored.join(incoming.select("page_id"), "page_id", "left_semi"))
        postings, n_posting_tables = _stored_postings(spark, log, n)
        df = spark.read.parquet(log.snapshot(n, "df"))
        n_docs = spark.read.parquet(log.snapshot(n, "corpus_size"))
    else:
        current = incoming.limit(0)
        postings = spark.createDataFrame([], "doc_id bigint, term string, n bigint")
        n_posting_tables = 0
        df = spark.createDataFrame([], "term string, df bigint")
        n_docs = spark.createDataFrame([(0,)], "n_docs bigint")
    old = current.select("page_id", rv.revision_order().alias("old_order"), F.col("text").alias("old_text"))
    changed = incoming.join(old, "page_id", "left").where(
        F.col("old_order").isNull() | (rv.revision_order() > F.col("old_order"))
    )
    changed = storage.cut_lineage(changed)
    # pages: the changed ones as a delta, folded into a full table every few commits
    if stored is None or n_tables >= COMPACT_EVERY:
        full = changed.select(*PAGE_COLUMNS) if stored is None else _winners(
            stored.unionByName(changed.select(*PAGE_COLUMNS)))
        full.write.mode("overwrite").parquet(log.snapshot(n + 1, "pages"))
    else:
        changed.select(*PAGE_COLUMNS).write.mode("overwrite").parquet(log.snapshot(n + 1, "delta"))
    fresh = changed.where(non_empty("text")).select(F.col("page_id").alias("doc_id"), "text")
    added = scoring.term_counts(fresh)
    touched = changed.select(F.col("page_id").alias("doc_id"))
    removed = postings.join(touched, "doc_id", "left_semi")
    if n_posting_tables == 0 or n_posting_tables >= COMPACT_EVERY:
        kept = postings.join(touched, "doc_id", "left_anti")
        kept.unionByName(added).write.mode("overwrite").parquet(log.snapshot(n + 1, "term_counts"))
    else:
        # only the re-counted pages are written; readers replace their old counts
        added.write.mode("overwrite").parquet(log.snapshot(n + 1, "term_counts_delta"))
        touched.write.mode("overwrite").parquet(log.snapshot(n + 1, "changed_pages"))
    delta = (
        removed.select("term", F.lit(-1).alias("d"))
        .unionByName(added.select("term", F.lit(1).alias("d")))
        .groupBy("term").agg(F.sum("d").alias("d"))
    )
    (
        df.join(delta, "term", "full")
        .select("term", (F.coalesce("df", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("bigint").alias("df"))
        .where(F.col("df") > 0)
        .write.mode("overwrite").parquet(log.snapshot(n + 1, "df"))
    )
    had = F.coalesce(non_empty("old_text") & has_token("old_text"), F.lit(False))
    has = F.coalesce(non_empty("text") & has_token("text"), F.lit(False))
    shift = changed.agg((F.count_if(has) - F.count_if(had)).alias("shift"))
    n_docs.select(
        (F.col("n_docs") + F.coalesce(shift.select("shift").scalar(), F.lit(0))).cast("bigint").alias("n_docs")
    ).write.mode("overwrite").parquet(log.snapshot(n + 1, "corpus_size"))
    counts, _ = _stored_postings(spark, log, n + 1)
    idf = scoring.inverse_document_frequency(
        spark.read.parquet(log.snapshot(n + 1, "df")),
        spark.read.parquet(log.snapshot(n + 1, "corpus_size")),
    )
    labels = scoring.top_terms(scoring.tf_idf(scoring.term_frequency(counts, pooled=True), idf), k)
    labels.write.mode("overwrite").parquet(log.snapshot(n + 1, "labels"))
    log.commit(n + 1, keys)


def stored_labels(spark: SparkSession, log: storage.CommitLog) -> DataFrame:
    n, _ = log.latest()
    if n == 0:
        return spark.createDataFrame([], "doc_id bigint, rank int, term string, tfidf double")
    return spark.read.parquet(log.snapshot(n, "labels"))


def update_index(revisions: DataFrame, root: str, k: int = 3, days_per_commit: int | None = 1) -> DataFrame:
    """Keep stored current pages, term counts, df, N and labels up to date batch by batch.

    The index is first built from the earliest day. Without ``days_per_commit``
    all other pending days are applied together.
    """
    log = storage.CommitLog(revisions.sparkSession, root)
    keys = _pending(revisions, log)
    at = 0
    while at < len(keys):
        size = 1 if log.latest()[0] == 0 else days_per_commit or len(keys)
        update_index_batch(log, _batch(revisions, keys[at : at + size]), keys[at : at + size], k)
        at += size
    return stored_labels(revisions.sparkSession, log)
