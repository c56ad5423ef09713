"""Operators over the revision feed: de-duplication, checksums and the current-page table.

The feed delivers some rows twice and some late; page ``7`` alone can hold a
tenth of all rows. Every operator here is a hash aggregation whose partial
(map-side) step collapses repeated keys before the shuffle, so a hot page
costs one row per map task rather than one per revision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import non_empty

REVISION_COLUMNS = [
    "rev_id", "page_id", "parent_id", "title", "ns", "rev_ts", "contributor",
    "minor", "comment", "text", "sha1", "ingested_at",
]


def revision_order() -> Column:
    """Newer revision first: the larger (rev_ts, rev_id) wins."""
    return F.struct(F.col("rev_ts"), F.col("rev_id"))


def current_pages(revisions: DataFrame) -> DataFrame:
    """One row per page: its revision with the latest rev_ts (ties: larger rev_id), and its revision count.

    Late rows count by rev_ts, whatever their arrival. The text may be null or empty.
    """
    latest = (
        revisions.groupBy("page_id")
        .agg(F.max_by(F.struct("rev_id", "title", "ns", "rev_ts", "text"), revision_order()).alias("cur"))
    )
    # Counted apart: a distinct count in the same aggregate would first shuffle
    # every revision (with its text) by (page_id, rev_id); this way texts are
    # reduced to one per page and task before the shuffle, and the count reads
    # two narrow columns.
    counts = revisions.groupBy("page_id").agg(F.count_distinct("rev_id").alias("n_revisions"))
    return latest.join(counts, "page_id").select(
        "page_id", "cur.rev_id", "cur.title", "cur.ns", "cur.rev_ts", "cur.text", "n_revisions",
    )


def latest_values(revisions: DataFrame, **values: Column) -> DataFrame:
    """(page_id, name...) with each expression evaluated on the page's current revision.

    Only the named expressions travel through the aggregate, so a job that
    needs titles, or only whether a text exists, shuffles no page text.
    """
    picked = F.max_by(F.struct(*[v.alias(k) for k, v in values.items()]), revision_order())
    return revisions.groupBy("page_id").agg(picked.alias("cur")).select(
        "page_id", *[F.col(f"cur.{k}").alias(k) for k in values]
    )


def current_texts(revisions: DataFrame) -> DataFrame:
    """(doc_id, text) of every page's current revision with non-empty text.

    The same pages as ``corpus_pages(current_pages(...))``, but the aggregate
    carries only the text, so the scan reads four columns.
    """
    latest = F.max_by(F.col("text"), revision_order())
    return (
        revisions.groupBy("page_id")
        .agg(latest.alias("text"))
        .where(non_empty("text"))
        .select(F.col("page_id").alias("doc_id"), "text")
    )


def corpus_pages(current: DataFrame) -> DataFrame:
    """The pages the index is built from: current pages with non-empty text, as (doc_id, text)."""
    return current.where(non_empty("text")).select(
        F.col("page_id").alias("doc_id"), "text"
    )


def dedup_pages(revisions: DataFrame) -> DataFrame:
    """One text per page id: the smallest of its non-null texts in UTF-8 byte order."""
    return (
        revisions.where(F.col("text").isNotNull())
        .groupBy("page_id")
        .agg(F.min("text").alias("text"))
    )


def dedup_revision_rows(revisions: DataFrame) -> DataFrame:
    """One row per rev_id (its copies are identical) with the number of times it was delivered."""
    return revisions.groupBy("rev_id").agg(
        F.any_value("page_id").alias("page_id"),
        F.any_value("rev_ts").alias("rev_ts"),
        F.any_value("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def text_sha1(text: Column | str) -> Column:
    """Lower-case hex SHA-1 of the text's UTF-8 bytes (null for null text)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha1(text.cast("binary"))


def checksum_status(text: Column | str = "text", sha1: Column | str = "sha1") -> Column:
    """'no_text', 'missing', 'ok', 'case' (matches ignoring case) or 'mismatch'."""
    text = F.col(text) if isinstance(text, str) else text
    sha1 = F.col(sha1) if isinstance(sha1, str) else sha1
    actual = text_sha1(text)
    return (
        F.when(text.isNull(), F.lit("no_text"))
        .when(sha1.isNull(), F.lit("missing"))
        .when(sha1 == actual, F.lit("ok"))
        .when(F.lower(sha1) == actual, F.lit("case"))
        .otherwise(F.lit("mismatch"))
    )


def verify_revision_checksums(revisions: DataFrame) -> DataFrame:
    """Checksum status of every distinct revision."""
    # Copies of a revision are identical, so the status is computed on every row
    # first and only (rev_id, page_id, status) is shuffled to drop the copies.
    return revisions.select("rev_id", "page_id", checksum_status().alias("status")).dropDuplicates(["rev_id"])


def revision_is_valid() -> Column:
    """A row is valid when text and sha1 are both null, or sha1 matches the text ignoring case."""
    text, sha1 = F.col("text"), F.col("sha1")
    return F.coalesce(
        (text.isNull() & sha1.isNull()) | (F.lower(sha1) == text_sha1(text)), F.lit(False)
    )


def split_valid_revisions(revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows once each, rejected rows with a reason), both de-duplicated by rev_id."""
    distinct = revisions.dropDuplicates(["rev_id"])
    status = checksum_status()
    clean = distinct.where(revision_is_valid()).select(*REVISION_COLUMNS)
    rejected = distinct.where(~revision_is_valid()).select(
        *REVISION_COLUMNS, status.alias("reason")
    )
    return clean, rejected


MERGED_COLUMNS = ["rev_id", "page_id", "rev_ts", "title", "ns", "text"]


def newest_of_sources(feed: DataFrame, dump: DataFrame) -> DataFrame:
    """One row per page over both tables: its newest revision with its ``source``, and its number of revisions.

    A revision in both counts once, as the feed has it. A missing rev_ts is the earliest. The order of
    rows and of loading does not matter.
    """
    only_dumped = dump.join(feed.select("rev_id"), "rev_id", "left_anti")
    both = feed.select(*MERGED_COLUMNS, F.lit("feed").alias("source")).unionByName(
        only_dumped.select(*MERGED_COLUMNS, F.lit("dump").alias("source"))
    )
    # As in current_pages, the count is apart, so that only the newest texts are shuffled.
    newest = both.groupBy("page_id").agg(F.max_by(F.struct("rev_id", "rev_ts", "title", "ns", "text", "source"), revision_order()).alias("r"))
    numbers = both.groupBy("page_id").agg(F.count_distinct("rev_id").alias("n_revisions"))
    return newest.join(numbers, "page_id").select(
        "page_id", "r.rev_id", "r.rev_ts", "r.title", "r.ns", "r.text", "r.source", "n_revisions"
    )
