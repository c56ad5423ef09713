"""Jobs over the XML dump files (the ``dump_blocks`` table).

They share one scan (``DumpScan``): records cut in place inside each block,
with only block-crossing records stitched after a shuffle of block edges.
File offsets cost one more join with the per-block summary, so jobs that do
not report offsets order records by (path, block, position in block) instead,
which is the same order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import storage
from termweave.operators import dump_pages as dp
from termweave.operators import revisions, scoring, search
from termweave.sources import stages
from termweave.functions.tags import text_start
from termweave.sources.dump import DumpScan, read_char_ranges
from termweave.sources.tables import load


#: Requests for one page that are answered from one copy of its text, about.
ANSWERS = 1_000


def _scan(spark: SparkSession, data_dir: str) -> DumpScan:
    """The scan of the dump blocks, dealt out once: a table stored as one row group is read by one task."""
    blocks = load(spark, data_dir, "dump_blocks").select("path", "block_no", "data")
    return DumpScan(storage.materialize(blocks.repartition("path", "block_no"), "dump-blocks"))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted pages without file offsets: (path, position, record, doc_id, text)."""
    recs = _scan(spark, data_dir).records().select(
        "path", F.struct("block_no", "local_char").alias("position"), "record"
    )
    return dp.extract_pages(recs)


def _pages_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _scan(spark, data_dir).records_with_offsets().select("path", "record_offset", "record")
    return dp.extract_pages(recs)


def valid_dump_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text) of every valid record; records sharing an id pool their tokens later."""
    return dp.valid_pages(_pages(spark, data_dir)).select("doc_id", "text")


def scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page record of the dump files, tags included."""
    return _scan(spark, data_dir).records().select("path", "record")


def record_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with the byte position of its start tag in its file."""
    return _scan(spark, data_dir).records_with_offsets().select("path", "record_offset", "record")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page id and raw text of every record."""
    return _pages_with_offsets(spark, data_dir).select("path", "record_offset", "doc_id", "text")


def valid_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with both an id and a text."""
    return dp.valid_pages(extract_pages(spark, data_dir))


def dump_pages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored page table: one text per id from its last record; rejected records quarantined."""
    pages = _pages_with_offsets(spark, data_dir).withColumnRenamed("record_offset", "position")
    out = storage.scratch_path(spark, "dump-pages")
    storage.store(
        dp.rejected_pages(pages).select(
            "path", F.col("position").alias("record_offset"), "doc_id", "text", "record"
        ),
        os.path.join(out, "quarantine"),
    )
    table = dp.latest_record_per_page(dp.valid_pages(pages))
    return storage.store(table, os.path.join(out, "pages"))


def dump_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: bytes, records, valid pages, byte-order mark, CRLF, truncation, open pages."""
    scan = _scan(spark, data_dir)
    meta = scan.block_meta()
    first_block = meta.groupBy("path").agg(F.min_by("head", "block_no").alias("head0"))
    start_tags = (
        F.col("n_start_tags")
        + F.when(F.col("straddle.kind") == 1, 1).otherwise(0)
    )
    files = meta.groupBy("path").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(start_tags).alias("n_start_tags"),
        F.max(F.col("has_crlf") | F.col("crlf_cut")).alias("has_crlf"),
    )
    # the last non-blank block, with the tail of the block before it, decides truncation
    tails = meta.select("path", (F.col("block_no") + 1).alias("block_no"), F.col("tail").alias("prev_tail"))
    # the last seven characters before trailing white space, read from the
    # reversed block with an anchored pattern so only its end is examined
    ending = F.reverse(F.regexp_extract(F.reverse("data"), r"^\s*(.{0,7})", 1))
    last = (
        scan.blocks.where(F.col("data").rlike(r"\S"))
        .select("path", "block_no", ending.alias("rtrimmed_tail"))
        .groupBy("path")
        .agg(F.max_by(F.struct("block_no", "rtrimmed_tail"), "block_no").alias("l"))
        .select("path", "l.block_no", "l.rtrimmed_tail")
        .join(tails, ["path", "block_no"], "left")
        .select(
            "path",
            F.concat(F.coalesce("prev_tail", F.lit("")), "rtrimmed_tail").endswith("</dump>").alias("ends_ok"),
        )
    )
    pages = _pages(spark, data_dir)
    counts = pages.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(dp.is_valid()).alias("n_valid"),
    )
    return (
        files.join(first_block, "path")
        .join(last, "path", "left")
        .join(counts, "path", "left")
        .select(
            "path",
            "n_bytes",
            F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
            F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
            F.coalesce(F.col("head0").startswith("﻿"), F.lit(False)).alias("has_bom"),
            F.col("has_crlf").alias("has_crlf"),
            (~F.coalesce("ends_ok", F.lit(False))).alias("truncated"),
            (F.col("n_start_tags") - F.coalesce("n_records", F.lit(0))).cast("bigint").alias("n_open_pages"),
        )
    )


def tf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency of every (page, term) of the dump, also written as 'id-term TAB tf' lines."""
    index = scoring.Index(valid_dump_pages(spark, data_dir), pooled=True)
    tf = storage.store(index.term_frequency, storage.scratch_path(spark, "tf-table"))
    stages.write_stage(stages.scored_lines(tf, "tf"), storage.scratch_path(spark, "tf-stage"), "tf")
    return tf


def page_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page totals and per-term counts of the dump, also written as counts lines."""
    pages = valid_dump_pages(spark, data_dir)
    counts = storage.store(scoring.page_word_counts(pages), storage.scratch_path(spark, "counts-table"))
    stages.write_stage(stages.counts_lines(counts), storage.scratch_path(spark, "counts-stage"), "counts")
    return counts


def export_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One folder per page id holding 'id TAB text'; ids with a tab or line break are rejected."""
    pages = dp.smallest_text_per_page(valid_dump_pages(spark, data_dir))
    out = storage.scratch_path(spark, "exported-pages")
    table = storage.store(pages, os.path.join(out, "table"))
    rejected = stages.export_pages(table, os.path.join(out, "pages"))
    storage.store(rejected, os.path.join(out, "rejected"))
    return table


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _scan(spark, data_dir).records_with_offsets().select("path", "record_offset", "record")
    return dp.text_locations(dp.extract_pages(recs))


def offset_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte offset and length of every valid page text in its file; also written as offset lines."""
    locs = storage.store(_locations(spark, data_dir), storage.scratch_path(spark, "offsets-table"))
    stages.write_offsets(locs, storage.scratch_path(spark, "offsets-stage"))
    return locs.select("path", "byte_offset", "doc_id", "byte_length")


def page_fetch_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged page request answered with the page text read from the dump, or not found.

    Pages are located first: (file, character span of the text, blocks it
    lies in), the last record of an id winning. Only the blocks of requested
    pages are read and sliced. A page asked for often has many answers with the
    same long text, so they are dealt out, each share with a copy of the text.
    Every task answers with its longest texts first: writers guess from earlier
    rows how many more they can hold, and would run out of memory where long
    texts follow short ones.
    """
    scan = _scan(spark, data_dir)
    start_in_record = text_start("record") - 1
    located = dp.valid_pages(dp.extract_pages(scan.records())).select(
        "doc_id",
        F.struct("path", F.struct("block_no", "local_char")).alias("order"),
        F.struct(
            "path", F.col("block_no").alias("first_block"), "last_block",
            (F.col("local_char") + start_in_record).alias("local_start"),
            F.length("text").alias("n_chars"),
        ).alias("loc"),
    )
    latest = located.groupBy("doc_id").agg(F.max_by("loc", "order").alias("loc"))
    requests = search.distinct_requests(load(spark, data_dir, "page_requests")).select("request_id", "page_ref")
    shares = F.ceil(F.count("*") / ANSWERS).cast("int").alias("shares")
    asked = storage.materialize(
        latest.select(F.col("doc_id").alias("page_ref"), "loc.*").join(requests.groupBy("page_ref").agg(shares), "page_ref"), "asked-pages"
    )
    offs = scan.block_meta().select("path", F.col("block_no").alias("first_block"), "n_chars_before")
    start = F.col("n_chars_before") + F.col("local_start")
    wanted = asked.join(offs, ["path", "first_block"]).select(
        F.struct("page_ref", "n_chars", "shares").alias("key"), "path", "first_block", "last_block",
        start.alias("start"), (start + F.col("n_chars")).alias("stop"),
    )
    # Sorted for the merge join by these keys, the longest texts come first and requests without a page last.
    order = F.coalesce(-F.col("n_chars"), F.lit(0)).alias("order")
    texts = read_char_ranges(scan, wanted).select("key.*", "text").select(
        order, "page_ref", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "text"
    )
    share = F.pmod(F.xxhash64("request_id"), F.coalesce("shares", F.lit(ANSWERS))).cast("int").alias("share")
    answered = requests.join(asked.select("page_ref", "n_chars", "shares"), "page_ref", "left").select("request_id", order, "page_ref", share)
    return answered.join(texts.hint("merge"), ["order", "page_ref", "share"], "left").select(
        "request_id", "page_ref", (F.col("order") < 0).alias("found"), "text"
    )


def dump_to_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per revision of the dump files; records that are not well-formed XML quarantined."""
    records = _scan(spark, data_dir).records().select("path", "record")
    rows, rejected = dp.parse_revisions(records)
    out = storage.scratch_path(spark, "dump-revisions")
    storage.store(rejected, os.path.join(out, "rejected"))
    table = rows.dropDuplicates(["rev_id"])
    return storage.store(table, os.path.join(out, "revisions"))


def dump_and_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest revision of every page over the dump files and the revision feed, stored as one page table."""
    out = storage.scratch_path(spark, "merged-pages")
    parsed, rejected = dp.parse_revisions(_scan(spark, data_dir).records().select("path", "record"))
    storage.store(rejected, os.path.join(out, "rejected"))
    # Parsed once: the revisions are read for the newest one and for their number.
    dumped = storage.store(parsed.select(*revisions.MERGED_COLUMNS), os.path.join(out, "dump-revisions"))
    return storage.store(revisions.newest_of_sources(load(spark, data_dir, "revisions"), dumped), os.path.join(out, "pages"))
