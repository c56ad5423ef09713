"""Whole index builds whose every stage is stored, so searches and restarts start from tables.

Stages are written as Parquet under one folder per build. A stage whose
completed table already exists is read, not rebuilt, so a build stopped half
way resumes at the first missing stage and a rerun on unchanged input changes
nothing. The folder is keyed by the input files' names, sizes and times.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import storage
from termweave.operators import revisions as rv
from termweave.operators import scoring
from termweave.plans import dump_jobs
from termweave.sources import stages
from termweave.sources.tables import load


def store_index(pages: DataFrame, root: str, k: int = 3, pooled: bool = False) -> dict[str, DataFrame]:
    """Build and store term counts, tf, df, N, tf-idf and labels of ``pages`` under ``root``.

    Labels are range-partitioned and sorted by term and page, so a keyword lookup
    on the stored table skips row groups by their term statistics, and a term
    that labels many pages spreads over several files.
    """

    def put(df: DataFrame, name: str) -> DataFrame:
        return storage.store(df, os.path.join(root, name))
    counts = put(scoring.term_counts(pages), "term_counts")
    tf = put(scoring.term_frequency(counts, pooled), "tf")
    df = put(scoring.document_frequency(counts), "df")
    n_docs = put(scoring.corpus_size(counts), "corpus_size")
    idf = scoring.inverse_document_frequency(df, n_docs)
    tfidf = put(scoring.tf_idf(tf, idf), "tfidf")
    labels = scoring.top_terms(tfidf, k)
    ordered = labels.repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id")
    labels = put(ordered, "labels" if k == 3 else f"labels-{k}")
    return {
        "term_counts": counts, "tf": tf, "df": df, "corpus_size": n_docs,
        "tfidf": tfidf, "labels": labels,
    }


def _root(spark: SparkSession, name: str, data_dir: str, table: str) -> str:
    path = os.path.join(data_dir, f"{table}.parquet")
    return storage.stable_path(spark, name, path, storage.input_signature(spark, path))


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the dump files: every stage stored; returns the labels of every page."""
    root = _root(spark, "dump-index", data_dir, "dump_blocks")
    pages = dump_jobs.valid_dump_pages(spark, data_dir)
    built = store_index(pages, root, pooled=True)
    return built["labels"].select("doc_id", "rank", "term", "tfidf")


def build_index_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the revision feed's current pages, every stage stored; returns the labels."""
    root = _root(spark, "feed-index", data_dir, "revisions")
    current = storage.store(rv.current_pages(load(spark, data_dir, "revisions")), os.path.join(root, "current_pages"))
    built = store_index(rv.corpus_pages(current), root)
    return built["labels"].select("doc_id", "rank", "term", "tfidf")


def write_stage_files(pages: DataFrame, built: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the five stage folders (counts, tf, df, tfidf, labels) of an index under ``out``.

    Returns one row per written line: (kind, key, rank, value, term). Every
    folder is refused if it exists already.
    """
    counts = scoring.page_word_counts(pages)
    slots = scoring.label_slots(built["tfidf"], built["labels"])
    lines = {
        "counts": stages.counts_lines(counts),
        "tf": stages.scored_lines(built["tf"], "tf"),
        "df": stages.df_lines(built["df"], built["corpus_size"]),
        "tfidf": stages.scored_lines(built["tfidf"], "tfidf"),
        "labels": stages.label_lines(slots),
    }
    for kind, df in lines.items():
        stages.write_stage(df, os.path.join(out, kind), kind)
    no_rank, no_term = F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("term")
    result = None
    for kind in ("counts", "tf", "df", "tfidf"):
        part = lines[kind].select(
            F.lit(kind).alias("kind"), "key", no_rank, F.col("value").cast("double").alias("value"), no_term
        )
        result = part if result is None else result.unionByName(part)
    return result.unionByName(
        lines["labels"].select(
            F.lit("labels").alias("kind"), "key", F.col("rank").cast("int").alias("rank"),
            F.lit(None).cast("double").alias("value"), F.col("value").alias("term"),
        )
    )


def export_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current pages' index as the five stage folders of the original tool chain."""
    root = _root(spark, "feed-index", data_dir, "revisions")
    current = storage.store(rv.current_pages(load(spark, data_dir, "revisions")), os.path.join(root, "current_pages"))
    pages = rv.corpus_pages(current)
    built = store_index(pages, root)
    return write_stage_files(pages, built, storage.scratch_path(spark, "stage-files"))
