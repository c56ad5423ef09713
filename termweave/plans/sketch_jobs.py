"""Approximate statistics of the corpus and the search log, computed in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import storage
from termweave.functions.text import non_empty, tokens
from termweave.operators import logs, scoring, sketches
from termweave.operators.search import distinct_requests, top_k
from termweave.plans.corpus import _corpus
from termweave.sources.tables import load


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct terms of the current pages (HyperLogLog++)."""
    terms = _corpus(spark, data_dir).select(F.explode(tokens("text")).alias("term"))
    return terms.agg(sketches.distinct_estimate("term", 0.005).cast("bigint").alias("n_terms_est"))


def approx_daily_distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct searching sessions per UTC day."""
    requests = load(spark, data_dir, "search_requests")
    return requests.groupBy(logs.utc_day().alias("day")).agg(
        sketches.distinct_estimate("session_id", 0.005).cast("bigint").alias("n_sessions_est")
    )


def approx_page_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th, 99th and 99.9th percentile of page length in tokens."""
    lengths = storage.materialize(scoring.page_lengths(_corpus(spark, data_dir)), "page-lengths")
    return sketches.quantiles(lengths, "n_tokens", [0.5, 0.9, 0.99, 0.999]).select(
        "q", F.col("n_tokens").cast("bigint").alias("n_tokens")
    )


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-min estimate of every term's document frequency (never below the truth)."""
    pairs = scoring.term_counts(_corpus(spark, data_dir)).select("term")
    return sketches.count_min_estimates(pairs, "term", eps=0.001, delta=0.001).select(
        "term", F.col("estimate").alias("df_est")
    )


def approx_top_search_keywords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Up to twenty most asked queries, from a frequent-items sketch of the log."""
    asked = distinct_requests(load(spark, data_dir, "search_requests")).where(non_empty("query"))
    summary = sketches.heavy_hitters(asked, "query")
    return top_k(summary, [F.col("n_est").desc(), F.col("query").asc()], k).select(
        F.col("rank").cast("int").alias("rank"), "query", F.col("n_est").cast("bigint").alias("n_est")
    )
