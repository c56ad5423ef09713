"""Index and report jobs over the revision feed and the request logs.

The corpus is the current revision of every page with non-empty text
(doc_id = page_id). All jobs share one plan prefix: the current-page
aggregate, which leaves pages hash-partitioned by id so that tokenizing and
per-page counting run without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import storage
from termweave.operators import clustering, links, logs, revisions as rv, scoring, search
from termweave.sources.tables import load


def _revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "revisions")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.current_pages(_revisions(spark, data_dir))


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.current_texts(_revisions(spark, data_dir))


def _index(spark: SparkSession, data_dir: str, shared: bool = False) -> scoring.Index:
    """The corpus index; ``shared`` stores the term counts that tf, df and N all read."""
    return scoring.Index(_corpus(spark, data_dir), materialize=storage.materialize if shared else None)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _index(spark, data_dir, shared=True).labels


# --- the revision feed -------------------------------------------------------

def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current revision of every page, with its number of distinct revisions."""
    return _current(spark, data_dir)


def dedup_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text per page id: the smallest of its non-null texts in byte order."""
    return rv.dedup_pages(_revisions(spark, data_dir))


def dedup_revision_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revision feed with repeated deliveries removed and counted."""
    return rv.dedup_revision_rows(_revisions(spark, data_dir))


def verify_revision_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum status of every distinct revision."""
    return rv.verify_revision_checksums(_revisions(spark, data_dir))


def _titled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.materialize(rv.latest_values(_revisions(spark, data_dir), title=F.col("title"), text=F.col("text")), "pages")


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every redirect among the current pages, with the page that it finally leads to."""
    return links.resolve_redirects(_titled_pages(spark, data_dir))


def page_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current page with its links and its rank among all pages by the links between them."""
    pages = _titled_pages(spark, data_dir)
    return links.link_rank(pages, storage.materialize(links.page_links(pages), "links"))


# --- scoring -----------------------------------------------------------------

def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every current page, with its position."""
    return scoring.tokenize(_corpus(spark, data_dir))


def page_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per current page, zeros included."""
    return scoring.page_lengths(_corpus(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every term on every current page."""
    return scoring.term_counts(_corpus(spark, data_dir))


def page_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page totals and per-term counts in one two-level result."""
    return scoring.page_word_counts(_corpus(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf of every (page, term)."""
    return _index(spark, data_dir).term_frequency


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages containing each term."""
    return _index(spark, data_dir).document_frequency


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """N: pages with at least one token."""
    return _index(spark, data_dir).corpus_size


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """idf = ln(N / df) of every term."""
    return _index(spark, data_dir, shared=True).inverse_document_frequency


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every (page, term)."""
    return _index(spark, data_dir, shared=True).tf_idf


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three label terms of every current page."""
    return _labels(spark, data_dir)


def label_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three label slots for every page with tokens, '' in unfilled ones."""
    index = _index(spark, data_dir, shared=True)
    tfidf = index.tf_idf
    return scoring.label_slots(tfidf, scoring.top_terms(tfidf, index.k), index.k)


def vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term with df, collection frequency and idf."""
    index = _index(spark, data_dir, shared=True)
    return scoring.vocabulary_stats(index.term_counts, index.corpus_size)


def keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label term -> sorted page ids."""
    return search.keyword_index(_labels(spark, data_dir))


def label_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred terms labelling the most pages."""
    return search.label_popularity(_labels(spark, data_dir), 100)


# --- searches and request logs ----------------------------------------------

def search_stored_labels(spark: SparkSession, labels_path: str, keyword: str) -> DataFrame:
    """Pages labelled ``keyword`` in a stored label table; the filter reaches the Parquet scan.

    Stored builds sort labels by term, so row groups whose term range cannot
    hold the keyword are skipped.
    """
    return spark.read.parquet(labels_path).where(F.col("term") == F.lit(keyword)).select("doc_id", "rank", "term")


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged keyword search answered from the labels."""
    labels = storage.materialize(_labels(spark, data_dir).select("doc_id", "term"), "labels")
    return search.keyword_search(load(spark, data_dir, "search_requests"), labels)


def search_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search hits with the title and current revision of each page found.

    Labels get the titles before they are searched: there are far fewer labels than hits.
    """
    current = rv.latest_values(_revisions(spark, data_dir), title=F.col("title"), rev_id=F.col("rev_id")).select(
        F.col("page_id").alias("doc_id"), "title", "rev_id"
    )
    titled = storage.materialize(_labels(spark, data_dir).select("doc_id", "term").join(current, "doc_id"), "titled-labels")
    return search.keyword_search(load(spark, data_dir, "search_requests"), titled, ("title", "rev_id"))


def search_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries that found nothing, with request and session counts."""
    requests = load(spark, data_dir, "search_requests")
    return logs.search_misses(requests, search.answered_requests(requests, _labels(spark, data_dir)))


def search_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For queries that found nothing, the label that they probably meant."""
    requests, labels = load(spark, data_dir, "search_requests"), storage.materialize(_labels(spark, data_dir), "labels")
    missed = logs.search_misses(requests, search.answered_requests(requests, labels)).select("query", "n_requests")
    return search.suggestions(missed, labels).select("query", "suggestion", "edits", "n_pages", "n_requests")


def search_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, whether searchers then opened a page, and whether the search had found it."""
    return logs.search_clicks(load(spark, data_dir, "search_requests"), load(spark, data_dir, "page_requests"), _labels(spark, data_dir))


def daily_search_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's searches that found at least one page."""
    requests = load(spark, data_dir, "search_requests")
    return logs.daily_hit_rate(requests, search.answered_requests(requests, _labels(spark, data_dir)))


def top_search_keywords_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most asked queries of each day."""
    return logs.top_queries_daily(load(spark, data_dir, "search_requests"), 10)


def ranked_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every searched word, the ten pages where it scores highest."""
    return search.ranked_term_search(
        load(spark, data_dir, "search_requests"), _index(spark, data_dir, shared=True).tf_idf, 10
    )


def multi_word_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every searched query of several words, the ten best pages that contain all of them."""
    index = _index(spark, data_dir, shared=True)
    tfidf = storage.materialize(index.tf_idf, "tfidf")
    return search.multi_word_search(load(spark, data_dir, "search_requests"), tfidf, index.document_frequency, 10)


def _page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.latest_values(_revisions(spark, data_dir), text=F.col("text")).where(F.col("text").isNotNull())


def _pages_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, text, title) where text is '' for every current page with a text; no text is shuffled."""
    latest = rv.latest_values(
        _revisions(spark, data_dir), has_text=F.col("text").isNotNull(), title=F.col("title")
    )
    return latest.where("has_text").select("page_id", F.lit("").alias("text"), "title")


def page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged page request answered from the current page table."""
    return search.page_lookup(load(spark, data_dir, "page_requests"), _page_texts(spark, data_dir))


def page_request_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of page requests found and not found."""
    requests = load(spark, data_dir, "page_requests")
    outcomes = search.page_lookup(requests, _pages_with_text(spark, data_dir).select("page_id", "text"))
    return logs.page_request_outcomes(requests, outcomes)


def top_requested_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most requested pages that were found, with their titles."""
    requests = load(spark, data_dir, "page_requests")
    pages = _pages_with_text(spark, data_dir)
    outcomes = search.page_lookup(requests, pages.select("page_id", "text"))
    return logs.top_found_pages(outcomes, pages.select("page_id", "title"), 20)


def page_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic clusters of the current pages: spherical k-means on tf-idf, rounds while they bring pages closer."""
    return clustering.spherical_kmeans(_index(spark, data_dir, shared=True).tf_idf, k=8)
