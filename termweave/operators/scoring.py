"""Word counts, TF, DF, corpus size, IDF, TF-IDF and per-page labels.

Definitions:

* tokens: maximal runs of ``a``-``z`` in the lower-cased text;
* ``tf(d, t)`` = occurrences of ``t`` in ``d`` / tokens of ``d`` (repeated ids pool their tokens);
* ``df(t)`` = pages containing ``t``; ``N`` = pages with at least one token;
* ``idf(t) = ln(N / df(t))`` (natural log, no smoothing); ``tfidf = tf * idf``;
* labels: up to ``k`` terms with ``tfidf > 0`` per page, by ``round(tfidf, 12)``
  descending, then term ascending.

Plan shape: pages arrive hash-partitioned by ``doc_id`` (the current-page
aggregate leaves them so), so exploding tokens and counting per (doc, term) and
the per-page windows need no further exchange. Only DF (grouped by term) and the
TF-IDF join shuffle by term; the partial aggregate collapses a common term to
one row per task before that shuffle, and adaptive execution splits a skewed
join partition or broadcasts a small side after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.text import has_token, score_order, tokens


def tokenize(pages: DataFrame) -> DataFrame:
    """One row per token occurrence: (doc_id, pos, term), pos counting from 0 in text order."""
    return pages.select(
        "doc_id", F.posexplode(tokens("text")).alias("pos", "term")
    ).select("doc_id", F.col("pos").cast("bigint").alias("pos"), "term")


def term_counts(pages: DataFrame) -> DataFrame:
    """Occurrences per (doc_id, term); repeated doc_ids pool their counts."""
    return (
        pages.select("doc_id", F.explode(tokens("text")).alias("term"))
        .groupBy("doc_id", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def page_lengths(pages: DataFrame) -> DataFrame:
    """Tokens per doc_id, summed over repeated ids; 0 for a page without letters.

    Counts the token array's size, so no row per token is materialised.
    """
    return pages.groupBy("doc_id").agg(
        F.sum(F.size(tokens("text"))).cast("bigint").alias("n_tokens")
    )


def page_word_counts(pages: DataFrame) -> DataFrame:
    """Page totals (term null, zeros included) together with the per-term counts."""
    totals = page_lengths(pages).select(
        "doc_id", F.lit(None).cast("string").alias("term"), F.col("n_tokens").alias("n")
    )
    return totals.unionByName(term_counts(pages))


def term_frequency(counts: DataFrame, pooled: bool = False) -> DataFrame:
    """tf = n / total tokens of the page, from term counts; pages without tokens give no rows.

    For a page table with one row per id the counts are already clustered by
    doc_id and a window sums them in place. When ``pooled`` (many records may
    share an id, so one id can be hot), page totals come from a partial
    aggregate and are joined back, a join that adaptive execution splits when
    one id is skewed.
    """
    if pooled:
        totals = counts.groupBy("doc_id").agg(F.sum("n").alias("total"))
        return counts.join(totals, "doc_id").select(
            "doc_id", "term", (F.col("n") / F.col("total")).alias("tf")
        )
    per_page = Window.partitionBy("doc_id")
    return counts.select(
        "doc_id", "term", (F.col("n") / F.sum("n").over(per_page)).alias("tf")
    )


def document_frequency(postings: DataFrame) -> DataFrame:
    """Pages per term, from postings unique on (doc_id, term)."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def corpus_size(postings: DataFrame) -> DataFrame:
    """One row: n_docs = distinct doc_ids among the postings (pages without tokens have none)."""
    return postings.agg(F.count_distinct("doc_id").alias("n_docs"))


def pages_with_tokens(pages: DataFrame) -> DataFrame:
    """One row: n_docs = distinct doc_ids whose text has a token.

    Equal to ``corpus_size`` of the term counts, but a letter test stops at
    the first letter instead of tokenizing the whole text.
    """
    return pages.where(has_token("text")).agg(F.count_distinct("doc_id").alias("n_docs"))


def inverse_document_frequency(df: DataFrame, n_docs: DataFrame) -> DataFrame:
    """idf = ln(N / df) per term, N taken from the one-row ``n_docs`` table as a scalar subquery."""
    n = n_docs.select(F.col("n_docs").cast("double")).scalar()
    return df.select("term", "df", F.log(n / F.col("df")).alias("idf"))


def tf_idf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """tfidf = tf * idf, an inner equi-join on term; zero scores stay."""
    return tf.join(idf.select("term", "idf"), "term", "inner").select(
        "doc_id", "term", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def top_terms(tfidf: DataFrame, k: int = 3) -> DataFrame:
    """Best ``k`` terms per page with tfidf > 0, by rounded score descending, then term.

    ``row_number() <= k`` lets Spark insert a per-partition group limit that
    trims each page to k rows before the shuffle.
    """
    order = Window.partitionBy("doc_id").orderBy(
        score_order("tfidf").desc(), F.col("term").asc()
    )
    return (
        tfidf.where(F.col("tfidf") > 0)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("doc_id", F.col("rank").cast("int").alias("rank"), "term", "tfidf")
    )


def label_slots(tfidf: DataFrame, labels: DataFrame, k: int = 3) -> DataFrame:
    """Exactly ``k`` (doc_id, rank, term) rows for every page in ``tfidf``; '' fills empty slots."""
    slots = (
        tfidf.select("doc_id").distinct()
        .select("doc_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"))
    )
    return slots.join(labels.select("doc_id", "rank", "term"), ["doc_id", "rank"], "left").select(
        "doc_id", F.col("rank").cast("int").alias("rank"),
        F.coalesce(F.col("term"), F.lit("")).alias("term"),
    )


def vocabulary_stats(counts: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Per term: df (pages), cf (occurrences) and idf = ln(N / df)."""
    n = n_docs.select(F.col("n_docs").cast("double")).scalar()
    return (
        counts.groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"), F.sum("n").cast("bigint").alias("cf"))
        .select("term", "df", "cf", F.log(n / F.col("df")).alias("idf"))
    )


class Index:
    """The scoring stages of one corpus, each built from the previous ones.

    ``pages`` is (doc_id, text). Attributes are lazy DataFrames; pass
    ``materialize`` to store term counts once (a Parquet table or checkpoint)
    when both tf and df are needed, so the corpus is tokenized once. ``pooled`` marks a
    page table where several rows may share a doc_id.
    """

    def __init__(self, pages: DataFrame, k: int = 3, materialize=None, pooled: bool = False):
        self.pages = pages
        self.k = k
        self.pooled = pooled
        self._materialize = materialize
        self._counts = None

    @property
    def term_counts(self) -> DataFrame:
        if self._counts is None:
            counts = term_counts(self.pages)
            self._counts = self._materialize(counts) if self._materialize else counts
        return self._counts

    @property
    def term_frequency(self) -> DataFrame:
        return term_frequency(self.term_counts, self.pooled)

    @property
    def document_frequency(self) -> DataFrame:
        return document_frequency(self.term_counts)

    @property
    def corpus_size(self) -> DataFrame:
        """From the term counts where they are stored, so that the texts are read once."""
        return corpus_size(self.term_counts) if self._materialize else pages_with_tokens(self.pages)

    @property
    def inverse_document_frequency(self) -> DataFrame:
        return inverse_document_frequency(self.document_frequency, self.corpus_size)

    @property
    def tf_idf(self) -> DataFrame:
        return tf_idf(self.term_frequency, self.inverse_document_frequency)

    @property
    def labels(self) -> DataFrame:
        return top_terms(self.tf_idf, self.k)
