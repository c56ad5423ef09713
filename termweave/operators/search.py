"""Keyword index, keyword search and page lookup, answered in bulk for a table of requests.

Searches match a whole label term exactly: case-sensitive, no trimming, no
Unicode normalisation. Requests logged twice are answered once. The label
table is searched flat (one row per label); the per-term id arrays of
``keyword_index`` are an export format, not the search path, because one
common term can label a large share of all pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.text import non_empty, score_order, tokens, trim_space

#: Requests, or pages, of one keyword that are joined as one row, about.
GROUP = 1 << 14
#: Pages that are listed for every request of a group before the next ones.
RUN = 256


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests once each; rows sharing a request_id are copies."""
    return requests.dropDuplicates(["request_id"])


def keyword_index(labels: DataFrame) -> DataFrame:
    """Invert (doc_id, term) labels into term -> doc_ids (decimal strings, binary order) and n_pages.

    Empty padding terms are not indexed; every real term is.
    """
    return (
        labels.where(non_empty("term"))
        .select("term", F.col("doc_id").cast("string").alias("doc_id"))
        .distinct()
        .groupBy("term")
        .agg(
            F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
            F.count(F.lit(1)).alias("n_pages"),
        )
    )


def _groups(rows: DataFrame, size: int, keys: list[str], id_col: str, name: str) -> DataFrame:
    """``rows`` with the same ``keys`` as arrays ``name``, none with many more than ``GROUP`` of the table's ``size`` rows."""
    part = F.pmod(F.xxhash64(id_col), F.lit(size // GROUP + 1)).alias("part")
    others = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys, part).agg(F.collect_list(others).alias(name)).drop("part")


def grouped_answers(requests: DataFrame, labels: DataFrame, details: tuple[str, ...] = (), by: tuple[str, ...] = ()) -> DataFrame:
    """(query, requests, pages): groups of requests and of pages labelled with their query, to be paired each with each.

    A keyword asked often that labels many pages has far more answers than there are requests and
    pages; groups keep them short until ``listed_answers``. Pages carry the columns ``details`` of
    ``labels``; requests are also grouped by their columns ``by``. Both tables are read twice.
    """
    asked = distinct_requests(requests).where(non_empty("query")).select("request_id", "query", *by)
    hits = labels.where(non_empty("term")).select(F.col("term").alias("query"), "doc_id", *details).distinct()
    return _groups(asked, requests.count(), ["query", *by], "request_id", "requests").join(
        _groups(hits, labels.count(), ["query"], "doc_id", "pages"), "query"
    )


def listed_answers(groups: DataFrame) -> DataFrame:
    """(request_id, query, doc_id, ...) of ``grouped_answers``, one row per request and page.

    The groups are dealt out first, so that the answers to one keyword are listed by many tasks. The same
    few pages follow for one request after another, so a columnar file of the answers stays small.
    """
    dealt = groups.select("query", "requests", "pages").repartition(4 * groups.sparkSession.sparkContext.defaultParallelism)
    runs = F.transform(F.sequence(F.lit(1), F.size("pages"), F.lit(RUN)), lambda at: F.slice("pages", at, RUN))
    paired = dealt.select("query", "requests", F.explode(runs).alias("pages")).select("query", F.explode("requests").alias("request"), "pages").select("query", "request", F.explode("pages").alias("page"))
    return paired.select("request.request_id", "query", "page.*")


def keyword_search(requests: DataFrame, labels: DataFrame, details: tuple[str, ...] = ()) -> DataFrame:
    """(request_id, query, doc_id, *details) for every request whose query equals a label term of doc_id.

    Null and empty queries and misses give no rows; the join is an equi-join on the exact string.
    """
    return listed_answers(grouped_answers(requests, labels, details))


def answered_requests(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """(request_id) of every request whose query labels at least one page, without building its hits."""
    terms = labels.where(non_empty("term")).select(F.col("term").alias("query")).distinct()
    return distinct_requests(requests).join(terms, "query", "left_semi").select("request_id")


def page_lookup(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per distinct request: found when page_ref equals the plain decimal page id.

    ``pages`` is (page_id, text) with one row per page; the id is compared as
    its decimal string, so '007', '7.0' and ' 7' do not match page 7.
    """
    asked = distinct_requests(requests).select("request_id", "page_ref")
    keyed = pages.select(F.col("page_id").cast("string").alias("page_ref"), "text")
    return asked.join(keyed, "page_ref", "left").select(
        "request_id", "page_ref", F.col("text").isNotNull().alias("found"), "text"
    )


def ranked_term_search(queries: DataFrame, tfidf: DataFrame, k: int = 10) -> DataFrame:
    """For each distinct query string, the ``k`` pages where it scores highest as a term.

    A query matches only a token equal to it; zero scores qualify. Ranking is
    by rounded score descending, then doc_id.
    """
    asked = queries.where(F.col("query").isNotNull()).select("query").distinct()
    scored = tfidf.select(F.col("term").alias("query"), "doc_id", "tfidf")
    order = Window.partitionBy("query").orderBy(score_order("tfidf").desc(), F.col("doc_id").asc())
    ranked = (
        scored.join(asked, "query", "left_semi")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
    )
    return ranked.select("query", F.col("rank").cast("int").alias("rank"), "doc_id", "tfidf")


def label_popularity(labels: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` terms labelling the most pages, by n_pages descending then term."""
    counts = labels.where(non_empty("term")).groupBy("term").agg(
        F.count_distinct("doc_id").alias("n_pages")
    )
    return top_k(counts, [F.col("n_pages").desc(), F.col("term").asc()], k).select(
        F.col("rank").cast("int").alias("rank"), "term", "n_pages"
    )


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with their rank 1..k.

    ``orderBy().limit()`` runs as a per-partition top-k merged on at most k
    rows per task, so no task sorts the whole input; only those rows are
    ranked.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _with_one_left_out(word: str) -> F.Column:
    """Hashes of a word and of all words that one deletion makes of it, each once."""
    kept = lambda i: F.concat(F.left(F.col(word), i - 1), F.substring(F.col(word), i + 1, F.length(word)))
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.xxhash64(kept(i)))
    return F.array_distinct(F.concat(F.array(F.xxhash64(word)), shorter))


def suggestions(queries: DataFrame, labels: DataFrame) -> DataFrame:
    """(query, suggestion, edits, n_pages, ...) for ``queries`` that are a label but for case, space or one character.

    The suggestion is the label with the fewest edits, then the most pages, then the first in order.
    Two words at most one edit apart have a common form with at most one character left out, so labels
    and queries meet in an equi-join on those forms; the edits are then counted. Other columns are kept.
    """
    terms = labels.where(non_empty("term")).groupBy("term").agg(F.count_distinct("doc_id").alias("n_pages"))
    named = queries.withColumn("word", trim_space(F.lower("query"))).where("word != ''")
    # Only words about as long as some label can match; pasted paragraphs end here.
    sizes = terms.select(F.explode(F.array(*[F.length("term") + d for d in (-1, 0, 1)])).alias("size")).distinct()
    words = named.select("word", F.length("word").alias("size")).distinct().join(sizes, "size", "left_semi")
    close = words.select("word", F.explode(_with_one_left_out("word")).alias("form")).join(
        terms.select("term", "n_pages", F.explode(_with_one_left_out("term")).alias("form")), "form"
    )
    edits = F.levenshtein("word", "term", 1)
    best = close.select("word", "term", "n_pages", edits.alias("edits")).where("edits >= 0").groupBy("word").agg(
        F.min(F.struct("edits", (-F.col("n_pages")).alias("rarity"), "term")).alias("best")
    )
    return named.join(best, "word").select(
        "query", F.col("best.term").alias("suggestion"), "best.edits", (-F.col("best.rarity")).alias("n_pages"),
        *[c for c in queries.columns if c != "query"],
    )


def multi_word_search(queries: DataFrame, tfidf: DataFrame, df: DataFrame, k: int = 10) -> DataFrame:
    """(query, rank, doc_id, score): the ``k`` best pages that contain all words of a query of two words or more.

    The score is the sum of the words' tf-idf. Pages are taken from the postings of a query's rarest
    word, and only these are looked up for the others, so a frequent word never brings all its pages.
    Queries with the same words are answered once.
    """
    words = F.array_sort(F.array_distinct(tokens("query")))
    asked = queries.where("query is not null").select("query").distinct().select("query", words.alias("words")).where(F.size("words") > 1)
    known = asked.select("words").distinct().select("words", F.explode("words").alias("term")).join(df, "term")
    rarest = known.groupBy("words").agg(F.min(F.struct("df", "term")).alias("rarest"), F.count("*").alias("n")).where(F.col("n") == F.size("words"))
    candidates = rarest.select("words", F.col("rarest.term").alias("term")).join(tfidf, "term").select("words", "doc_id")
    scored = candidates.select("words", "doc_id", F.explode("words").alias("term")).join(tfidf, ["doc_id", "term"]).groupBy("words", "doc_id").agg(
        F.count("*").alias("n"), F.sum("tfidf").alias("score")
    ).where(F.col("n") == F.size("words"))
    order = Window.partitionBy("words").orderBy(score_order("score").desc(), F.col("doc_id").asc())
    best = scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return asked.join(best, "words").select("query", "rank", "doc_id", "score")
