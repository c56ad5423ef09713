"""An index that knows its state after every batch: current pages, term counts, df, N, scores and labels.

Batches are applied in order, but computed together: a page's revisions give
its versions, each with the batch that brought it and the one that replaced it.
Term counts are kept by version, and df and N as changes by batch, so the cost
follows the pages that changed, and the scores and labels after any batch can
be read from the stored tables. No page is scored a thousand times for a
thousand batches.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave import storage
from termweave.functions.text import has_token, non_empty
from termweave.operators import logs, scoring
from termweave.operators import revisions as rv
from termweave.plans.incremental import PAGE_COLUMNS, batch_keys
from termweave.sources.tables import load


def page_versions(batches: DataFrame) -> DataFrame:
    """The rows of ``batches`` (step and page columns) that change a page, with the step ``until`` which they hold.

    A revision changes its page only if it is newer than all of earlier steps, and the newest of its own.
    """
    newest = batches.groupBy("step", "page_id").agg(F.max_by(F.struct(*batches.columns), rv.revision_order()).alias("r")).select("r.*")
    by_page = Window.partitionBy("page_id").orderBy("step")
    before = F.max(rv.revision_order()).over(by_page.rowsBetween(Window.unboundedPreceding, -1))
    changing = newest.withColumn("before", before).where(F.col("before").isNull() | (rv.revision_order() > F.col("before")))
    return changing.drop("before").withColumn("until", F.lead("step").over(by_page))


def version_counts(versions: DataFrame) -> DataFrame:
    """(step, until, doc_id, term, n): occurrences of every term in every version."""
    texts = versions.where(non_empty("text")).select(F.struct("page_id", "step", "until").alias("doc_id"), "text")
    return scoring.term_counts(texts).select("doc_id.step", "doc_id.until", F.col("doc_id.page_id").alias("doc_id"), "term", "n")


def _changes(rows: DataFrame, *keys: str) -> DataFrame:
    """By how much the number of ``rows`` (versions, or their terms) rises or falls at each step."""
    event = lambda step, d: F.struct(F.col(step).alias("at"), F.lit(d).cast("long").alias("d"))
    events = rows.select(*keys, F.inline(F.array(event("step", 1), event("until", -1)))).where("at is not null")
    return events.groupBy(F.col("at").alias("step"), *keys).agg(F.sum("d").alias("d")).where("d != 0")


def _pages_with_terms(versions: DataFrame) -> DataFrame:
    return versions.where(F.coalesce(has_token("text"), F.lit(False)))


class DailyIndex:
    """The stored index under ``root``; ``step`` is the number of a commit, by default the last."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.log = spark, storage.CommitLog(spark, root)

    def _read(self, name: str, step: int | None) -> DataFrame:
        tables = [self.log.snapshot(n, name) for n in self.log.stored(name)]
        return self.spark.read.parquet(*tables).where(F.col("step") <= (self.log.latest()[0] if step is None else step))

    def pages(self, step: int | None = None) -> DataFrame:
        """The current pages, with the step of their version."""
        versions = self._read("versions", step)
        return versions.groupBy("page_id").agg(F.max_by(F.struct(*versions.columns), "step").alias("r")).select("r.*")

    def document_frequency(self, step: int | None = None) -> DataFrame:
        return self._read("df_changes", step).groupBy("term").agg(F.sum("d").alias("df")).where("df > 0")

    def corpus_size(self, step: int | None = None) -> DataFrame:
        return self._read("size_changes", step).agg(F.coalesce(F.sum("d"), F.lit(0)).alias("n_docs"))

    def labels(self, step: int | None = None, k: int = 3) -> DataFrame:
        """The label terms of every page, by the corpus as it was after ``step``."""
        current = self._read("versions", step).groupBy(F.col("page_id").alias("doc_id")).agg(F.max("step").alias("step"))
        counts = self._read("term_counts", step).join(current, ["doc_id", "step"], "left_semi")
        idf = scoring.inverse_document_frequency(self.document_frequency(step), self.corpus_size(step))
        return scoring.top_terms(scoring.tf_idf(scoring.term_frequency(counts, pooled=True), idf), k)

    def update(self, revisions: DataFrame) -> None:
        """Apply every UTC ingest day of the feed that is not applied, or has received more rows since, in date order.

        Each day is a commit. A stopped update leaves no commit, and the next one begins with the first day not applied.
        """
        n, applied = self.log.latest()
        keys = [key for key in batch_keys(revisions) if key not in set(applied)]
        if not keys:
            return
        steps = self.spark.createDataFrame([(date.fromisoformat(key.split()[0]), n + i) for i, key in enumerate(keys, 1)], "day date, step long")
        batches = revisions.select(*PAGE_COLUMNS, logs.utc_day("ingested_at").alias("day")).join(F.broadcast(steps), "day").drop("day")
        if n:
            touched = batches.select("page_id").distinct()
            batches = batches.unionByName(self.pages().select(*PAGE_COLUMNS, "step").join(touched, "page_id", "left_semi"))
        out = lambda name: self.log.snapshot(n + 1, name)
        self._write(page_versions(batches), out("all-versions"))
        versions = self.spark.read.parquet(out("all-versions"))  # with the stored versions of these pages, which may end now
        self._write(version_counts(versions), out("all-counts"))
        counts, is_new = self.spark.read.parquet(out("all-counts")), F.col("step") > n
        self._write(versions.where(is_new).drop("until"), out("versions"))
        self._write(counts.where(is_new).drop("until"), out("term_counts"))
        self._write(_changes(counts, "term").where(is_new), out("df_changes"))
        self._write(_changes(_pages_with_terms(versions)).where(is_new), out("size_changes"))
        self.log.commit_each(n + 1, keys)

    @staticmethod
    def _write(table: DataFrame, path: str) -> None:
        table.write.mode("overwrite").parquet(path)  # what a stopped update left there was never committed


def incremental_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the current pages from an index that took in the revision feed day by day."""
    index = DailyIndex(spark, storage.scratch_path(spark, "daily-index"))
    index.update(load(spark, data_dir, "revisions"))
    return storage.store(index.labels(), os.path.join(index.log.root, "labels")).select("doc_id", "rank", "term", "tfidf")


def _running(changes: DataFrame, months: DataFrame, *keys: str) -> DataFrame:
    """The sum of the changes up to each month, for every month from the first change on."""
    of_key = Window.partitionBy(*keys).orderBy("step")
    spans = changes.select(*keys, "step", F.sum("d").over(of_key).alias("total"), F.lead("step").over(of_key).alias("until"))
    return _monthly(spans, months).drop("step", "until")


def _monthly(spans: DataFrame, months: DataFrame) -> DataFrame:
    """A row for every ``month`` from ``step`` up to, not including, ``until`` (null: the last month of all)."""
    last = months.select(F.max("step")).scalar()
    return spans.select("*", F.explode(F.sequence("step", F.coalesce(F.col("until") - 1, last))).alias("month"))


def _contenders(tf: DataFrame, idf: DataFrame, months: DataFrame, k: int = 3) -> DataFrame:
    """The rows of ``tf``, cut where years end, whose term can be among the page's ``k`` best in some month.

    Over a year a term's score lies between tf times its lowest idf and tf times its highest; a term
    whose highest score is below the lowest ones of ``k`` others labels the page in no month.
    """
    year = F.floor(F.col("month") / 12).alias("year")
    bounds = idf.groupBy("term", year).agg(F.min("idf").alias("lowest"), F.max("idf").alias("highest"))
    until = F.coalesce("until", months.select(F.max("step") + 1).scalar())
    years = tf.withColumn("until", until).select("*", F.explode(F.sequence(F.floor(F.col("step") / 12), F.floor((F.col("until") - 1) / 12))).alias("year"))
    scored = years.join(bounds, ["term", "year"]).withColumn("least", F.col("tf") * F.col("lowest"))
    page = Window.partitionBy("doc_id", "step", "year")
    placed = scored.withColumn("place", F.row_number().over(page.orderBy(F.desc("least"))))
    bar = F.max(F.when(F.col("place") == k, F.col("least"))).over(page)
    # Scores are compared rounded to 12 places.
    return placed.withColumn("bar", bar).where(F.col("bar").isNull() | (F.col("tf") * F.col("highest") >= F.col("bar") - 1e-11)).select(
        "doc_id", "term", "tf", F.greatest("step", F.col("year") * 12).alias("step"), F.least("until", (F.col("year") + 1) * 12).alias("until")
    )


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, term, from_month, to_month): when each term labelled each page, by the wiki at the end of every month.

    Every month has its own corpus size and df, so the labels of an unedited page can change too.
    """
    day = logs.utc_day("rev_ts")
    revisions = load(spark, data_dir, "revisions").select(*PAGE_COLUMNS, (F.year(day) * 12 + F.month(day) - 1).cast("long").alias("step"))
    versions = storage.materialize(page_versions(revisions), "versions")
    months = storage.materialize(revisions.agg(F.max("step").alias("step")), "months")
    counts = storage.materialize(version_counts(versions), "version-counts")
    sizes = _running(_changes(_pages_with_terms(versions)), months).withColumnRenamed("total", "n_docs")
    df = _running(_changes(counts, "term"), months, "term").where("total > 0")
    idf = storage.materialize(df.join(F.broadcast(sizes), "month").select(
        "month", "term", F.log(F.col("n_docs") / F.col("total")).alias("idf")
    ), "monthly-idf")
    total = F.sum("n").over(Window.partitionBy("doc_id", "step"))
    tf = counts.select("doc_id", "step", "until", "term", (F.col("n") / total).alias("tf"))
    scores = _monthly(_contenders(tf, idf, months), months).join(idf, ["month", "term"]).select(
        F.struct("doc_id", "month").alias("doc_id"), "term", (F.col("tf") * F.col("idf")).alias("tfidf")
    )
    labels = scoring.top_terms(scores).select("doc_id.doc_id", "doc_id.month", "term")
    # Consecutive months have the same difference to their place in the order.
    place = F.row_number().over(Window.partitionBy("doc_id", "term").orderBy("month"))
    first_day = lambda month: F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))
    return labels.withColumn("run", F.col("month") - place).groupBy("doc_id", "term", "run").agg(
        first_day(F.min("month")).alias("from_month"), first_day(F.max("month")).alias("to_month")
    ).drop("run")
