"""Jobs over the text files an earlier build left behind (the ``index_files`` table).

Each shard (``index/shard-NN/``) is an independent build: its tf, df, tf-idf
and label files are joined only with files of the same shard. Malformed lines
are kept apart in a quarantine table instead of failing the job.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave import storage
from termweave.functions.text import non_empty, score_order
from termweave.operators import scoring, search
from termweave.sources import stages
from termweave.sources.tables import load


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "index_files").select("path", "line_no", "line")


def _files_of(lines: DataFrame, kind: str) -> DataFrame:
    return lines.where(F.col("path").endswith(f"/{kind}/{stages.PART_FILE}")).withColumn(
        "shard", stages.shard_of()
    )


def _quarantine(spark: SparkSession, rejected: DataFrame, name: str) -> None:
    storage.store(rejected, storage.scratch_path(spark, f"{name}-rejected"))


def _parsed_scores(spark: SparkSession, lines: DataFrame, kind: str, name: str) -> DataFrame:
    """(shard, doc_id, term, value) of the parsed 'id-term TAB number' lines; rejects stored."""
    files = _files_of(lines, kind).withColumn("p", stages.parse_scored_line())
    _quarantine(spark, files.where(~F.col("p.ok")).select("path", "line_no", "line"), name)
    return files.where("p.ok").select("shard", "p.doc_id", "p.term", "p.value")


def read_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every tf, df, tfidf and labels line; malformed lines quarantined."""
    rows, rejected = stages.read_stage(_lines(spark, data_dir))
    _quarantine(spark, rejected, "stage-lines")
    return rows


def read_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One locator per (shard, page id) from its last offset line; malformed lines quarantined."""
    latest, rejected = stages.read_offsets(_lines(spark, data_dir))
    _quarantine(spark, rejected, "offset-lines")
    return latest


def df_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: df of every term and N ('0pages') from the stored tf lines; df lines written."""
    tf = _parsed_scores(spark, _lines(spark, data_dir), "tf", "df-job")
    pairs = tf.select("shard", "doc_id", "term").distinct()
    per_term = pairs.groupBy("shard", "term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = pairs.groupBy("shard").agg(F.count_distinct("doc_id").alias("df")).select(
        "shard", F.lit(stages.CORPUS_SIZE_KEY).alias("term"), "df"
    )
    result = storage.store(per_term.unionByName(n_docs), storage.scratch_path(spark, "df-job"))
    _write_per_shard(
        result.select("shard", F.col("term").alias("key"), F.col("df").cast("string").alias("value")),
        storage.scratch_path(spark, "df-stage"), [F.col("key") != F.lit(stages.CORPUS_SIZE_KEY), "key"],
    )
    return result


def _write_per_shard(lines: DataFrame, path: str, order: list) -> None:
    """Write 'key TAB value' lines into one folder per shard, sorted within each shard."""
    (
        lines.withColumn("shard_name", F.regexp_extract("shard", r"(shard-[^/]+)/$", 1))
        .orderBy("shard_name", *order)
        .select("shard_name", F.concat_ws("\t", "key", "value").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("shard_name")
        .text(path)
    )


def tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: tf lines joined with df lines into tf * ln(N / df); tfidf lines written."""
    lines = _lines(spark, data_dir)
    tf = (
        _parsed_scores(spark, lines, "tf", "tfidf-job-tf")
        .groupBy("shard", "doc_id", "term").agg(F.max("value").alias("tf"))
    )
    dfs = _files_of(lines, "df").withColumn("p", stages.parse_df_line())
    _quarantine(spark, dfs.where(~F.col("p.ok")).select("path", "line_no", "line"), "tfidf-job-df")
    parsed = dfs.where("p.ok").select("shard", "p.term", F.col("p.value").alias("df"))
    n_docs = parsed.where(F.col("term") == stages.CORPUS_SIZE_KEY).groupBy("shard").agg(
        F.max("df").alias("n_docs")
    )
    per_term = parsed.where(F.col("term") != stages.CORPUS_SIZE_KEY).groupBy("shard", "term").agg(
        F.max("df").alias("df")
    )
    idf = per_term.join(n_docs, "shard").select(
        "shard", "term", F.log(F.try_divide(F.col("n_docs").cast("double"), F.col("df"))).alias("idf")
    )
    scores = tf.join(idf, ["shard", "term"]).select(
        "shard", "doc_id", "term", (F.col("tf") * F.col("idf")).alias("tfidf")
    )
    result = storage.store(scores, storage.scratch_path(spark, "tfidf-job"))
    _write_per_shard(
        result.select(
            "shard", F.concat_ws("-", "doc_id", "term").alias("key"),
            F.col("tfidf").cast("string").alias("value"), "term", "doc_id",
        ),
        storage.scratch_path(spark, "tfidf-stage"), ["term", "doc_id"],
    )
    return result


def label_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per shard: exactly three label rows per id from the stored tf-idf lines; labels lines written."""
    scores = (
        _parsed_scores(spark, _lines(spark, data_dir), "tfidf", "label-job")
        .groupBy("shard", "doc_id", "term").agg(F.max("value").alias("tfidf"))
    )
    order = Window.partitionBy("shard", "doc_id").orderBy(score_order("tfidf").desc(), F.col("term").asc())
    best = (
        scores.where(F.col("tfidf") > 0)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
    )
    slots = scores.select("shard", "doc_id").distinct().select(
        "shard", "doc_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank")
    )
    labels = slots.join(best.select("shard", "doc_id", "rank", "term"), ["shard", "doc_id", "rank"], "left").select(
        "shard", "doc_id", F.col("rank").cast("int").alias("rank"),
        F.coalesce("term", F.lit("")).alias("term"),
    )
    result = storage.store(labels, storage.scratch_path(spark, "label-job"))
    _write_per_shard(
        result.select("shard", F.col("doc_id").alias("key"), F.col("term").alias("value"), "rank"),
        storage.scratch_path(spark, "labels-stage"), ["key", "rank"],
    )
    return result


def _recomputed(last: DataFrame) -> DataFrame:
    """(shard, kind, doc_id, key, number, label): df, tfidf and labels as they follow from the shard's stored earlier stage."""
    of_kind = lambda kind: last.where(F.col("kind") == kind)
    no_label, no_id = F.lit(None).cast("string").alias("label"), F.lit("").alias("doc_id")
    entry = lambda kind, *columns: [F.lit(kind).alias("kind"), *columns]
    tf, size = of_kind("tf"), F.col("key") == stages.CORPUS_SIZE_KEY
    df = tf.groupBy("shard", "key").agg(F.count("*").alias("n")).unionByName(
        tf.groupBy("shard").agg(F.count_distinct("doc_id").alias("n")).select("shard", F.lit(stages.CORPUS_SIZE_KEY).alias("key"), "n")
    )
    stored_df = of_kind("df").where("number > 0").select("shard", "key", F.col("number").alias("df"))
    idf = stored_df.where(~size).join(stored_df.where(size).select("shard", F.col("df").alias("n")), "shard").select(
        "shard", "key", F.log(F.col("n") / F.col("df")).alias("idf")
    )
    scores = tf.join(idf, ["shard", "key"]).withColumn("number", F.col("number") * F.col("idf"))
    page = F.struct("shard", "doc_id").alias("doc_id")
    tfidf = of_kind("tfidf").select(page, F.col("key").alias("term"), F.col("number").alias("tfidf"))
    slots = scoring.label_slots(tfidf, scoring.top_terms(tfidf))
    return (
        df.select("shard", *entry("df", no_id, "key", F.col("n").cast("double").alias("number"), no_label))
        .unionByName(scores.select("shard", *entry("tfidf", "doc_id", "key", "number", no_label)))
        .unionByName(slots.select("doc_id.shard", *entry(
            "labels", "doc_id.doc_id", F.col("rank").cast("string").alias("key"), F.lit(None).cast("double").alias("number"), F.col("term").alias("label")
        )))
    )


def stage_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard and stage: how many stored entries agree with those recomputed from its earlier stages, and how many don't.

    The entries that disagree are stored with both values. Of repeated keys the last line counts.
    """
    rows, rejected = stages.read_stage(_lines(spark, data_dir))
    _quarantine(spark, rejected, "stage-check")
    is_label = F.col("kind") == "labels"
    key = F.when(is_label, F.col("rank").cast("string")).otherwise(F.col("term")).alias("key")
    last = storage.materialize(
        rows.groupBy(stages.shard_of().alias("shard"), "kind", F.coalesce("doc_id", F.lit("")).alias("doc_id"), key).agg(
            F.max_by(F.struct(F.col("value").alias("number"), F.when(is_label, F.col("term")).alias("label")), "line_no").alias("v")
        ).select("shard", "kind", "doc_id", "key", "v.*"), "stage-entries",
    )
    value = F.struct("number", "label")
    keys = ["shard", "kind", "doc_id", "key"]
    both = last.where("kind != 'tf'").select(*keys, value.alias("stored")).join(
        _recomputed(last).select(*keys, value.alias("recomputed")), keys, "full"
    )
    a, b = F.col("stored.number"), F.col("recomputed.number")
    equal = F.when(F.col("kind") == "labels", F.col("stored.label") == F.col("recomputed.label")).when(F.col("kind") == "df", a == b).otherwise(
        F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
    )
    outcome = F.when(F.col("stored").isNull(), "missing").when(F.col("recomputed").isNull(), "extra").when(equal, "equal").otherwise("different")
    judged = storage.materialize(both.withColumn("outcome", outcome), "stage-outcomes")
    storage.store(judged.where("outcome != 'equal'"), storage.scratch_path(spark, "stage-disagreements"))
    outcomes = ("equal", "different", "missing", "extra")
    counts = judged.groupBy("shard", "kind").agg(*[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in outcomes])
    shards = last.select("shard").distinct().select("shard", F.explode(F.array(*map(F.lit, ("df", "tfidf", "labels")))).alias("kind"))
    return shards.join(counts, ["shard", "kind"], "left").select("shard", "kind", *[F.coalesce(f"n_{o}", F.lit(0)).cast("long").alias(f"n_{o}") for o in outcomes])


def merge_index_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels of one index over all shards, from their tf lines; df, tfidf and labels lines written.

    Scores of different shards can't be compared, as each knows its own corpus only, so df and N are
    counted anew. An id in several shards counts as its last shard has it.
    """
    tf = storage.materialize(_parsed_scores(spark, _lines(spark, data_dir), "tf", "merge-shards"), "shard-tf")
    last = tf.groupBy("doc_id").agg(F.max("shard").alias("shard"))
    postings = tf.join(last, ["doc_id", "shard"], "left_semi").groupBy("doc_id", "term").agg(F.max("value").alias("tf"))
    postings = storage.materialize(postings, "merged-tf")
    df, n_docs = scoring.document_frequency(postings), scoring.corpus_size(postings)
    tfidf = storage.materialize(scoring.tf_idf(postings, scoring.inverse_document_frequency(df, n_docs)), "merged-tfidf")
    labels = storage.materialize(scoring.top_terms(tfidf), "merged-labels")
    out = storage.scratch_path(spark, "merged-stages")
    slots = scoring.label_slots(tfidf, labels)
    for kind, lines in (("df", stages.df_lines(df, n_docs)), ("tfidf", stages.scored_lines(tfidf, "tfidf")), ("labels", stages.label_lines(slots))):
        stages.write_stage(lines, f"{out}/{kind}", kind)
    return labels


def _stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, term) of every labels line with a non-empty term."""
    files = _lines(spark, data_dir).where(
        F.col("path").endswith(f"/labels/{stages.PART_FILE}")
    ).withColumn("p", stages.parse_label_line())
    return files.where("p.ok").select("p.doc_id", "p.term").where(non_empty("term"))


def keyword_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored label lines inverted into term -> sorted page ids, for the search service."""
    return search.keyword_index(_stored_labels(spark, data_dir))


def keyword_search_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged keyword search answered from the stored label lines."""
    labels = storage.materialize(_stored_labels(spark, data_dir).select("doc_id", "term"), "labels")
    return search.keyword_search(load(spark, data_dir, "search_requests"), labels)
