"""The exported stage folders hold the index in the original tool chain's line formats and orders."""

import os

import pytest
from pyspark.sql import functions as F

from termweave.operators import revisions as rv
from termweave.plans import builds, corpus
from termweave.sources import stages
from termweave.sources.tables import load


def _lines(spark, folder):
    return [r["value"] for r in spark.read.text(folder).collect()]


def test_exported_folders(spark, sf0001, tmp_path):
    pages = rv.corpus_pages(rv.current_pages(load(spark, sf0001, "revisions")))
    built = builds.store_index(pages, str(tmp_path / "index"))
    out = str(tmp_path / "stages")
    rows = builds.write_stage_files(pages, built, out)
    n_docs = corpus.corpus_size(spark, sf0001).first()["n_docs"]
    by_kind = {r["kind"]: r["count"] for r in rows.groupBy("kind").count().collect()}
    assert by_kind["labels"] == 3 * n_docs
    assert by_kind["df"] == corpus.document_frequency(spark, sf0001).count() + 1
    assert by_kind["tfidf"] == by_kind["tf"] == corpus.tf_idf(spark, sf0001).count()

    counts = _lines(spark, os.path.join(out, "counts"))
    assert [line.split("\t")[0] for line in counts] == sorted(line.split("\t")[0] for line in counts)
    df = _lines(spark, os.path.join(out, "df"))
    assert df[0] == f"0pages\t{n_docs}"
    tfidf = _lines(spark, os.path.join(out, "tfidf"))
    keys = [(line.split("\t")[0].rsplit("-", 1)[1], line.split("\t")[0].rsplit("-", 1)[0]) for line in tfidf]
    assert keys == sorted(keys)
    labels = _lines(spark, os.path.join(out, "labels"))
    ids = [line.split("\t")[0] for line in labels]
    assert ids == sorted(ids) and len(labels) == 3 * n_docs

    # every tf and tfidf line parses back to the stored value
    lines = spark.read.text(os.path.join(out, "tfidf")).select(
        F.lit("index/shard-00/tfidf/part-r-00000").alias("path"), F.lit(0).cast("long").alias("line_no"),
        F.col("value").alias("line"))
    parsed, rejected = stages.read_stage(lines)
    assert rejected.count() == 0
    back = {(int(r["doc_id"]), r["term"]): r["value"] for r in parsed.collect()}
    assert back == {(r["doc_id"], r["term"]): r["tfidf"] for r in built["tfidf"].collect()}

    with pytest.raises(Exception):
        builds.write_stage_files(pages, built, out)


def _mtimes(root):
    return {
        os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
        for d, _, files in os.walk(root) for f in files if f.endswith(".parquet")
    }


def test_stored_build_resumes_without_rebuilding(spark, sf0001, tmp_path):
    import shutil

    pages = rv.corpus_pages(rv.current_pages(load(spark, sf0001, "revisions")))
    root = str(tmp_path / "index")
    first = sorted(tuple(r) for r in builds.store_index(pages, root)["labels"].collect())
    before = _mtimes(root)
    again = sorted(tuple(r) for r in builds.store_index(pages, root)["labels"].collect())
    assert again == first and _mtimes(root) == before
    # a build stopped before its last stage: only that stage is written again
    shutil.rmtree(os.path.join(root, "labels"))
    resumed = sorted(tuple(r) for r in builds.store_index(pages, root)["labels"].collect())
    assert resumed == first
    after = _mtimes(root)
    assert {k: v for k, v in after.items() if "/labels/" not in k} == {
        k: v for k, v in before.items() if "/labels/" not in k}
