"""The whole pipeline on a small table: every stage's decisions show in what is packed."""

import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def stages(spark, data_root):
    """What every stage returns for the smallest tables."""
    folder = os.path.join(data_root, "sf0.001")
    docs, found = spark.read.parquet(os.path.join(folder, "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES:
        found.append(docs)
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
    return [*found, docs]


def test_columns_and_rows(stages):
    raw, clean, single, cut, mixed, packed = stages
    assert all(sorted(x.columns) == sorted(raw.columns) for x in (clean, single, cut, mixed))
    assert raw.count() >= clean.count() > single.count() == cut.count()
    assert single.select("doc_id").distinct().count() == single.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()


def test_mix_keeps_to_what_was_cut(stages):
    *_, cut, mixed, packed = stages
    assert {r["doc_id"] for r in mixed.collect()} <= {r["doc_id"] for r in cut.where("n_chars > 0").collect()}
    assert packed.where("start = 0").count() == mixed.count()
