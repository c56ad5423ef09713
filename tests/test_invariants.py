"""Invariants of the index and independence from partitioning and row order."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termweave.functions.text import tokens
from termweave.plans import corpus
from termweave.sources.dump import DumpScan
from termweave.sources.tables import load

ALPHABET = st.sampled_from(list("abcXYZ09 -_'\n\t,.;<>&éßİKﬁ中Ａ"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=40))
def test_tokenizer_matches_python(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["x"] for r in rows.select("i", tokens("t").alias("x")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == re.findall("[a-z]+", t.lower())


def test_index_invariants(spark, sf001):
    tf = corpus.term_frequency(spark, sf001)
    sums = tf.groupBy("doc_id").agg(F.sum("tf").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    counts = corpus.term_counts(spark, sf001).groupBy("doc_id").agg(F.sum("n").alias("n"))
    lengths = corpus.page_lengths(spark, sf001).where(F.col("n_tokens") > 0)
    assert counts.join(lengths, "doc_id").where(F.col("n") != F.col("n_tokens")).count() == 0
    assert counts.count() == lengths.count()
    n_docs = corpus.corpus_size(spark, sf001).first()["n_docs"]
    df = corpus.document_frequency(spark, sf001)
    assert df.where((F.col("df") < 1) | (F.col("df") > n_docs)).count() == 0
    assert corpus.label_slots(spark, sf001).count() == 3 * n_docs
    hits = corpus.keyword_search(spark, sf001)
    labels = corpus.top_terms(spark, sf001).select("doc_id", F.col("term").alias("query"))
    assert hits.join(labels, ["doc_id", "query"], "left_anti").count() == 0


def test_labels_do_not_depend_on_partitioning(spark, sf001):
    base = sorted(tuple(r) for r in corpus.top_terms(spark, sf001).collect())
    for parts, adaptive in (("3", "false"), ("17", "true")):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            assert sorted(tuple(r) for r in corpus.top_terms(spark, sf001).collect()) == base
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_dump_scan_does_not_depend_on_row_order(spark, sf001):
    blocks = load(spark, sf001, "dump_blocks")
    base = sorted(tuple(r) for r in DumpScan(blocks).records_with_offsets().select("path", "record_offset", "record").collect())
    shuffled = blocks.orderBy(F.xxhash64("block_no", "path")).repartition(5)
    again = sorted(tuple(r) for r in DumpScan(shuffled).records_with_offsets().select("path", "record_offset", "record").collect())
    assert again == base
