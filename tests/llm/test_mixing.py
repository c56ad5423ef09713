"""The mix against targets found by repeated resharing, and its texts against the words taken."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from termweave.llm.mixing import _permuted, mix, mixed_documents, source_targets, words_taken

SCHEMA = "doc_id long, text string, source string, size long"


def reshared(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        above = {s for s in names if target[s] > most * sizes[s]} - full
        if not above:
            return target
        full |= above


def docs(spark):
    n = lambda i: (i * 37) % 190
    rows = [(i, " \n".join(f"d{i}w{k}" for k in range(n(i))), ["b", "a", None, "\U0001F600", "￮", "hot", "hot", "hot"][i % 8], 1) for i in range(400)]
    rows += [(5, rows[5][1], "hot", 1)] * 2 + [(None, "x y", "a", 1), (None, "x y z", "a", 1), (900, None, "a", 1), (901, "", "none", 1)]
    return rows, spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("sizes", [{"a": 10}, {"a": 100, "b": 1, "c": 1000, None: 50}, {"a": 5, "b": 0, "c": 700, "é": 3, "z": 90}])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r["source"]: r["target"] for r in got.collect()} == pytest.approx(reshared(sizes))


def test_taken_words(spark):
    rows, table = docs(spark)
    placed, taken = mix(table, block=16)
    words, target, size = Counter(), {}, Counter()
    for r in placed.collect():
        target[r["source"]] = r["target"]
        size[r["source"]] += r["size"]
    per_doc = taken.groupBy("doc_id", "copy", "source", "size").agg(F.sum("words").alias("n")).collect()
    for r in per_doc:
        words[r["source"]] += r["n"]
        assert r["n"] <= 2 * r["size"]
    assert placed.count() == len(rows) and target == pytest.approx(reshared(size))
    assert all(abs(words[s] - target[s]) <= 32 for s in target)
    assert sorted(map(str, per_doc)) == sorted(map(str, mix(table.repartition(7), block=16)[1].groupBy(
        "doc_id", "copy", "source", "size").agg(F.sum("words").alias("n")).collect()))


def test_mixed_texts_hold_the_words_taken(spark):
    rows, table = docs(spark)
    taken = mix(table, block=16)[1].groupBy("doc_id").agg(F.sum("words").alias("n")).collect()
    mixed = mixed_documents(table, block=16)
    assert mixed.columns == table.columns
    words, whole = Counter(), {r[0]: r[1].split() for r in rows if r[0] is not None and r[1]}
    for r in mixed.collect():
        words[r["doc_id"]] += len(r["text"].split())
        assert r["doc_id"] is None or set(r["text"].split()) <= set(whole[r["doc_id"]])
    assert words == {r["doc_id"]: r["n"] for r in taken}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix(empty)[0].count() == 0 and mixed_documents(empty).count() == 0


def test_every_shard_draws_from_each_source_by_its_share(spark):
    table = spark.range(3000).selectExpr("id AS doc_id", "repeat('w ', 40) AS text", "if(id % 3 = 0, 'a', 'b') AS source")
    drawn = mix(table, block=8, shards=8)[1].groupBy("source", "shard").agg((F.sum("words") / 8).alias("n")).toPandas()
    assert len(drawn) == 16
    for _, own in drawn.groupby("source"):
        mean = own["n"].sum() / 8
        assert own["n"].nunique() > 1 and (own["n"] - mean).abs().max() < 5 * mean**0.5


def test_words_taken_by_shard(spark, tmp_path):
    rows, table = docs(spark)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    got = words_taken(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    assert all(r["taken"] == sum(s["words"] for s in r["shards"] or []) <= 2 * r["size"] for r in got)


@pytest.mark.parametrize("blocks", [1, 97, 999_999_937, 1 << 34, (1 << 50) + 3])
def test_blocks_are_permuted_at_any_size(spark, blocks):
    n = min(blocks, 500)
    index = spark.range(blocks - n, blocks).select(_permuted(F.col("id"), F.lit(blocks), F.lit("a")).alias("at"))
    found = {r["at"] for r in index.collect()}
    assert len(found) == n and min(found) >= 0 and max(found) < blocks
