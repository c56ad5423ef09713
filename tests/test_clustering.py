"""Topic clusters: every page once, and another round brings no page closer to its centroid."""

from pyspark.sql import functions as F

from termweave import storage
from termweave.operators import clustering
from termweave.plans import corpus


def test_clusters_are_stable_and_cover_every_page(spark, sf001):
    tfidf = corpus.tf_idf(spark, sf001)
    result = clustering.spherical_kmeans(tfidf, k=5)
    rows = result.collect()
    pages = {r["doc_id"] for r in tfidf.where(F.col("tfidf") > 0).select("doc_id").distinct().collect()}
    assert {r["doc_id"] for r in rows} == pages and len(rows) == len(pages)
    assert {r["cluster"] for r in rows} <= set(range(-1, 5))
    vectors = clustering.unit_vectors(tfidf)
    centroids = clustering._centroids(vectors, result.where("cluster >= 0"))
    again = clustering._assign(vectors, centroids).collect()
    assert sum(r["similarity"] for r in again) <= sum(r["similarity"] for r in rows) * (1 + 1e-9)


def test_only_pages_without_a_common_term_stay_outside(spark):
    # made-up scores for the test: two topics, and a page of its own that is no seed
    scores = [(d, t, 1.0) for d in range(20) for t in (f"topic{d % 2}", f"word{d % 6}")] + [(d, "zero", 0.0) for d in (0, 99)]
    table = spark.createDataFrame(scores, "doc_id long, term string, tfidf double")
    rows = clustering.spherical_kmeans(table, k=4).collect()
    assert {r["doc_id"] for r in rows} == set(range(20)) and all(r["cluster"] >= 0 for r in rows)
    assert clustering.spherical_kmeans(table.limit(0)).collect() == []


def test_rounds_shuffle_sums_not_vectors(spark):
    # made-up scores for the test
    scores = [(d, f"word{(d * 7 + t) % 30}", 1.0 + t) for d in range(200) for t in range(10)]
    vectors = storage.cut_lineage(clustering.unit_vectors(spark.createDataFrame(scores, "doc_id long, term string, tfidf double")))
    seeds = storage.cut_lineage(spark.range(4).select(F.col("id").alias("doc_id"), F.col("id").alias("cluster")))
    plan = clustering._assign(vectors, clustering._centroids(vectors, seeds, 4), 4)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
