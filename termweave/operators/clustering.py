"""Topic clusters of pages: spherical k-means on tf-idf vectors.

Pages are unit-length tf-idf vectors. Each round assigns every page to the
centroid with the largest dot product and recomputes centroids as the
normalised sum of their pages. Rounds go on while the pages' total similarity
to their centroids rises; it cannot rise for ever, as there are finitely many
ways to assign the pages. Centroids keep all their terms and are joined by term.
A round leaves the vectors where they are: it sends centroids and assignments to
them and shuffles only what each task has summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave import storage

#: Rows of centroids, or of assigned pages, that are sent to every task; more are joined by a shuffle.
SENT = 1 << 20


def unit_vectors(tfidf: DataFrame) -> DataFrame:
    """(doc_id, term, w) with every page's non-zero tf-idf scaled to unit length."""
    nonzero = tfidf.where(F.col("tfidf") > 0)
    norm = F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf")).over(Window.partitionBy("doc_id")))
    return nonzero.select("doc_id", "term", (F.col("tfidf") / norm).alias("w"))


def _sent_if_small(table: DataFrame) -> DataFrame:
    """A stored table, for a join to which the vectors need not be shuffled unless it has many rows."""
    return F.broadcast(table) if table.count() <= SENT else table


def _centroids(vectors: DataFrame, assignment: DataFrame, k: int = 8) -> DataFrame:
    """(term, cw): what each of the ``k`` centroids weighs a term, 0 where it lacks it."""
    of = [F.col(f"w{i}") for i in range(k)]
    sums = storage.materialize(
        vectors.join(_sent_if_small(assignment.select("doc_id", "cluster")), "doc_id")
        .groupBy("term").agg(*[F.sum(F.when(F.col("cluster") == i, F.col("w")).otherwise(0.0)).alias(f"w{i}") for i in range(k)]),
        "centroids",
    )
    norms = sums.agg(*[F.sqrt(F.sum(w * w)) for w in of]).first()
    return sums.select("term", F.array(*[w / (norm or 1.0) for w, norm in zip(of, norms)]).alias("cw"))


def _assign(vectors: DataFrame, centroids: DataFrame, k: int = 8) -> DataFrame:
    """(doc_id, cluster, similarity) of every page; all its products are summed where its vector lies."""
    products = [F.coalesce(F.sum(F.col("w") * F.col("cw")[i]), F.lit(0.0)).alias(f"s{i}") for i in range(k)]
    scores = vectors.join(_sent_if_small(centroids), "term", "left").groupBy("doc_id").agg(*products)
    place = lambda similarity, cluster: F.struct(similarity.alias("similarity"), F.lit(-cluster).alias("place"))
    best = F.greatest(*[place(F.col(f"s{i}"), i) for i in range(k)], place(F.lit(0.0), -1))
    return scores.select("doc_id", best.alias("b")).select("doc_id", (-F.col("b.place")).alias("cluster"), "b.similarity")


def spherical_kmeans(tfidf: DataFrame, k: int = 8) -> DataFrame:
    """(doc_id, cluster, similarity) for every page with a non-zero vector.

    Seeds are the k pages with the smallest hash of their id, a deterministic
    sample. A page sharing no term with any centroid gets cluster -1.
    """
    vectors = storage.cut_lineage(unit_vectors(tfidf))
    seeds = (
        vectors.select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(k)
        .withColumn("cluster", F.row_number().over(Window.orderBy(F.xxhash64("doc_id"), "doc_id")) - 1)
    )
    assignment, total = storage.cut_lineage(seeds), -1.0
    while True:
        fresh = storage.cut_lineage(_assign(vectors, _centroids(vectors, assignment.where("cluster >= 0"), k), k))
        reached = fresh.agg(F.sum("similarity")).first()[0] or 0.0
        if reached <= total * (1 + 1e-12):  # sums of doubles differ in their last digits
            break
        assignment, total = fresh, reached
    return assignment.select("doc_id", F.col("cluster").cast("int").alias("cluster"), "similarity")
