"""Near-duplicate embeddings by comparing every pair of different vectors.

Vectors are dealt into tiles, and every two tiles meet once, in a task that
multiplies them as matrices. Embeddings of many dimensions leave no exact way
to rule pairs out beforehand, so the work grows with the square of the number
of different vectors. A pair of tiles reports one row per linked vector: how
many links it has there, and a vector of its group. These rows give the link
counts and the components, so a large group never costs a row per link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.components import connected_components
from termweave.llm.simhash import join_up
from termweave.sources.tables import load
from termweave.storage import materialize

#: Numbers in a tile at most (8 MB), tiles at least, and vector pairs compared in one numpy call.
TILE, TILES, BLOCK = 1 << 20, 16, 1 << 21


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def link_tiles(x: np.ndarray, y: np.ndarray, copies_x: np.ndarray, copies_y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of every row of ``x`` and then of ``y`` to the other tile, and the first row of each one's group."""
    links, parent = np.zeros(len(x) + len(y), np.int64), np.arange(len(x) + len(y))
    rows = max(1, BLOCK // len(y))
    for lo in range(0, len(x), rows):
        i, j = np.nonzero(x[lo : lo + rows] @ y.T >= threshold)
        if len(i):
            i, j = i + lo, j + len(x)
            links += np.bincount(i, copies_y[j - len(x)], len(links)).astype(np.int64)
            links += np.bincount(j, copies_x[i], len(links)).astype(np.int64)
            join_up(parent, i, j)
    return links, parent


def _links(vectors: DataFrame, n: int, size: int, threshold: float) -> DataFrame:
    """(id, links, other) for each vector (id, vec, copies) and pair of tiles with links of it; ``other`` is in its component."""
    parts = max(TILES, -(-n * size // TILE)) | 1  # odd, so that each tile meets half of the others
    tiles = materialize(
        vectors.groupBy(F.size("vec").alias("size"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias("tile"))
        .agg(F.collect_list(F.struct("id", "vec", "copies")).alias("m")).select("size", "tile", "m.id", "m.vec", "m.copies"), "tiles",
    )
    steps = F.explode(F.sequence(F.lit(0), F.lit(parts // 2))).alias("step")
    first = tiles.select("size", "tile", steps, "id", "vec", "copies")
    second = tiles.select("size", "tile", steps, F.col("id").alias("id_y"), F.col("vec").alias("y"), F.col("copies").alias("copies_y"))
    second = second.withColumn("tile", F.pmod(F.col("tile") - F.col("step"), F.lit(parts)))

    def run(batches):
        for batch in batches:
            for step, ids, x, copies, ids_y, y, copies_y in zip(*batch.columns):
                ids, ids_y, copies, copies_y = (c.values.to_numpy() for c in (ids, ids_y, copies, copies_y))
                links, first_of = link_tiles(_matrix(x.values), _matrix(y.values), copies, copies_y, threshold)
                both = np.concatenate([ids, ids_y])
                found = np.flatnonzero(links[: len(ids)] if step.as_py() == 0 else links)  # step 0: a tile and itself
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (both[found], links[found], both[first_of[found]])], ["id", "links", "other"])

    pairs = first.join(second.hint("merge"), ["size", "tile", "step"]).select("step", "id", "vec", "copies", "id_y", "y", "copies_y")
    return pairs.mapInArrow(run, "id long, links long, other long")


def linked_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``embeddings`` (vec_id, embedding).

    Vectors that are null, zero, or hold null or non-finite numbers link with
    nothing, and vectors of different lengths not with each other. Equal vectors
    are compared once and counted as often as they occur.
    """
    raw = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    norm = F.sqrt(F.aggregate("e", F.lit(0.0), lambda s, x: s + x * x))
    unit = F.when(F.forall("e", finite) & (norm > 0), F.transform("e", lambda x: x / norm))
    rows = materialize(raw.select("vec_id", unit.alias("vec")), "vectors")
    vectors = materialize(rows.where("vec is not null").groupBy("vec").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct")
    n, size = vectors.agg(F.count("*"), F.max(F.size("vec"))).first()
    found = materialize(_links(vectors, n, size or 1, threshold), "found")
    roots = connected_components(found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    least = roots.groupBy("root").agg(F.min("node").alias("least"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_vector = materialize(
        vectors.join(links, "id").join(roots.withColumnRenamed("node", "id"), "id", "left").join(least, "root", "left")
        .select("vec", (F.col("links") - 1).alias("n_links"), F.coalesce("least", "id").alias("component_id")), "linked",
    )
    return rows.join(of_vector, "vec", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links at a cosine of 0.95 or more, and its component."""
    return linked_vectors(load(spark, data_dir, "embeddings"))
