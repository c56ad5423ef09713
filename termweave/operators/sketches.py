"""Bounded-memory estimates: distinct counts, quantiles, per-term frequencies, heavy hitters.

* Distinct counts use Spark's HyperLogLog++ aggregate (mergeable per task).
* Quantiles use Spark's Greenwald-Khanna percentile sketch.
* Document frequency uses a count-min sketch built with plain aggregation:
  each (page, term) pair adds one to ``depth`` hashed cells of a
  ``depth x width`` table. The table's size depends only on the error bounds,
  so it is broadcast under a fixed size limit, and a term's estimate is the
  smallest of its cells: never below the truth, and above it by at most
  ``eps * P`` (P = number of pairs) with probability ``1 - exp(-depth)``.
* Frequent values use Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def distinct_estimate(col: Column | str, rsd: float = 0.005) -> Column:
    """HyperLogLog++ estimate of the distinct values of ``col`` (relative std. error ``rsd``)."""
    return F.approx_count_distinct(col, rsd)


def quantiles(values: DataFrame, col: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """(q, value) rows: for each q the value at rank round(q * M) of M, off by at most M / accuracy.

    ``values`` is read twice, the first time to count it.
    """
    m = max(values.count(), 1)
    at = [min(max((round(q * m) - 0.5) / m, 0.0), 1.0) for q in qs]
    est = values.agg(F.percentile_approx(col, at, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("v"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.v").alias(col)
    )


def count_min_cells(keys: DataFrame, key: str, eps: float, delta: float) -> tuple[DataFrame, int, int]:
    """The count-min table of ``keys`` (one row per occurrence) as (row, cell, count) rows."""
    width = math.ceil(math.e / eps)
    depth = math.ceil(math.log(1.0 / delta))
    rows = F.sequence(F.lit(0), F.lit(depth - 1))
    cells = (
        keys.select(key, F.explode(rows).alias("row"))
        .select("row", F.pmod(F.xxhash64(key, "row"), F.lit(width)).alias("cell"))
        .groupBy("row", "cell")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return cells, width, depth


def count_min_estimates(keys: DataFrame, key: str, eps: float = 0.001, delta: float = 0.001) -> DataFrame:
    """(key, estimate) for every distinct key, from a count-min sketch of ``keys``.

    The sketch has at most depth x width cells (about 19,000 for the
    defaults), so broadcasting it is safe whatever the input size.
    """
    cells, width, depth = count_min_cells(keys, key, eps, delta)
    probes = (
        keys.select(key).distinct()
        .select(key, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
        .select(key, "row", F.pmod(F.xxhash64(key, "row"), F.lit(width)).alias("cell"))
    )
    return (
        probes.join(F.broadcast(cells), ["row", "cell"])
        .groupBy(key)
        .agg(F.min("count").alias("estimate"))
    )


def heavy_hitters(values: DataFrame, col: str, k: int = 1000, tracked: int = 1 << 16) -> DataFrame:
    """(value, n_est): the ``k`` most frequent values by a sketch that tracks at most ``tracked`` of them."""
    found = values.agg(F.expr(f"approx_top_k(`{col}`, {k}, {tracked})").alias("top"))
    return found.select(F.inline("top")).toDF(col, "n_est")
