"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long); nodes of a component share a root.

    Each round every node joins the neighbour (or itself) that comes first in
    a random order drawn anew, and links are carried over to the nodes joined.
    The expected number of nodes shrinks by a constant factor a round, for
    chains as well as stars, until no link between different nodes is left.
    Only minima and equi-joins are used, so a hub's links never meet in one
    group. Self links are allowed; an empty table gives no rows.
    """
    links = materialize(links.select("a", "b").distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    links = links.where("a != b")
    turn = 0
    while not links.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("id"))
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
        joined = materialize(
            ends.select("x.a", "x.b").groupBy("a").agg(F.min(order("b")).alias("least"))
            .select(F.col("a").alias("was"), F.least("least", order("a"))["id"].alias("now")),
            "joined",
        )
        links = materialize(
            links.join(joined, F.col("a") == F.col("was")).select(F.col("now").alias("a"), "b")
            .join(joined, F.col("b") == F.col("was")).select("a", F.col("now").alias("b"))
            .where("a != b").distinct(),
            "links",
        )
        labels = materialize(
            labels.join(joined, F.col("root") == F.col("was"), "left")
            .select("node", F.coalesce("now", "root").alias("root")),
            "labels",
        )
    return labels
