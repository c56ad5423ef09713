"""Near-duplicate documents by SimHash, compared exactly in tiles.

Every document gets a 64-bit fingerprint of its word shingles. Different
fingerprints are cut into tiles by their population count, and only tiles
whose counts differ by at most the radius are compared, since each differing
bit changes the count by one. Inside a pair of tiles the counts of the four
16-bit quarters rule out most of the rest in the same way; what remains goes
through exclusive-or and bit counts in numpy. A pair of tiles reports a
spanning forest of its links, not the links, so a large group of near copies
costs one row per fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.components import connected_components
from termweave.sources.tables import load
from termweave.storage import materialize

#: Fingerprints per tile: bounds what one comparison holds (1 MB a tile).
TILE = 1 << 17
#: Fingerprint pairs compared in one numpy call.
BLOCK = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's shingles of ``shingle`` lower-cased words; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(words) - shingle + 1)
    ends = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), ends.tolist())), dtype="<u8", count=n
    )
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint long) of every row."""

    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, text_hash long, fingerprint long"
    )


def join_up(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the sets of a[i] and b[i]; ``parent`` maps every node to its set's root before and after."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        parent[np.maximum(ra, rb)] = np.minimum(ra, rb)
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = up


def link_tiles(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles of fingerprints (uint64)."""

    def cells(x):
        counts = np.bitwise_count(x.view(np.uint16).reshape(-1, 4)).astype(np.int16)
        order = np.lexsort(counts.T)
        counts = counts[order]
        cuts = np.flatnonzero(np.r_[True, (counts[1:] != counts[:-1]).any(axis=1)])
        return order, counts[cuts], np.r_[cuts, len(x)]

    order_a, cell_a, cut_a = cells(a)
    order_b, cell_b, cut_b = cells(b)
    sorted_a, sorted_b, size_b = a[order_a], b[order_b], np.diff(cut_b)
    nodes = np.concatenate([sorted_a, sorted_b])
    parent = np.arange(len(nodes))
    for k, cell in enumerate(cell_a):
        near = np.abs(cell_b - cell).sum(axis=1) <= radius
        columns = np.flatnonzero(np.repeat(near, size_b))
        if not len(columns):
            continue
        others, rows = sorted_b[columns], max(1, BLOCK // len(columns))
        for lo in range(cut_a[k], cut_a[k + 1], rows):
            hi = min(lo + rows, cut_a[k + 1])
            i, j = np.nonzero(np.bitwise_count(sorted_a[lo:hi, None] ^ others) <= radius)
            if len(i):
                join_up(parent, lo + i, len(a) + columns[j])
    moved = np.flatnonzero(parent != np.arange(len(parent)))
    return nodes[moved], nodes[parent[moved]]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all different fingerprints within ``radius`` bits of each other."""
    counted = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    sizes = [0] * (65 + radius)
    for row in counted.groupBy("ones").count().collect():  # at most 65 rows
        sizes[row["ones"]] = -(-row["count"] // TILE)
    tiles_of = F.array(*[F.lit(n) for n in sizes])
    tiles = materialize(
        counted.withColumn("tile", F.pmod(F.xxhash64("fingerprint"), tiles_of[F.col("ones")]))
        .groupBy("ones", "tile").agg(F.collect_list("fingerprint").alias("prints")),
        "tiles",
    )
    ones = F.col("ones")

    def tiles_at(d: int, first) -> Column:
        """Tiles from number ``first`` on whose population count is d higher."""
        numbers = F.filter(F.sequence(F.lit(0).cast("long"), tiles_of[ones + d].cast("long")), lambda i: (i >= first) & (i < tiles_of[ones + d]))
        return F.transform(numbers, lambda i: F.struct((ones + d).alias("ones"), i.alias("tile")))

    others = F.concat(tiles_at(0, F.col("tile")), *[tiles_at(d, F.lit(0)) for d in range(1, radius + 1)])
    pairs = tiles.select(F.col("prints").alias("a"), F.explode(others).alias("other"))
    pairs = pairs.join(
        tiles.select(F.struct("ones", "tile").alias("other"), F.col("prints").alias("b")), "other"
    ).select("a", "b")

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                a, b = (batch.column(k)[i].values.to_numpy(zero_copy_only=False).view(np.uint64) for k in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.view(np.int64)) for x in link_tiles(a, b, radius)], ["a", "b"]
                )

    return pairs.mapInArrow(run, "a long, b long").where("a != b")


def _grouped(docs: DataFrame, shingle: int, radius: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text_hash, fingerprint, root, component_id) of every row; groups differ in ``root``, a fingerprint."""
    prints = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(near_links(distinct, radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    least = rooted.groupBy("root").agg(F.min("first_id").alias("least_id"))
    grouped = rooted.join(least, "root").select("fingerprint", "root", "least_id")
    # Stored first, so that the rows of a frequent fingerprint can be split over tasks in the join.
    of_print = materialize(
        distinct.join(grouped, "fingerprint", "left")
        .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), F.coalesce("least_id", "first_id").alias("component_id")),
        "groups",
    )
    return prints.join(of_print, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; component_id is its group's smallest id.

    Null, empty and blank texts have fingerprint zero and link like any other.
    Repeated rows come back as often as they went in. A row without an id
    takes part in its group; a group of such rows only has a null component.
    """
    return _grouped(docs, shingle, radius, id_col, text_col).drop("text_hash", "root")


def without_near_copies(
    docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` with one document left of each group: the one with the smallest id.

    Rows are told apart by id and text, so different texts under one id are judged each by its own
    group; of rows that share both id and group one stays. Rows without an id stay.
    """
    groups = materialize(_grouped(docs, shingle, radius, id_col, text_col), "groups")
    ids = groups.where("doc_id is not null").groupBy(F.col("doc_id").alias(id_col), "root").agg(
        F.min("component_id").alias("least"), F.count("*").alias("rows"), F.min("text_hash").alias("first_text"), F.collect_set("text_hash").alias("texts")
    )
    first, key = F.col("least") == F.col(id_col), [id_col, "_text_hash"]
    repeated = ids.where((F.col("rows") > 1) & first).select(id_col, F.col("first_text").alias("_text_hash"))
    others = ids.where((F.col("rows") > 1) | ~first).select(id_col, F.explode("texts").alias("_text_hash"))
    keyed = docs.withColumn("_text_hash", F.xxhash64(text_col))
    once = keyed.join(repeated, key, "left_semi").dropDuplicates(key)
    return keyed.join(others, key, "left_anti").unionByName(once).select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and group; groups link at four or fewer differing bits."""
    found = near_duplicates(load(spark, data_dir, "documents"), shingle=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
