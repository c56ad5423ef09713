"""Packing documents into fixed-length token windows by minimum bin slack.

A document's tokens (its text's ids, then an end id) are cut every
``capacity`` tokens, so only its last piece is shorter than a window. How many
pieces there are of each length is a histogram of at most ``capacity`` rows,
whatever the corpus size. On it the driver plans the windows: it takes the
longest length left, and a bitset subset-sum search over the lengths left
finds the multiset that fills the rest of the window closest to capacity. A
planned window is repeated as often as its lengths last, so the plan stays
small too. Each piece then finds its window from its rank among the pieces of
its length. The pieces themselves stay where they were cut.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.tokens import encoder
from termweave.sources.tables import load
from termweave.storage import materialize


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths and how often to take each so that their sum is the largest one not above ``room``.

    ``reach`` is a bitset of reachable sums. Each length enters in bundles of
    1, 2, 4 … copies, and the bitset before each bundle is kept, from which
    the counts are traced back.
    """
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, bundle = min(counts[length], room // length), 1
        while left:
            n = min(bundle, left)
            steps.append((reach, length, n))
            reach |= (reach << (length * n)) & mask
            left -= n
            bundle *= 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, {}
    for before, length, n in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + n
            total -= length * n
    return taken


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, end rank, copies per window, first sequence, offset) for all pieces."""
    left, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        window = fill({k: n for k, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        window[longest] = window.get(longest, 0) + 1
        repeats = min(left[k] // n for k, n in window.items())
        offset = 0
        for length in sorted(window, reverse=True):
            n = window[length]
            rows.append((length, used[length], used[length] + n * repeats, n, sequence, offset))
            used[length] += n * repeats
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
            offset += n * length
        sequence += repeats
    return rows


#: Documents whose pieces are handed on at once.
DOCUMENTS = 256


def _pieces(capacity: int, end_id: int, tokenizer_path: str, with_ids: bool):
    """Cut the documents of a partition; a piece's rank counts earlier pieces of its length there."""

    def run(batches):
        encode, part = encoder(tokenizer_path).ids, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in (b.slice(at, DOCUMENTS) for b in batches for at in range(0, b.num_rows, DOCUMENTS)):
            out = {k: [] for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank")}
            pieces = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    n = len(piece)
                    for k, v in zip(out, (doc_id, start, n, zlib.crc32(piece), len(ids), int(seen[n]))):
                        out[k].append(v)
                    seen[n] += 1
                    if with_ids:
                        pieces.append(piece.astype(np.int32))
            columns = {k: pa.array(v, pa.int64()) for k, v in out.items()}
            columns["part"] = pa.array(np.full(len(out["rank"]), part), pa.int64())
            if with_ids:
                columns["ids"] = pa.array(pieces, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pieces of all documents with their window (``sequence_id``) and ``offset`` in it.

    A null or empty text is one end token. Repeated rows and repeated ids are
    packed as separate documents; a null id stays null. Other columns are not
    read. An empty table gives no pieces. ``with_ids`` adds each piece's token
    ids; a window's padding is whatever its pieces leave free.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, rank long, part long"
    cut = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _pieces(capacity, end_id, tokenizer_path, with_ids), schema + (", ids array<int>" if with_ids else "")
    )
    pieces = materialize(cut, "pieces")  # ranks hold within a partition, so its rows must not be dealt anew
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    # One row for each partition of the input, with at most ``capacity`` numbers.
    bases = bases.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("length", "base"))).alias("bases"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_windows(counts, capacity),
        "length long, first long, end long, copies long, first_sequence long, first_offset long",
    )
    ranked = pieces.join(F.broadcast(bases), "part").withColumn("rank", F.col("rank") + F.col("bases")[F.col("length")]).drop("bases")
    # The plan has a few rows for each length up to the capacity, at any corpus size.
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "of")),
        (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")),
    )
    nth = F.col("rank") - F.col("first")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.floor(nth / F.col("copies"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("copies") * F.col("length")).cast("long").alias("offset"),
        *(["ids"] if with_ids else []),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in windows of 1,024 byte-level BPE tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(load(spark, data_dir, "documents"), path)
