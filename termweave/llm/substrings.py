"""Removing passages that repeat across a corpus, by seed and extend.

Every window of ``window`` words picks the seed (a run of ``seed`` words) with
the smallest hash as its anchor, so equal windows pick equal anchors, and
neighbouring windows mostly share one. Anchors that occur once end there; only
the others are joined. An anchor is extended both ways over all windows that
picked it: where the whole extended span is alike, all occurrences but the
first are repeats. Where spans share their anchor but differ further out, as
at the ends of a passage, their single windows are compared. Overlapping
repeated windows then make up the maximal repeats, which are cut out.

Every comparison is a minimum over equal keys and an equi-join with it; no
pairs of occurrences are formed, however often a passage occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termweave.llm.words import BETWEEN, SpanHash, text_bytes, word_hashes, word_spans
from termweave.sources.tables import load
from termweave.storage import materialize

_NO_ID = -(1 << 63)


def anchors(words: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: anchor hash, hash of the run's span, first window, windows."""
    if len(words) < window:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    spans, at = SpanHash(words), np.arange(len(words) - seed + 1)
    seeds = spans(at, at + seed)
    # argmin takes the leftmost of equal seeds, which depends on the window's words alone.
    chosen = np.lib.stride_tricks.sliding_window_view(seeds, window - seed + 1).argmin(axis=1) + at[: len(words) - window + 1]
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    count = np.diff(np.r_[first, len(chosen)])
    offset = (chosen[first] - first).astype(np.uint64)
    return seeds[chosen[first]], spans(first, first + count + window - 1) + offset, first, count


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v, pa.int64()) for k, v in columns.items()
    })


def _anchor_rows(window: int, seed: int):
    def run(batches):
        for batch in batches:
            for doc, twin, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                anchor, span, first, count = anchors(word_hashes(text_bytes(text)), window, seed)
                if len(first):
                    yield _table(anchor=anchor, span=span, doc=np.full(len(first), doc), at=first + (twin << 32), count=count)

    return lambda batches: _gathered(run(batches))


def _gathered(tables, rows: int = 20_000):
    """Joins small record batches to larger ones."""
    held = []
    for t in tables:
        held.append(t)
        if sum(x.num_rows for x in held[-1:]) >= rows or len(held) >= 64:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _window_rows(window: int):
    """The single windows of anchors whose spans differ."""

    def run(batches):
        for batch in batches:
            for doc, twin, text, open_runs in zip(*(batch.column(k) for k in ("doc", "twin", "text", "open"))):
                runs = open_runs.values.flatten()
                anchor, first, count = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in runs)
                first &= 0xFFFFFFFF
                start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                hashes = SpanHash(word_hashes(text_bytes(text)))(start, start + window)
                yield _table(anchor=np.repeat(anchor, count), hash=hashes, doc=np.full(len(start), doc.as_py()),
                             at=start + (twin.as_py() << 32))

    return lambda batches: _gathered(run(batches))


def _cut(window: int):
    """Cut the words that repeated windows cover; what lies between kept words stays."""

    def run(batches):
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, found in zip(batch.column("text"), batch.column("repeats")):
                data = text_bytes(text)
                starts, ends = word_spans(data)
                n_words.append(len(starts))
                if not found.is_valid:
                    texts.append(text.as_py())
                    n_removed.append(0)
                    continue
                runs = found.values.to_numpy(zero_copy_only=False)
                first, count = runs >> 16, runs & 0xFFFF
                cover = np.zeros(len(starts) + 1, dtype=np.int64)
                np.add.at(cover, first, 1)
                np.add.at(cover, first + count + window - 1, -1)
                kept = np.zeros(len(starts) + 2, dtype=np.int8)
                kept[1:-1] = np.cumsum(cover)[:-1] == 0
                edges = np.flatnonzero(np.diff(kept))
                raw = data.tobytes()
                parts = [raw[starts[a] : ends[b - 1]] for a, b in zip(edges[::2], edges[1::2])]
                texts.append(b" ".join(parts).decode())
                n_removed.append(len(starts) - int(kept.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["row", "text", "n_words", "n_removed"],
            )

    return run


def cut_repeats(
    docs: DataFrame, window: int = 20, seed: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of ``docs`` as ``row`` (a struct of its columns but the text), with its remaining ``text``.

    A word goes if it lies in ``window`` consecutive words that also start
    earlier: in a document with a smaller id, or further up in the same one.
    Windows are judged on the input. ``n_words`` and ``n_removed`` count the
    words before and the words cut. Texts without repeats come back unchanged,
    null ones as null. Rows alike in id and text count as one document; rows
    that share an id only are separate documents. A null id sorts first.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    keyed = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc"),
        F.shiftrightunsigned(F.xxhash64(text_col), 33).alias("twin"),
        F.col(text_col).alias("text"),
        F.struct(*others).alias("row"),
    )
    found = keyed.select("doc", "twin", "text").mapInArrow(
        _anchor_rows(window, seed), "anchor long, span long, doc long, at long, count long"
    )
    # Stored first: joined straight from its aggregation, a frequent anchor's rows could not be split over tasks.
    often = materialize(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "often")
    shared = materialize(found.join(often, "anchor"), "anchors")

    place = F.struct("doc", "at")
    spans = materialize(
        shared.groupBy("anchor", "span").agg(F.min(F.struct("doc", "at", "count")).alias("source")), "spans"
    )
    later = shared.join(spans, ["anchor", "span"]).where(place > F.struct("source.doc", "source.at"))
    differing = spans.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    unsettled = spans.join(differing, "anchor").groupBy(
        F.col("source.doc").alias("doc"), F.shiftright("source.at", 32).alias("twin")
    ).agg(F.collect_list(F.struct("anchor", "source.at", "source.count")).alias("open"))
    windows = keyed.join(unsettled, ["doc", "twin"]).mapInArrow(
        _window_rows(window), "anchor long, hash long, doc long, at long"
    )
    firsts = windows.groupBy("anchor", "hash").agg(F.min(place).alias("source"), F.count("*").alias("n")).where("n > 1")
    again = windows.join(firsts, ["anchor", "hash"]).where(place > F.col("source"))

    repeats = (
        later.select("doc", "at", "count").union(again.select("doc", "at", F.lit(1).cast("long")))
        .select("doc", F.shiftright("at", 32).alias("twin"),
                (F.shiftleft(F.col("at").bitwiseAND(0xFFFFFFFF), 16) + F.col("count")).alias("run"))
        .groupBy("doc", "twin").agg(F.collect_list("run").alias("repeats"))
    )
    schema = StructType([keyed.schema["row"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return keyed.join(repeats, ["doc", "twin"], "left").mapInArrow(_cut(window), schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 20 words that occur earlier are cut."""
    cut = cut_repeats(load(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BETWEEN, " "))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
