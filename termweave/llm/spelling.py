"""Grouping spelling variants: words one edit apart, found by dense prefix-suffix tiling.

Two words differ by one inserted, deleted or replaced character exactly when
their common prefix and common suffix together reach the longer length minus
one. Then one of the two covers half of the longer word, so only words that
share such a half (a cell) are compared. Cells are laid out one after another
as padded matrices of code points, and tiles of rows meet tiles of columns in
numpy. Cells with very many words are split into parts, and every two parts
meet in a cell of their own, so no task holds a whole cell and no pair is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.storage import materialize

#: Letters of a word: ASCII and Latin-1 ones (the two signs in that range included).
LETTERS = "A-Za-zÀ-ÿ"
#: Words of a cell that meet in one task at most, and rows and columns of a tile.
PART, ROWS, COLUMNS = 1 << 14, 128, 2048
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(text: Column, shortest: int = 7) -> Column:
    """The runs of at least ``shortest`` letters in ``text``, with A-Z in lower case; null for null."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))


def _padded(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the words, left-aligned and right-aligned in matrices filled up with 0, and their lengths."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    codes = codes.astype(np.uint8 if codes.max(initial=0) < 256 else np.uint32)
    width = int(lengths.max(initial=1))
    column = np.arange(width)
    left, right = (np.zeros((len(words), width), codes.dtype) for _ in range(2))
    left[column < lengths[:, None]] = codes
    right[column >= width - lengths[:, None]] = codes
    return left, right, lengths


def _common(x: np.ndarray, y: np.ndarray, columns: range) -> np.ndarray:
    """For every row of ``x`` and of ``y``, in how many of ``columns`` they agree before they first differ."""
    same, length = np.ones((len(x), len(y)), bool), np.zeros((len(x), len(y)), np.uint8 if x.shape[1] < 256 else np.uint32)
    for c in columns:
        same &= x[:, c, None] == y[None, :, c]
        if not same.any():
            break
        length += same
    return length


def near_pairs(
    words: pa.StringArray, cell: np.ndarray, longer: np.ndarray, by_prefix: np.ndarray, part: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers i < j of words one edit apart within a cell, of which the longer one has ``longer`` characters.

    Rows of a cell lie together. Words that share both halves are paired in the prefix cell only,
    and words of one part of a split cell (1 or 2) are not paired there.
    """
    left, right, lengths = _padded(words)
    ends = np.searchsorted(cell, cell, side="right")
    found = [np.zeros((2, 0), np.int64)]
    for lo in range(0, len(words), ROWS):
        hi = min(lo + ROWS, len(words))
        for at in range(lo, ends[hi - 1], COLUMNS):
            to = min(at + COLUMNS, ends[hi - 1])
            rows, columns = slice(lo, hi), slice(at, to)
            width = range(int(max(lengths[rows].max(), lengths[columns].max())))
            prefix = _common(left[rows], left[columns], width)
            suffix = _common(right[rows], right[columns], range(left.shape[1])[::-1][: len(width)])
            need = longer[rows, None]
            i, j = np.nonzero(prefix + suffix.astype(np.int64) >= need - 1)
            half, prefix, i, j = need[i, 0] // 2, prefix[i, j], i + lo, j + at
            keep = (i < j) & (cell[i] == cell[j]) & (np.maximum(lengths[i], lengths[j]) == longer[i])
            keep &= (by_prefix[i] | (prefix < half)) & ((part[i] == 0) | (part[i] != part[j]))
            found.append(np.stack([i[keep], j[keep]]))
    return tuple(np.concatenate(found, axis=1))


def _summed(rows: pa.RecordBatch) -> pa.RecordBatch:
    """(word, n_near, near_n, near) per word of ``rows`` that has near words there; ``near`` is the most frequent."""
    names = rows.column("cell").dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    longer, part, n = (rows.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("longer", "part", "n"))
    i, j = near_pairs(rows.column("word"), names, longer, rows.column("by_prefix").to_numpy(zero_copy_only=False), part)
    i, j = np.concatenate([i, j]), np.concatenate([j, i])
    order = np.lexsort((j, -n[j], i))  # rows of a cell are sorted by word, so a smaller j is the smaller word
    i, j = i[order], j[order]
    first = np.flatnonzero(np.r_[True, i[1:] != i[:-1]]) if len(i) else i
    words = rows.column("word")
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(i[first])), pa.array(np.diff(np.r_[first, len(i)])), pa.array(n[j[first]]), words.take(pa.array(j[first]))],
        ["word", "n_near", "near_n", "near"],
    )


def _compare(batches):
    """Compares sorted rows cell by cell; a cell cut by the end of a batch waits for the next one."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        open_cell = pc.index(rows.column("cell"), rows.column("cell")[-1]).as_py() if rows.num_rows else 0
        if open_cell:
            yield _summed(rows.slice(0, open_cell))
        held = rows.slice(open_cell)
    if held is not None and held.num_rows:
        yield _summed(held)


def _cells(words: DataFrame) -> DataFrame:
    """Every word under each half that it can share with a near word of its length, or one longer."""
    size = F.length("word")
    cell = lambda longer, by_prefix: F.struct(
        F.concat(longer.cast("string"), F.lit("<" if by_prefix else ">"),
                 F.left("word", F.floor(longer / 2)) if by_prefix else F.right("word", F.floor(longer / 2))).alias("cell"),
        longer.alias("longer"), F.lit(by_prefix).alias("by_prefix"),
    )
    cells = [cell(size + more, by_prefix) for more in (0, 1) for by_prefix in (True, False)]
    return words.select("word", "n", F.explode(F.array(*cells)).alias("c")).select("word", "n", "c.*")


def near_words(words: DataFrame, part: int = PART) -> DataFrame:
    """(word, n_near, near_n, near) for every word of ``words`` (word, n; each once) with another one edit away.

    ``n_near`` counts those words; ``near`` is the most frequent one (ties: first in code-point order).
    """
    cells = _cells(words)
    large = cells.groupBy("cell").count().where(F.col("count") > part).select("cell", F.ceil(F.col("count") / part).alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(
        F.concat_ws(" ", "cell", F.least("own", other), F.greatest("own", other)).alias("cell"),
        F.when(other == F.col("own"), 0).when(F.col("own") < other, 1).otherwise(2).alias("part"),
    ))
    alone = F.array(F.struct(F.col("cell"), F.lit(0).alias("part")))
    spread = cells.join(large, "cell", "left").withColumn("own", own).select(
        "word", "n", "longer", "by_prefix", F.explode(F.when(F.col("parts").isNull(), alone).otherwise(meets)).alias("m")
    ).select("m.cell", "word", "n", "longer", "by_prefix", "m.part")
    found = spread.repartition("cell").sortWithinPartitions("cell", "word").mapInArrow(
        _compare, "word string, n_near long, near_n long, near string"
    )
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    ).select("word", "n_near", (-F.col("best.n")).alias("near_n"), "best.near")


def spelling_variants(words: DataFrame, fewest: int = 2, factor: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``words`` (one row each time that it occurs).

    Words that occur fewer than ``fewest`` times are left out, null ones too. ``form`` is the most
    frequent word one edit away, if it occurs at least ``factor`` times as often, else null; ``root``
    is the end of the chain of forms, the word itself where there is none. Other columns are not read.
    """
    if factor < 2:
        raise ValueError("factor must be at least 2, so that chains of forms end")
    counted = materialize(
        words.where(F.col("word") != "").groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest), "words"
    )
    is_form = F.col("near_n") >= factor * F.col("n")
    rows = materialize(counted.join(near_words(counted), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    ), "forms")
    # A form is ``factor`` times as frequent, so chains are short; every round doubles the steps taken.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = stepped.select("word", "root")
        if stepped.where("next is not null").isEmpty():
            break
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
