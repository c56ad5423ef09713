"""Document quality by Bradley-Terry ranking.

A text is measured by how it is written: shares of capitals, digits and each
punctuation mark, word lengths, repeated words and lines. The scores are a
linear function of those measures, learnt so that the better document of a
labelled pair wins: logistic loss on the difference of the two. The score
that parts the labels best becomes 0.7 on the published scale.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termweave.llm.labelled import held_out, sample
from termweave.llm.words import SpanHash, text_bytes, word_spans
from termweave.sources.tables import load

#: Labelled documents to learn from, and pairs drawn from them, at most.
SAMPLE, PAIRS = 20_000, 400_000
THRESHOLD = 0.7
_MARKS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])
_LINE = np.arange(256) == 10


def measures(text: pa.StringScalar) -> np.ndarray:
    """Numbers from 0 on that describe how a text is written; all 0 without words."""
    data = text_bytes(text)
    starts, ends = word_spans(data)
    n = len(starts)
    if not n:
        return np.zeros(2 * (len(_MARKS) + 14))
    count = np.bincount(data, minlength=256)
    spans = SpanHash(data.astype(np.uint64) + np.uint64(1))
    words, lines = spans(starts, ends), spans(*word_spans(data, _LINE))
    first, last, length = data[starts], data[ends - 1], ends - starts
    letter = lambda b: ((b | 32) >= 97) & ((b | 32) <= 122) | (b >= 128)
    most = np.unique(words, return_counts=True)[1]
    shares = [
        count[65:91].sum() / len(data), count[48:58].sum() / len(data), count[128:].sum() / len(data),
        (length == 1).mean(), (length > 20).mean(), (~letter(first)).mean(), (~letter(last)).mean(),
        (words[1:] == words[:-1]).sum() / n, 1 - len(most) / n, most.max() / n,
        1 - len(np.unique(lines)) / len(lines), min(len(lines) / n, 1), length.mean() / 50, np.log1p(n) / 12,
        *count[_MARKS] / n,
    ]
    x = np.array(shares, dtype=float)
    return np.concatenate([x, np.log1p(200 * x) / 5])  # small shares count as well as large ones


@dataclass
class Ranking:
    """``score`` is linear in the scaled measures; ``cut`` is where good documents begin."""

    centre: np.ndarray
    scale: np.ndarray
    weight: np.ndarray
    cut: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -5, 5) @ self.weight

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.strength(x) - self.cut) - np.log(THRESHOLD / (1 - THRESHOLD))))


def train(x: np.ndarray, good: np.ndarray, pairs: int = PAIRS, epochs: int = 8, seed: int = 1) -> Ranking:
    """Learn from pairs of a good and a poor document drawn at random; without pairs every score is alike."""
    rng = np.random.default_rng(seed)
    ranking = Ranking(x.mean(axis=0) if len(x) else np.zeros(x.shape[1]), x.std(axis=0) + 1e-3 if len(x) else np.ones(x.shape[1]),
                      np.zeros(x.shape[1]), 0.0)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return ranking
    z = np.clip((x - ranking.centre) / ranking.scale, -5, 5)
    n = min(pairs, 50 * len(x))
    a, b = rng.choice(better, n), rng.choice(worse, n)
    past = np.full(x.shape[1], 1e-6)
    for epoch in range(epochs):
        for part in np.array_split(rng.permutation(n), max(1, n // 1000)):
            gap = z[a[part]] - z[b[part]]
            gradient = -(gap / (1 + np.exp(gap @ ranking.weight))[:, None]).mean(axis=0) + 1e-4 * ranking.weight
            past += gradient**2
            ranking.weight -= 0.1 * gradient / np.sqrt(past)
    strength = ranking.strength(x)
    levels = np.unique(strength)
    cuts = np.append(levels[:1], (levels[1:] + levels[:-1]) / 2)
    # The cut with the fewest errors on either side, the middle one of equals.
    errors = np.searchsorted(np.sort(strength[good]), cuts) - np.searchsorted(np.sort(strength[~good]), cuts)
    best = cuts[errors == errors.min()]
    ranking.cut = float(best[len(best) // 2])
    return ranking


def _measured(docs: DataFrame, function, columns: list[str], schema) -> DataFrame:
    """``columns`` of ``docs`` with what ``function`` makes of each batch's measures."""
    def run(batches):
        for batch in batches:
            x = np.array([measures(t) for t in batch.column("text")]).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in columns] + [function(x)], schema.names)

    return docs.select(*columns, "text").mapInArrow(run, schema)


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> Ranking:
    """A ranking learnt from a sample of the labelled rows that may be learnt from."""
    seen = sample(docs, labels, "quality", rows).withColumn("label", F.col("label").cast("int"))
    schema = StructType().add("doc_id", "long").add("label", "integer").add("measures", "binary")
    pack = lambda x: pa.array([row.tobytes() for row in x], pa.binary())
    table = _measured(seen, pack, ["doc_id", "label"], schema).toPandas().sort_values("doc_id", kind="stable")
    x = np.frombuffer(b"".join(table["measures"]), dtype=float).reshape(len(table), 2 * (len(_MARKS) + 14))
    return train(x, table["label"].to_numpy() == 1)


def score(docs: DataFrame, ranking: Ranking, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row`` (a struct of its columns) with its ``score``; from 0.7 on it is good.

    Null and blank texts are scored by their lack of words; repeated rows get the same score.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["row"]]).add("score", "double")
    return _measured(rows, lambda x: pa.array(ranking.score(x) if len(x) else [], pa.float64()), ["row"], schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; rows in the held-out quarter show how well it generalises."""
    docs = load(spark, data_dir, "documents")
    ranking = fit(docs, load(spark, data_dir, "labels"))
    return score(docs.select("doc_id", "text"), ranking).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
