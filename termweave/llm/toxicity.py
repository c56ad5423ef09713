"""Toxic documents by a small convolutional text classifier.

A text is its words (letters and digits, lower case), each as the hashes of its
first four and six bytes and of the whole, so inflected forms share a stem.
Hashes known from enough training documents have an embedding of their own; all
others share those of a fixed number of buckets, so no word is left out. A word's
embedding is the sum of its three.
Filters over one, two and three words slide over the whole text, each keeps its
highest answer, and a logistic unit weighs those. All labelled rows are
learnt from: tasks train copies of the network on shares of them, and the
copies' mean is the result. Thresholds are set per language, on all labelled rows
as well: the copies trained on one half of the shares score the rows of the other.
"""

from __future__ import annotations

import copy
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termweave.llm.labelled import held_out, labelled
from termweave.llm.words import SpanHash, text_bytes, word_spans
from termweave.sources.tables import load
from termweave.storage import materialize

WIDTHS, FILTERS, SIZE = (1, 2, 3), 8, 12
#: Labelled documents that one task learns from, about; hashes with their own embedding, at most; buckets (a power of two) that the others share.
SHARE, VOCABULARY, BUCKETS = 6_000, 1 << 16, 1 << 14
#: Scores that may become a threshold.
CUTS = np.linspace(0.05, 0.95, 91)
#: Bytes of a word's beginnings that are embedded beside the whole word.
STEMS = (4, 6)
_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_BETWEEN = ~((_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)))


def words_of_all(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """For each text a row of hashes for each word: its stems and the word itself."""
    parts = [text_bytes(t) for t in texts]
    ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)
    data = np.full(ends[-1] if len(parts) else 0, 32, dtype=np.uint8)  # a space follows every text
    for part, end in zip(parts, ends):
        data[end - 1 - len(part) : end - 1] = part
    data = _LOWER[data]
    starts, stops = word_spans(data, _BETWEEN)
    spans = SpanHash(data.astype(np.uint64) + np.uint64(1))
    words = np.stack([*(spans(starts, np.minimum(starts + n, stops)) for n in STEMS), spans(starts, stops)], axis=1)
    return np.split(words, np.searchsorted(starts, ends[:-1])) if len(parts) else []


def words_of(text: pa.StringScalar) -> np.ndarray:
    return words_of_all([text])[0]


@dataclass
class Network:
    """``vocabulary`` holds sorted word hashes. Their embeddings come first, then those of the buckets
    for other words, and last one of zeros that stands between documents."""

    vocabulary: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weight: np.ndarray
    shift: np.ndarray

    def __post_init__(self):
        # Where the hashes with each first 18 bits begin: hashes are spread evenly, so few share these bits.
        self.first = np.searchsorted(self.vocabulary, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))
        self.most = int(np.diff(np.r_[self.first, len(self.vocabulary)]).max())

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Which embedding each hash has: its own or its bucket's."""
        known = len(self.vocabulary)
        found = known + (words & np.uint64(BUCKETS - 1)).astype(np.int64)
        first = self.first[words >> np.uint64(46)]
        for i in range(self.most):
            at = np.minimum(first + i, known - 1)
            np.copyto(found, at, where=self.vocabulary[at] == words)
        return found

    def line_up(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all documents, each followed by words of zeros, and where each one starts and ends."""
        gap, lengths = max(WIDTHS), np.array([len(d) for d in docs])
        starts = np.cumsum(lengths + gap) - lengths - gap
        ids = np.full((lengths.sum() + gap * (len(docs) + 1), len(STEMS) + 1), len(self.embedding) - 1, dtype=np.int64)
        for start, doc in zip(starts, docs):
            ids[start : start + len(doc)] = doc
        return ids, np.stack([starts, starts + lengths + 1], axis=1)

    def responses(self, ids: np.ndarray, shares: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """What each filter (row) answers at each word (column)."""
        embedding, filters = shares
        n, at = len(ids) - max(WIDTHS) + 1, 0
        words = embedding.take(ids[:, 0], axis=0)
        for k in range(1, ids.shape[1]):
            words += embedding.take(ids[:, k], axis=0)
        each, answers = filters @ words.T, np.zeros((FILTERS * len(WIDTHS), n), dtype=words.dtype)
        for k, width in enumerate(WIDTHS):
            for q in range(width):
                answers[k * FILTERS : (k + 1) * FILTERS] += each[at : at + FILTERS, q : q + n]
                at += FILTERS
        return answers

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """The embeddings, and the filters of every width and place as rows: their products are each word's share in every filter."""
        return self.embedding, np.concatenate([place.T for f in self.filters for place in f])

    def score(self, docs: list[np.ndarray], shares: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The score of each document, given as word numbers."""
        ids, spans = self.line_up(docs)
        top = np.maximum.reduceat(self.responses(ids, shares), spans.ravel(), axis=1)[:, ::2].T
        return 1 / (1 + np.exp(-(np.maximum(top + self.bias, 0) @ self.weight + self.shift[0])))


def untrained(words: np.ndarray, counts: np.ndarray, toxic: np.ndarray, usual: float, seed: int = 1) -> Network:
    """A network for ``words`` (sorted hashes) that ``counts`` documents hold, ``toxic`` of them toxic ones.

    An embedding's first dimension starts as the word's log odds of toxicity,
    drawn towards the ``usual`` share by the weight of 20 documents. Those of the
    buckets start near zero.
    """
    rng, total = np.random.default_rng(seed), FILTERS * len(WIDTHS)
    usual = float(np.clip(usual, 0.01, 0.99))
    share = (toxic + 20 * usual) / (counts + 20)
    net = Network(
        words, rng.normal(0, 0.1, (len(words) + BUCKETS + 1, SIZE)), [rng.normal(0, 0.3, (w, SIZE, FILTERS)) for w in WIDTHS],
        np.zeros(total), np.abs(rng.normal(0, 0.3, total)), np.array([-1.0]),
    )
    net.embedding[: len(words), 0] = np.log(share / (1 - share)) - np.log(usual / (1 - usual))
    net.embedding[len(words) :] *= 0.1
    net.embedding[-1] = 0
    for f in net.filters:
        f[:, 0] = np.abs(f[:, 0])
    return net


def train(net: Network, docs: list[np.ndarray], labels: np.ndarray, epochs: int = 8, rate: float = 0.05, seed: int = 1) -> None:
    """Fit ``net`` to documents (as word numbers) by AdaGrad on the logistic loss."""
    rng = np.random.default_rng(seed)
    squares = {}

    def step(name: str, value: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        past = squares.setdefault(name, np.full(value.shape, 1e-3))
        past[rows] += gradient**2
        value[rows] -= (rate / 100 if name == "embedding" else rate) * gradient / np.sqrt(past[rows])

    for _ in range(epochs if len(docs) else 0):
        order = rng.permutation(len(docs))
        for batch in np.array_split(order, -(-len(order) // 64)):
            ids, spans = net.line_up([docs[i] for i in batch])
            answers = net.responses(ids, net.shares())
            where = np.stack([answers[:, a:b].argmax(axis=1) + a for a, b in spans])
            top = answers[np.arange(len(answers)), where]
            hidden = np.maximum(top + net.bias, 0)
            error = (1 / (1 + np.exp(-(hidden @ net.weight + net.shift[0]))) - labels[batch]) / len(batch)
            back = np.outer(error, net.weight) * (hidden > 0)
            gradients, touched = [], []
            for k, f in enumerate(net.filters):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                g, at, change = back[:, own], where[:, own], np.zeros_like(f)
                for q in range(len(f)):
                    word = ids[at + q]
                    change[q] = np.einsum("df,dfe->ef", g, net.embedding[word].sum(axis=2))
                    for k in range(word.shape[2]):
                        touched.append((word[:, :, k].ravel(), (g[:, :, None] * f[q].T).reshape(-1, SIZE)))
                gradients.append(change)
            rows, place = np.unique(np.concatenate([t[0] for t in touched]), return_inverse=True)
            summed = np.stack([np.bincount(place, g, len(rows)) for g in np.concatenate([t[1] for t in touched]).T], axis=1)
            summed[rows == len(net.embedding) - 1] = 0
            step("embedding", net.embedding, summed, rows)
            for k, change in enumerate(gradients):
                step(f"filter{k}", net.filters[k], change)
            step("bias", net.bias, back.sum(axis=0))
            step("weight", net.weight, hidden.T @ error)
            step("shift", net.shift, error.sum(keepdims=True))


def best_threshold(rows: np.ndarray, toxic: np.ndarray) -> float:
    """The cut from which on calling a row toxic gives the highest F1; both arrays count rows by how many ``CUTS`` they reach."""
    called, right = (np.cumsum(x[::-1])[::-1][1:] for x in (rows, toxic))
    f1 = 2 * right / np.maximum(1, called + toxic.sum())
    return float(np.median(CUTS[np.flatnonzero(np.isclose(f1, f1.max()))]))


def _thresholds(scored: DataFrame) -> dict[str | None, float]:
    """A threshold per language with 10 toxic rows or more in ``scored``, and for None one from all rows."""
    reached = F.size(F.filter(F.array(*map(F.lit, CUTS.tolist())), lambda cut: cut <= F.col("score")))
    counts = scored.groupBy("row.lang", reached.alias("cuts")).agg(F.count("*").alias("n"), F.sum("row.label").alias("toxic")).toPandas()

    def best(own: pd.DataFrame) -> float:
        return best_threshold(*(np.bincount(own["cuts"], own[c].astype(float), len(CUTS) + 1) for c in ("n", "toxic")))

    thresholds = {None: best(counts) if counts["toxic"].sum() else 0.3}
    return thresholds | {lang: best(own) for lang, own in counts.groupby("lang") if own["toxic"].sum() >= 10}


def _train_shares(rows: DataFrame, starts: list[Network], shares: int) -> list[Network]:
    """The mean of copies trained on all ``rows``, and for each half of the rows the mean of those trained on it.

    ``half`` says which of the ``starts`` the copies of a row's half begin with; each half is dealt to so many
    ``shares``, one a copy. Starts differ little, so parameters can be averaged; an embedding is averaged over the
    copies whose rows use it. They travel as rows of ``SIZE`` numbers: the embeddings, then all others in turn.
    """
    values = [f"v{i}" for i in range(SIZE)]

    def others(n: Network) -> list[np.ndarray]:
        return [*n.filters, n.bias, n.weight, n.shift]

    def trained(table: pa.Table) -> pa.Table:
        half = table["half"][0].as_py()
        table, own = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]), copy.deepcopy(starts[half])
        docs = [own.numbers(w).astype(np.int32) for at in range(0, len(table), 16) for w in words_of_all(table["text"][at : at + 16])]
        train(own, docs, table["label"].to_numpy().astype(float))
        found = np.zeros(len(own.embedding), dtype=bool)
        for doc in docs:
            found[doc] = True
        used = np.flatnonzero(found)
        rest = np.concatenate([x.ravel() for x in others(own)])
        rest = np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)
        numbers = np.r_[used, len(own.embedding) + np.arange(len(rest))]
        columns = np.concatenate([own.embedding[used], rest]).T.copy()
        return pa.table([pa.array(np.full(len(numbers), half)), pa.array(numbers), *map(pa.array, columns)], ["half", "number", *values])

    dealt = rows.select("doc_id", "label", "text", "half", F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(shares)).alias("share"))
    copies = dealt.groupBy("half", "share").applyInArrow(trained, "half long, number long, " + ", ".join(f"{v} double" for v in values))
    means = copies.groupBy("half", "number").agg(F.count("*").alias("n"), *[F.avg(v).alias(v) for v in values]).toArrow()
    half, number, n = (means[c].to_numpy() for c in ("half", "number", "n"))
    means = np.stack([means[v].to_numpy() for v in values], axis=1)

    def mean(start: Network, weight: np.ndarray) -> Network:
        net, size = copy.deepcopy(start), len(start.embedding)
        total = np.bincount(number, weight, size)
        known = total > 0
        found = np.stack([np.bincount(number, weight * v, size)[known] / total[known] for v in means.T], axis=1)
        embeddings = np.count_nonzero(known[:size])
        net.embedding[known[:size]] = found[:embeddings]
        rest, at = found[embeddings:].ravel(), 0
        for x in others(net) if len(rest) else ():
            x[...] = rest[at : at + x.size].reshape(x.shape)
            at += x.size
        return net

    return [mean(starts[0], n), *(mean(start, n * (half == i)) for i, start in enumerate(starts))]


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Network, dict[str | None, float]]:
    """A network trained on all labelled rows, and a threshold per language (None: any other).

    Thresholds come from all labelled rows too. Each half of them is scored by a network that learnt from
    the other half only. A language needs 10 toxic rows to have its own threshold.
    """
    seen = materialize(
        labelled(docs, labels, "toxic").select(
            "doc_id", F.col("label").cast("int").alias("label"), "lang", "text", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half"),
        ), "labelled",
    )

    def words(batches):
        for part in (b.slice(at, 16) for b in batches for at in range(0, b.num_rows, 16)):
            found = [np.unique(w) for w in words_of_all(part.column(2))]
            marks = (np.repeat(part.column(c).to_numpy(), [len(f) for f in found]) for c in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), *map(pa.array, marks)], ["word", "label", "half"])

    counted = (
        seen.select("label", "half", "text").mapInArrow(words, "word long, label int, half int").groupBy("word")
        .agg(F.count("*").alias("docs"), F.sum("label").alias("toxic"), F.sum("half").alias("docs1"), F.sum(F.col("label") * F.col("half")).alias("toxic1"))
        .where("docs >= 5").orderBy(F.desc("docs"), "word").limit(VOCABULARY).toPandas()
    )
    counted["hash"] = counted["word"].to_numpy(dtype=np.int64).view(np.uint64)
    counted = counted.sort_values("hash")
    vocabulary, (n, toxic, n1, toxic1) = counted["hash"].to_numpy(), (counted[c].to_numpy(dtype=float) for c in ("docs", "toxic", "docs1", "toxic1"))
    sizes = {r["half"]: (r["n"], r["toxic"]) for r in seen.groupBy("half").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).collect()}
    rows, usual = sum(s[0] for s in sizes.values()), [t / m for m, t in (sizes.get(half, (1, 0)) for half in (0, 1))]
    halves = [untrained(vocabulary, n - n1, toxic - toxic1, usual[0]), untrained(vocabulary, n1, toxic1, usual[1])]
    net, *judges = _train_shares(seen, halves, -(-rows // (2 * SHARE)) or 1)
    if rows <= SHARE:  # one task can learn from all rows at once
        start = untrained(vocabulary, n, toxic, sum(s[1] for s in sizes.values()) / max(rows, 1))
        net = _train_shares(seen.withColumn("half", F.lit(0)), [start], 1)[0]
    return net, _thresholds(score(seen.where("half = 0"), judges[1]).unionAll(score(seen.where("half = 1"), judges[0])))


def score(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row`` (a struct of its columns) with its ``score`` from 0 to 1.

    Null, empty and very long texts are scored like others; repeated rows get the same score.
    """
    shares = tuple(s.astype(np.float32) for s in net.shares())

    place = [c.lower() for c in docs.columns].index(text_col.lower())

    def run(batches):
        for batch in batches:
            texts = batch.column("row").field(place)
            scores = np.concatenate([
                net.score([net.numbers(w) for w in words_of_all(texts.slice(i, 16))], shares) for i in range(0, batch.num_rows, 16)
            ] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())], ["row", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.mapInArrow(run, StructType([rows.schema["row"]]).add("score", "double"))


def threshold_of(lang: Column, thresholds: dict[str | None, float]) -> Column:
    """The threshold of each row's language, or else the common one."""
    found = F.lit(thresholds[None])
    for name, threshold in thresholds.items():
        if name is not None:
            found = F.when(lang == name, threshold).otherwise(found)
    return found


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below the threshold of their language.

    Null and empty texts score as the network scores a text without words, far below any threshold
    unless most labelled rows are toxic. Repeated rows stay or go together.
    """
    net, thresholds = fit(docs, labels)
    return score(docs, net).where(F.col("score") < threshold_of(F.col("row.lang"), thresholds)).select("row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; rows in the held-out quarter show how well it generalises.

    ``threshold`` is the score from which on documents of the same language are best called toxic.
    """
    docs = load(spark, data_dir, "documents")
    net, thresholds = fit(docs, load(spark, data_dir, "labels"))
    return score(docs.select("doc_id", "text", "lang"), net).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        threshold_of(F.col("row.lang"), thresholds).alias("threshold"),
    )
