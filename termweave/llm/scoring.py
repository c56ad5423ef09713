"""Scoring texts with a context-tree weighting model of their bytes.

Texts are lower-cased words joined by spaces and ended by a line feed. Every
byte is eight binary decisions, and each decision has an estimator in the
context of the last zero to five bytes. Krichevsky-Trofimov estimates of all
depths are mixed by how well each depth codes the training texts.

The model is a table with one row for each sequence of six bytes in the
corpus, so it grows with the corpus. Contexts that share their last three
bytes are weighted together in one task; only the estimates of the shortest
contexts, at most one per sequence of three bytes, go to every task. The most
frequent sequences are scored in place, all others in a join with the table.
An add-one unigram score of the words, for comparison, works the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.words import SpanHash, word_spans
from termweave.sources.tables import load
from termweave.storage import materialize

#: Bytes of context; those weighted on the driver; words and byte sequences that are scored in place.
DEPTH, SHORT = 5, 2
FREQUENT = 1 << 17, 1 << 20
#: Tasks' shares of the contexts, texts' bytes handled at a time.
BUCKETS, STEP = 1024, 1 << 20


def plain(text: str | None) -> bytes:
    return b" ".join((text or "").encode().lower().split()) + b"\n"


def joined(texts) -> tuple[int, np.ndarray, np.ndarray]:
    """Runs of texts: the number of the first, all bytes, and where each text starts, with line feeds before it."""
    at, parts, size = 0, [], 0
    for i, text in enumerate(texts, 1):
        parts.append(b"\n" * DEPTH + plain(text.as_py()))
        size += len(parts[-1])
        if size >= STEP or i == len(texts):
            yield at, np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([0, *map(len, parts[:-1])])
            at, parts, size = i, [], 0


def tokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words as non-negative hashes, then one 0 for the end of each text; and the text that each is in."""
    first, last = word_spans(data)
    hashes = SpanHash(data.astype(np.uint64) + np.uint64(1))(first, last) >> np.uint64(1)
    texts = np.arange(len(starts))
    return np.r_[hashes.astype(np.int64), 0 * texts], np.r_[np.searchsorted(starts, first, "right") - 1, texts]


def sequences(data: np.ndarray, starts: np.ndarray):
    """Each byte with the five before it as a negative number, in slices: offset, numbers, places between texts."""
    between = (starts[1:, None] - np.arange(DEPTH, 0, -1)).ravel()
    for at in range(0, len(data) - DEPTH, STEP):
        d = data[at : at + STEP + DEPTH].astype(np.int64)
        three = d[:-2] << 16 | d[1:-1] << 8 | d[2:]
        codes = three[:-3] << 24 | three[3:]
        inside = slice(*np.searchsorted(between, [at, at + len(codes)]))
        yield at, -1 - codes, between[inside] - at


def _count(batches):
    """Distinct words and sequences of some (text, learn) rows, with their counts in the texts to learn from."""
    for batch in batches:
        for learn in (True, False):
            for _, data, starts in joined(batch.column(0).filter(pc.equal(batch.column(1), learn))):
                for found in (tokens(data, starts)[0], *(np.delete(codes, between) for _, codes, between in sequences(data, starts))):
                    values, n = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n * learn)], ["value", "n"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after raising the argument by 4."""
    y = x + 4
    return (y - 0.5) * np.log(y) - y + 0.918938533204672 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts under the Krichevsky-Trofimov estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


class Tree:
    """The decisions of some counted sequences in their contexts of consecutive depths.

    A node is a decision in a context. ``levels`` has, by depth, the nodes'
    keys, the node of every decision, the node above each node, and how often
    a node decided for one and at all.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, depths: range):
        step, byte = np.arange(8)[:, None], codes & 255
        self.bit = (byte >> 7 - step & 1).ravel()
        decision, weight = 1 << step | byte >> 8 - step, np.tile(counts.astype(float), 8)
        self.levels, node = [], None
        for depth in depths:
            context = codes >> 8 & (1 << 8 * depth) - 1
            keys, first, place = np.unique((context << 8 | decision).ravel(), return_index=True, return_inverse=True)
            above, node = None if node is None else node[first], place
            self.levels.append((keys, node, above, np.bincount(node, weight * self.bit, len(keys)), np.bincount(node, weight, len(keys))))

    def weigh(self, deeper: np.ndarray | None = None) -> np.ndarray:
        """Set each node's share of its own estimate; return what the first level's nodes code, as log probabilities.

        ``deeper`` is what the contexts below the last level code; without it that level has the leaves.
        """
        self.shares = []
        for _, _, above, ones, total in reversed(self.levels):
            code = own = _estimate(total - ones, ones)
            if deeper is not None:
                code = np.logaddexp(own, deeper) - np.log(2)
            self.shares.insert(0, np.ones_like(own) if deeper is None else np.exp(own - np.log(2) - code))
            deeper = None if above is None else np.bincount(above, code)
        return code

    def mix(self, mixed=0.0, left=1.0, last=0.5):
        """Probability of every decision so far, the share left for deeper contexts, and the last estimate.

        A context that was never learned from passes on the estimate of the one above.
        """
        for (_, node, _, ones, total), share in zip(self.levels, self.shares):
            n, one = total[node], ones[node]
            own = np.where(n > 0, (np.where(self.bit, one, n - one) + 0.5) / (n + 1), last)
            part = left * np.where(n > 0, share[node], 1)
            mixed, left, last = mixed + part * own, left - part, own
        return mixed, left, last


def byte_model(counted: DataFrame) -> DataFrame:
    """(value, n, log) with the log10 probability of each sequence's last byte, from (value, n)."""
    deep, mask = range(SHORT + 1, DEPTH + 1), (1 << 8 * (SHORT + 1)) - 1
    code = -1 - F.col("value")
    contexts = counted.groupBy(F.pmod(F.xxhash64(F.shiftright(code, 8).bitwiseAND(mask)), F.lit(BUCKETS)))

    def weigh(table: pa.Table) -> pa.Table:
        tree = Tree(-1 - table["value"].to_numpy(), table["n"].to_numpy(), deep)
        coded, keys = tree.weigh(), tree.levels[0][0]
        return pa.table({"node": keys & mask, "coded": coded})

    below = contexts.applyInArrow(weigh, "node long, coded double").groupBy("node").agg(F.sum("coded").alias("coded")).toPandas()
    short = counted.groupBy(code.bitwiseAND(mask).alias("code")).agg(F.sum("n").alias("n")).toPandas().sort_values("code")
    codes = short["code"].to_numpy(dtype=np.int64)
    tree = Tree(codes, short["n"].to_numpy(), range(SHORT + 1))
    tree.weigh(below.sort_values("node")["coded"].to_numpy(dtype=float))
    start = np.stack(tree.mix()).reshape(3, 8, -1)

    def score(table: pa.Table) -> pa.Table:
        own = -1 - table["value"].to_numpy()
        tree = Tree(own, table["n"].to_numpy(), deep)
        tree.weigh()
        mixed, _, _ = tree.mix(*start[:, :, np.searchsorted(codes, own & mask)].reshape(3, -1))
        return pa.table({"value": table["value"], "n": table["n"], "log": np.log10(mixed).reshape(8, -1).sum(axis=0)})

    return contexts.applyInArrow(score, "value long, n long, log double")


def most_frequent(rated: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Values and logs of at most ``most`` rows of (value, n, log), all above some count, the most frequent ones first.

    The count is found from the sizes of a few hundred classes of counts, so no task or driver sorts the table.
    """
    rated = rated.where("n > 0").withColumn("class", F.floor(F.log2("n") * 4))
    sizes = sorted(((r["class"], r["count"]) for r in rated.groupBy("class").count().collect()), reverse=True)
    fitting = int(np.searchsorted(np.cumsum([size for _, size in sizes]), most, "right"))
    if not fitting:
        return np.zeros(0, np.int64), np.zeros(0)
    top = rated.where(F.col("class") >= sizes[fitting - 1][0]).select("value", "n", "log").toArrow()
    value, n, log = (top[c].to_numpy() for c in ("value", "n", "log"))
    order = np.lexsort((value, -n))
    return value[order], log[order]


class Lookup:
    """Logs of frequent values by a table of slots; of two values with one slot the more frequent one is found."""

    def __init__(self, values: np.ndarray, logs: np.ndarray):
        self.values, self.logs = np.r_[np.iinfo(np.int64).min, values[::-1]], np.r_[0.0, logs[::-1]]
        self.shift = np.uint64(61 - len(values).bit_length())
        self.slots = np.zeros(1 << 64 - int(self.shift), dtype=np.int32)
        self.slots[self._slot(self.values[1:])] = np.arange(1, len(self.values))

    def _slot(self, values: np.ndarray) -> np.ndarray:
        return values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift

    def __call__(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each value is found, and its log or 0."""
        at = self.slots[self._slot(values)]
        found = self.values[at] == values
        return found, np.where(found, self.logs[at], 0)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its scores under models of all texts for which ``learn`` holds.

    (doc_id, learned, n_tokens, n_known, train_tokens, base_score, score); scores
    are log10 probabilities. A null text counts as empty; repeated rows are scored
    alike; where ``learn`` is null it does not hold.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    counted = materialize(
        docs.select("text", "learned").mapInArrow(_count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")), "counts"
    )
    words = counted.where("value >= 0 and n > 0")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rated = materialize(
        words.select("value", "n", F.log10(F.col("n") + 1).alias("log")).unionByName(byte_model(counted.where("value < 0"))), "model"
    )
    frequent = []
    for kind, most in zip(("value >= 0", "value < 0"), FREQUENT):
        frequent.append(most_frequent(rated.where(kind), most))

    def run(batches):
        word_logs, byte_logs = (Lookup(*f) for f in frequent)
        for batch in batches:
            for at, data, starts in joined(batch.column(1)):
                size, score = len(starts), np.zeros(len(starts))
                values, owner = tokens(data, starts)
                found, logs = word_logs(values)
                n, hits, base = (np.bincount(owner, w, size) for w in (None, found, logs))
                others, owners = [values[~found]], [owner[~found]]
                for offset, values, between in sequences(data, starts):
                    found, logs = byte_logs(values)
                    found[between], logs[between] = True, 0
                    texts = slice(np.searchsorted(starts, offset, "right") - 1, np.searchsorted(starts, offset + len(values)))
                    score[texts] += np.add.reduceat(logs, np.maximum(starts[texts] - offset, 0))
                    others.append(values[~found])
                    owners.append(np.searchsorted(starts, np.flatnonzero(~found) + offset, "right") - 1)
                others, owners = np.concatenate(others), np.concatenate(owners)
                rest = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(np.sort(owners), np.arange(size + 1)), pa.int32()), pa.array(others[np.argsort(owners, kind="stable")])
                )
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(at, size) for c in (batch.column(0), batch.column(2))), pa.array(n), pa.array(hits.astype(np.int64)), pa.array(base), pa.array(score), rest],
                    ["doc_id", "learned", "n_tokens", "hits", "base", "score", "rest"],
                )

    scored = materialize(
        docs.mapInArrow(run, "doc_id long, learned boolean, n_tokens long, hits long, base double, score double, rest array<long>")
        .withColumn("row", F.monotonically_increasing_id()),
        "scored",
    )
    word = F.col("value") >= 0
    others = scored.select("row", F.explode("rest").alias("value")).join(rated, "value").groupBy("row").agg(
        F.count_if(word).alias("more"), F.sum(F.when(word, F.col("log"))).alias("more_base"), F.sum(F.when(~word, F.col("log"))).alias("more_score")
    )
    zero = F.lit(0.0)
    return scored.join(others, "row", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("hits") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero) - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under models of six sevenths of them; the others show how well that carries over."""
    docs = load(spark, data_dir, "documents")
    scored = score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
