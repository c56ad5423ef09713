"""Finding benchmark passages in documents, by winnowing.

A passage is a window of ``window`` consecutive words of a benchmark item (a
shorter item is one window of its own length). Of the ``gram``-word sequences
in a window, the one with the smallest hash is its fingerprint. Equal windows
have equal fingerprints wherever they occur, so every shared passage is found,
while neighbouring windows mostly share one, so a document gives one row for
every few words. Documents' fingerprints are joined with those of the
benchmark; around the hits, whole windows are then compared. Everything is
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.sources.tables import load
from termweave.storage import materialize

#: What lies between words, once A-Z is in lower case: all ASCII characters but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), BETWEEN), "")


def _hashed_words(table: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the hashes ``h`` of the words of ``text``."""
    return table.select(*keep, F.transform(_words("text"), lambda w: F.xxhash64(w)).alias("h"))


def _places(column: str, length: int) -> Column:
    """Where ``length`` consecutive elements of an array can start, from 0."""
    last = F.size(column) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _hash_at(i: Column, length: int) -> Column:
    return F.xxhash64(*[F.get("h", i + k) for k in range(length)])


def _fingerprints(hashed: DataFrame, length: int, gram: int) -> DataFrame:
    """Add ``f<length>``: the fingerprint of every window of ``length`` words, in order."""
    grams, found, gram = f"g{length}", f"f{length}", min(gram, length)
    # A column for each step: within one expression, inner arrays would be built anew for every element.
    hashed = hashed.withColumn(grams, F.transform(_places("h", gram), lambda i: _hash_at(i, gram)))
    if gram == length:
        return hashed.withColumnRenamed(grams, found)
    least = lambda i: F.least(*[F.get(grams, i + k) for k in range(length - gram + 1)])
    return hashed.withColumn(found, F.transform(_places("h", length), least)).drop(grams)


def _fingerprint_runs(hashed: DataFrame, lengths: list[int], gram: int) -> DataFrame:
    """(key, length, fingerprint, first, count): runs of consecutive windows with the same fingerprint."""
    parts = []
    for length in lengths:
        found, starts = f"f{length}", f"s{length}"
        hashed = _fingerprints(hashed, length, gram)
        changes = lambda i: (i == 0) | (F.get(found, i) != F.get(found, i - 1))
        hashed = hashed.withColumn(starts, F.filter(_places("h", length), changes))
        parts.append(F.transform(starts, lambda s, i: F.struct(
            F.lit(length).alias("length"), F.get(found, s).alias("fingerprint"), s.alias("first"),
            (F.coalesce(F.get(starts, i + 1), F.size(found)) - s).alias("count"),
        )))
    return hashed.select("key", F.inline(F.concat(*parts)))


def _item_windows(items: DataFrame, window: int, gram: int) -> tuple[DataFrame, list[int]]:
    """(length, fingerprint, passage, item) of the benchmark's windows, and their lengths (``window`` of them at most)."""
    hashed = materialize(_hashed_words(items, "item").where(F.size("h") > 0), "items")
    length = F.least(F.size("h"), F.lit(window))
    lengths = sorted(r[0] for r in hashed.select(length).distinct().collect())
    tables = []
    for n in lengths:
        of_length = _fingerprints(hashed.where(length == n), n, gram)
        windows = F.transform(_places("h", n), lambda i: F.struct(F.get(f"f{n}", i).alias("fingerprint"), _hash_at(i, n).alias("passage")))
        tables.append(of_length.select("item", F.lit(n).alias("length"), F.inline(windows)))
    found = tables[0] if tables else items.select("item", *[F.lit(0).alias(c) for c in ("length", "fingerprint", "passage")]).limit(0)
    for table in tables[1:]:
        found = found.unionByName(table)
    return materialize(found.distinct(), "item-windows"), lengths


def _covered(spans: Column) -> Column:
    """How many places the (first, end) spans cover together."""
    step = lambda done, span: F.struct(
        (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["first"], done["end"]))).alias("n"),
        F.greatest(done["end"], span["end"]).alias("end"),
    )
    return F.aggregate(F.sort_array(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda done: done["n"])


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
) -> DataFrame:
    """(id, n_words, n_hit, items) for every row of ``docs``: its words, those inside benchmark passages, and whose.

    ``benchmark`` has ``item_col`` and ``text``; ``items`` are the distinct ids as sorted strings. Null
    texts have no words, a null item id is ''. Rows of ``docs`` that share an id but not the text are
    judged apart. Other columns are not read. An item shorter than ``window`` words counts where it
    occurs whole, so very short items hit many documents.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col("text"))
    windows, lengths = _item_windows(items, window, gram)
    keyed = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("key"), F.col(text_col).alias("text"))
    rows = keyed.select("key", F.coalesce(F.size(_words("text")), F.lit(0)).cast("long").alias("n_words"))
    no_items = F.array().cast("array<string>")
    if not lengths:
        return rows.select(F.col("key.id").alias(id_col), "n_words", F.lit(0).cast("long").alias("n_hit"), no_items.alias("items"))

    runs = _fingerprint_runs(_hashed_words(keyed, "key"), lengths, gram)
    shared = runs.join(windows, ["length", "fingerprint"], "left_semi")
    # Stored first: its size then tells whether the texts have to be shuffled for the next join.
    around = materialize(shared.groupBy("key").agg(F.collect_list(F.struct("length", "first", "count")).alias("runs")), "shared")
    hashed = _hashed_words(keyed.join(around, "key"), "key", "runs")

    def passages(length: int) -> Column:
        """The windows of ``length`` words in the runs, to compare as a whole."""
        places = F.flatten(F.transform(
            F.filter("runs", lambda r: r["length"] == length), lambda r: F.sequence(r["first"], r["first"] + r["count"] - 1)
        ))
        return F.transform(places, lambda i: F.struct(F.lit(length).alias("length"), i.alias("first"), _hash_at(i, length).alias("passage")))

    compared = hashed.select("key", F.inline(F.concat(*map(passages, lengths))))
    hits = materialize(compared.join(windows, ["length", "passage"], "left_semi"), "hits")
    spans = hits.groupBy("key").agg(F.collect_set(F.struct("first", (F.col("first") + F.col("length")).alias("end"))).alias("spans"))
    of_items = hits.select("key", "length", "passage").distinct().join(windows, ["length", "passage"]).groupBy("key").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    return rows.join(spans.select("key", _covered(F.col("spans")).alias("n_hit")).join(of_items, "key"), "key", "left").select(
        F.col("key.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", no_items).alias("items"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words inside passages of the benchmark, and a digest of the items that they come from."""
    hits = benchmark_hits(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
