"""Mixing sources to target weights, in blocks of words.

Each source's documents form one stream of words, cut into blocks of fixed
length. The mix has as many slots for a source as its target needs, and every
slot is dealt to one of the output shards at random, so a shard's counts per
source are a multinomial draw under fixed totals. A source's slots run through
a pseudorandom permutation of its blocks, again and again: no block is taken a
second time before all were taken once. Blocks then meet their slots by index.

Everything is SQL functions; positions in a stream come from sums over hashed
buckets of documents and then within them, so no source is ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.words import WORD
from termweave.sources.tables import load
from termweave.storage import materialize

#: Documents per bucket of a stream, about; and slots made from one row.
BUCKET, CHUNK = 4096, 4096
#: Multipliers of the index permutations; one is coprime to a block count unless it divides it.
PRIMES = (999_999_937, 999_999_929, 999_999_893)


def source_targets(
    totals: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``totals`` (source, source_size) with the words the mix is to take from each, ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words by weight. A target stops at ``most`` times its
    source's size; the others share the excess by weight. In order of the level
    at which they fill up, the sources before the final level are full.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_level = Window.orderBy("level", F.asc_nulls_last("source"))
    up_to_here = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weighed = totals.withColumn(
        "weight", F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(by_name) - 1) % len(weights)]
    ).withColumn("level", most * F.col("source_size") / F.col("weight"))
    room = F.sum(most * F.col("source_size")).over(up_to_here) - most * F.col("source_size")
    tried = weighed.withColumn(
        "common", (share * F.sum("source_size").over(everything) - room) / F.sum("weight").over(from_here)
    )
    final = F.min(F.when(F.col("common") <= F.col("level"), F.struct("level", "common"))).over(everything)["common"]
    return tried.withColumn("final", final).select(
        "source", "source_size", F.least(F.col("weight") * F.col("final"), most * F.col("source_size")).alias("target")
    )


def join_alike(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on ``keys``, null matching null: fields of equal structs may be null."""
    right = right.select(F.struct(*keys).alias("alike"), *[c for c in right.columns if c not in keys])
    return left.withColumn("alike", F.struct(*keys)).join(right, "alike", how).drop("alike")


def _permuted(index: Column, blocks: Column, source: Column) -> Column:
    """A pseudorandom permutation of 0 … blocks-1, another for each source. Products are decimals, which hold any count of blocks."""
    multiplier = F.coalesce(*[F.when(blocks % p != 0, F.lit(p)) for p in PRIMES])
    product = index.cast("decimal(19,0)") * (multiplier % blocks).cast("decimal(10,0)")
    return ((product + F.pmod(F.xxhash64(source), blocks)) % blocks).cast("long")


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
    block: int = 128, shards: int = 64, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """(placed, taken): every document's place in its source's stream, and the pieces the mix takes.

    ``placed``: doc_id, copy, source, size, start, source_size, target. ``copy`` numbers
    the rows that share an id, by size. ``taken``: doc_id, copy, source, size, first (word
    in the document), words, turn (0 for the first time a block is taken) and shard.
    Documents without words are in no piece. The same input gives the same mix.
    """
    sizes = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("bucket", F.xxhash64("doc_id")),
        "sizes",
    )
    buckets = sizes.count() // BUCKET + 1
    sizes = sizes.withColumn("bucket", F.pmod("bucket", F.lit(buckets)))
    totals = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    in_source = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    in_bucket = Window.partitionBy("source", "bucket").orderBy("doc_id", "size")
    earlier = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.withColumn("base", F.coalesce(F.sum("words").over(in_source), F.lit(0)))
    blocks = F.greatest(F.ceil(F.col("source_size") / block), F.lit(1))
    sources = materialize(
        source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
        .withColumn("blocks", blocks)
        .withColumn("slots", F.when(F.col("source_size") > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0).cast("long")),
        "sources",
    )
    ordered = sizes.select(
        "*", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("inner"),
        F.row_number().over(Window.partitionBy("source", "bucket", "doc_id").orderBy("size")).alias("copy"),
    )
    placed = materialize(
        join_alike(ordered, bases.select("source", "bucket", "base"), "source", "bucket")
        .select("doc_id", "copy", "source", "size", (F.col("base") + F.col("inner")).alias("start")),
        "placed",
    )
    placed = join_alike(placed, F.broadcast(sources), "source")  # a row for each source

    chunks = sources.where("slots > 0").select(
        "source", "blocks", "slots", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(CHUNK).cast("long"))).alias("from")
    ).repartition("source", "from")
    last = F.least(F.col("from") + CHUNK, F.col("slots")) - 1
    slots = chunks.select("source", "blocks", F.explode(F.sequence("from", last)).alias("slot")).select(
        "source", _permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("source")).alias("block"),
        F.floor(F.col("slot") / F.col("blocks")).alias("turn"),
        F.pmod(F.xxhash64("slot", "source", F.lit("shard")), F.lit(shards)).alias("shard"),
    )
    end = F.col("start") + F.col("size")
    # The planner takes the slots for as small as the source table they are made from, and would broadcast them.
    pieces = placed.where("size > 0").select(
        "doc_id", "copy", "source", "size", "start",
        F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))).alias("block"),
    )
    first = F.greatest(F.col("start"), F.col("block") * block)
    taken = join_alike(pieces, slots.hint("merge"), "source", "block").select(
        "doc_id", "copy", "source", "size", (first - F.col("start")).alias("first"),
        (F.least(end, (F.col("block") + 1) * block) - first).alias("words"), "turn", "shard",
    )
    return placed.select("doc_id", "copy", "source", "size", "start", "source_size", "target"), taken


def mixed_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The mix as rows of ``docs``: a document comes once for each turn in which blocks of it were taken.

    A row's text is whole if all of it was taken in that turn, and else the
    words taken, joined by spaces. Other columns are repeated as they are.
    """
    _, taken = mix(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    turns = taken.groupBy("doc_id", "copy", "source", "size", "turn").agg(
        F.sum("words").alias("words"), F.sort_array(F.collect_list(F.struct("first", "words"))).alias("parts")
    ).groupBy("doc_id", "copy", "source", "size").agg(F.collect_list(F.struct("words", "parts")).alias("turns"))
    picked = turns.select(F.struct("doc_id", "source", "copy").alias("mix_key"), F.col("size").alias("mix_size"), "turns")
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0))
    key = Window.partitionBy(F.col(id_col), F.col(source_col))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.struct(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.row_number().over(key.orderBy(size)).alias("copy")).alias("mix_key"),
    )
    joined = rows.join(picked, "mix_key").select("row", "mix_size", F.explode("turns").alias("turn"))
    words = F.regexp_extract_all(F.col("row")[text_col], F.lit(WORD), F.lit(0))
    some = F.array_join(F.flatten(F.transform("turn.parts", lambda p: F.slice(words, (p["first"] + 1).cast("int"), p["words"].cast("int")))), " ")
    text = F.when(F.col("turn.words") == F.col("mix_size"), F.col("row")[text_col]).otherwise(some)
    return joined.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def words_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target.

    ``shards`` lists the output shards that these words go to, as (shard, words); null if none are taken.
    """
    placed, taken = mix(load(spark, data_dir, "documents"))
    keys = ["doc_id", "copy", "source"]
    of_doc = taken.groupBy(*keys, "shard").agg(F.sum("words").alias("words")).groupBy(*keys).agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("shard", "words"))).alias("shards")
    )
    return join_alike(placed, of_doc, *keys, how="left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "shards"
    )
