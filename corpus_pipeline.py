"""From raw documents to packed training windows.

Toxic documents go, one document of each group of near copies stays, passages
that repeat across documents are cut, sources are mixed to their target
weights, and the result is packed into token windows. Every stage is written
as Parquet and read again before the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm import mixing, packing, simhash, substrings, toxicity
from termweave.sources.tables import load
from termweave.storage import materialize


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.clean_documents(docs, load(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.without_near_copies(docs, shingle=4, radius=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that consist of repeats only stay, with an empty text."""
    cut = substrings.cut_repeats(docs)
    return _recounted(cut.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _recounted(mixing.mixed_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, path, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``: token pieces with their window and offset."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
