"""Which documents a classifier may learn from, all of them or a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _usable(labels: DataFrame, label: str) -> DataFrame:
    return (
        labels.where(~held_out()).where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).alias("label"))
    )


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", "text", lang.alias("lang"))


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label, text, lang) of every labelled document that may be learnt from."""
    return _texts(docs).where(~held_out()).join(_usable(labels, label).hint("merge"), "doc_id")


def sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, label, text, lang) of up to ``rows`` labelled documents in a fixed random order of ids."""
    chosen = _usable(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return _texts(docs).join(F.broadcast(chosen), "doc_id")
