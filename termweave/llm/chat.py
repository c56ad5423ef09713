"""Chat conversations as training text, with typed content parts and a loss mask.

A turn becomes ``<|start|>role<|text|>content<|end|>``. Content parts are
flattened in order: texts are escaped so that no control string survives in
them, and every image, audio or document part leaves a placeholder naming its
turn and position, while its reference and the tokens it will take are listed
beside the text. Everything is SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A content part; the sizes matter for the kinds that have them.
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
#: Where a control string of this or other common templates starts.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Break up control strings with a backslash; ``unescape`` gives the text back."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expanded_tokens(part: Column, patch: int = 28, per_second: int = 25, per_page: int = 256) -> Column:
    """Tokens that an attachment takes in the model: image patches, audio frames or document pages."""
    size = lambda name: F.coalesce(part[name], F.lit(0))
    return (
        F.when(part["type"] == "image", F.ceil(size("width") / patch) * F.ceil(size("height") / patch))
        .when(part["type"] == "audio", F.ceil(size("seconds") * per_second))
        .otherwise(size("pages") * per_page)
    ).cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, segments, attachments) from rows conv_id, turn, role and parts (array of ``PART``).

    ``segments`` are (text, loss) in order; joined they are the formatted
    conversation, and ``loss`` marks what an assistant wrote. ``attachments``
    are (turn, part, type, ref, tokens). Null roles, parts and texts count as
    empty; turns with the same number are ordered by role and content; other
    columns are not read. A conversation is one row, so it must fit a task.
    """
    is_text = lambda p: F.coalesce(p["type"], F.lit("text")) == "text"
    parts = F.coalesce("parts", F.expr(f"cast(array() as array<{PART}>)"))
    placeholder = lambda p, i: F.concat(F.lit("<|"), escape(p["type"]), F.lit(" "), F.coalesce(F.col("turn").cast("string"), F.lit("")), F.lit("."), i.cast("string"), F.lit("|>"))
    # Neighbouring texts are escaped as one, so that no control string can hide in two of them.
    pieces = F.transform(parts, lambda p, i: F.struct(
        is_text(p).alias("is_text"), F.when(is_text(p), F.coalesce(p["text"], F.lit(""))).otherwise(placeholder(p, i)).alias("value")
    ))
    content = F.aggregate(
        pieces, F.struct(F.lit("").alias("done"), F.lit("").alias("open")),
        lambda a, p: F.struct(
            F.when(p["is_text"], a["done"]).otherwise(F.concat(a["done"], escape(a["open"]), p["value"])).alias("done"),
            F.when(p["is_text"], F.concat(a["open"], p["value"])).otherwise(F.lit("")).alias("open"),
        ),
        lambda a: F.concat(a["done"], escape(a["open"])),
    )
    found = F.filter(F.transform(parts, lambda p, i: F.struct(
        F.col("turn").alias("turn"), i.alias("part"), p["type"].alias("type"), p["ref"].alias("ref"), expanded_tokens(p).alias("tokens")
    )), lambda a: ~F.coalesce(a["type"] == "text", F.lit(True)))
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"), found.alias("found")).alias("turn"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit("<|start|>"), escape(t["role"]), F.lit("<|text|>")), F.lit(False)),
        segment(t["content"], t["role"] == "assistant"),
        segment(F.lit("<|end|>"), F.lit(False)),
    )))
    return ordered.select("conv_id", segments.alias("segments"), F.flatten(F.transform("turns", lambda t: t["found"])).alias("attachments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold: their turns, and the text under the loss mask."""
    whole = formatted.select(
        "conv_id", F.array_join("segments.text", "").alias("text"),
        unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], "")).alias("loss"),
    )
    turn = F.lit(r"(?s)<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>")
    split = whole.withColumn("roles", F.regexp_extract_all("text", turn, F.lit(1))).withColumn("texts", F.regexp_extract_all("text", turn, F.lit(2)))
    lines = F.array_join(F.zip_with("roles", "texts", lambda r, t: F.concat(unescape(r), F.lit("\n"), unescape(t), F.lit("\n"))), "")
    return split.select(
        "conv_id", F.size("roles").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def formatted_texts(conversations: DataFrame) -> DataFrame:
    """Format conversations whose turns are plain texts (conv_id, turn, role, text), and read them back."""
    part = F.struct(F.lit("text"), "text", *[F.lit(None)] * 5).cast(PART)
    return read_back(format_conversations(conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))))
