"""Stage text files of the original tool chain: parse them into typed rows, write them back.

Line forms (``\\t`` is a tab):

* ``counts``: ``id\\tn`` for a page total, ``id-term\\tn`` per term;
* ``tf`` and ``tfidf``: ``id-term\\tdouble``; the id is everything before the
  key's **last** ``-``, since ids may contain ``-``;
* ``df``: ``term\\tint``, with the corpus size on the line ``0pages\\tN``;
* ``labels``: ``id\\tterm``, three lines per id in rank order, ``''`` padding,
  sometimes a space instead of the tab;
* offsets: ``id>ID:OFFSET LENGTH``, both numbers four times the byte value.

Doubles are written in Java's notation (``5.0E-4``), which is what Spark's
double-to-string cast produces. Parsers never raise on a bad line: they mark it
rejected so the caller can keep it apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STAGE_KINDS = ("tf", "df", "tfidf", "labels")
PART_FILE = "part-r-00000"
# A decimal or exponent number, as Java prints doubles.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = r"^[+-]?[0-9]+$"
CORPUS_SIZE_KEY = "0pages"


def stage_kind(path: Column | str = "path") -> Column:
    """'tf', 'df', 'tfidf' or 'labels' from a path ending '<kind>/part-r-00000', else null."""
    path = F.col(path) if isinstance(path, str) else path
    kind = F.regexp_extract(path, "(?:^|/)(" + "|".join(STAGE_KINDS) + ")/" + PART_FILE + "$", 1)
    return F.when(kind != "", kind)


def shard_of(path: Column | str = "path") -> Column:
    """The build shard a stage file belongs to: the path up to and including 'index/shard-NN/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"^(.*index/shard-[^/]+/)", 1)


def _one_tab_parts(line: Column) -> tuple[Column, Column, Column]:
    parts = F.split(line, "\t", -1)
    return F.size(parts) == 2, F.get(parts, 0), F.get(parts, 1)


def parse_scored_line(line: Column | str = "line") -> Column:
    """Struct (ok, doc_id, term, value) of an 'id-term TAB number' line."""
    line = F.col(line) if isinstance(line, str) else line
    one_tab, key, val = _one_tab_parts(line)
    cut = F.length(key) - F.length(F.substring_index(key, "-", -1))
    doc_id = F.substring(key, 1, cut - 1)
    term = F.substring_index(key, "-", -1)
    ok = (
        one_tab & (F.instr(key, "-") > 0) & (F.length(doc_id) > 0) & (F.length(term) > 0)
        & val.rlike(NUMBER)
    )
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(ok, doc_id).alias("doc_id"),
        F.when(ok, term).alias("term"),
        F.when(ok, val.try_cast("double")).alias("value"),
    )


def parse_df_line(line: Column | str = "line") -> Column:
    """Struct (ok, term, value) of a 'term TAB integer' line; '0pages' is kept as a term."""
    line = F.col(line) if isinstance(line, str) else line
    one_tab, term, val = _one_tab_parts(line)
    number = val.try_cast("bigint")
    ok = one_tab & (F.length(term) > 0) & val.rlike(INTEGER) & number.isNotNull()
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(ok, term).alias("term"),
        F.when(ok, number).alias("value"),
    )


def parse_label_line(line: Column | str = "line") -> Column:
    """Struct (ok, doc_id, term): split at the first tab, or at the first space when there is none."""
    line = F.col(line) if isinstance(line, str) else line
    tab, space = F.instr(line, "\t"), F.instr(line, " ")
    cut = F.when(tab > 0, tab).when(space > 0, space)
    ok = cut.isNotNull()
    return F.struct(
        ok.alias("ok"),
        F.when(ok, F.substring(line, 1, cut - 1)).alias("doc_id"),
        F.when(ok, F.substring(line, cut + 1, F.length(line))).alias("term"),
    )


OFFSET_LINE = r"^id>(.+):([0-9]+) ([0-9]+)$"


def parse_offset_line(line: Column | str = "line") -> Column:
    """Struct (ok, doc_id, byte_offset, byte_length) of an 'id>ID:OFFSET LENGTH' line (numbers / 4)."""
    line = F.col(line) if isinstance(line, str) else line
    doc_id = F.regexp_extract(line, OFFSET_LINE, 1)
    off = F.regexp_extract(line, OFFSET_LINE, 2).try_cast("bigint")
    length = F.regexp_extract(line, OFFSET_LINE, 3).try_cast("bigint")
    ok = (
        line.rlike(OFFSET_LINE) & (F.length(doc_id) > 0) & off.isNotNull() & length.isNotNull()
        & (off % 4 == 0) & (length % 4 == 0)
    )
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, doc_id).alias("doc_id"),
        F.when(ok, off / 4).cast("bigint").alias("byte_offset"),
        F.when(ok, length / 4).cast("bigint").alias("byte_length"),
    )


def read_stage(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, rejected lines) of the tf, df, tfidf and labels files among ``lines``.

    ``lines`` has (path, line_no, line). Parsed rows carry (path, line_no, kind,
    doc_id, term, value, rank); label ranks count 1, 2, 3 … by line_no within
    (path, doc_id).
    """
    kinds = lines.withColumn("kind", stage_kind()).where(F.col("kind").isNotNull())
    scored = parse_scored_line()
    dfl = parse_df_line()
    lab = parse_label_line()
    parsed = kinds.select(
        "path", "line_no", "line", "kind",
        F.when(F.col("kind").isin("tf", "tfidf"), scored.ok)
        .when(F.col("kind") == "df", dfl.ok)
        .otherwise(lab.ok).alias("ok"),
        F.when(F.col("kind").isin("tf", "tfidf"), scored.doc_id)
        .when(F.col("kind") == "labels", lab.doc_id).alias("doc_id"),
        F.when(F.col("kind").isin("tf", "tfidf"), scored.term)
        .when(F.col("kind") == "df", dfl.term)
        .otherwise(lab.term).alias("term"),
        F.when(F.col("kind").isin("tf", "tfidf"), scored.value)
        .when(F.col("kind") == "df", dfl.value.cast("double")).alias("value"),
    )
    good = parsed.where("ok")
    columns = ["path", "line_no", "kind", "doc_id", "term", "value"]
    by_page = Window.partitionBy("path", "doc_id").orderBy("line_no")
    labels = good.where(F.col("kind") == "labels").select(*columns, F.row_number().over(by_page).cast("int").alias("rank"))
    # only label lines are ranked; the others are never shuffled
    rows = good.where(F.col("kind") != "labels").select(*columns, F.lit(None).cast("int").alias("rank")).unionByName(labels)
    rejected = parsed.where(~F.col("ok")).select("path", "line_no", "line", "kind")
    return rows, rejected


def stage_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(path, line_no, line) of a folder written by ``write_stage``, its part files read in name order as one.

    Lines are numbered by their place in an input split plus the lines of
    earlier splits, so only one small row per split is sorted.
    """
    rows = spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("part"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"),
    )
    earlier = Window.orderBy("part", "start").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy("part", "start").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    splits = splits.select("part", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(splits, ["part", "start"]).select(
        F.lit(f"{folder.rstrip('/')}/{PART_FILE}").alias("path"), (F.col("row") + F.col("shift") + 1).alias("line_no"), "line"
    )


def load_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of a tf, df, tfidf or labels folder, label ranks included (see ``read_stage``)."""
    return read_stage(stage_lines(spark, folder))[0]


def read_offsets(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one locator per (shard, doc_id) from its last parsed line, rejected lines) of IdOffset files."""
    files = lines.where(F.col("path").endswith("/IdOffset")).withColumn(
        "p", parse_offset_line()
    )
    good = files.where("p.ok").select(
        F.expr("substring(path, 1, length(path) - length('IdOffset'))").alias("shard"),
        "line_no", "p.doc_id", "p.byte_offset", "p.byte_length",
    )
    latest = good.groupBy("shard", "doc_id").agg(
        F.max_by(F.struct("byte_offset", "byte_length"), "line_no").alias("loc")
    ).select("shard", "doc_id", "loc.byte_offset", "loc.byte_length")
    rejected = files.where(~F.col("p.ok")).select("path", "line_no", "line")
    return latest, rejected


# --- writing -----------------------------------------------------------------

def _number(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def counts_lines(word_counts: DataFrame) -> DataFrame:
    """(key, line) of a counts file from (doc_id, term, n); page totals have a null term."""
    key = F.when(
        F.col("term").isNull(), F.col("doc_id").cast("string")
    ).otherwise(F.concat_ws("-", F.col("doc_id").cast("string"), "term"))
    return word_counts.select(key.alias("key"), _number("n").alias("value"))


def scored_lines(scores: DataFrame, value: str) -> DataFrame:
    """(key, value) of a tf or tfidf file from (doc_id, term, value)."""
    return scores.select(
        F.concat_ws("-", F.col("doc_id").cast("string"), "term").alias("key"),
        _number(value).alias("value"), "term", F.col("doc_id").cast("string").alias("id"),
    )


def df_lines(df: DataFrame, n_docs: DataFrame) -> DataFrame:
    """(key, value) of a df file: every term with its df, plus '0pages' with N."""
    n = n_docs.select(F.lit(CORPUS_SIZE_KEY).alias("key"), _number("n_docs").alias("value"))
    return df.select(F.col("term").alias("key"), _number("df").alias("value")).unionByName(n)


def label_lines(slots: DataFrame) -> DataFrame:
    """(key, value, rank) of a labels file from (doc_id, rank, term)."""
    return slots.select(
        F.col("doc_id").cast("string").alias("key"), F.col("term").alias("value"), "rank"
    )


def write_lines(lines: DataFrame, path: str, order: list) -> None:
    """Write 'key TAB value' lines sorted by ``order`` across part files; refuse an existing folder.

    A global sort range-partitions the lines, so reading the part files in
    name order gives the file order.
    """
    (
        lines.orderBy(*order)
        .select(F.concat_ws("\t", "key", "value").alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_stage(lines: DataFrame, path: str, kind: str) -> None:
    """Write one stage folder in the order its kind prescribes."""
    order = {
        "counts": ["key"],
        "tf": ["key"],
        "df": [F.col("key") != F.lit(CORPUS_SIZE_KEY), "key"],
        "tfidf": ["term", "id"],
        "labels": ["key", "rank"],
    }[kind]
    write_lines(lines, path, order)


def write_file_stages(lines: DataFrame, path: str, order: list) -> None:
    """Write the lines (dump, key, value) of many dump files, each file's in a folder ``dump=<path>``; refuse an existing folder.

    Lines with the same key lie in one part file, in the given order.
    """
    (
        lines.repartitionByRange("dump", "key").sortWithinPartitions("dump", *order)
        .select("dump", F.concat_ws("\t", "key", "value").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("dump")
        .text(path)
    )


def load_file_stages(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Typed rows of the lines that ``write_file_stages`` wrote: dump and the fields of a tf, df, tfidf or labels line."""
    lines = spark.read.schema("value string, dump string").text(path)
    if kind != "labels":
        parsed = parse_df_line("value") if kind == "df" else parse_scored_line("value")
        return lines.select("dump", parsed.alias("p")).where("p.ok").select("dump", "p.*").drop("ok")
    placed = lines.select(
        "dump", parse_label_line("value").alias("p"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("row")
    )
    in_order = Window.partitionBy("dump", "doc_id").orderBy("start", "row")
    return placed.where("p.ok").select("dump", "p.doc_id", "p.term", "start", "row").select(
        "dump", "doc_id", F.row_number().over(in_order).cast("int").alias("rank"), "term"
    )


def offset_lines(locations: DataFrame) -> DataFrame:
    """(path, byte_offset, value) offset lines 'id>ID:OFFSET LENGTH' with both numbers times 4."""
    return locations.select(
        "path", "byte_offset",
        F.format_string(
            "id>%s:%d %d", F.col("doc_id"), F.col("byte_offset") * 4, F.col("byte_length") * 4
        ).alias("value"),
    )


def write_offsets(locations: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one 'id>ID:OFFSET LENGTH' line per located text, in file order; by default refuse an existing folder.

    Each dump file gets its own folder ``dump=<path>``, so that an offset can be
    traced to its file.
    """
    (
        offset_lines(locations)
        .withColumnRenamed("path", "dump")
        .orderBy("dump", "byte_offset")
        .select("dump", "value")
        .write.mode(mode)
        .partitionBy("dump")
        .text(path)
    )


def load_offsets(spark: SparkSession, path: str) -> DataFrame:
    """(path, byte_offset, doc_id, byte_length) of the lines that ``write_offsets`` wrote under ``path``."""
    lines = spark.read.schema("value string, dump string").text(path)
    return lines.select(F.col("dump").alias("path"), parse_offset_line("value").alias("p")).where("p.ok").select(
        "path", "p.byte_offset", "p.doc_id", "p.byte_length"
    )


def export_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write one folder per page id (``doc_id=<id>``) holding 'id TAB text'; return the rejected ids.

    ``pages`` has one row per doc_id. Ids containing a tab or line break
    cannot be written as a line and are returned instead. Rows are
    hash-partitioned by id first, so each task opens one writer per id it owns.
    The work is in the number of folders, not in bytes, so it is dealt to all
    cores, and tasks put their folders in place themselves: left to the end of
    the job, they would be moved one by one.
    """
    tasks = 4 * pages.sparkSession.sparkContext.defaultParallelism
    bad_id = F.col("doc_id").rlike("[\t\r\n]")
    (
        pages.where(~bad_id)
        .repartition(tasks, "doc_id")
        .select("doc_id", F.concat_ws("\t", "doc_id", "text").alias("value"))
        .write.mode("errorifexists")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy("doc_id")
        .text(path)
    )
    return pages.where(bad_id)
