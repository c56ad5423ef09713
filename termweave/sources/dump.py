"""Cut XML dump files, stored as ordered blocks, into ``<page>`` records.

A dump file arrives as rows ``(path, block_no, data)``: concatenating ``data``
in ``block_no`` order per path gives the file. Blocks cut anywhere, inside
tags and words, and one file can be very large, so no file is ever assembled
in one task:

1. Every block is split locally before each ``<page>`` / ``</page>`` tag.
   Records whose two tags lie inside the block are emitted right there,
   without any shuffle. This is the bulk of the data.
2. Each block also yields a small summary: character and byte length, its
   first and last tag, its first and last few characters. Tags cut by a block
   boundary are found from the neighbours' edge characters.
3. Prefix sums of block lengths (file offsets) and "next block with a tag"
   are computed on the summaries with a two-level scan: windows over groups of
   ``SUPERBLOCK`` consecutive blocks, then over the per-group totals, so no
   window holds a whole large file.
4. A record that crosses blocks starts at the last tag of one block when that
   tag is ``<page>`` and the next tag in the file is ``</page>``. Only the edge
   fragments of blocks (and whole blocks inside long records) are shuffled to
   stitch such records together, each group being one record.

Blocks other than a file's last must hold at least as many characters as the
longest tag minus one (six for ``</page>``), so a tag spans at most two blocks;
the scan fails on smaller ones.
Other record tags can be given (``Tags``), e.g. ``<doc>`` / ``</doc>``.

A record is a span from a literal ``<page>`` to the first following
``</page>`` with no other ``<page>`` inside. Bytes between records, unclosed
pages and a page cut off at the end of a file give no record. Offsets count
UTF-8 bytes of the file, a byte-order mark and CR bytes included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.storage import cut_lineage

START_TAG = "<page>"
END_TAG = "</page>"
START, END = 1, 2
# Consecutive blocks per group in the two-level scans.
SUPERBLOCK = 1024


def _c(name: str) -> Column:
    return F.col(name)


class Tags:
    """The literal start and end tag of a record.

    Tags match case-sensitively and as written (``<page x="1">`` is no
    ``<page>``). They must differ and neither may begin the other. ``edge`` is
    the longest tag length minus one: the most characters of a tag that one
    block can hold when the tag runs into the next block.
    """

    def __init__(self, start: str = START_TAG, end: str = END_TAG):
        if not start or not end or start.startswith(end) or end.startswith(start):
            raise ValueError("start and end tags must be non-empty and neither may begin the other")
        self.start, self.end = start, end
        # zero-width split point before every start or end tag (quoted literally)
        self.split = "(?=\\Q" + start + "\\E|\\Q" + end + "\\E)"
        self.edge = max(len(start), len(end)) - 1


PAGE_TAGS = Tags()


def _block_pieces(blocks: DataFrame, tags: Tags) -> DataFrame:
    """Per block: its pieces (split before each tag), their kinds and local char/byte starts."""
    pieces = F.split(_c("data"), tags.split, -1)

    def kind(p: Column) -> Column:
        return (
            F.when(p.startswith(tags.start), F.lit(START))
            .when(p.startswith(tags.end), F.lit(END))
            .otherwise(F.lit(0))
        )

    def starts(lengths: Column) -> Column:
        return F.aggregate(
            lengths,
            F.array(F.lit(0).cast("bigint")),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    return (
        blocks.select("path", "block_no", "data", pieces.alias("pieces"))
        .select(
            "path", "block_no", "data", "pieces",
            F.transform("pieces", kind).alias("kinds"),
            starts(F.transform("pieces", lambda p: F.length(p).cast("bigint"))).alias("cstart"),
            starts(F.transform("pieces", lambda p: F.octet_length(p).cast("bigint"))).alias("bstart"),
        )
    )


def _local_records(pieced: DataFrame, tags: Tags) -> DataFrame:
    """Records whose start and end tag both lie wholly inside one block, with local positions."""
    n = F.size("pieces")
    idx = F.filter(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
        lambda i: (F.get(_c("kinds"), i) == START) & (F.get(_c("kinds"), i + 1) == END),
    )
    found = F.transform(
        idx,
        lambda i: F.struct(
            F.get(_c("cstart"), i).alias("local_char"),
            F.get(_c("bstart"), i).alias("local_byte"),
            F.concat(F.get(_c("pieces"), i), F.lit(tags.end)).alias("record"),
        ),
    )
    return pieced.select("path", "block_no", F.explode(found).alias("r")).select(
        "path", "block_no", "r.local_char", "r.local_byte", "r.record", F.col("block_no").alias("last_block")
    )


def _outer_tags(blocks: DataFrame, tags: Tags) -> DataFrame:
    """Add each block's first and last whole tag, ``first`` and ``last`` (kind, pos), or null.

    Plain string searches find them, so only ``_block_pieces`` splits the text.
    """

    def tag_at(tag: str, kind: int, pos: Column) -> Column:
        return F.when(F.instr("data", tag) > 0, F.struct(pos.cast("bigint").alias("pos"), F.lit(kind).alias("kind")))

    def first(tag: str, kind: int) -> Column:
        return tag_at(tag, kind, F.instr("data", tag) - 1)

    def last(tag: str, kind: int) -> Column:
        return tag_at(tag, kind, F.length("data") - F.length(F.substring_index("data", tag, -1)) - len(tag))

    return blocks.select(
        "path", "block_no", "data",
        F.least(first(tags.start, START), first(tags.end, END)).alias("first"),
        F.greatest(last(tags.start, START), last(tags.end, END)).alias("last"),
    )


def _summaries(blocks: DataFrame, tags: Tags) -> DataFrame:
    """One small row per block: lengths, edges and its first / last in-block tag."""
    data = _c("data")
    without_starts = F.length(F.replace(data, F.lit(tags.start), F.lit("")))
    return _outer_tags(blocks, tags).select(
        "path", "block_no",
        F.length(data).cast("bigint").alias("n_chars"),
        F.octet_length(data).cast("bigint").alias("n_bytes"),
        F.substring(data, 1, tags.edge).alias("head"),
        F.substring(data, F.greatest(F.length(data) - tags.edge + 1, F.lit(1)), tags.edge).alias("tail"),
        _c("first.kind").alias("first_kind"),
        _c("first.pos").alias("first_pos"),
        _c("last.kind").alias("last_kind"),
        _c("last.pos").alias("last_pos"),
        ((F.length(data) - without_starts) / len(tags.start)).cast("bigint").alias("n_start_tags"),
        (F.instr(data, "\r\n") > 0).alias("has_crlf"),
    )


def _offsets_and_next_heads(s: DataFrame) -> DataFrame:
    """Add file offsets (``n_chars_before``, ``n_bytes_before``) and ``next_head`` (two-level scan).

    Within each group of SUPERBLOCK consecutive blocks a window sums earlier
    lengths and reads the next block's head; across groups a second window
    over one row per group does the same with group totals.
    """
    s = s.withColumn("sb", F.floor(_c("block_no") / SUPERBLOCK))
    within = Window.partitionBy("path", "sb").orderBy("block_no")
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    inner = s.select(
        "*",
        F.coalesce(F.sum("n_chars").over(before), F.lit(0)).alias("c_in"),
        F.coalesce(F.sum("n_bytes").over(before), F.lit(0)).alias("b_in"),
        F.lead("head").over(within).alias("next_head_in"),
    )
    groups = s.groupBy("path", "sb").agg(
        F.sum("n_chars").alias("c_tot"), F.sum("n_bytes").alias("b_tot"),
        F.min_by("head", "block_no").alias("first_head"),
    )
    across = Window.partitionBy("path").orderBy("sb")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    outer = groups.select(
        "path", "sb",
        F.coalesce(F.sum("c_tot").over(earlier), F.lit(0)).alias("c_sb"),
        F.coalesce(F.sum("b_tot").over(earlier), F.lit(0)).alias("b_sb"),
        F.lead("first_head").over(across).alias("next_sb_head"),
    )
    return inner.join(outer, ["path", "sb"]).select(
        *s.columns,
        (_c("c_in") + _c("c_sb")).cast("bigint").alias("n_chars_before"),
        (_c("b_in") + _c("b_sb")).cast("bigint").alias("n_bytes_before"),
        F.coalesce("next_head_in", "next_sb_head").alias("next_head"),
    )


def _next_event(meta: DataFrame) -> DataFrame:
    """Add ``next_evt``: the first tag (kind, global pos, block, cut) after each block."""
    within = Window.partitionBy("path", "sb").orderBy("block_no").rowsBetween(
        1, Window.unboundedFollowing
    )
    inner = meta.withColumn("next_in", F.first("first_evt", ignorenulls=True).over(within))
    firsts = meta.groupBy("path", "sb").agg(
        F.min(F.when(_c("first_evt").isNotNull(), F.struct("block_no", "first_evt"))).alias("f")
    )
    across = Window.partitionBy("path").orderBy("sb").rowsBetween(1, Window.unboundedFollowing)
    following = firsts.select(
        "path", "sb", F.first("f.first_evt", ignorenulls=True).over(across).alias("next_sb")
    )
    return inner.join(following, ["path", "sb"]).withColumn(
        "next_evt", F.coalesce("next_in", "next_sb")
    ).drop("next_in", "next_sb")


class DumpScan:
    """The record scan of a ``dump_blocks`` table; attributes are lazy DataFrames."""

    def __init__(self, blocks: DataFrame, tags: Tags = PAGE_TAGS):
        self.tags = tags
        self.blocks = blocks.select("path", "block_no", "data")
        self._pieced = _block_pieces(self.blocks, tags)
        self._meta: DataFrame | None = None

    # -- block summaries -----------------------------------------------------

    def block_meta(self) -> DataFrame:
        """Per block: offsets, edges, first/last tag including tags cut by the block boundary.

        The summaries are a few dozen bytes per block and feed several scans and
        joins, so they are checkpointed once (to the shared checkpoint folder)
        instead of re-splitting the block data for every use.
        """
        if self._meta is None:
            summaries = cut_lineage(_summaries(self.blocks, self.tags))
            self._meta = cut_lineage(self._block_meta(summaries))
        return self._meta

    def _block_meta(self, s: DataFrame) -> DataFrame:
        s = _offsets_and_next_heads(s)
        too_small = _c("next_head").isNotNull() & (_c("n_chars") < self.tags.edge)
        fault = F.format_string(f"block %d of %s holds fewer than {self.tags.edge} characters", "block_no", "path")
        s = s.withColumn("n_chars", F.when(too_small, F.raise_error(fault).cast("bigint")).otherwise(_c("n_chars")))
        # a tag that starts in this block's tail and ends in the next block's head
        joined = F.concat(_c("tail"), F.coalesce(_c("next_head"), F.lit("")))
        lt = F.length("tail")

        def straddle(tag: str) -> Column:
            from_pos = F.greatest(lt - len(tag) + 2, F.lit(1))
            found = F.instr(F.substring(joined, from_pos, 2 * self.tags.edge + 2), tag)
            q = from_pos + found - 1
            return F.when((found > 0) & (q <= lt) & _c("next_head").isNotNull(), q)

        q_start, q_end = straddle(self.tags.start), straddle(self.tags.end)
        s = s.withColumn(
            "straddle",
            F.when(q_start.isNotNull(), F.struct(F.lit(START).alias("kind"), (_c("n_chars") - lt + q_start - 1).alias("pos")))
            .when(q_end.isNotNull(), F.struct(F.lit(END).alias("kind"), (_c("n_chars") - lt + q_end - 1).alias("pos"))),
        )
        s = s.withColumn(
            "crlf_cut", F.coalesce(F.substring("tail", -1, 1) == "\r", F.lit(False)) & F.coalesce(F.substring("next_head", 1, 1) == "\n", F.lit(False))
        )
        in_first = F.when(
            _c("first_kind").isNotNull(),
            F.struct(
                _c("first_kind").alias("kind"),
                (_c("n_chars_before") + _c("first_pos")).alias("pos"),
                _c("block_no").alias("block_no"),
                F.lit(False).alias("cut"),
            ),
        )
        straddle_evt = F.when(
            _c("straddle").isNotNull(),
            F.struct(
                _c("straddle.kind").alias("kind"),
                (_c("n_chars_before") + _c("straddle.pos")).alias("pos"),
                _c("block_no").alias("block_no"),
                F.lit(True).alias("cut"),
            ),
        )
        in_last = F.when(
            _c("last_kind").isNotNull(),
            F.struct(
                _c("last_kind").alias("kind"),
                (_c("n_chars_before") + _c("last_pos")).alias("pos"),
                _c("block_no").alias("block_no"),
                F.lit(False).alias("cut"),
            ),
        )
        s = (
            s.withColumn("first_evt", F.coalesce(in_first, straddle_evt))
            .withColumn("last_evt", F.coalesce(straddle_evt, in_last))
            .withColumn("last_in", in_last)
            .withColumn("cut_evt", straddle_evt)
        )
        return _next_event(s)

    # -- records ---------------------------------------------------------------

    def local_records(self) -> DataFrame:
        return _local_records(self._pieced, self.tags)

    def _fragments(self) -> DataFrame:
        """Edge fragments of every block that a record crossing blocks may need."""
        data = _c("data")
        first_kind, first_pos = _c("first.kind"), _c("first.pos")
        last_kind, last_pos = _c("last.kind"), _c("last.pos")
        n = F.length(data)
        edge, end_len = self.tags.edge, len(self.tags.end)
        p_end = F.when(first_kind == END, first_pos + end_len).otherwise(F.least(first_pos, F.lit(edge)))
        q_lo = F.when(last_kind == START, last_pos).otherwise(
            F.greatest(last_pos + end_len, n - edge, F.lit(0))
        )
        whole = F.array(F.struct(F.lit(0).cast("bigint").alias("lo"), data.alias("frag")))
        edges = F.array(
            F.struct(F.lit(0).cast("bigint").alias("lo"), F.substring(data, 1, p_end.cast("int")).alias("frag")),
            F.struct(q_lo.cast("bigint").alias("lo"), data.substr(q_lo.cast("int") + 1, n).alias("frag")),
        )
        frags = F.when(_c("first").isNull(), whole).otherwise(edges)
        return _outer_tags(self.blocks, self.tags).select("path", "block_no", F.explode(frags).alias("f"), F.octet_length(data).alias("n_bytes")).select(
            "path", "block_no", _c("f.lo").alias("frag_lo"), _c("f.frag").alias("frag"), "n_bytes"
        )

    def crossing_spans(self, meta: DataFrame | None = None) -> DataFrame:
        """Records that cross block boundaries: (path, start block, global start, end block, global end).

        A block opens such a record in two ways: its last tag is a start tag
        (possibly cut by the block's end) and the next tag in the file is an end
        tag; or its last whole tag is a start tag directly followed by an end
        tag that the block's end cuts.
        """
        meta = meta if meta is not None else self.block_meta()
        last_in, cut, nxt = _c("last_in"), _c("cut_evt"), _c("next_evt")
        end_len = len(self.tags.end)
        opened = F.when(cut.kind == START, cut).when(cut.isNull() & (last_in.kind == START), last_in)
        to_next = meta.where(opened.isNotNull() & nxt.isNotNull() & (nxt.kind == END)).select(
            "path",
            _c("block_no").alias("first_block"),
            opened.pos.alias("start"),
            (nxt.pos + end_len).alias("stop"),
            (nxt.block_no + F.when(nxt.cut, 1).otherwise(0)).alias("last_block"),
        )
        closed_by_cut = meta.where((cut.kind == END) & (last_in.kind == START)).select(
            "path",
            _c("block_no").alias("first_block"),
            last_in.pos.alias("start"),
            (cut.pos + end_len).alias("stop"),
            (_c("block_no") + 1).alias("last_block"),
        )
        return to_next.unionByName(closed_by_cut)

    def crossing_records(self, meta: DataFrame | None = None) -> DataFrame:
        """Stitch each crossing record from the fragments of the blocks it covers."""
        meta = meta if meta is not None else self.block_meta()
        spans = self.crossing_spans(meta)
        offs = meta.select("path", "block_no", "n_chars_before", "n_chars")
        parts = spans.select(
            "*", F.explode(F.sequence("first_block", "last_block")).alias("block_no")
        ).join(offs, ["path", "block_no"])
        lo = F.greatest(_c("start") - _c("n_chars_before"), F.lit(0))
        hi = F.least(_c("stop") - _c("n_chars_before"), _c("n_chars"))
        parts = parts.select(
            "path", "block_no", "start", "first_block", "last_block", lo.alias("lo"), hi.alias("hi")
        )
        frags = self._fragments()
        joined = parts.join(frags, ["path", "block_no"]).where(
            (_c("frag_lo") <= _c("lo")) & (_c("hi") <= _c("frag_lo") + F.length("frag"))
        )
        rel = (_c("lo") - _c("frag_lo")).cast("int")
        piece = F.substring(_c("frag"), rel + 1, (_c("hi") - _c("lo")).cast("int"))
        # bytes before the record's start tag inside its first block
        lead_bytes = (
            _c("n_bytes") - F.octet_length("frag") + F.octet_length(F.substring(_c("frag"), 1, rel))
        )
        joined = joined.select(
            "path", "start", "first_block", "last_block", "block_no", piece.alias("piece"),
            F.when(_c("block_no") == _c("first_block"), lead_bytes).alias("lead_bytes"),
            F.when(_c("block_no") == _c("first_block"), _c("lo")).alias("lead_chars"),
        )
        stitched = joined.groupBy("path", "start", "first_block", "last_block").agg(
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("block_no", "piece"))), lambda x: x.piece
                ),
                "",
            ).alias("record"),
            F.max("lead_bytes").alias("local_byte"),
            F.max("lead_chars").alias("local_char"),
        )
        return stitched.select(
            "path", _c("first_block").alias("block_no"), "local_char", "local_byte", "record", "last_block"
        )

    def records(self) -> DataFrame:
        """Every record with its block and local position (no file offsets, so no extra shuffle)."""
        return self.local_records().unionByName(self.crossing_records())

    def records_with_offsets(self) -> DataFrame:
        """Records with ``record_offset``: UTF-8 bytes of the file before the record's ``<page>``."""
        meta = self.block_meta()
        recs = self.local_records().unionByName(self.crossing_records(meta))
        offs = meta.select("path", "block_no", "n_bytes_before", "n_chars_before")
        return recs.join(offs, ["path", "block_no"]).select(
            "path",
            (_c("n_bytes_before") + _c("local_byte")).alias("record_offset"),
            "record",
            (_c("n_chars_before") + _c("local_char")).alias("char_offset"),
            "block_no",
        )


def scan_records(blocks: DataFrame, start: str = START_TAG, end: str = END_TAG) -> DataFrame:
    """(path, record) for every record of the files, from ``start`` to the first ``end`` after it."""
    return DumpScan(blocks, Tags(start, end)).records().select("path", "record")


def record_offsets(blocks: DataFrame, start: str = START_TAG, end: str = END_TAG) -> DataFrame:
    """(path, record_offset, record) for every record, with the byte offset of its start tag."""
    return DumpScan(blocks, Tags(start, end)).records_with_offsets().select("path", "record_offset", "record")


def read_char_ranges(scan: DumpScan, ranges: DataFrame) -> DataFrame:
    """Read character ranges of the files from the blocks: add ``text`` to each range.

    ``ranges`` has (key, path, first_block, last_block, start, stop): global
    character positions [start, stop) lying within blocks first_block ..
    last_block. Only those blocks are joined (on path and block number) and
    sliced; the pieces of one range are concatenated in block order.
    """
    offs = scan.block_meta().select("path", "block_no", "n_chars_before")
    wanted = ranges.select(
        "key", "path", "start", "stop", F.explode(F.sequence("first_block", "last_block")).alias("block_no")
    )
    parts = wanted.join(offs, ["path", "block_no"]).join(scan.blocks, ["path", "block_no"])
    lo = F.greatest(_c("start") - _c("n_chars_before"), F.lit(0))
    hi = F.least(_c("stop") - _c("n_chars_before"), F.length("data"))
    pieces = parts.where(hi > lo).select(
        "key", "block_no", F.substring("data", (lo + 1).cast("int"), (hi - lo).cast("int")).alias("piece")
    )
    return pieces.groupBy("key").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("block_no", "piece"))), lambda x: x.piece), ""
        ).alias("text")
    )
