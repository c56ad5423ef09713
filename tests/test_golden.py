"""Small hand-checked inputs for the tokenizer, scoring, labels, search, dump scan and stage files."""

import math

import pytest

from termweave.functions.text import tokens
from termweave.operators import scoring, search
from termweave.sources import stages
from termweave.sources.dump import DumpScan

GOLDEN = [
    ("1", "Apple apple banana cherry the"),
    ("2", "banana, BANANA; date the"),
    ("3", "the"),
    ("10", "kiwi grape fig elder the"),
    ("20", "123 !!!"),
]


@pytest.mark.parametrize("text,expected", [
    ("Hello, WORLD!", ["hello", "world"]),
    ("don't re-use x2y", ["don", "t", "re", "use", "x", "y"]),
    ("café Straße", ["caf", "stra", "e"]),
    ("a &amp; b &lt;ref&gt;", ["a", "amp", "b", "lt", "ref", "gt"]),
    ("[[Link]] {{tpl}}", ["link", "tpl"]),
    ("中文 123", []),
    ("İstanbul", ["i", "stanbul"]),
    (None, []),
])
def test_tokenizer(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(tokens("t").alias("x")).first()
    assert row["x"] == expected


def test_single_page_and_empty_corpus(spark):
    one = scoring.Index(spark.createDataFrame([("1", "a b")], "doc_id string, text string"))
    assert one.labels.count() == 0
    assert scoring.label_slots(one.tf_idf, one.labels).count() == 3
    empty = scoring.Index(spark.createDataFrame([], "doc_id string, text string"))
    assert empty.corpus_size.first()["n_docs"] == 0
    assert empty.tf_idf.count() == 0


DUMP = (
    '<dump><siteinfo><id>0</id></siteinfo>\n'
    '<page><title>A</title><id>1</id><revision><id>901</id><text xml:space="preserve">one &amp; two</text></revision></page>\n'
    '<page><id>2</id><text xml:space="preserve" /></page>\n'
    '<page><id>3</id><text></text></page>\n'
    '<page><text>no id</text></page>\n'
    '<page><id>5</id><text>old</text><text>new</text></page>\n'
    '<page><id>6</id><text> </text></page>\n'
    '<page x="1"><id>7</id><text>attribute</text></page>\n'
    '<<page><id>8</id><text>doubled</text></page>\n'
    '<page><id>9</id><text>unclosed</text>\n'
    '<page><id>10</id><text>next</text></page>\n'
    '<page><id>11</id></text><text>reversed</page>\n'
    '<page><id>12</id><text>truncated</text>\n'
)


def _blocks(spark, text, size):
    rows = [("dump.xml", i, text[p: p + size]) for i, p in enumerate(range(0, len(text), size))]
    return spark.createDataFrame(rows, "path string, block_no long, data string")


OFFSETS = "<page>\n<id>1</id>\n<text>abc</text>\n</page>\n<page>\n<id>2</id>\n<text>café</text>\n</page>\n<page>\n<id>3</id>\n<text>x\ny</text>\n</page>\n"


def test_stage_line_parsing(spark):
    # made-up stage lines, including malformed ones, for the test
    rows = [
        ("index/shard-00/tf/part-r-00000", 0, "1-a\t5.0E-4"),
        ("index/shard-00/tf/part-r-00000", 1, "a-b-term\t0.5"),
        ("index/shard-00/tf/part-r-00000", 2, "1-a\tx"),
        ("index/shard-00/tf/part-r-00000", 3, "garbage"),
        ("index/shard-00/df/part-r-00000", 0, "0pages\t4"),
        ("index/shard-00/df/part-r-00000", 1, "apple\t1"),
        ("index/shard-00/labels/part-r-00000", 0, "3\t"),
        ("index/shard-00/labels/part-r-00000", 1, "1 apple"),
        ("index/shard-00/labels/part-r-00000", 2, ""),
        ("index/shard-00/tfidf/part-r-00000", 0, "1-apple\t0.5545177444479562"),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    parsed, rejected = stages.read_stage(lines)
    got = {(r["path"].split("/")[2], r["line_no"]): (r["doc_id"], r["term"], r["value"], r["rank"]) for r in parsed.collect()}
    assert got[("tf", 0)] == ("1", "a", 5.0e-4, None)
    assert got[("tf", 1)] == ("a-b", "term", 0.5, None)
    assert got[("df", 0)] == (None, "0pages", 4.0, None)
    assert got[("labels", 0)] == ("3", "", None, 1)
    assert got[("labels", 1)] == ("1", "apple", None, 1)
    assert got[("tfidf", 0)][2] == pytest.approx(0.5545177444479562)
    assert sorted((r["kind"], r["line_no"]) for r in rejected.collect()) == [("labels", 2), ("tf", 2), ("tf", 3)]


DOCS = "head</doc>\n<doc>a</doc><doc>b<doc>c</doc>\n<doc>ü</doc><doc>open"


def _brute_records(text: str, start: str, end: str) -> list[tuple[int, str]]:
    out, i = [], 0
    while True:
        s = text.find(start, i)
        if s < 0:
            return out
        e = text.find(end, s)
        if e < 0:
            return out
        nxt = text.find(start, s + 1)
        if nxt != -1 and nxt < e:
            i = nxt
            continue
        out.append((len(text[:s].encode("utf-8")), text[s: e + len(end)]))
        i = e + len(end)


def test_every_block_size_gives_the_same_records(spark):
    text = DUMP + OFFSETS + "<page>é</page><page></page><page>x</page></page><page>y</page>"
    rows = []
    for size in range(6, 61):
        for i, p in enumerate(range(0, len(text), size)):
            rows.append((f"size-{size:02d}", i, text[p: p + size]))
    blocks = spark.createDataFrame(rows, "path string, block_no long, data string")
    got = {}
    for r in DumpScan(blocks).records_with_offsets().collect():
        got.setdefault(r["path"], []).append((r["record_offset"], r["record"]))
    want = _brute_records(text, "<page>", "</page>")
    for size in range(6, 61):
        assert sorted(got.get(f"size-{size:02d}", [])) == want, size


def test_random_tag_soup_at_random_block_sizes(spark):
    import random

    rng = random.Random(20270109)
    pieces = ["<page>", "</page>", "<pa", "ge>", "</pa", "<", "/", ">", "x", "é", "\n", "\r\n", "<<page>"]
    texts, rows = {}, []
    for n in range(60):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 80)))
        size = rng.randint(6, 24)
        path = f"soup-{n:02d}"
        texts[path] = text
        for i, p in enumerate(range(0, len(text), size)):
            rows.append((path, i, text[p: p + size]))
    blocks = spark.createDataFrame(rows, "path string, block_no long, data string")
    got = {}
    for r in DumpScan(blocks).records_with_offsets().collect():
        got.setdefault(r["path"], []).append((r["record_offset"], r["record"]))
    for path, text in texts.items():
        assert sorted(got.get(path, [])) == _brute_records(text, "<page>", "</page>"), (path, text)


def test_export_pages_and_offset_lines(spark, tmp_path):
    # made-up pages, one with a tab in its id, for the test
    pages = spark.createDataFrame([("1", "a\nb"), ("2", "ü"), ("x\ty", "bad")], "doc_id string, text string")
    rejected = stages.export_pages(pages, str(tmp_path / "pages"))
    assert [r["doc_id"] for r in rejected.collect()] == ["x\ty"]
    one = (tmp_path / "pages" / "doc_id=1").glob("part-*")
    assert "".join(p.read_text(encoding="utf-8") for p in one) == "1\ta\nb\n"
    locs = spark.createDataFrame(
        [("f", 67, "2", 5), ("f", 24, "1", 3)], "path string, byte_offset long, doc_id string, byte_length long"
    )
    locs = locs.union(spark.createDataFrame([("dumps/2024.xml", 8, "3", 1)], locs.schema))
    stages.write_offsets(locs, str(tmp_path / "offsets"))
    assert [r["value"] for r in spark.read.text(str(tmp_path / "offsets" / "dump=f")).collect()] == ["id>1:96 12", "id>2:268 20"]
    assert sorted(stages.load_offsets(spark, str(tmp_path / "offsets")).collect()) == sorted(locs.collect())
    with pytest.raises(Exception):
        stages.write_offsets(locs, str(tmp_path / "offsets"))
