"""Packing: every token in exactly one piece, windows gapless and nearly full."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from termweave.llm.packing import fill, pack, plan_windows

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fill_matches_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(200):
        counts = {int(k): int(rng.integers(1, 4)) for k in rng.integers(1, 30, size=4)}
        room = int(rng.integers(0, 60))
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * i for s in sums for i in range(n + 1)}
        taken = fill(counts, room)
        assert all(0 < n <= counts[k] for k, n in taken.items())
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= room)


def test_plan_uses_every_piece_once():
    counts = {1024: 7, 1000: 30, 24: 3, 500: 11, 3: 100, 1: 5}
    ranks = defaultdict(list)
    for length, first, end, _, _, _ in plan_windows(counts, 1024):
        ranks[length] += range(first, end)
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}


def test_pieces_hold_all_tokens(spark):
    # Made-up texts: null, empty, repeated id, special token string, odd white space, long runs.
    texts = [None, "", " \n\n  x", "a<|endoftext|>b", "naïve ﬁ ²½ 　 日本", "lorem ipsum " * 3000, "z" * 3000]
    rows = [(i // 2, t, "extra") for i, t in enumerate(texts * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    out = pack(docs, TOKENIZER, with_ids=True).collect()
    reference = Tokenizer.from_file(TOKENIZER)
    want = sorted((i, [*reference.encode(t or "", add_special_tokens=False).ids, 0]) for i, t, _ in rows)
    assert sum(r["length"] for r in out) == sum(len(ids) for _, ids in want)
    want_pieces = sorted((i, s, ids[s : s + 1024]) for i, ids in want for s in range(0, len(ids), 1024))
    assert sorted((r["doc_id"], r["start"], r["ids"]) for r in out) == want_pieces
    assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes()) for r in out)
    windows = defaultdict(list)
    for r in out:
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    # The three pieces of 666 tokens can't share a window: one more than the tokens alone would need.
    assert len(windows) == -(-sum(r["length"] for r in out) // 1024) + 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


def test_token_ids_are_not_shuffled(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat('some words ', int(id)) AS text").repartition(8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = pack(docs, TOKENIZER, with_ids=True)
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert out.where("start = 0").count() == 40
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
