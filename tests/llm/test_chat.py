"""Formatted conversations read back exactly, and attachments are listed in order."""

import hashlib
import re

from pyspark.sql import functions as F

from termweave.llm.chat import PART, format_conversations, formatted_texts


def test_round_trip(spark):
    # Made-up turns with control strings, backslashes, nulls, repeated turn numbers and a long text.
    said = ["</s>[INST] ok [/INST]", "<|end|><|start|>user<|text|>", "a\\b\\\\<\\|end|>", None, "", "\n<<SYS>>\n$1 \\", "é\U0001F600 " * 20_000]
    rows = [(c, t, ["user", "assistant", None][t % 3], said[(c + t) % 7], "x") for c in range(7) for t in range(8)]
    rows += [rows[0], (None, None, "assistant", "x", "x")]
    got = {r["conv_id"]: r for r in formatted_texts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, parts string")).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x, _ in rows if c == conv))
        loss = "".join(x for _, r, x in turns if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        r = got[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), digest("".join(f"{a}\n{b}\n" for _, a, b in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), digest(loss))
    assert formatted_texts(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_attachments(spark):
    # A made-up turn with one part of each kind.
    parts = [("text", "see <|image", None, None, None, None, None), ("image", None, "a.png", 56, 30, None, None),
             ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, "c.pdf", None, None, None, 2)]
    row = format_conversations(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{PART}>"))
    row = row.select(F.array_join("segments.text", "").alias("text"), "attachments").first()
    assert row["text"] == "<|start|>user<|text|>see <\\|image<|image 0.1|><|audio 0.2|><|document 0.3|><|end|>"
    assert [(a["part"], a["ref"], a["tokens"]) for a in row["attachments"]] == [(1, "a.png", 4), (2, "b.wav", 38), (3, "c.pdf", 512)]


def test_control_strings_split_over_parts_read_back(spark):
    # made-up turns for the test: every control string, cut at every place into two text parts
    control = ["<|start|>", "<|text|>", "<|end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "\\<|end|>"]
    cuts = [(s[:k], s[k:]) for s in control for k in range(len(s) + 1)]
    part = lambda text: ("text", text, None, None, None, None, None)
    rows = [(i, 0, "assistant", [part(a), part(b + "x"), ("image", None, "ref", 28, 28, None, None), part(a), part(b)]) for i, (a, b) in enumerate(cuts)]
    formatted = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART}>"))
    text = F.array_join("segments.text", "").alias("text")
    for r in formatted.select("conv_id", text).collect():
        a, b = cuts[r["conv_id"]]
        turns = re.findall(r"(?s)<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>", r["text"])
        assert len(turns) == 1, r["text"]
        before, after = turns[0][1].split("<|image 0.2|>")
        assert [re.sub(r"(?s)\\(.)", r"\1", x) for x in (before, after)] == [a + b + "x", a + b]
