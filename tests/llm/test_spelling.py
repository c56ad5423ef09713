import random

from pyspark.sql import functions as F

from termweave.llm.spelling import near_words, spelling_variants, word_runs


def one_edit(a, b):
    """Plain check, character by character."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected_near(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    return {w: (len(vs), *min((-counts[v], v) for v in vs)) for w, vs in near.items() if vs}


def made_up_words(seed, size):
    """Made up for the test: short alphabets, repeated letters and letters outside ASCII give many near words."""
    draw = random.Random(seed)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 6))) for _ in range(size)}
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "Жук", "Жуки", "𝒳yz", "𝒳yzz", "a", "b", "ab"}
    return {w: draw.randint(1, 40) for w in words}


def test_near_words_agree_with_a_plain_comparison(spark):
    counts = made_up_words(1, 500)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = expected_near(counts)
    for part in (1 << 14, 5):  # the second splits nearly every cell
        got = {r["word"]: (r["n_near"], -r["near_n"], r["near"]) for r in near_words(words, part).collect()}
        assert got == want


def test_variants_follow_forms_to_the_root(spark):
    # made-up spellings of one word, each ten times as frequent as the one before
    counts = {"seperatly": 2, "seperately": 20, "separately": 200, "desperate": 9, "lonely": 1}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("", "x")]
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, other string")).collect()}
    assert got == {
        "seperatly": ("seperately", "separately", 2, 1, 20),
        "seperately": ("separately", "separately", 20, 2, 200),
        "separately": (None, "separately", 200, 1, None),
        "desperate": (None, "desperate", 9, 0, None),
    }


def test_no_words_give_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_word_runs(spark):
    texts = [("Überall, SEPARATELY-written wörter×mit 1234567",), ("short",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(word_runs(F.col("t"))).collect()]
    assert got == [["Überall", "separately", "written", "wörter×mit"], [], [], None]
