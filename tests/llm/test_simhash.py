"""SimHash groups against a brute-force comparison of all fingerprints."""

import re

import numpy as np
import xxhash

from termweave.llm.components import connected_components
from termweave.llm.simhash import fingerprint, link_tiles, near_duplicates, without_near_copies


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, close):
    """Smallest index reachable from each value, by flooding."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if close(a, b) and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def texts():
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(["ab", "Cd", "ef", "GH", "ij", "é"], 60)) for _ in range(12)]
    near = [b + " tail" for b in base] + [b.replace("ab", "xx", 1) for b in base]
    return base + near + base[:3] + [None, "", " \t\n", "one", "one two three", "A b c\x85d", "w " * 5000]


def test_fingerprints():
    for t in texts():
        assert fingerprint(t, 4) == slow_fingerprint(t)


def test_groups_match_brute_force(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    prints = [slow_fingerprint(t) for t in texts()]
    assert [got[i] for i in range(len(prints))] == groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 4)


def test_different_texts_under_one_id_are_judged_apart(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(80)) for x in "abcd")
    rows = [(1, a), (7, a), (7, b), (9, c), (9, d), (9, d), (None, a), (None, a)]
    left = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(1, a), (7, b), (9, c), (9, d), (None, a), (None, a)]))


def test_tiles_link_like_brute_force():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 9)).astype(np.uint64)
    prints = np.unique(np.concatenate([seeds, *(np.bitwise_xor.accumulate(flips, axis=1) ^ seeds[:, None]).T]))
    a, b = link_tiles(prints, prints, 4)
    root = {int(x): int(x) for x in prints}
    for x, y in zip(a.tolist(), b.tolist()):
        root = {k: (root[y] if v == root[x] else v) for k, v in root.items()}
    want = groups_of(prints.tolist(), lambda x, y: (x ^ y).bit_count() <= 4)
    found = [root[int(x)] for x in prints]
    assert all((found[i] == found[j]) == (want[i] == want[j]) for i in range(len(want)) for j in range(0, len(want), 7))


def test_components_of_chain_star_and_nothing(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000)]
    labels = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r["node"]: r["root"] for r in labels}
    assert len({roots[i] for i in range(201)}) == 1 and len({roots[i] for i in range(1000, 1100)}) == 1
    assert len(set(roots.values())) == 3 and len(roots) == 302
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
