"""Links between vectors against a comparison of all pairs."""

import numpy as np

from termweave.llm.neighbours import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, id string"


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(120, 16))
    x = np.concatenate([rng.normal(size=(400, 16)), centres + rng.normal(size=(120, 16)) * 0.1, centres, np.repeat(centres[:1], 700, 0) + rng.normal(size=(700, 16)) * 0.15])
    x = np.concatenate([x, x[:20]]).astype(np.float32).astype(float)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(5000 + i, v, "x") for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    root = np.arange(len(x))
    while (new := np.where(close, root, len(x)).min(axis=1)).tolist() != root.tolist():
        root = new
    assert len(got) == len(rows)
    assert [got[i]["n_links"] for i in range(len(x))] == (close.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == root.tolist()
    assert all(got[5000 + i]["n_links"] == 0 and got[5000 + i]["kept"] for i in range(len(odd)))


def test_groups_linked_only_at_their_edges_are_one_component(spark):
    rng = np.random.default_rng(3)
    centres = np.zeros((2, 32))
    centres[:, 0], centres[:, 1] = 1, (-0.14, 0.14)
    x = np.repeat(centres, 300, 0) + rng.normal(size=(600, 32)) * 0.012
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    assert close[:300, 300:].any()
    rows = linked_vectors(spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, embedding array<double>, id string"))
    got = sorted(rows.collect())
    assert [r["n_links"] for r in got] == (close.sum(axis=1) - 1).tolist()
    assert {r["component_id"] for r in got} == {0}


def test_rare_pairs_in_a_dense_cloud_are_found(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(12_000, 64)) + 0.7
    partner = x[:40] + rng.normal(size=(40, 64)) * 0.36
    x = np.concatenate([x, partner])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    pairs = {(i, int(j)) for i in range(40) for j in np.flatnonzero(unit[i] @ unit.T >= 0.95) if j != i}
    assert len(pairs) > 20
    rows = linked_vectors(spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, embedding array<double>, id string"))
    assert {(r["component_id"], r["vec_id"]) for r in rows.where("not kept").collect()} == pairs


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_of_different_lengths_do_not_link(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.1]), (5, [1.0]), (6, []), (7, [2.0])]
    got = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.95).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (0, 6), 7: (1, 5)}
