"""Stored stages against each other, compared with a plain recomputation in Python."""

import math
import os
from collections import defaultdict

import pytest

from termweave.plans import stage_jobs
from termweave.plans.stage_sql import READ_STAGE
from tests.support import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stage_check(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    shards = defaultdict(lambda: {kind: {} for kind in ("tf", "df", "tfidf", "labels")})
    for file, _, kind, doc, term, value, rank in sorted(duck(path).execute(READ_STAGE).fetchall(), key=lambda r: r[:2]):
        entries = shards[file[: file.rindex(f"{kind}/")]][kind]
        if kind == "labels":
            entries[doc, rank] = term
        else:
            entries[term if kind == "df" else (doc, term)] = value
    want = {}
    for shard, stored in shards.items():
        df, docs = defaultdict(int), {doc for doc, _ in stored["tf"]}
        for _, term in stored["tf"]:
            df[term] += 1
        if docs:
            df["0pages"] = len(docs)
        n = stored["df"].get("0pages", 0)
        tfidf = {k: tf * math.log(n / stored["df"][k[1]]) for k, tf in stored["tf"].items() if n > 0 and k[1] != "0pages" and stored["df"].get(k[1], 0) > 0}
        ranked = defaultdict(list)
        for (doc, term), score in stored["tfidf"].items():
            ranked[doc] += [(-round(score, 12), term)] if score > 0 else []
        labels = {(doc, i + 1): term for doc, terms in ranked.items() for i, (_, term) in enumerate((sorted(terms) + [(0, "")] * 3)[:3])}
        for kind, again in (("df", df), ("tfidf", tfidf), ("labels", labels)):
            had = stored[kind]
            same = sum(k in again and (math.isclose(v, again[k], rel_tol=1e-9) if kind == "tfidf" else v == again[k]) for k, v in had.items())
            shared = len(had.keys() & again.keys())
            want[shard, kind] = (same, shared - same, len(again) - shared, len(had) - shared)
    got = {(r[0], r[1]): tuple(r)[2:] for r in stage_jobs.stage_files_check(spark, path).collect()}
    assert got == want and any(r[0] for r in want.values())
