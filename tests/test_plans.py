"""Physical plans: pruned scans, pushed filters, per-page group limits, no Python in the index path."""

import os

from termweave import storage
from termweave.plans import corpus
from termweave.sources import stages
from termweave.sources.tables import load


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_labels_use_group_limit_and_no_python(spark, sf0001):
    plan = _plan(corpus.top_terms(spark, sf0001))
    assert "WindowGroupLimit" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_corpus_scan_reads_only_needed_columns(spark, sf0001):
    plan = corpus.tf_idf(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan parquet" in line]
    assert schemas
    for line in schemas:
        if "revisions" in line:
            assert "title" not in line and "comment" not in line and "contributor" not in line


def test_labels_read_the_texts_once(spark, sf0001):
    plan = corpus.top_terms(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "revisions.parquet" not in plan and "Scan" in plan


def test_stage_lines_other_than_labels_are_not_ranked(spark, sf0001):
    rows, _ = stages.read_stage(load(spark, sf0001, "index_files"))
    others, labels = (rows._jdf.queryExecution().optimizedPlan().children().apply(i).toString() for i in (0, 1))
    assert "Window" not in others and "Window" in labels


def test_stored_label_search_pushes_the_keyword_into_the_scan(spark, sf0001):
    path = storage.scratch_path(spark, "labels")
    corpus.top_terms(spark, sf0001).repartitionByRange("term").sortWithinPartitions("term").write.parquet(path)
    df = corpus.search_stored_labels(spark, path, "the")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,the)]" in plan
    assert all(r["term"] == "the" for r in df.collect())
    assert os.path.basename(path).startswith("labels-")


def test_command_line_lists_and_runs_jobs(spark, sf0001, tmp_path, capsys):
    import pyarrow.parquet as pq

    from termweave import __main__ as cli

    assert {"top_terms", "build_index", "read_stage", "page_clusters"} <= set(cli.jobs())
    assert cli.main(["--list"]) == 0
    assert "top_terms" in capsys.readouterr().out
    out = str(tmp_path / "labels")
    assert cli.main(["top_terms", "--data", sf0001, "--out", out]) == 0
    assert pq.read_table(out).num_rows == corpus.top_terms(spark, sf0001).count()
