"""Answers to page requests: whole, dealt out, and the longest texts of a task first."""

from termweave.plans import dump_jobs


def test_answers_of_one_page_are_dealt_out_and_long_texts_come_first(spark, tmp_path):
    # made-up dump and requests for the test: page 7 is long and asked for by most
    texts = {"7": "long text " * 500, "8": "short", "9": "of middle length " * 20}
    dump = "".join(f"<page><id>{i}</id><text>{t}</text></page>" for i, t in texts.items())
    blocks = [("a.xml", n, dump[at : at + 700]) for n, at in enumerate(range(0, len(dump), 700))]
    spark.createDataFrame(blocks, "path string, block_no long, data string").write.parquet(f"{tmp_path}/dump_blocks.parquet")
    asked = [(n, "7" if n % 4 else ("8", "", "07", "9")[n // 4 % 4]) for n in range(8 * dump_jobs.ANSWERS)]
    spark.createDataFrame(asked, "request_id long, page_ref string").write.parquet(f"{tmp_path}/page_requests.parquet")

    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # would join partitions as small as these
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        tasks = [t for t in dump_jobs.page_fetch_service(spark, str(tmp_path)).rdd.glom().collect() if t]
    finally:
        spark.conf.set(coalesce, before)
    rows = [r for task in tasks for r in task]
    assert sorted((r.request_id, r.page_ref, r.found, r.text) for r in rows) == [(n, p, p in texts, texts.get(p)) for n, p in asked]
    assert max(sum(r.page_ref == "7" for r in task) for task in tasks) < 6 * dump_jobs.ANSWERS
    for task in tasks:
        lengths = [len(r.text or "") for r in task]
        assert lengths == sorted(lengths, reverse=True)
