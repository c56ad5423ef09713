"""Pages exported to folders of their own."""

from pyspark.sql import functions as F

from termweave.sources import stages


def test_small_pages_are_written_by_many_tasks(spark, tmp_path):
    pages = spark.range(60).select(F.col("id").cast("string").alias("doc_id"), F.lit("a text").alias("text"))
    assert stages.export_pages(pages, f"{tmp_path}/pages").count() == 0
    files = list((tmp_path / "pages").glob("doc_id=*/part-*"))
    assert sorted(f.read_text() for f in files) == sorted(f"{n}\ta text\n" for n in range(60))
    assert len({f.name.split("-")[1] for f in files}) > 8
