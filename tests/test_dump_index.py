"""From dump files to a stored index, a keyword search and a page's text."""

import pytest

from termweave.__main__ import main
from termweave.sources import stages
from termweave.sources.dump import scan_records

# Made-up pages for the test; page 2 occurs in both files, and the later file wins.
PAGES = {
    "a.xml": [("1", "tea tea cup"), ("2", "old words")],
    "b.xml": [("2", "Löwe lion lion"), ("3", "cup of coffee\r\n")],
}


@pytest.fixture()
def dump(tmp_path):
    folder = tmp_path / "dump"
    folder.mkdir()
    for name, pages in PAGES.items():
        body = "".join(f"<page><id>{i}</id><text>{t}</text></page>\n" for i, t in pages)
        (folder / name).write_text(f"<dump>\n{body}</dump>\n", encoding="utf-8", newline="")
    return str(folder)


def test_written_labels_are_loaded_with_their_ranks(spark, tmp_path):
    slots = [(str(d), r, f"t{(d * 7 + r * 5) % 11}") for d in range(300) for r in (1, 2, 3)]
    df = spark.createDataFrame(slots, "doc_id string, rank int, term string").repartition(5)
    stages.write_stage(stages.label_lines(df), str(tmp_path / "labels"), "labels")
    loaded = stages.load_stage(spark, str(tmp_path / "labels"))
    assert sorted((r["doc_id"], r["rank"], r["term"]) for r in loaded.collect()) == sorted(slots)


def test_command_names_missing_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["fetch_page", "--index", "x"])
    assert "--page" in capsys.readouterr().err


def test_blocks_smaller_than_a_tag_are_refused(spark):
    blocks = spark.createDataFrame([("f", i, c) for i, c in enumerate("<page></page>")], "path string, block_no long, data string")
    with pytest.raises(Exception, match="fewer than 6 characters"):
        scan_records(blocks).collect()
