"""dump_to_revisions agrees with Python's own XML parser applied record by record."""

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from termweave.plans import dump_jobs, dump_sql
from tests.support import assert_same_rows, duck


def _brute_force(records: list[str]) -> pd.DataFrame:
    rows = {}
    for record in records:
        try:
            page = ET.fromstring(record)
        except ET.ParseError:
            continue
        raw_revisions = re.findall(r"<revision>.*?</revision>", record, flags=re.S)
        for rev, raw in zip(page.findall("revision"), raw_revisions):
            elem = rev.find("text")
            if elem is None or re.search(r"<text(\s[^>]*)?/>", raw):
                text = None
            else:
                text = elem.text or ""
            ts = rev.findtext("timestamp")
            rev_id = int(rev.findtext("id"))
            parent = rev.findtext("parentid")
            rows.setdefault(rev_id, {
                "rev_id": rev_id,
                "page_id": int(page.findtext("id")),
                "title": page.findtext("title"),
                "ns": int(page.findtext("ns")) if page.findtext("ns") is not None else None,
                "parent_id": int(parent) if parent else None,
                "rev_ts": dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%SZ") if ts else None,
                "text": text,
                "sha1": rev.findtext("sha1"),
            })
    return pd.DataFrame(list(rows.values()), columns=[
        "rev_id", "page_id", "title", "ns", "parent_id", "rev_ts", "text", "sha1"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_python_xml_parser(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    records = duck(path).execute(dump_sql.SCAN_RECORDS).df()["record"].tolist()
    assert_same_rows(dump_jobs.dump_to_revisions(spark, path), _brute_force(records))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_newest_revision_over_dump_and_feed(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duck(path)
    con.register("dumped", _brute_force(con.execute(dump_sql.SCAN_RECORDS).df()["record"].tolist()))
    assert_same_rows(dump_jobs.dump_and_feed_pages(spark, path), con.execute(dump_sql.DUMP_AND_FEED_PAGES).df())
