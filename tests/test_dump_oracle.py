"""Dump jobs agree with reference SQL that assembles whole files, on sf0.01 and the odd tables."""

import os

import pytest

from termweave.plans import builds, dump_jobs, dump_sql
from tests.support import assert_same_rows, duck

JOBS = [
    (dump_jobs, "scan_records"), (dump_jobs, "record_offsets"), (dump_jobs, "extract_pages"),
    (dump_jobs, "valid_pages"), (dump_jobs, "dump_pages_table"), (dump_jobs, "dump_file_check"),
    (dump_jobs, "tf_job"), (dump_jobs, "page_word_count_job"), (dump_jobs, "export_pages_job"),
    (dump_jobs, "offset_index_job"), (dump_jobs, "page_fetch_service"), (builds, "build_index"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_reference_sql(spark, folder, module, name):
    path, con = folder
    result = getattr(module, name)(spark, path)
    expected = con.execute(getattr(dump_sql, name.upper())).df()
    assert_same_rows(result, expected)
