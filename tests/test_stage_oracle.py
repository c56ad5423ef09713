"""Stage-file jobs agree with their reference SQL on sf0.01 and the odd tables."""

import os

import pytest

from termweave.plans import stage_jobs, stage_sql
from tests.support import assert_same_rows, duck

JOBS = [
    "read_stage", "read_offsets", "df_job", "tfidf_job", "label_job",
    "keyword_index_load", "keyword_search_service", "merge_index_shards",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, folder, name):
    path, con = folder
    result = getattr(stage_jobs, name)(spark, path)
    expected = con.execute(getattr(stage_sql, name.upper())).df()
    assert_same_rows(result, expected)
