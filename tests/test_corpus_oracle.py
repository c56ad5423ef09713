"""Every corpus and search job agrees with its reference SQL on the sf0.01 tables."""

import os

import pytest

from termweave.plans import corpus, corpus_sql
from tests.support import assert_same_rows, duck

JOBS = [
    "current_pages", "dedup_pages", "dedup_revision_rows", "verify_revision_checksums",
    "tokenize", "page_lengths", "term_counts", "page_word_counts", "term_frequency",
    "document_frequency", "corpus_size", "inverse_document_frequency", "tf_idf", "top_terms",
    "label_slots", "vocabulary_stats", "keyword_index", "label_popularity", "keyword_search",
    "search_result_pages", "search_miss_report", "daily_search_hit_rate",
    "top_search_keywords_daily", "ranked_term_search", "page_lookup",
    "page_request_outcomes_daily", "top_requested_pages", "multi_word_search",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, folder, name):
    path, con = folder
    result = getattr(corpus, name)(spark, path)
    expected = con.execute(getattr(corpus_sql, name.upper())).df()
    assert_same_rows(result, expected)
