"""Reference SQL (DuckDB dialect) for the batch-upsert jobs, used to test them."""

from termweave.plans.corpus_sql import CORPUS_CTES, TOP_TERMS

INGEST_REVISIONS = """
SELECT rev_id, page_id, parent_id, title, ns, rev_ts, contributor, minor, comment, text, sha1, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY rev_id) AS c FROM revisions)
WHERE c = 1 AND ((text IS NULL AND sha1 IS NULL) OR lower(sha1) = sha1(text))
"""

MERGE_REVISION_BATCHES = "WITH " + CORPUS_CTES + """
SELECT page_id, rev_id, rev_ts, title, text FROM cur
"""

# After the last batch the stored labels are the labels of the whole feed.
INCREMENTAL_INDEX_UPDATE = TOP_TERMS
