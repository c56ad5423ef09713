"""Reference SQL (DuckDB dialect) for the dump jobs, used to test them.

Unlike the Spark scan, these statements simply concatenate each file's blocks
and split it on the start tag: a record is a start tag plus the piece after it
up to the first end tag. That is affordable at test scale and independent of
how the Spark scan handles block boundaries.
"""

DUMP_CTES = """
files AS (SELECT path, string_agg(data, '' ORDER BY block_no) AS f FROM dump_blocks GROUP BY path),
split AS (SELECT path, string_split(f, '<page>') AS parts FROM files),
pieces AS (SELECT path, unnest(parts) AS piece, unnest(generate_series(1, len(parts))) AS i FROM split),
pos AS (
  SELECT path, i, piece,
         coalesce(sum(strlen(piece) + 6) OVER (PARTITION BY path ORDER BY i
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 6 AS off
  FROM pieces
),
recs AS (
  SELECT path, off::BIGINT AS record_offset,
         '<page>' || substr(piece, 1, strpos(piece, '</page>') - 1) || '</page>' AS record
  FROM pos WHERE i > 1 AND strpos(piece, '</page>') > 0
),
e1 AS (SELECT *, strpos(record, '<id>') AS ip, strpos(record, '<text') AS tp,
              strpos(record, '</text>') AS has_close FROM recs),
e2 AS (
  SELECT *, substr(record, ip + 4) AS after_id,
         CASE WHEN tp > 0 THEN strpos(substr(record, tp), '>') ELSE 0 END AS gt,
         CASE WHEN has_close > 0 THEN length(regexp_extract(record, '(?s)^(.*)</text>', 1)) + 1 END AS lastc
  FROM e1
),
ext AS (
  SELECT path, record_offset, record,
         CASE WHEN ip > 0 AND strpos(after_id, '</id>') > 0
              THEN substr(after_id, 1, strpos(after_id, '</id>') - 1) ELSE '' END AS doc_id,
         CASE WHEN tp > 0 AND gt > 0 AND lastc IS NOT NULL AND lastc >= tp + gt
              THEN substr(record, tp + gt, lastc - (tp + gt)) ELSE '' END AS text,
         tp + gt AS text_start
  FROM e2
),
valid AS (SELECT * FROM ext WHERE length(doc_id) > 0 AND length(text) > 0),
tokarr AS (
  SELECT doc_id, regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z]+') AS toks
  FROM valid
),
toks AS (SELECT doc_id, unnest(toks) AS term FROM tokarr),
tc AS (SELECT doc_id, term, count(*)::BIGINT AS n FROM toks GROUP BY doc_id, term),
tf AS (SELECT doc_id, term, n / sum(n) OVER (PARTITION BY doc_id) AS tf FROM tc),
dfq AS (SELECT term, count(*)::BIGINT AS df FROM tc GROUP BY term),
nd AS (SELECT count(DISTINCT doc_id)::BIGINT AS n_docs FROM tc),
idf AS (SELECT term, df, ln((SELECT n_docs FROM nd)::DOUBLE / df) AS idf FROM dfq),
tfidf AS (SELECT doc_id, term, tf * idf AS tfidf FROM tf JOIN idf USING (term)),
labels AS (
  SELECT doc_id, rk::INTEGER AS rank, term, tfidf FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 12) DESC, term ASC) AS rk
    FROM tfidf WHERE tfidf > 0)
  WHERE rk <= 3
),
latest AS (
  SELECT doc_id, text, n_records FROM (
    SELECT doc_id, text,
           row_number() OVER (PARTITION BY doc_id ORDER BY path DESC, record_offset DESC) AS rn,
           count(*) OVER (PARTITION BY doc_id)::BIGINT AS n_records
    FROM valid)
  WHERE rn = 1
)
"""

SCAN_RECORDS = "WITH " + DUMP_CTES + "SELECT path, record FROM recs"

RECORD_OFFSETS = "WITH " + DUMP_CTES + "SELECT path, record_offset, record FROM recs"

EXTRACT_PAGES = "WITH " + DUMP_CTES + "SELECT path, record_offset, doc_id, text FROM ext"

VALID_PAGES = "WITH " + DUMP_CTES + "SELECT path, record_offset, doc_id, text FROM valid"

DUMP_PAGES_TABLE = "WITH " + DUMP_CTES + "SELECT doc_id, text, n_records FROM latest"

DUMP_FILE_CHECK = "WITH " + DUMP_CTES + """
SELECT f.path, strlen(f.f)::BIGINT AS n_bytes,
       coalesce(r.n, 0)::BIGINT AS n_records, coalesce(v.n, 0)::BIGINT AS n_valid,
       starts_with(f.f, chr(65279)) AS has_bom,
       strpos(f.f, chr(13) || chr(10)) > 0 AS has_crlf,
       NOT ends_with(regexp_replace(f.f, '\\s+$', ''), '</dump>') AS truncated,
       (len(string_split(f.f, '<page>')) - 1 - coalesce(r.n, 0))::BIGINT AS n_open_pages
FROM files f
LEFT JOIN (SELECT path, count(*) AS n FROM recs GROUP BY path) r USING (path)
LEFT JOIN (SELECT path, count(*) AS n FROM valid GROUP BY path) v USING (path)
"""

TF_JOB = "WITH " + DUMP_CTES + "SELECT doc_id, term, tf FROM tf"

PAGE_WORD_COUNT_JOB = "WITH " + DUMP_CTES + """
SELECT doc_id, NULL::VARCHAR AS term, sum(len(toks))::BIGINT AS n FROM tokarr GROUP BY doc_id
UNION ALL SELECT doc_id, term, n FROM tc
"""

BUILD_INDEX = "WITH " + DUMP_CTES + "SELECT doc_id, rank, term, tfidf FROM labels"

EXPORT_PAGES_JOB = "WITH " + DUMP_CTES + "SELECT doc_id, min(text) AS text FROM valid GROUP BY doc_id"

OFFSET_INDEX_JOB = "WITH " + DUMP_CTES + """
SELECT path, (record_offset + strlen(substr(record, 1, text_start - 1)))::BIGINT AS byte_offset,
       doc_id, strlen(text)::BIGINT AS byte_length
FROM valid
"""

PAGE_FETCH_SERVICE = "WITH " + DUMP_CTES + """,
preq AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS c FROM page_requests) WHERE c = 1)
SELECT p.request_id, p.page_ref, l.doc_id IS NOT NULL AS found, l.text
FROM preq p LEFT JOIN latest l ON l.doc_id = p.page_ref
"""

# Over the view ``dumped``: the typed revisions of the dump files.
DUMP_AND_FEED_PAGES = """
WITH both_sources AS (
  SELECT DISTINCT ON (rev_id) page_id, rev_id, rev_ts, title, ns::INTEGER AS ns, text, 'feed' AS source FROM revisions
  UNION ALL
  SELECT page_id, rev_id, rev_ts, title, ns::INTEGER, text, 'dump' FROM dumped WHERE rev_id NOT IN (SELECT rev_id FROM revisions)
)
SELECT page_id, rev_id, rev_ts, title, ns, text, source, n_revisions FROM (
  SELECT *, count(*) OVER (PARTITION BY page_id)::BIGINT AS n_revisions,
         row_number() OVER (PARTITION BY page_id ORDER BY rev_ts DESC NULLS LAST, rev_id DESC) AS place
  FROM both_sources)
WHERE place = 1
"""

INDEX_DUMP_FILES = "WITH " + DUMP_CTES + """,
file_counts AS (
  SELECT path, doc_id, term, count(*) AS n FROM (
    SELECT path, doc_id, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z]+')) AS term
    FROM valid WHERE NOT regexp_matches(doc_id, '[\\t\\r\\n]'))
  GROUP BY ALL
),
file_scores AS (
  SELECT path, doc_id, term, n / sum(n) OVER (PARTITION BY path, doc_id) * ln(
    (SELECT count(DISTINCT doc_id) FROM file_counts s WHERE s.path = c.path)::DOUBLE / count(*) OVER (PARTITION BY path, term)) AS tfidf
  FROM file_counts c
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path, doc_id ORDER BY round(tfidf, 12) DESC, term) AS rank FROM file_scores WHERE tfidf > 0
)
SELECT p.path, p.doc_id, s.rank::INTEGER AS rank, coalesce(r.term, '') AS term
FROM (SELECT DISTINCT path, doc_id FROM file_counts) p CROSS JOIN (SELECT unnest([1, 2, 3]) AS rank) s
LEFT JOIN ranked r USING (path, doc_id, rank)
"""

SEARCH_DUMP_TEXTS = "WITH " + DUMP_CTES + """,
located AS (
  SELECT doc_id, path, (record_offset + strlen(substr(record, 1, text_start - 1)))::BIGINT AS byte_offset, strlen(text)::BIGINT AS byte_length, text,
         row_number() OVER (PARTITION BY doc_id ORDER BY path DESC, record_offset DESC) AS place
  FROM valid
)
SELECT DISTINCT l.term AS query, doc_id, path, byte_offset, byte_length, text
FROM labels l JOIN located USING (doc_id)
WHERE place = 1 AND l.term IN (SELECT query FROM search_requests WHERE query <> '')
"""
