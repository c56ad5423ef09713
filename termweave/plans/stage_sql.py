"""Reference SQL (DuckDB dialect) for the stage-file jobs, used to test them."""

STAGE_CTES = r"""
f AS (
  SELECT path, line_no, line,
         regexp_extract(path, '(?:^|/)(tf|df|tfidf|labels)/part-r-00000$', 1) AS kind,
         regexp_extract(path, '^(.*index/shard-[^/]+/)', 1) AS shard
  FROM index_files
),
sp AS (
  SELECT *, string_split(line, chr(9)) AS parts FROM f WHERE kind IN ('tf', 'tfidf', 'df')
),
sq AS (
  SELECT *, parts[1] AS key, parts[2] AS val, len(parts) AS np,
         regexp_extract(parts[1], '^(.*)-([^-]*)$', 1) AS sid,
         regexp_extract(parts[1], '^(.*)-([^-]*)$', 2) AS sterm
  FROM sp
),
scored AS (
  SELECT path, line_no, kind, shard, sid AS doc_id, sterm AS term, CAST(val AS DOUBLE) AS value
  FROM sq
  WHERE kind IN ('tf', 'tfidf') AND np = 2 AND strpos(key, '-') > 0 AND length(sid) > 0
    AND length(sterm) > 0
    AND regexp_matches(val, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
),
dfl AS (
  SELECT path, line_no, kind, shard, key AS term, TRY_CAST(val AS BIGINT) AS value
  FROM sq
  WHERE kind = 'df' AND np = 2 AND length(key) > 0 AND regexp_matches(val, '^[+-]?[0-9]+$')
    AND TRY_CAST(val AS BIGINT) IS NOT NULL
),
lab AS (
  SELECT path, line_no, kind, shard,
         CASE WHEN strpos(line, chr(9)) > 0 THEN strpos(line, chr(9))
              WHEN strpos(line, ' ') > 0 THEN strpos(line, ' ') END AS cut, line
  FROM f WHERE kind = 'labels'
),
labels AS (
  SELECT path, line_no, kind, shard, substr(line, 1, cut - 1) AS doc_id, substr(line, cut + 1) AS term
  FROM lab WHERE cut IS NOT NULL
)
"""

READ_STAGE = "WITH " + STAGE_CTES + """
SELECT path, line_no, kind, doc_id, term, value, NULL::INTEGER AS rank FROM scored
UNION ALL
SELECT path, line_no, kind, NULL::VARCHAR AS doc_id, term, value::DOUBLE AS value, NULL::INTEGER FROM dfl
UNION ALL
SELECT path, line_no, kind, doc_id, term, NULL::DOUBLE AS value,
       row_number() OVER (PARTITION BY path, doc_id ORDER BY line_no)::INTEGER AS rank
FROM labels
"""

READ_OFFSETS = r"""
WITH o AS (
  SELECT substr(path, 1, length(path) - length('IdOffset')) AS shard, line_no,
         regexp_extract(line, '^id>(.+):([0-9]+) ([0-9]+)$', 1) AS doc_id,
         TRY_CAST(regexp_extract(line, '^id>(.+):([0-9]+) ([0-9]+)$', 2) AS BIGINT) AS off,
         TRY_CAST(regexp_extract(line, '^id>(.+):([0-9]+) ([0-9]+)$', 3) AS BIGINT) AS len
  FROM index_files
  WHERE ends_with(path, '/IdOffset') AND regexp_matches(line, '^id>(.+):([0-9]+) ([0-9]+)$')
),
ok AS (SELECT * FROM o WHERE length(doc_id) > 0 AND off % 4 = 0 AND len % 4 = 0)
SELECT shard, doc_id, (off // 4)::BIGINT AS byte_offset, (len // 4)::BIGINT AS byte_length FROM (
  SELECT *, row_number() OVER (PARTITION BY shard, doc_id ORDER BY line_no DESC) AS rn FROM ok)
WHERE rn = 1
"""

DF_JOB = "WITH " + STAGE_CTES + """,
pairs AS (SELECT DISTINCT shard, doc_id, term FROM scored WHERE kind = 'tf')
SELECT shard, term, count(*)::BIGINT AS df FROM pairs GROUP BY shard, term
UNION ALL
SELECT shard, '0pages' AS term, count(DISTINCT doc_id)::BIGINT AS df FROM pairs GROUP BY shard
"""

TFIDF_JOB = "WITH " + STAGE_CTES + """,
tf AS (SELECT shard, doc_id, term, max(value) AS tf FROM scored WHERE kind = 'tf' GROUP BY ALL),
n AS (SELECT shard, max(value) AS n_docs FROM dfl WHERE term = '0pages' GROUP BY shard),
d AS (SELECT shard, term, max(value) AS df FROM dfl WHERE term <> '0pages' GROUP BY ALL)
SELECT tf.shard, tf.doc_id, tf.term, tf.tf * ln(n.n_docs::DOUBLE / d.df) AS tfidf
FROM tf JOIN d USING (shard, term) JOIN n USING (shard)
"""

LABEL_JOB = "WITH " + STAGE_CTES + """,
s AS (SELECT shard, doc_id, term, max(value) AS tfidf FROM scored WHERE kind = 'tfidf' GROUP BY ALL),
best AS (
  SELECT * FROM (
    SELECT shard, doc_id, term,
           row_number() OVER (PARTITION BY shard, doc_id ORDER BY round(tfidf, 12) DESC, term) AS rk
    FROM s WHERE tfidf > 0)
  WHERE rk <= 3
)
SELECT i.shard, i.doc_id, r.rank::INTEGER AS rank, coalesce(b.term, '') AS term
FROM (SELECT DISTINCT shard, doc_id FROM s) i
CROSS JOIN (SELECT unnest([1, 2, 3]) AS rank) r
LEFT JOIN best b ON b.shard = i.shard AND b.doc_id = i.doc_id AND b.rk = r.rank
"""

KEYWORD_INDEX_LOAD = "WITH " + STAGE_CTES + """
SELECT term, list_sort(list(DISTINCT doc_id)) AS doc_ids, count(DISTINCT doc_id)::BIGINT AS n_pages
FROM labels WHERE ends_with(path, '/labels/part-r-00000') AND term <> '' GROUP BY term
"""

KEYWORD_SEARCH_SERVICE = "WITH " + STAGE_CTES + """,
sreq AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS c FROM search_requests) WHERE c = 1)
SELECT DISTINCT s.request_id, s.query, l.doc_id
FROM sreq s JOIN labels l ON s.query = l.term
WHERE ends_with(l.path, '/labels/part-r-00000') AND l.term <> ''
"""

MERGE_INDEX_SHARDS = "WITH " + STAGE_CTES + """,
kept AS (
  SELECT doc_id, term, max(value) AS tf
  FROM (SELECT *, max(shard) OVER (PARTITION BY doc_id) AS last_shard FROM scored WHERE kind = 'tf')
  WHERE shard = last_shard GROUP BY doc_id, term
),
merged AS (
  SELECT doc_id, term, tf * ln((SELECT count(DISTINCT doc_id) FROM kept)::DOUBLE / count(*) OVER (PARTITION BY term)) AS tfidf FROM kept
)
SELECT doc_id, place::INTEGER AS rank, term, tfidf FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 12) DESC, term) AS place FROM merged WHERE tfidf > 0)
WHERE place <= 3
"""
