"""Reference SQL (DuckDB dialect) for the corpus jobs, used to test them.

Each constant states in plain SQL what one job returns, over views named after
the input tables. They are deliberately naive: whole-table windows and joins
that a single machine can afford at test scale.
"""

# Shared definitions: current pages, corpus, tokens, tf, df, N, idf, tf-idf, labels.
# 'İ' lower-cases to 'i' plus a combining dot (U+0307) under the Unicode rules.
CORPUS_CTES = """
cur AS (
  SELECT r.page_id, r.rev_id, r.title, r.ns, r.rev_ts, r.text, c.n_revisions
  FROM (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_ts DESC, rev_id DESC) AS rn
        FROM revisions) r
  JOIN (SELECT page_id, count(DISTINCT rev_id)::BIGINT AS n_revisions FROM revisions GROUP BY page_id) c
  USING (page_id)
  WHERE r.rn = 1
),
corpus AS (SELECT page_id AS doc_id, text FROM cur WHERE text IS NOT NULL AND length(text) > 0),
tokarr AS (
  SELECT doc_id, regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z]+') AS toks
  FROM corpus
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
sreq AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS c FROM search_requests) WHERE c = 1),
preq AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS c FROM page_requests) WHERE c = 1),
ksearch AS (
  SELECT DISTINCT s.request_id, s.query, l.doc_id
  FROM sreq s JOIN labels l ON s.query = l.term
  WHERE s.query <> ''
),
plook AS (
  SELECT p.request_id, p.page_ref, c.page_id IS NOT NULL AS found, c.text, p.ts
  FROM preq p LEFT JOIN (SELECT page_id, text FROM cur WHERE text IS NOT NULL) c
  ON p.page_ref = CAST(c.page_id AS VARCHAR)
)
"""

CURRENT_PAGES = "WITH " + CORPUS_CTES + """
SELECT page_id, rev_id, title, ns, rev_ts, text, n_revisions FROM cur
"""

DEDUP_PAGES = """
SELECT page_id, min(text) AS text FROM revisions WHERE text IS NOT NULL GROUP BY page_id
"""

DEDUP_REVISION_ROWS = """
SELECT rev_id, any_value(page_id) AS page_id, any_value(rev_ts) AS rev_ts,
       any_value(ingested_at) AS ingested_at, count(*)::BIGINT AS n_copies
FROM revisions GROUP BY rev_id
"""

VERIFY_REVISION_CHECKSUMS = """
SELECT rev_id, any_value(page_id) AS page_id, any_value(
  CASE WHEN text IS NULL THEN 'no_text'
       WHEN sha1 IS NULL THEN 'missing'
       WHEN sha1 = sha1(text) THEN 'ok'
       WHEN lower(sha1) = sha1(text) THEN 'case'
       ELSE 'mismatch' END) AS status
FROM revisions GROUP BY rev_id
"""

TOKENIZE = "WITH " + CORPUS_CTES + """
SELECT doc_id, (generate_subscripts(toks, 1) - 1)::BIGINT AS pos, unnest(toks) AS term FROM tokarr
"""

PAGE_LENGTHS = "WITH " + CORPUS_CTES + """
SELECT doc_id, len(toks)::BIGINT AS n_tokens FROM tokarr
"""

TERM_COUNTS = "WITH " + CORPUS_CTES + "SELECT doc_id, term, n FROM tc"

PAGE_WORD_COUNTS = "WITH " + CORPUS_CTES + """
SELECT doc_id, NULL::VARCHAR AS term, len(toks)::BIGINT AS n FROM tokarr
UNION ALL SELECT doc_id, term, n FROM tc
"""

TERM_FREQUENCY = "WITH " + CORPUS_CTES + "SELECT doc_id, term, tf FROM tf"

DOCUMENT_FREQUENCY = "WITH " + CORPUS_CTES + "SELECT term, df FROM dfq"

CORPUS_SIZE = "WITH " + CORPUS_CTES + "SELECT n_docs FROM nd"

INVERSE_DOCUMENT_FREQUENCY = "WITH " + CORPUS_CTES + "SELECT term, df, idf FROM idf"

TF_IDF = "WITH " + CORPUS_CTES + "SELECT doc_id, term, tfidf FROM tfidf"

TOP_TERMS = "WITH " + CORPUS_CTES + "SELECT doc_id, rank, term, tfidf FROM labels"

LABEL_SLOTS = "WITH " + CORPUS_CTES + """
SELECT d.doc_id, s.rank::INTEGER AS rank, coalesce(l.term, '') AS term
FROM (SELECT DISTINCT doc_id FROM tfidf) d
CROSS JOIN (SELECT unnest([1, 2, 3]) AS rank) s
LEFT JOIN labels l ON l.doc_id = d.doc_id AND l.rank = s.rank
"""

VOCABULARY_STATS = "WITH " + CORPUS_CTES + """
SELECT term, count(*)::BIGINT AS df, sum(n)::BIGINT AS cf,
       ln((SELECT n_docs FROM nd)::DOUBLE / count(*)) AS idf
FROM tc GROUP BY term
"""

KEYWORD_INDEX = "WITH " + CORPUS_CTES + """
SELECT term, list_sort(list(CAST(doc_id AS VARCHAR))) AS doc_ids, count(*)::BIGINT AS n_pages
FROM labels GROUP BY term
"""

LABEL_POPULARITY = "WITH " + CORPUS_CTES + """
SELECT rk::INTEGER AS rank, term, n_pages FROM (
  SELECT term, n_pages, row_number() OVER (ORDER BY n_pages DESC, term ASC) AS rk
  FROM (SELECT term, count(DISTINCT doc_id)::BIGINT AS n_pages FROM labels GROUP BY term))
WHERE rk <= 100
"""

KEYWORD_SEARCH = "WITH " + CORPUS_CTES + "SELECT request_id, query, doc_id FROM ksearch"

SEARCH_RESULT_PAGES = "WITH " + CORPUS_CTES + """
SELECT k.request_id, k.query, k.doc_id, c.title, c.rev_id
FROM ksearch k JOIN cur c ON c.page_id = k.doc_id
"""

SEARCH_MISS_REPORT = "WITH " + CORPUS_CTES + """
SELECT query, count(*)::BIGINT AS n_requests, count(DISTINCT session_id)::BIGINT AS n_sessions
FROM sreq
WHERE query IS NOT NULL AND request_id NOT IN (SELECT request_id FROM ksearch)
GROUP BY query
"""

DAILY_SEARCH_HIT_RATE = "WITH " + CORPUS_CTES + """
SELECT day, count(*)::BIGINT AS n_requests, count(hit)::BIGINT AS n_hits,
       count(hit) / count(*) AS hit_rate
FROM (SELECT CAST(timezone('UTC', s.ts) AS DATE) AS day, h.request_id AS hit
      FROM sreq s LEFT JOIN (SELECT DISTINCT request_id FROM ksearch) h USING (request_id))
GROUP BY day
"""

TOP_SEARCH_KEYWORDS_DAILY = "WITH " + CORPUS_CTES + """
SELECT day, rk::INTEGER AS rank, query, n_requests FROM (
  SELECT day, query, n_requests,
         row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, query ASC) AS rk
  FROM (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, query, count(*)::BIGINT AS n_requests
        FROM sreq WHERE query IS NOT NULL AND query <> '' GROUP BY ALL))
WHERE rk <= 10
"""

RANKED_TERM_SEARCH = "WITH " + CORPUS_CTES + """
SELECT query, rk::INTEGER AS rank, doc_id, tfidf FROM (
  SELECT t.term AS query, t.doc_id, t.tfidf,
         row_number() OVER (PARTITION BY t.term ORDER BY round(t.tfidf, 12) DESC, t.doc_id ASC) AS rk
  FROM tfidf t WHERE t.term IN (SELECT query FROM search_requests WHERE query IS NOT NULL))
WHERE rk <= 10
"""

PAGE_LOOKUP = "WITH " + CORPUS_CTES + "SELECT request_id, page_ref, found, text FROM plook"

PAGE_REQUEST_OUTCOMES_DAILY = "WITH " + CORPUS_CTES + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*)::BIGINT AS n_requests,
       count(*) FILTER (WHERE found)::BIGINT AS n_found,
       count(*) FILTER (WHERE NOT found)::BIGINT AS n_not_found,
       count(*) FILTER (WHERE page_ref = '7')::BIGINT AS n_hot
FROM plook GROUP BY ALL
"""

TOP_REQUESTED_PAGES = "WITH " + CORPUS_CTES + """
SELECT rk::INTEGER AS rank, page_id, title, n_requests FROM (
  SELECT c.page_id, c.title, f.n_requests,
         row_number() OVER (ORDER BY f.n_requests DESC, c.page_id ASC) AS rk
  FROM (SELECT page_ref, count(*)::BIGINT AS n_requests FROM plook WHERE found GROUP BY page_ref) f
  JOIN cur c ON CAST(c.page_id AS VARCHAR) = f.page_ref)
WHERE rk <= 20
"""

MULTI_WORD_SEARCH = "WITH " + CORPUS_CTES + """,
asked AS (
  SELECT query, list_distinct(regexp_extract_all(lower(replace(query, 'İ', 'i' || chr(775))), '[a-z]+')) AS words
  FROM (SELECT DISTINCT query FROM search_requests WHERE query IS NOT NULL)
),
hits AS (
  SELECT query, doc_id, sum(tfidf) AS score
  FROM (SELECT query, len(words) AS n, unnest(words) AS term FROM asked WHERE len(words) > 1) JOIN tfidf USING (term)
  GROUP BY query, n, doc_id HAVING count(*) = n
)
SELECT query, place::INTEGER AS rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(score, 12) DESC, doc_id) AS place FROM hits)
WHERE place <= 10
"""
