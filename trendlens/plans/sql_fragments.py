"""SQL fragments shared by the SQL definitions of the jobs.

They restate the cleaning, date and token rules in plain SQL over views
named like the tables, so each job's definition can be checked by another
engine.
"""

# Raw rows with the cleaned fields: pub_date, c_title, c_trim (trimmed,
# uncut body) and c_body (cut at 32,766 characters).
CLEAN_RAW_CTE = r"""
clean AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(substr(web_publication_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(substr(web_publication_date, 1, 10), '%Y-%m-%d') AS DATE) END AS pub_date,
    coalesce(regexp_replace(web_title, '[^a-zA-Z0-9 \n]', '', 'g'), 'N/A') AS c_title,
    trim(regexp_replace(body_text, '[^a-zA-Z0-9 \n]', '', 'g'), ' ' || chr(10)) AS c_trim,
    substr(trim(regexp_replace(body_text, '[^a-zA-Z0-9 \n]', '', 'g'), ' ' || chr(10)), 1, 32766) AS c_body
  FROM raw_articles r
)"""

# The conformed collection with UTC calendar dates.
CONFORMED_CTE = r"""
conformed AS (
  SELECT id, CAST(published_date AT TIME ZONE 'UTC' AS DATE) AS published_date,
         title, body_text, url, section
  FROM stored_articles WHERE published_date IS NOT NULL
)"""

STOP_CTE = r"""
sw AS (SELECT list(word) AS l FROM stop_words WHERE lang = 'english')"""

# Token lists of conformed articles: words and filtered_words.
TOKENS_CTE = CONFORMED_CTE + "," + STOP_CTE + r""",
tokens AS (
  SELECT c.*, w.words,
         list_filter(w.words, lambda x: NOT list_contains(sw.l, x)) AS filtered_words
  FROM conformed c
  CROSS JOIN sw
  CROSS JOIN LATERAL (SELECT list_filter(regexp_split_to_array(lower(c.body_text), '[ \t\n\r\f\x0B]'),
                                         lambda x: x <> '') AS words) w
)"""

# Postings of the search index over all stored articles with a body.
INDEX_CTE = r"""
idx_docs AS (
  SELECT id, CAST(published_date AT TIME ZONE 'UTC' AS DATE) AS published_date,
         list_filter(regexp_split_to_array(lower(body_text), '[ \t\n\r\f\x0B]'), lambda x: x <> '') AS tokens
  FROM stored_articles WHERE body_text IS NOT NULL
),
postings AS (
  SELECT t.term, d.id, d.published_date, count(*) AS tf, len(d.tokens) AS doc_len
  FROM idx_docs d, unnest(d.tokens) AS t(term)
  GROUP BY ALL
),
term_stats AS (SELECT term, count(*) AS doc_freq FROM postings GROUP BY term),
corpus AS (SELECT count(*) AS n_docs, avg(len(tokens)) AS avg_len FROM idx_docs),
queries AS (
  SELECT DISTINCT set_id, topic, w.term
  FROM topic_sets, unnest(words) AS w(term)
  WHERE w.term IS NOT NULL AND w.term <> ''
)"""

BM25_EXPR = (
    "ln(1 + (c.n_docs - s.doc_freq + 0.5) / (s.doc_freq + 0.5)) * p.tf"
    " / (p.tf + 1.2 * (0.25 + 0.75 * p.doc_len / c.avg_len))"
)
