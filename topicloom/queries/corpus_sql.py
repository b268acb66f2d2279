"""DuckDB reference SQL for the corpus queries."""

from topicloom.queries.shared_sql import (
    ANALYZED_ARTICLES_CTES,
    MATRIX_CTES,
    TOKENS_CTE,
    VOCABULARY_CTES,
    WORDS_CTE,
    analysis_ctes,
)

CLEAN_WORDS = f"""
WITH {WORDS_CTE}
SELECT kind, word, count(*) AS n_entries, count(DISTINCT file_name) AS n_files
FROM words WHERE word IS NOT NULL GROUP BY kind, word
"""

DOCUMENT_NUMBERS = """
SELECT doc_id, path, row_number() OVER (ORDER BY path) - 1 AS doc_index FROM articles
"""

PARSED_MATRIX_LINES = f"""
WITH {MATRIX_CTES}
SELECT file_name, line_no, status,
    CASE WHEN status = 'ok'
         THEN row_number() OVER (PARTITION BY status ORDER BY file_name, line_no) - 1 END AS doc_id,
    CASE WHEN status = 'ok' THEN counts END AS counts
FROM matrix
"""

EXPORTED_MATRIX_LINES = f"""
WITH {TOKENS_CTE}, {VOCABULARY_CTES},
columns AS (SELECT coalesce(list(term ORDER BY term_id), []) FROM pruned WHERE term_id < 200),
counted AS (SELECT doc_id, histogram(term) AS counts FROM tokens GROUP BY doc_id)
SELECT doc_id, row_number() OVER (ORDER BY doc_id) AS line_no,
    array_to_string(list_transform(terms, lambda term: coalesce(counts[term], 0)), ' ') AS line
FROM (SELECT doc_id, (FROM columns) AS terms FROM segmented_docs) LEFT JOIN counted USING (doc_id)
"""

MERGED_CORPUS = """
SELECT doc_id, event_id, path, source, text
FROM (SELECT *, 'put' AS op FROM articles UNION ALL BY NAME FROM article_feed)
QUALIFY op = 'put'
    AND row_number() OVER (PARTITION BY doc_id ORDER BY modified_at DESC, event_id DESC) = 1
"""

REFRESHED_VOCABULARY = f"""
WITH {ANALYZED_ARTICLES_CTES}, {analysis_ctes("later_terms", MERGED_CORPUS)},
counts AS (
    SELECT term, coalesce(n_before, 0) AS n_before, coalesce(n_after, 0) AS n_after
    FROM (SELECT term, count(*) AS n_before FROM terms GROUP BY term)
    FULL JOIN (SELECT term, count(*) AS n_after FROM later_terms GROUP BY term) USING (term)
)
SELECT term,
    (row_number() OVER (ORDER BY n_before DESC, IF(n_before = 0, -n_after, 0), term) - 1)::INT
        AS term_id,
    n_before, n_after
FROM counts
"""
