"""DuckDB reference SQL for the text queries."""

from topicloom.queries.shared_sql import (
    ANALYZED_ARTICLES_CTES,
    STOP_WORD_LIST,
    TOKENS_CTE,
    WORDS_CTE,
    analysis_ctes,
    concat_lines_sql,
    split_lines_sql,
    lower_sql,
    segmentation_ctes,
    quantity_merge_ctes,
)


def _token_list_sql(condition: str = "term IS NOT NULL") -> str:
    return f"coalesce(list(term ORDER BY place) FILTER ({condition}), []) AS tokens"


_WITHOUT_STOP_WORDS = _token_list_sql(f"term NOT IN {STOP_WORD_LIST}")

FLATTENED_TEXTS = f"""
SELECT doc_id, len(lines)::INT AS n_lines, {concat_lines_sql("text")} AS concat_text,
    array_to_string(list_transform(lines, lambda line: line || ' '), '') AS space_text
FROM (SELECT *, {split_lines_sql("text")} AS lines FROM articles)
"""

MAIN_DICTIONARY_TOKENS = f"""
WITH {WORDS_CTE}, {segmentation_ctes("cut", "FROM articles", "'main'")}
SELECT doc_id, {_token_list_sql()} FROM articles LEFT JOIN cut USING (doc_id) GROUP BY doc_id
"""

USER_DICTIONARY_TOKENS = f"""
WITH {WORDS_CTE}, {segmentation_ctes("cut", "FROM articles")},
added AS (SELECT word FROM words WHERE kind = 'user'
          EXCEPT SELECT word FROM words WHERE kind = 'main')
SELECT doc_id, {_token_list_sql()}, count(word)::INT AS n_user
FROM articles LEFT JOIN cut USING (doc_id) LEFT JOIN added ON word = term GROUP BY doc_id
"""

ANALYZED_TEXTS = f"""
WITH {ANALYZED_ARTICLES_CTES}
SELECT doc_id, {_WITHOUT_STOP_WORDS}, count(term)::INT AS n_words
FROM articles LEFT JOIN terms_all USING (doc_id) GROUP BY doc_id
"""

TEXTS_WITHOUT_LISTED_WORDS = f"""
WITH {ANALYZED_ARTICLES_CTES},
kept AS (FROM terms ANTI JOIN (FROM words WHERE kind = 'stop') ON word = term)
SELECT doc_id, {_token_list_sql()} FROM articles LEFT JOIN kept USING (doc_id) GROUP BY doc_id
"""

ANALYZED_LINES = f"""
WITH {WORDS_CTE},
numbered AS (
    SELECT [doc_id, generate_subscripts(lines, 1)] AS doc_id, unnest(lines) AS text
    FROM (SELECT doc_id, {split_lines_sql("text")} AS lines FROM articles)
), {analysis_ctes("terms", "FROM numbered")}
SELECT numbered.doc_id[1] AS doc_id, numbered.doc_id[2]::INT AS line_no, {_WITHOUT_STOP_WORDS},
    count(term)::INT AS n_words
FROM numbered LEFT JOIN terms_all USING (doc_id) GROUP BY numbered.doc_id
"""

DISTINCT_TOKENS = f"""
WITH {TOKENS_CTE}, firsts AS (SELECT doc_id, term, min(place) AS place FROM tokens GROUP BY ALL)
SELECT doc_id, {_token_list_sql()} FROM segmented_docs LEFT JOIN firsts USING (doc_id) GROUP BY doc_id
"""

STOP_WORD_FLAGS = f"""
WITH {TOKENS_CTE}
SELECT term AS token, term IN {STOP_WORD_LIST} AS is_stop, count(*) AS n FROM tokens GROUP BY term
"""

MERGED_QUANTITIES = f"""
WITH {WORDS_CTE}, {TOKENS_CTE}, {quantity_merge_ctes("merged", "tokens")},
sizes AS (SELECT doc_id, coalesce(list_count(tokens), 0) AS size FROM segmented_docs)
SELECT doc_id, {_token_list_sql()}, (size - count(term))::INT AS n_merged
FROM sizes LEFT JOIN merged USING (doc_id) GROUP BY doc_id, size
"""

TOKENS_WITHOUT_STOP_WORDS = f"""
WITH {TOKENS_CTE}
SELECT doc_id, {_WITHOUT_STOP_WORDS}, count(*) FILTER (term IN {STOP_WORD_LIST})::INT AS n_dropped
FROM segmented_docs LEFT JOIN tokens USING (doc_id) GROUP BY doc_id
"""

TOKENS_WITHOUT_LISTED_WORDS = f"""
WITH {WORDS_CTE}, {TOKENS_CTE}
SELECT doc_id, {_token_list_sql("term IS NOT NULL AND word IS NULL")}, count(word)::INT AS n_dropped
FROM segmented_docs LEFT JOIN tokens USING (doc_id)
LEFT JOIN (SELECT DISTINCT word FROM words WHERE kind = 'stop') ON word = {lower_sql("term")}
GROUP BY doc_id
"""
