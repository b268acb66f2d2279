"""DuckDB reference SQL for the lexicon queries."""

from topicloom.queries.shared_sql import (
    TOKENS_CTE,
    WORDS_CTE,
    lower_sql,
    segmentation_ctes,
)

_USER_WORDS = "(SELECT word FROM words WHERE kind = 'user' AND word IS NOT NULL)"

STOP_LIST_IMPACT = f"""
WITH {WORDS_CTE}, {TOKENS_CTE},
listed AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_files
    FROM (SELECT DISTINCT file_name, word FROM words WHERE kind = 'stop')
)
SELECT file_name, count(DISTINCT word) AS n_words,
    count(DISTINCT word) FILTER (term IS NOT NULL) AS n_words_seen, count(term) AS n_tokens,
    count(DISTINCT doc_id) AS n_docs, count(term) FILTER (n_files = 1) AS n_tokens_only_here
FROM listed LEFT JOIN tokens ON word = {lower_sql("term")} GROUP BY file_name
"""

USER_DICTIONARY_IMPACT = f"""
WITH {WORDS_CTE}, {segmentation_ctes("plain", "FROM articles", "'main'")}, {segmentation_ctes("cut", "FROM articles")}
SELECT term, count(*) FILTER (side = 0) AS n_before, count(*) FILTER (side = 1) AS n_after,
    term IN {_USER_WORDS} AS is_user_word
FROM (SELECT term, 0 AS side FROM plain UNION ALL SELECT term, 1 FROM cut)
GROUP BY term HAVING n_before != n_after
"""

NEW_WORD_CANDIDATES = rf"""
WITH {WORDS_CTE}, {segmentation_ctes("cut", "FROM articles")},
leftovers AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS stretch
    FROM cut ANTI JOIN (FROM words WHERE kind IN ('main', 'user')) ON word = term
    WHERE regexp_full_match(term, '\p{{Han}}')
), stretches AS (
    SELECT doc_id, string_agg(term, '' ORDER BY place) AS candidate
    FROM leftovers GROUP BY doc_id, run_no, stretch HAVING count(*) >= 2
)
SELECT candidate, count(DISTINCT doc_id) AS n_docs, count(*) AS n_occurrences,
    count(DISTINCT source) AS n_sources
FROM stretches JOIN articles USING (doc_id) GROUP BY candidate HAVING n_docs >= 3
"""

PHRASE_CANDIDATES = f"""
WITH {WORDS_CTE}, {segmentation_ctes("cut", "FROM articles", "'main'")},
pairs AS (
    SELECT left_term, right_term, count(*) AS n, count(*) * sum(count(*)) OVER () AS observed,
        sum(count(*)) OVER (PARTITION BY left_term) * sum(count(*)) OVER (PARTITION BY right_term)
            AS by_chance
    FROM (SELECT term AS left_term,
                 lead(term) OVER (PARTITION BY doc_id ORDER BY place) AS right_term FROM cut)
    WHERE right_term IS NOT NULL GROUP BY left_term, right_term
)
SELECT left_term, right_term, n, ln(observed / by_chance) AS pmi,
    left_term || right_term IN {_USER_WORDS} AS is_listed
FROM pairs WHERE n >= 5 AND observed >= 50 * by_chance
"""
