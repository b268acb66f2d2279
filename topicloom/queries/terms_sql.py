"""DuckDB reference SQL for the term and vector queries."""

from topicloom.queries.shared_sql import MATRIX_CTES, TOKENS_CTE, VOCABULARY_CTES

_KNOWN_TERMS_CTE = (
    "known AS (SELECT term, term_index FROM model_terms WHERE model_name = 'news_em')"
)

DOCUMENT_TERM_COUNTS = f"""
WITH {TOKENS_CTE}
SELECT doc_id, term, count(*) AS n,
    row_number() OVER (PARTITION BY doc_id ORDER BY min(place))::INT AS first_seen
FROM tokens GROUP BY doc_id, term
"""

DOCUMENT_WORD_COUNTS = f"""
WITH {TOKENS_CTE}
SELECT doc_id, count(term)::INT AS n_tokens, count(DISTINCT term)::INT AS n_words
FROM segmented_docs LEFT JOIN tokens USING (doc_id) GROUP BY doc_id
"""

TERM_COUNTS = f"""
WITH {TOKENS_CTE}
SELECT term, count(DISTINCT doc_id) AS n_docs, count(*) AS n_occurrences FROM tokens GROUP BY term
"""

CORPUS_SIZES = f"""
WITH {MATRIX_CTES},
lengths AS (
    SELECT 'sparse' AS corpus, coalesce(list_unique(tokens), 0) AS stored, stored AS nonzero
    FROM segmented_docs
    UNION ALL
    SELECT 'dense', len(counts), len(list_filter(counts, lambda n: n != 0))
    FROM matrix WHERE status = 'ok'
)
SELECT corpus, count(stored) AS n_docs, coalesce(sum(stored), 0)::BIGINT AS n_entries,
    coalesce(sum(nonzero), 0)::BIGINT AS n_nonzero,
    CASE WHEN n_entries > 0 THEN least(1, 0.05 + 1 / n_entries) END AS batch_share
FROM (VALUES ('sparse'), ('dense')) AS corpora(corpus) LEFT JOIN lengths USING (corpus)
GROUP BY corpus
"""

WHOLE_VOCABULARY = f"WITH {TOKENS_CTE}, {VOCABULARY_CTES} SELECT * FROM vocabulary"

PRUNED_VOCABULARY = f"WITH {TOKENS_CTE}, {VOCABULARY_CTES} SELECT * FROM pruned"

ENCODED_TOKENS = f"""
WITH {TOKENS_CTE}, {_KNOWN_TERMS_CTE}
SELECT doc_id,
    coalesce(list(term_index ORDER BY place) FILTER (term_index IS NOT NULL), []) AS term_ids,
    (count(term) - count(term_index))::INT AS n_unknown
FROM segmented_docs LEFT JOIN tokens USING (doc_id) LEFT JOIN known USING (term) GROUP BY doc_id
"""

COUNT_VECTORS = f"""
WITH {TOKENS_CTE}, {_KNOWN_TERMS_CTE},
vectors AS (
    SELECT doc_id, list(term_index ORDER BY term_index) AS ids, list(n ORDER BY term_index) AS ns
    FROM (SELECT doc_id, term_index, count(*)::INT AS n FROM tokens JOIN known USING (term)
          GROUP BY ALL)
    GROUP BY doc_id
)
SELECT doc_id, (SELECT count(*)::INT FROM known) AS width, coalesce(ids, []) AS indices,
    coalesce(ns, []) AS counts
FROM segmented_docs LEFT JOIN vectors USING (doc_id)
"""

TRAINING_VECTORS = f"""
WITH {TOKENS_CTE}, {VOCABULARY_CTES},
vectors AS (
    SELECT doc_id, list(term_id ORDER BY term_id) AS ids, list(term ORDER BY term_id) AS words
    FROM (SELECT DISTINCT doc_id, term FROM tokens) JOIN pruned USING (term) GROUP BY doc_id
)
SELECT doc_id, (SELECT count(*)::INT FROM pruned) AS width, coalesce(ids, []) AS indices,
    coalesce(words, []) AS terms
FROM segmented_docs LEFT JOIN vectors USING (doc_id)
"""
