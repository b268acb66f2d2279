"""DuckDB reference SQL for the contents of saved models and reports."""

from topicloom.queries.scoring_sql import TOP_DOCUMENTS, TOP_TERMS
from topicloom.queries.shared_sql import CELLS_CTE, WITH_FOLD_IN

COMPACT_MODELS = f"""
WITH {CELLS_CTE}
SELECT model_name, term_index, topic, term, mass, optimizer, k, alpha[topic + 1] AS alpha, beta
FROM cells JOIN saved_models USING (model_name)
"""

FULL_MODEL = f"""
{WITH_FOLD_IN},
links AS (SELECT term, count(DISTINCT doc_id) AS n FROM tokens GROUP BY term)
SELECT 'term' AS kind, term_index::BIGINT AS id, topic, mass AS amount, coalesce(n, 0) AS n_links
FROM cells LEFT JOIN links USING (term) WHERE model_name = 'news_em'
UNION ALL
SELECT 'doc', doc_id, topic, n, n_known FROM fitted
"""

TOPIC_REPORT = f"""
WITH heaviest AS (SELECT * FROM ({TOP_TERMS}) WHERE model_name = 'news_em' AND rank <= 10),
report(topic, section, rank, label, weight) AS (
    SELECT topic, 0, 0, 'TOPIC: ' || topic, NULL FROM heaviest WHERE rank = 1
    UNION ALL SELECT topic, 1, rank, term, weight FROM heaviest
    UNION ALL SELECT topic, 2, 0, 'DOCS: ', NULL FROM heaviest WHERE rank = 1
    UNION ALL SELECT topic, 3, rank, doc_id::VARCHAR, weight FROM ({TOP_DOCUMENTS})
)
SELECT row_number() OVER (ORDER BY topic, section, rank)::INT AS line_no, label, weight FROM report
"""
