"""DuckDB reference SQL for the evaluation queries."""

from topicloom.queries.shared_sql import (
    ANALYZED_ARTICLES_CTES,
    CELLS_CTE,
    WITH_FOLD_IN_ALL_EM_MODELS,
    WITH_FOLD_IN,
    TOKENS_CTE,
)

LOG_LIKELIHOODS = f"""
{WITH_FOLD_IN_ALL_EM_MODELS}
SELECT model_name, count(term) AS n_entries, coalesce(fsum(ln(probability)), 0) AS log_likelihood,
    favg(ln(probability)) AS avg_log_likelihood
FROM saved_models LEFT JOIN entry_fits USING (model_name) WHERE optimizer = 'em' GROUP BY model_name
"""

LOG_PRIORS = f"""
{WITH_FOLD_IN_ALL_EM_MODELS},
term_parts AS (
    SELECT model_name,
        fsum((beta - 1) * ln((mass + beta - 1) / (total + size * (beta - 1)))) AS term_part
    FROM cells JOIN (FROM saved_models WHERE optimizer = 'em') USING (model_name)
    GROUP BY model_name
)
SELECT model_name, count(DISTINCT doc_id) AS n_docs, term_part,
    coalesce(fsum(extra * ln(theta)), 0) AS doc_part, term_part + doc_part AS log_prior
FROM term_parts LEFT JOIN fitted USING (model_name) GROUP BY model_name, term_part
"""

SECTION_AGREEMENT = f"""
{WITH_FOLD_IN_ALL_EM_MODELS},
crossed AS (
    SELECT model_name, count(*) AS together,
        sum(together) OVER (PARTITION BY model_name) AS everything,
        sum(together) OVER (PARTITION BY model_name, topic) AS in_topic,
        sum(together) OVER (PARTITION BY model_name, section) AS in_section,
        row_number() OVER (PARTITION BY model_name, topic ORDER BY together DESC) AS place
    FROM fitted JOIN segmented_docs USING (doc_id) WHERE rank = 1 AND section IS NOT NULL
    GROUP BY model_name, topic, section
)
SELECT model_name, coalesce(sum(together), 0)::BIGINT AS n_docs,
    sum(together) FILTER (place = 1) / n_docs AS purity,
    2 * sum(together * ln(together * everything / (in_topic * in_section)))
        / nullif(sum(together * ln(everything * everything / (in_topic * in_section))), 0) AS nmi
FROM saved_models LEFT JOIN crossed USING (model_name) WHERE optimizer = 'em' GROUP BY model_name
"""

TOPIC_COHERENCE = f"""
WITH {TOKENS_CTE}, {CELLS_CTE},
heaviest AS (
    SELECT model_name, topic, rank, coalesce(holders, []) AS holders
    FROM cells LEFT JOIN (SELECT term, list(DISTINCT doc_id) AS holders FROM tokens GROUP BY term)
        USING (term)
    WHERE rank <= 10
)
SELECT b.model_name, b.topic, count(a.rank)::INT AS n_pairs,
    avg(ln((len(list_intersect(a.holders, b.holders)) + 1) / len(a.holders))) AS coherence
FROM heaviest AS b LEFT JOIN heaviest AS a
    ON a.model_name = b.model_name AND a.topic = b.topic AND a.rank < b.rank AND len(a.holders) > 0
GROUP BY 1, 2
"""

VOCABULARY_COVERAGE = f"""
WITH {ANALYZED_ARTICLES_CTES},
per_article AS (
    SELECT model_name, month, doc_id, count(term) AS words, count(term_index) AS known
    FROM (SELECT doc_id, date_trunc('month', modified_at)::DATE AS month,
                 unnest((SELECT list(DISTINCT model_name) FROM model_terms)) AS model_name
          FROM articles)
    LEFT JOIN terms USING (doc_id) LEFT JOIN model_terms USING (model_name, term) GROUP BY ALL
)
SELECT model_name, month, count(*) AS n_docs, sum(words)::BIGINT AS n_terms,
    sum(known)::BIGINT AS n_known, n_known / nullif(n_terms, 0) AS coverage,
    count(*) FILTER (known = 0) AS n_unscorable
FROM per_article GROUP BY model_name, month
"""

WORST_EXPLAINED_DOCUMENTS = f"""
{WITH_FOLD_IN},
fits AS (
    SELECT doc_id, count(*)::INT AS n_known, avg(ln(probability)) AS fit
    FROM entry_fits GROUP BY doc_id HAVING n_known >= 10
)
SELECT doc_id, source,
    row_number() OVER (PARTITION BY source ORDER BY round(fit, 9), doc_id)::INT AS rank,
    n_known, fit
FROM fits JOIN segmented_docs USING (doc_id) QUALIFY rank <= 5
"""

TOPIC_ALIGNMENT = f"""
WITH {CELLS_CTE},
topics AS (SELECT DISTINCT model_name, topic FROM cells),
overlap AS (
    SELECT a.model_name AS model_a, a.topic AS topic_a, b.model_name AS model_b, b.topic AS topic_b,
        sqrt(a.weight * b.weight) AS part
    FROM cells AS a JOIN cells AS b ON a.term = b.term AND a.model_name != b.model_name
    UNION ALL
    SELECT *, 0 FROM topics AS a JOIN topics AS b ON a.model_name != b.model_name
)
SELECT model_a, topic_a, model_b, topic_b, sum(part) AS similarity,
    row_number() OVER (PARTITION BY model_a, topic_a, model_b
                       ORDER BY round(similarity, 9) DESC, topic_b) = 1 AS is_best
FROM overlap GROUP BY model_a, topic_a, model_b, topic_b
"""

ASSIGNMENT_SHIFT = f"""
{WITH_FOLD_IN_ALL_EM_MODELS},
moves AS (
    SELECT coalesce(max(topic) FILTER (model_name = 'legacy_em' AND rank = 1), -1) AS old_topic,
        coalesce(max(topic) FILTER (model_name = 'news_em' AND rank = 1), -1) AS new_topic
    FROM segmented_docs LEFT JOIN fitted USING (doc_id) GROUP BY doc_id
)
SELECT old_topic, new_topic, count(*) AS n_docs,
    n_docs / sum(n_docs) OVER (PARTITION BY old_topic) AS share
FROM moves GROUP BY old_topic, new_topic
"""
