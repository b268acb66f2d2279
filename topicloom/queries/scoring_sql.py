"""DuckDB reference SQL for the scoring queries."""

from topicloom.queries.shared_sql import (
    ANALYZED_ARTICLES_CTES,
    CELLS_CTE,
    WITH_FOLD_IN,
    WORDS_CTE,
    analysis_ctes,
    fold_in_ctes,
)

FOLD_IN_WEIGHTS = f"""
{WITH_FOLD_IN},
places AS (
    SELECT doc_id, unnest(range(k))::INT AS topic
    FROM (SELECT doc_id, (SELECT k FROM saved_models WHERE model_name = 'news_em') AS k
          FROM segmented_docs)
)
SELECT doc_id, topic, coalesce(n_known, 0) AS n_known, coalesce(weight, 0) AS weight
FROM places LEFT JOIN fitted USING (doc_id, topic)
"""

TOPIC_TERM_MATRIX = f"""
WITH {CELLS_CTE} SELECT model_name, topic, term_index, term, mass, weight FROM cells
"""

TOP_TERMS = f"WITH {CELLS_CTE} SELECT model_name, topic, rank, term, weight FROM cells WHERE rank <= 20"

TOP_DOCUMENTS = f"""
{WITH_FOLD_IN},
ordered AS (
    SELECT topic, doc_id, weight,
        row_number() OVER (PARTITION BY topic ORDER BY round(weight, 9) DESC, doc_id)::INT AS place
    FROM fitted
)
SELECT topic, place AS rank, doc_id, weight FROM ordered WHERE place <= 20
"""

_MIXTURES = (
    "SELECT doc_id, list(weight ORDER BY topic) AS weights FROM fitted GROUP BY doc_id"
)
_PUTS = "SELECT DISTINCT event_id AS doc_id, text FROM article_feed WHERE op = 'put'"

STRONGEST_DOCUMENTS = f"""
WITH archive AS MATERIALIZED ({WITH_FOLD_IN} {_MIXTURES}),
requests AS MATERIALIZED (
    WITH RECURSIVE {WORDS_CTE}, {analysis_ctes("terms", _PUTS)}, {CELLS_CTE}, {fold_in_ctes("terms")} {_MIXTURES}
), scored AS (
    SELECT requests.doc_id AS event_id, archive.doc_id,
        list_inner_product(requests.weights, archive.weights) AS score
    FROM requests, archive
)
SELECT event_id,
    row_number() OVER (PARTITION BY event_id ORDER BY round(score, 9) DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scored QUALIFY rank <= 20
"""

TOP_TOPICS = (
    f"{WITH_FOLD_IN} SELECT doc_id, rank, topic, weight FROM fitted WHERE rank <= 3"
)

TERM_ASSIGNMENTS = f"""
{WITH_FOLD_IN},
shares AS (
    SELECT doc_id, term, topic, phi * theta / probability AS probability
    FROM entries JOIN fitted USING (doc_id, topic) JOIN entry_fits USING (doc_id, term)
)
SELECT * FROM shares QUALIFY
    row_number() OVER (PARTITION BY doc_id, term ORDER BY round(probability, 9) DESC, topic) = 1
"""

DISTINCTIVE_TERMS = f"""
{WITH_FOLD_IN},
leading_topics AS (
    SELECT doc_id, topic, count(*) OVER (PARTITION BY topic) AS in_topic, count(*) OVER () AS in_all
    FROM fitted WHERE rank = 1
), counts AS (
    SELECT topic, term, in_topic, in_all, count(DISTINCT doc_id) AS n_topic,
        sum(n_topic) OVER (PARTITION BY term)::BIGINT AS n_all
    FROM tokens JOIN leading_topics USING (doc_id) GROUP BY topic, term, in_topic, in_all
), scores AS (
    SELECT *, n_topic / in_topic * ln(n_topic / in_topic / (n_all / in_all)) AS score
    FROM counts WHERE n_topic * in_all > n_all * in_topic
)
SELECT topic,
    row_number() OVER (PARTITION BY topic ORDER BY round(score, 9) DESC, term)::INT AS rank,
    term, n_topic, n_all, score
FROM scores QUALIFY rank <= 20
"""

MONTHLY_TOPIC_SHARES = f"""
{WITH_FOLD_IN},
months AS (
    SELECT date_trunc('month', published_at)::DATE AS month, topic, count(*) AS n_docs,
        avg(weight) AS share
    FROM fitted JOIN segmented_docs USING (doc_id) WHERE published_at IS NOT NULL GROUP BY ALL
)
SELECT months.*, months.share / earlier.share AS growth
FROM months LEFT JOIN months AS earlier
    ON earlier.topic = months.topic AND earlier.month + INTERVAL 1 MONTH = months.month
"""

SOURCE_TOPIC_SHARES = f"""
WITH RECURSIVE {ANALYZED_ARTICLES_CTES}, {CELLS_CTE}, {fold_in_ctes("terms")}
SELECT source, topic, count(*) AS n_docs, avg(weight) AS share, share / any_value(overall) AS lift
FROM (SELECT *, avg(weight) OVER (PARTITION BY topic) AS overall FROM fitted)
JOIN articles USING (doc_id) GROUP BY source, topic
"""

TOPIC_CORRELATIONS = f"""
{WITH_FOLD_IN}
SELECT a.topic AS topic_a, b.topic AS topic_b,
    nullif(corr(a.weight, b.weight), 'NaN') AS correlation,
    count(*) FILTER (a.rank + b.rank = 3) AS n_top_pair
FROM fitted AS a JOIN fitted AS b ON a.doc_id = b.doc_id AND a.topic < b.topic GROUP BY 1, 2
"""
