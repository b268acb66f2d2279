"""DuckDB reference query for ranked search that scores every document exhaustively."""

_WORDS = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'))"""

BEST_DOCUMENTS = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_WORDS} AS term FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM postings GROUP BY doc_id
), totals AS (
    SELECT count(*) AS n_worded, sum(n)::BIGINT AS n_terms FROM lengths
), norms AS (
    SELECT doc_id, 25 + 75 * n * n_worded // n_terms AS norm FROM lengths, totals
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_worded + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals GROUP BY term, n_worded
), scores AS (
    SELECT item_id, doc_id,
        sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT item_id, {_WORDS} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
