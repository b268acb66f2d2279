"""DuckDB reference SQL for continued EM training of a saved model."""

from topicloom.queries.shared_sql import WITH_FOLD_IN


def _em_iterations_sql(continue_condition: str) -> str:
    """Build EM CTEs with ``joint = phi * theta`` per iteration, document, known term and topic.

    ``earlier`` is the previous iteration's log-likelihood. Recursion continues while
    ``continue_condition``, a predicate on ``iteration``, ``earlier`` and ``likelihood``, holds.
    """
    return f"""{WITH_FOLD_IN},
iterations(iteration, earlier, doc_id, term, topic, k, extra, beta, size, length, joint) AS (
    SELECT 0, NULL::DOUBLE, doc_id, term, topic, k, extra, beta, size,
        n + sum(extra) OVER (PARTITION BY doc_id, term) AS length, phi * (n / k + extra) / length
    FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, topic) AS n FROM entries)
    UNION ALL (
        WITH norms AS (
            SELECT doc_id, term, sum(joint) AS norm FROM iterations GROUP BY ALL
        ), shares AS MATERIALIZED (
            SELECT *, joint / norm AS share, (SELECT fsum(ln(norm)) FROM norms) AS likelihood
            FROM iterations JOIN norms USING (doc_id, term)
        )
        SELECT iteration + 1, likelihood, doc_id, term, topic, k, extra, beta, size, length,
            (mass + beta - 1) / (total + size * (beta - 1)) * (n + extra) / length
        FROM shares
        JOIN (SELECT term, topic, sum(share) AS mass FROM shares GROUP BY ALL) USING (term, topic)
        JOIN (SELECT doc_id, topic, sum(share) AS n FROM shares GROUP BY ALL) USING (doc_id, topic)
        JOIN (SELECT topic, sum(share) AS total FROM shares GROUP BY ALL) USING (topic)
        WHERE {continue_condition}
    )
)"""


CONTINUED_MASSES = f"""
{_em_iterations_sql("iteration < 19")},
shares AS (
    SELECT term, topic, joint / sum(joint) OVER (PARTITION BY doc_id, term) AS share
    FROM iterations WHERE iteration = 19
)
SELECT term_index, term, topic, coalesce(sum(share), 0) AS mass
FROM cells LEFT JOIN shares USING (term, topic) WHERE model_name = 'news_em' GROUP BY 1, 2, 3
"""

LEARNING_CURVE = f"""
{_em_iterations_sql("iteration < 50 AND coalesce(abs(likelihood / earlier - 1) >= 0.0001, true)")},
curve AS (
    SELECT iteration, fsum(ln(probability)) AS log_likelihood,
        abs(log_likelihood / lag(log_likelihood) OVER (ORDER BY iteration) - 1) AS relative_change,
        coalesce(relative_change < 0.0001, false) AS converged
    FROM (SELECT iteration, sum(joint) AS probability FROM iterations
          GROUP BY iteration, doc_id, term)
    GROUP BY iteration
)
SELECT * FROM curve
WHERE iteration <= (SELECT coalesce(min(iteration), 50) FROM curve WHERE converged)
"""
