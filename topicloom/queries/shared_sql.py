"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from __future__ import annotations

from topicloom.functions.tokens import STOP_WORDS

STOP_WORD_LIST = "[" + ", ".join(f"'{word}'" for word in STOP_WORDS) + "]"


def lower_sql(text: str) -> str:
    """Build SQL to lowercase text, preserving the dot of a capital dotted I, which DuckDB drops."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def split_lines_sql(text: str) -> str:
    raw_lines = (
        rf"regexp_extract_all(coalesce({text}, ''), '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')"
    )
    return f"list_transform({raw_lines}, lambda line: rtrim(line, chr(13) || chr(10)))"


def concat_lines_sql(text: str) -> str:
    return f"array_to_string(list_transform({split_lines_sql(text)}, lambda x: {trim_sql('x')}), '')"


WORDS_CTE = f"""words AS (
    SELECT file_name, kind, nullif({lower_sql(trim_sql("entry"))}, '') AS word FROM word_lists
)"""

TOKENS_CTE = """tokens AS (
    SELECT * FROM (
        SELECT doc_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS term
        FROM segmented_docs
    ) WHERE term IS NOT NULL
)"""

VOCABULARY_CTES = """vocabulary AS (
    SELECT (row_number() OVER (ORDER BY n DESC, term) - 1)::INT AS term_id, term, n
    FROM (SELECT term, count(DISTINCT doc_id) AS n FROM tokens GROUP BY term)
), pruned AS (
    SELECT term_id - 5 AS term_id, term, n FROM vocabulary WHERE vocabulary.term_id >= 5
)"""

MATRIX_CTES = r"""split_lines AS (
    SELECT *, string_split(rtrim(line, ' '), ' ') AS cells FROM matrix_lines
), parsed_lines AS (
    SELECT *, CASE
        WHEN coalesce(rtrim(line, ' '), '') = '' THEN 'blank'
        WHEN NOT list_bool_and(list_transform(cells, lambda cell:
            regexp_full_match(cell, '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(cell AS DOUBLE)), false))) THEN 'bad_cell'
    END AS fault FROM split_lines
), matrix AS (
    SELECT file_name, line_no, TRY_CAST(cells AS DOUBLE[]) AS counts, coalesce(fault, CASE
        WHEN len(cells) = (SELECT len(cells) FROM parsed_lines WHERE fault IS NULL
                           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        THEN 'ok' ELSE 'bad_width' END) AS status
    FROM parsed_lines
)"""

CELLS_CTE = """cells AS (
    SELECT *, sum(mass) OVER (PARTITION BY model_name, topic) AS total, mass / total AS weight,
        count(*) OVER (PARTITION BY model_name, topic) AS size,
        row_number() OVER (PARTITION BY model_name, topic ORDER BY mass DESC, term_index)::INT
            AS rank
    FROM (SELECT model_name, term_index, term, (generate_subscripts(mass, 1) - 1)::INT AS topic,
                 unnest(mass) AS mass FROM model_terms)
)"""


def segmentation_ctes(
    name: str, texts_query: str, word_kinds: str = "'main', 'user'"
) -> str:
    """Build CTEs segmenting a ``(doc_id, text)`` query into ``name(doc_id, run_no, place, term)``."""
    halfwidth = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    fullwidth = "".join(chr(ord(char) + 0xFEE0) for char in halfwidth)
    normalized = lower_sql(f"translate(text, '{fullwidth}', '{halfwidth}')")
    return rf"""{name}_runs AS (
    SELECT doc_id, generate_subscripts(runs, 1) AS run_no, unnest(runs) AS run
    FROM (SELECT doc_id, regexp_extract_all({normalized}, '\p{{Han}}+|[\p{{Latin}}0-9]+') AS runs
          FROM ({texts_query}))
), {name}_steps AS (
    SELECT run, start, start + coalesce(max(length(word)), 1) AS stop
    FROM (SELECT run, unnest(range(1, length(run) + 1)) AS start
          FROM (SELECT DISTINCT run FROM {name}_runs WHERE regexp_matches(run, '\p{{Han}}')))
    LEFT JOIN (SELECT DISTINCT word FROM words WHERE kind IN ({word_kinds}))
        ON substr(run, start, 2) = left(word, 2) AND substr(run, start, length(word)) = word
    GROUP BY run, start
), {name}_cuts AS (
    SELECT run, list_transform(cuts[2:], lambda stop, i: run[cuts[i]:stop - 1]) AS pieces
    FROM (SELECT run, list_reduce(list([start, stop] ORDER BY start), lambda done, step:
              CASE WHEN done[-1] = step[1] THEN list_append(done, step[2]) ELSE done END) AS cuts
          FROM {name}_steps GROUP BY run)
), {name} AS (
    SELECT doc_id, run_no, term,
        row_number() OVER (PARTITION BY doc_id ORDER BY run_no, piece_no) AS place
    FROM (SELECT doc_id, run_no, generate_subscripts(coalesce(pieces, [run]), 1) AS piece_no,
                 unnest(coalesce(pieces, [run])) AS term
          FROM {name}_runs LEFT JOIN {name}_cuts USING (run))
)"""


def quantity_merge_ctes(name: str, tokens_table: str) -> str:
    """Build CTEs for ``name(doc_id, place, term)``, merging numbers with their measure words."""
    return f"""{name}_pairs AS (
    SELECT doc_id, place, term, lead(term) OVER reading AS next_term,
        coalesce(regexp_full_match(term, '[0-9]+') AND lead(measure) OVER reading, false) AS fits
    FROM {tokens_table} LEFT JOIN (SELECT DISTINCT word AS term, true AS measure FROM words
                             WHERE kind = 'measure') USING (term)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), {name}_joins AS (
    SELECT *, fits AND count_if(fits) OVER (PARTITION BY doc_id, chain ORDER BY place) % 2 = 1
        AS joins
    FROM (SELECT *, count_if(NOT fits) OVER (PARTITION BY doc_id ORDER BY place) AS chain
          FROM {name}_pairs)
), {name} AS (
    SELECT doc_id, place, CASE WHEN joins THEN term || next_term ELSE term END AS term
    FROM {name}_joins QUALIFY NOT lag(joins, 1, false) OVER (PARTITION BY doc_id ORDER BY place)
)"""


def analysis_ctes(name: str, texts_query: str) -> str:
    """Build CTEs for analyzed tokens ``name(doc_id, place, term)``; ``name_all`` keeps stop words."""
    flattened_query = (
        f"SELECT doc_id, {concat_lines_sql('text')} AS text FROM ({texts_query})"
    )
    return f"""{segmentation_ctes(f"{name}_cut", flattened_query)},
{quantity_merge_ctes(f"{name}_joined", f"{name}_cut")},
{name}_all AS (SELECT doc_id, term, min(place) AS place FROM {name}_joined GROUP BY ALL),
{name} AS (SELECT * FROM {name}_all WHERE term NOT IN {STOP_WORD_LIST})"""


def fold_in_ctes(
    tokens_table: str = "tokens", models: str = "model_name = 'news_em'"
) -> str:
    """Build fold-in inference CTEs for ``tokens_table``. Requires ``WITH RECURSIVE`` and ``cells``.

    ``entries`` has one row per model, document, in-vocabulary term and topic. ``fitted`` has one
    row per model, document and topic.
    """
    return f"""entries AS MATERIALIZED (
    SELECT model_name, doc_id, term, topic, k, size, beta, alpha[topic + 1] - 1 AS extra,
        (mass + beta - 1) / (total + size * (beta - 1)) AS phi
    FROM (SELECT DISTINCT doc_id, term FROM {tokens_table})
    JOIN cells USING (term) JOIN saved_models USING (model_name) WHERE {models}
), known AS MATERIALIZED (
    SELECT model_name, doc_id, list(phi ORDER BY topic) AS phis,
        list(extra ORDER BY topic) AS extras
    FROM entries GROUP BY model_name, doc_id, term
), bags AS MATERIALIZED (
    SELECT model_name, doc_id, extras, by_term,
        list_transform(extras, lambda e, t: list_transform(by_term, lambda p: p[t])) AS by_topic
    FROM (SELECT model_name, doc_id, extras, list(phis) AS by_term FROM known GROUP BY ALL)
), folding(step, model_name, doc_id, counts) AS (
    SELECT 0, model_name, doc_id, list_transform(extras, lambda e: len(by_term) / len(extras))
    FROM bags
    UNION ALL
    SELECT step + 1, model_name, doc_id,
        list_transform(by_topic, lambda phis, t: smoothed[t] * list_inner_product(phis, scales))
    FROM (
        SELECT *, list_transform(by_term, lambda p: 1 / list_inner_product(p, smoothed)) AS scales
        FROM (SELECT *, list_transform(counts, lambda n, t: n + extras[t]) AS smoothed
              FROM folding JOIN bags USING (model_name, doc_id) WHERE step < 20)
    )
), fitted AS (
    SELECT *, n / n_known AS weight, (n + extra) / (n_known + all_extras) AS theta,
        row_number() OVER (
            PARTITION BY model_name, doc_id ORDER BY round(weight, 9) DESC, topic)::INT AS rank
    FROM (
        SELECT model_name, doc_id, (generate_subscripts(counts, 1) - 1)::INT AS topic,
            unnest(counts) AS n, unnest(extras) AS extra, len(by_term)::INT AS n_known,
            list_sum(extras) AS all_extras
        FROM folding JOIN bags USING (model_name, doc_id) WHERE step = 20
    )
), entry_fits AS (
    SELECT model_name, doc_id, term, sum(phi * theta) AS probability
    FROM entries JOIN fitted USING (model_name, doc_id, topic) GROUP BY ALL
)"""


WITH_FOLD_IN = f"WITH RECURSIVE {TOKENS_CTE}, {CELLS_CTE}, {fold_in_ctes()}"
WITH_FOLD_IN_ALL_EM_MODELS = f"""WITH RECURSIVE {TOKENS_CTE}, {CELLS_CTE},
{fold_in_ctes(models="optimizer = 'em'")}"""
ANALYZED_ARTICLES_CTES = f"{WORDS_CTE}, {analysis_ctes('terms', 'FROM articles')}"
