"""Compare queries with their DuckDB reference SQL on edge-case rows and on a sample corpus."""

import pytest

from tests.comparing import assert_matches_sql
from topicloom.queries import (
    corpus,
    corpus_sql,
    evaluation,
    evaluation_sql,
    lexicon,
    lexicon_sql,
    outputs,
    outputs_sql,
    scoring,
    scoring_sql,
    terms,
    terms_sql,
    text,
    text_sql,
    training,
    training_sql,
)

REFERENCE_SQL = {
    corpus.load_word_lists: corpus_sql.CLEAN_WORDS,
    corpus.assign_doc_ids: corpus_sql.DOCUMENT_NUMBERS,
    corpus.scan_count_matrix: corpus_sql.PARSED_MATRIX_LINES,
    corpus.export_count_matrix: corpus_sql.EXPORTED_MATRIX_LINES,
    corpus.merge_feed_into_corpus: corpus_sql.MERGED_CORPUS,
    corpus.refresh_vocabulary: corpus_sql.REFRESHED_VOCABULARY,
    text.flatten_lines: text_sql.FLATTENED_TEXTS,
    text.segment_text: text_sql.MAIN_DICTIONARY_TOKENS,
    text.segment_with_user_words: text_sql.USER_DICTIONARY_TOKENS,
    text.analyze_corpus: text_sql.ANALYZED_TEXTS,
    text.analyze_with_stop_lists: text_sql.TEXTS_WITHOUT_LISTED_WORDS,
    text.segment_lines: text_sql.ANALYZED_LINES,
    text.distinct_tokens: text_sql.DISTINCT_TOKENS,
    text.is_stop_word: text_sql.STOP_WORD_FLAGS,
    text.merge_quantities: text_sql.MERGED_QUANTITIES,
    text.drop_stop_words: text_sql.TOKENS_WITHOUT_STOP_WORDS,
    text.drop_listed_words: text_sql.TOKENS_WITHOUT_LISTED_WORDS,
    terms.doc_term_counts: terms_sql.DOCUMENT_TERM_COUNTS,
    terms.doc_word_count: terms_sql.DOCUMENT_WORD_COUNTS,
    terms.term_counts: terms_sql.TERM_COUNTS,
    terms.corpus_size: terms_sql.CORPUS_SIZES,
    terms.build_vocabulary: terms_sql.WHOLE_VOCABULARY,
    terms.prune_top_terms: terms_sql.PRUNED_VOCABULARY,
    terms.encode_tokens: terms_sql.ENCODED_TOKENS,
    terms.vectorize: terms_sql.COUNT_VECTORS,
    terms.fit_vectorize: terms_sql.TRAINING_VECTORS,
    lexicon.stop_list_impact: lexicon_sql.STOP_LIST_IMPACT,
    lexicon.user_dictionary_impact: lexicon_sql.USER_DICTIONARY_IMPACT,
    lexicon.new_word_candidates: lexicon_sql.NEW_WORD_CANDIDATES,
    lexicon.phrase_candidates: lexicon_sql.PHRASE_CANDIDATES,
    training.resume_training: training_sql.CONTINUED_MASSES,
    training.em_until_converged: training_sql.LEARNING_CURVE,
    scoring.fold_in_doc_weights: scoring_sql.FOLD_IN_WEIGHTS,
    scoring.topic_term_matrix: scoring_sql.TOPIC_TERM_MATRIX,
    scoring.top_terms_per_topic: scoring_sql.TOP_TERMS,
    scoring.top_docs_per_topic: scoring_sql.TOP_DOCUMENTS,
    scoring.search_archive_by_topics: scoring_sql.STRONGEST_DOCUMENTS,
    scoring.top_topics_per_doc: scoring_sql.TOP_TOPICS,
    scoring.term_topic_assignments: scoring_sql.TERM_ASSIGNMENTS,
    scoring.distinctive_terms_per_topic: scoring_sql.DISTINCTIVE_TERMS,
    scoring.topic_trends_by_month: scoring_sql.MONTHLY_TOPIC_SHARES,
    scoring.topic_share_by_source: scoring_sql.SOURCE_TOPIC_SHARES,
    scoring.topic_correlations: scoring_sql.TOPIC_CORRELATIONS,
    evaluation.em_log_likelihood: evaluation_sql.LOG_LIKELIHOODS,
    evaluation.em_log_prior: evaluation_sql.LOG_PRIORS,
    evaluation.topic_section_agreement: evaluation_sql.SECTION_AGREEMENT,
    evaluation.topic_coherence: evaluation_sql.TOPIC_COHERENCE,
    evaluation.vocabulary_coverage: evaluation_sql.VOCABULARY_COVERAGE,
    evaluation.poorly_explained_docs: evaluation_sql.WORST_EXPLAINED_DOCUMENTS,
    evaluation.align_model_topics: evaluation_sql.TOPIC_ALIGNMENT,
    evaluation.model_assignment_shift: evaluation_sql.ASSIGNMENT_SHIFT,
    outputs.save_model: outputs_sql.COMPACT_MODELS,
    outputs.save_full_model: outputs_sql.FULL_MODEL,
    outputs.write_topic_report: outputs_sql.TOPIC_REPORT,
}

# Together, these cover every code path that falls back from a broadcast to a join.
QUERIES_WITH_JOINS = [
    corpus.merge_feed_into_corpus,
    text.segment_with_user_words,
    text.segment_lines,
    text.drop_listed_words,
    terms.encode_tokens,
    lexicon.new_word_candidates,
    scoring.term_topic_assignments,
    scoring.topic_share_by_source,
    scoring.topic_term_matrix,
    evaluation.em_log_prior,
]

# These collect totals or write intermediate rows, so they must handle empty input.
QUERIES_WITH_TOTALS = [
    corpus.scan_count_matrix,
    corpus.export_count_matrix,
    corpus.merge_feed_into_corpus,
    corpus.refresh_vocabulary,
    terms.corpus_size,
    lexicon.phrase_candidates,
    training.resume_training,
    scoring.distinctive_terms_per_topic,
    scoring.search_archive_by_topics,
    scoring.topic_share_by_source,
    evaluation.em_log_likelihood,
    evaluation.topic_section_agreement,
    evaluation.topic_coherence,
    outputs.save_full_model,
    outputs.write_topic_report,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_JOINS, ids=name_of)
def test_query_matches_reference_sql_above_broadcast_limit(
    spark, odd_dir, tiny_broadcasts, query
):
    assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL[query], odd_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_TOTALS, ids=name_of)
def test_query_handles_empty_corpus(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), REFERENCE_SQL[query], empty_dir)
