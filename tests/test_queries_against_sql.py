"""Compare every query that has a SQL equivalent against DuckDB, using generated and hand-written edge-case tables."""

import pytest

from tallyfit.plans import (
    classifiers,
    classifiers_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    recommender,
    recommender_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    words,
    words_sql,
)
from tests.support import assert_matches_sql, parametrize_tables

CASES = [
    (words.read_text_lines, words_sql.DOCUMENT_LINES),
    (words.tokenize_lines, words_sql.WORD_OCCURRENCES),
    (words.word_count, words_sql.WORD_COUNTS),
    (words.document_word_count, words_sql.DOCUMENT_WORD_COUNTS),
    (words.top_words_per_file, words_sql.TOP_WORDS_PER_FILE),
    (words.word_count_merge, words_sql.MERGED_WORD_COUNTS),
    (loading.read_ratings, loading_sql.RATINGS),
    (loading.read_titles, loading_sql.TITLES),
    (loading.read_labelled_pages, loading_sql.LABELLED_PAGES),
    (loading.read_unlabelled_pages, loading_sql.NEW_PAGES),
    (loading.rejected_lines, loading_sql.REJECTED_LINES),
    (loading.input_file_counts, loading_sql.FILE_COUNTS),
    (loading.first_pages, loading_sql.FIRST_PAGES),
    (streams.stream_word_count_job, streams_sql.FEED_WORD_COUNTS),
    (streams.stream_count_without_resends, streams_sql.MESSAGE_WORD_COUNTS),
    (streams.stream_land_lines, streams_sql.LANDED_LINES),
    (streams.stream_batch_count, streams_sql.INTERVAL_COUNTS),
    (streams.stream_window_count, streams_sql.WINDOW_COUNTS),
    (streams.stream_late_window_count, streams_sql.EVENT_TIME_WINDOW_COUNTS),
    (streams.stream_running_updates, streams_sql.RUNNING_UPDATES),
    (streams.stream_preview, streams_sql.RUNNING_TOP_WORDS),
    (streams.stream_rating_error, streams_sql.ERROR_BY_DAY),
    (streams.stream_classify_pages, streams_sql.PAGE_CLASSES),
    (features.category_index, features_sql.CATEGORY_INDEX),
    (features.unseen_categories, features_sql.UNSEEN_CATEGORIES),
    (features.page_features, features_sql.PAGE_VECTORS),
    (features.unlabelled_page_features, features_sql.NEW_PAGE_VECTORS),
    (features.feature_stats, features_sql.SLOT_STATS),
    (features.scaled_page_features, features_sql.SCALED_PAGE_VECTORS),
    (features.scaled_unlabelled_features, features_sql.SCALED_NEW_PAGE_VECTORS),
    (features.missing_value_profile, features_sql.MISSING_VALUE_PROFILE),
    (features.feature_auc, features_sql.FEATURE_AUC),
    (features.roc_curve, features_sql.ROC_CURVE),
    (classifiers.logistic_fit, classifiers_sql.LOGISTIC_WEIGHTS),
    (classifiers.logistic_score_pages, classifiers_sql.LOGISTIC_SCORES),
    (classifiers.logistic_evaluation, classifiers_sql.LOGISTIC_EVALUATION),
    (scoring.top_movies_for_user, scoring_sql.TOP_MOVIES_FOR_USER),
    (scoring.top_users_for_movie, scoring_sql.TOP_USERS_FOR_MOVIE),
    (scoring.top_movies_all_users, scoring_sql.TOP_MOVIES),
    (scoring.top_users_all_movies, scoring_sql.TOP_USERS),
    (scoring.top_unrated_movies, scoring_sql.TOP_UNRATED_MOVIES),
    (scoring.predict_ratings, scoring_sql.PAIR_PREDICTIONS),
    (scoring.join_predictions, scoring_sql.RATING_ERRORS),
    (scoring.rating_rmse, scoring_sql.OVERALL_ERROR),
    (scoring.rmse_by_movie, scoring_sql.ERROR_BY_MOVIE),
    (recommender.rating_stats, recommender_sql.RATING_COUNTS),
]


@parametrize_tables("tiny", "awkward")
@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_matches_sql(query, sql, tables, result):
    assert_matches_sql(result, sql, tables)
