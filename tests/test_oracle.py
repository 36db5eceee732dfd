"""Every query with reference SQL agrees with DuckDB over the same tables."""

import pytest

from revstar.plans import analytics as A
from revstar.plans import database as D
from revstar.plans import sentiment as S
from revstar.plans import streams as R
from tests import oracle

CASES = [
    (A.city_review_totals, A.CITY_REVIEW_TOTALS_SQL),
    (A.city_star_pivot, A.CITY_STAR_PIVOT_SQL),
    (A.all_city_star_pivot, A.ALL_CITY_STAR_PIVOT_SQL),
    (A.business_star_counts, A.BUSINESS_STAR_COUNTS_SQL),
    (A.search_categories, A.SEARCH_CATEGORIES_SQL),
    (A.top_cities_for_tag, A.TOP_CITIES_FOR_TAG_SQL),
    (A.businesses_in_category, A.BUSINESSES_IN_CATEGORY_SQL),
    (A.monthly_review_counts, A.MONTHLY_REVIEW_COUNTS_SQL),
    (A.seasonality_by_city_category, A.SEASONALITY_BY_CITY_CATEGORY_SQL),
    (A.top_categories, A.TOP_CATEGORIES_SQL),
    (A.category_city_ranking, A.CATEGORY_CITY_RANKING_SQL),
    (A.reconcile_review_counts, A.RECONCILE_REVIEW_COUNTS_SQL),
    (A.attribute_keys, A.ATTRIBUTE_KEYS_SQL),
    (A.category_dimension, A.CATEGORY_DIMENSION_SQL),
    (A.category_bridge, A.CATEGORY_BRIDGE_SQL),
    (A.friend_edges, A.FRIEND_EDGES_SQL),
    (A.friend_degrees, A.FRIEND_DEGREES_SQL),
    (A.review_row_slice, A.REVIEW_ROW_SLICE_SQL),
    (A.attribute_flags, A.ATTRIBUTE_FLAGS_SQL),
    (A.city_attributes, A.CITY_ATTRIBUTES_SQL),
    (A.top_jaccard_open, A.TOP_JACCARD_OPEN_SQL),
    (A.jaccard_all_cities, A.JACCARD_ALL_CITIES_SQL),
    (A.l1_normalize_geo, A.L1_NORMALIZE_GEO_SQL),
    (A.review_vote_totals, A.REVIEW_VOTE_TOTALS_SQL),
    (A.review_length_by_stars, A.REVIEW_LENGTH_BY_STARS_SQL),
    (A.open_share_by_city, A.OPEN_SHARE_BY_CITY_SQL),
    (A.rating_gap_by_business, A.RATING_GAP_BY_BUSINESS_SQL),
    (A.yearly_city_trend, A.YEARLY_CITY_TREND_SQL),
    (A.category_rating_spread, A.CATEGORY_RATING_SPREAD_SQL),
    (A.friend_overlap_reviewers, A.FRIEND_OVERLAP_REVIEWERS_SQL),
    (A.user_review_history, A.USER_REVIEW_HISTORY_SQL),
    (A.repeat_reviewers_by_business, A.REPEAT_REVIEWERS_BY_BUSINESS_SQL),
    (A.friend_recommendations, A.FRIEND_RECOMMENDATIONS_SQL),
    (A.nearby_competitors, A.NEARBY_COMPETITORS_SQL),
    (S.lexicon_gaps, S.LEXICON_GAPS_SQL),
    (S.split_dataset, S.SPLIT_DATASET_SQL),
    (S.class_balance, S.CLASS_BALANCE_SQL),
    (S.tokenize_reviews, S.TOKENIZE_REVIEWS_SQL),
    (S.remove_stop_words, S.REMOVE_STOP_WORDS_SQL),
    (S.build_vocabulary, S.BUILD_VOCABULARY_SQL),
    (S.encode_tokens, S.ENCODE_TOKENS_SQL),
    (S.pad_sequences, S.PAD_SEQUENCES_SQL),
    (S.text_to_vectors, S.TEXT_TO_VECTORS_SQL),
    (S.persist_features, S.TEXT_TO_VECTORS_SQL),
    (S.read_word_vectors, S.READ_WORD_VECTORS_SQL),
    (S.embedding_table, S.EMBEDDING_TABLE_SQL),
    (S.vocabulary_coverage, S.VOCABULARY_COVERAGE_SQL),
    (D.normalize_business, D.NORMALIZE_BUSINESS_SQL),
    (D.normalize_users, D.NORMALIZE_USERS_SQL),
    (D.normalize_reviews, D.NORMALIZE_REVIEWS_SQL),
    (D.patch_business_coordinates, D.PATCH_BUSINESS_COORDINATES_SQL),
    (D.load_review_database, D.LOAD_REVIEW_DATABASE_SQL),
    (D.audit_constraints, D.AUDIT_CONSTRAINTS_SQL),
    (D.quarantine_invalid_reviews, D.QUARANTINE_INVALID_REVIEWS_SQL),
    (D.merge_category_variants, D.MERGE_CATEGORY_VARIANTS_SQL),
    (D.write_clustered_tables, D.WRITE_CLUSTERED_TABLES_SQL),
    (D.export_coordinates_csv, D.EXPORT_COORDINATES_CSV_SQL),
    (D.export_top_categories_csv, D.EXPORT_TOP_CATEGORIES_CSV_SQL),
    (D.export_reviews_jdbc, D.EXPORT_REVIEWS_JDBC_SQL),
    (R.stream_review_ingest, R.STREAM_REVIEW_INGEST_SQL),
    (R.stream_city_star_counts, R.STREAM_CITY_STAR_COUNTS_SQL),
    (R.stream_daily_review_counts, R.STREAM_DAILY_REVIEW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    oracle.assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", [
    (A.all_city_star_pivot, A.ALL_CITY_STAR_PIVOT_SQL),
    (A.category_bridge, A.CATEGORY_BRIDGE_SQL),
    (S.text_to_vectors, S.TEXT_TO_VECTORS_SQL),
    (D.audit_constraints, D.AUDIT_CONSTRAINTS_SQL),
    (D.quarantine_invalid_reviews, D.QUARANTINE_INVALID_REVIEWS_SQL),
    (D.patch_business_coordinates, D.PATCH_BUSINESS_COORDINATES_SQL),
    (A.category_rating_spread, A.CATEGORY_RATING_SPREAD_SQL),
    (A.friend_overlap_reviewers, A.FRIEND_OVERLAP_REVIEWERS_SQL),
    (A.user_review_history, A.USER_REVIEW_HISTORY_SQL),
    (A.repeat_reviewers_by_business, A.REPEAT_REVIEWERS_BY_BUSINESS_SQL),
    (A.review_length_by_stars, A.REVIEW_LENGTH_BY_STARS_SQL),
    (A.open_share_by_city, A.OPEN_SHARE_BY_CITY_SQL),
    (A.friend_recommendations, A.FRIEND_RECOMMENDATIONS_SQL),
    (A.nearby_competitors, A.NEARBY_COMPETITORS_SQL),
    (S.lexicon_gaps, S.LEXICON_GAPS_SQL),
], ids=lambda c: getattr(c, "__name__", "sql"))
def test_odd_rows_match_reference_sql(spark, data_root, job, sql):
    odd = oracle.data_dir("odd")
    oracle.assert_same(job(spark, odd), sql, odd)
