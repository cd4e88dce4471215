"""Every job with a SQL statement of its result is checked against DuckDB.

Each job runs on Spark over the Parquet tables; the statement runs in DuckDB
over the same files.  Both the regular tables and the small dirty copy (nulls,
repeated rows, repeated keys) are used.
"""

from __future__ import annotations

import os

import pytest

from marquee.plans import catalogue, genres, ratings, sessions, text
from tests.oracle import assert_same

CASES = {
    "top_profit_by_year": (catalogue.run_top_profit_by_year, catalogue.TOP_PROFIT_BY_YEAR_SQL),
    "top_profit_by_year_single": (catalogue.run_top_profit_by_year_single,
                                  catalogue.TOP_PROFIT_BY_YEAR_SINGLE_SQL),
    "yearly_release_summary": (catalogue.run_yearly_release_summary, catalogue.YEARLY_RELEASE_SUMMARY_SQL),
    "profit_rank_within_year": (catalogue.run_profit_rank_within_year,
                                catalogue.PROFIT_RANK_WITHIN_YEAR_SQL),
    "movies_quality_report": (catalogue.run_movies_quality_report, catalogue.MOVIES_QUALITY_REPORT_SQL),
    "conflicting_movie_versions": (catalogue.run_conflicting_movie_versions,
                                   catalogue.CONFLICTING_MOVIE_VERSIONS_SQL),
    "movies_without_genre": (catalogue.run_movies_without_genre, catalogue.MOVIES_WITHOUT_GENRE_SQL),
    "decade_genre_share": (catalogue.run_decade_genre_share, catalogue.DECADE_GENRE_SHARE_SQL),
    "high_rater_share": (ratings.run_high_rater_share, ratings.HIGH_RATER_SHARE_SQL),
    "movie_rating_stats": (ratings.run_movie_rating_stats, ratings.MOVIE_RATING_STATS_SQL),
    "user_rating_stats": (ratings.run_user_rating_stats, ratings.USER_RATING_STATS_SQL),
    "distinct_rater_count": (ratings.run_distinct_rater_count, ratings.DISTINCT_RATER_COUNT_SQL),
    "rating_value_histogram": (ratings.run_rating_value_histogram, ratings.RATING_VALUE_HISTOGRAM_SQL),
    "latest_rating_per_pair": (ratings.run_latest_rating_per_pair, ratings.LATEST_RATING_PER_PAIR_SQL),
    "rerated_pairs": (ratings.run_rerated_pairs, ratings.RERATED_PAIRS_SQL),
    "exact_duplicate_ratings": (ratings.run_exact_duplicate_ratings, ratings.EXACT_DUPLICATE_RATINGS_SQL),
    "invalid_rating_values": (ratings.run_invalid_rating_values, ratings.INVALID_RATING_VALUES_SQL),
    "orphan_ratings": (ratings.run_orphan_ratings, ratings.ORPHAN_RATINGS_SQL),
    "unrated_movies": (ratings.run_unrated_movies, ratings.UNRATED_MOVIES_SQL),
    "most_rated_movies": (ratings.run_most_rated_movies, ratings.MOST_RATED_MOVIES_SQL),
    "monthly_rating_activity": (ratings.run_monthly_rating_activity, ratings.MONTHLY_RATING_ACTIVITY_SQL),
    "user_cohort_retention": (ratings.run_user_cohort_retention, ratings.USER_COHORT_RETENTION_SQL),
    "movie_daily_cumulative_ratings": (ratings.run_movie_daily_cumulative_ratings,
                                       ratings.MOVIE_DAILY_CUMULATIVE_RATINGS_SQL),
    "popularity_rating_correlation": (ratings.run_popularity_rating_correlation,
                                      ratings.POPULARITY_RATING_CORRELATION_SQL),
    "genre_rating": (genres.run_genre_rating, genres.GENRE_RATING_SQL),
    "genre_rating_bag": (genres.run_genre_rating_bag, genres.GENRE_RATING_BAG_SQL),
    "summary_length_by_period": (genres.run_summary_length_by_period, genres.SUMMARY_LENGTH_BY_PERIOD_SQL),
    "summary_length_by_period_bag": (genres.run_summary_length_by_period_bag,
                                     genres.SUMMARY_LENGTH_BY_PERIOD_BAG_SQL),
    "genre_top_rater": (genres.run_genre_top_rater, genres.GENRE_TOP_RATER_SQL),
    "genre_top_rater_bag": (genres.run_genre_top_rater_bag, genres.GENRE_TOP_RATER_BAG_SQL),
    "genre_year_rating": (genres.run_genre_year_rating, genres.GENRE_YEAR_RATING_SQL),
    "genre_rating_distribution": (genres.run_genre_rating_distribution,
                                  genres.GENRE_RATING_DISTRIBUTION_SQL),
    "genre_year_rollup": (genres.run_genre_year_rollup, genres.GENRE_YEAR_ROLLUP_SQL),
    "genre_yearly_trend": (genres.run_genre_yearly_trend, genres.GENRE_YEARLY_TREND_SQL),
    "distinct_raters_per_genre": (genres.run_distinct_raters_per_genre,
                                  genres.DISTINCT_RATERS_PER_GENRE_SQL),
    "user_favorite_genre": (genres.run_user_favorite_genre, genres.USER_FAVORITE_GENRE_SQL),
    "user_genre_affinity": (genres.run_user_genre_affinity, genres.USER_GENRE_AFFINITY_SQL),
    "top_rated_movies_per_genre": (genres.run_top_rated_movies_per_genre,
                                   genres.TOP_RATED_MOVIES_PER_GENRE_SQL),
    "distinct_genre_pairs": (genres.run_distinct_genre_pairs, genres.DISTINCT_GENRE_PAIRS_SQL),
    "movie_genre_lists": (genres.run_movie_genre_lists, genres.MOVIE_GENRE_LISTS_SQL),
    "genre_cooccurrence": (genres.run_genre_cooccurrence, genres.GENRE_COOCCURRENCE_SQL),
    "genre_spelling_variants": (genres.run_genre_spelling_variants, genres.GENRE_SPELLING_VARIANTS_SQL),
    "summary_length_by_genre": (genres.run_summary_length_by_genre, genres.SUMMARY_LENGTH_BY_GENRE_SQL),
    "user_rating_sessions": (sessions.run_user_rating_sessions, sessions.USER_RATING_SESSIONS_SQL),
    "rating_gap_per_user": (sessions.run_rating_gap_per_user, sessions.RATING_GAP_PER_USER_SQL),
    "summary_word_counts": (text.run_summary_word_counts, text.SUMMARY_WORD_COUNTS_SQL),
    "top_words_per_genre": (text.run_top_words_per_genre, text.TOP_WORDS_PER_GENRE_SQL),
}


def _folders(base: str) -> list[str]:
    out = [os.path.join(base, "sf0.01")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    for cand in (os.path.join(base, "odd"), odd):
        if os.path.isdir(cand):
            out.append(cand)
            break
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name):
    run, sql = CASES[name]
    for folder in _folders(data_dir):
        assert_same(run(spark, folder), sql, folder)
