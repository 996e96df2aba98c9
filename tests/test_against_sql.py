"""Each query that SQL can state exactly is compared with its DuckDB statement."""

import pytest

from reelrank.operators import charts, lookups, scoring, search, updates
from reelrank.plans import serving
from reelrank.sources.tables import Tables
from tests.oracle import assert_same, duck

CASES = {
    "all_ratings": (lookups.all_ratings, lookups.ALL_RATINGS_SQL),
    "rated_by_user": (lookups.rated_by_user, lookups.RATED_BY_USER_SQL),
    "rating_of_pair": (lookups.rating_of_pair, lookups.RATING_OF_PAIR_SQL),
    "distinct_raters": (lookups.distinct_raters, lookups.DISTINCT_RATERS_SQL),
    "user_has_ratings": (lookups.user_has_ratings, lookups.USER_HAS_RATINGS_SQL),
    "next_user_id": (lookups.next_user_id, lookups.NEXT_USER_ID_SQL),
    "movie_titles": (lookups.movie_titles, lookups.MOVIE_TITLES_SQL),
    "attach_titles": (lookups.attach_titles, lookups.ATTACH_TITLES_SQL),
    "movie_exists": (lookups.movie_exists, lookups.MOVIE_EXISTS_SQL),
    "all_links": (lookups.all_links, lookups.ALL_LINKS_SQL),
    "resolve_movie": (lookups.resolve_movie, lookups.RESOLVE_MOVIE_SQL),
    "resolve_user": (lookups.resolve_user, lookups.RESOLVE_USER_SQL),
    "name_available": (lookups.name_available, lookups.NAME_AVAILABLE_SQL),
    "row_counts": (lookups.row_counts, lookups.ROW_COUNTS_SQL),
    "score_pairs": (scoring.score_pairs, scoring.SCORE_PAIRS_SQL),
    "top_k": (scoring.top_k, scoring.TOP_K_SQL),
    "recommend": (scoring.recommend, scoring.RECOMMEND_SQL),
    "recommend_all_users": (scoring.recommend_all_users, scoring.RECOMMEND_ALL_USERS_SQL),
    "recommend_all_users_approx": (scoring.recommend_all_users_approx, scoring.RECOMMEND_ALL_USERS_SQL),
    "unrated_candidates": (scoring.unrated_candidates, scoring.UNRATED_CANDIDATES_SQL),
    "genre_charts": (charts.genre_charts, charts.GENRE_CHARTS_SQL),
    "search_titles": (search.search_titles, search.SEARCH_TITLES_SQL),
    "search_labels": (search.search_labels, search.SEARCH_LABELS_SQL),
    "recommend_by_name": (serving.recommend_by_name, serving.RECOMMEND_BY_NAME_SQL),
    "predict_rating": (serving.predict_rating, serving.PREDICT_RATING_SQL),
    "predict_by_name": (serving.predict_by_name, serving.PREDICT_BY_NAME_SQL),
    "user_history": (serving.user_history, serving.USER_HISTORY_SQL),
    "typed_fields": (updates.typed_fields, updates.TYPED_FIELDS_SQL),
    "valid_rating": (updates.valid_rating, updates.VALID_RATING_SQL),
    "submit_ratings": (updates.submit_ratings_outcomes, updates.SUBMIT_RATINGS_SQL),
    "upsert_ratings": (updates.upsert_ratings, updates.UPSERT_RATINGS_SQL),
    "register_users": (updates.register_users, updates.REGISTER_USERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    fn, sql = CASES[name]
    assert_same(fn(Tables(spark, path)), duck(path), sql)
