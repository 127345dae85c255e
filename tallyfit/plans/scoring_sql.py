"""DuckDB reference SQL for the queries in ``scoring``. Rankings are computed by brute force."""

from tallyfit.plans.loading_sql import TITLES

_SCORE_EXPR = "list_dot_product(user_factors.features::DOUBLE[], movie_factors.features::DOUBLE[])"
_ALL_SCORES = f"(SELECT user_id, movie_id, {_SCORE_EXPR} AS score FROM user_factors, movie_factors)"


def _top_ten_sql(scores: str, partition_col: str, candidate_col: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_col} ORDER BY score DESC, {candidate_col}) AS place
        FROM {scores} QUALIFY place <= 10
    )"""


# All valid ratings with their predictions (null for cold starts).
PREDICTED_RATINGS = f"""(
    SELECT ratings.*, user_factors.user_id IS NULL AS unknown_user, movie_factors.movie_id IS NULL AS unknown_movie,
           {_SCORE_EXPR} AS prediction, prediction - rating AS error
    FROM ratings
    LEFT JOIN user_factors ON user_factors.user_id = ratings.user_id
    LEFT JOIN movie_factors ON movie_factors.movie_id = ratings.movie_id
    WHERE ratings.user_id IS NOT NULL AND ratings.movie_id IS NOT NULL AND isfinite(rating)
)"""

TOP_MOVIES_FOR_USER = f"""
    SELECT place::INTEGER AS rank, user_id, movie_id, title, score
    FROM {_top_ten_sql(f"{_ALL_SCORES} WHERE user_id = 196", "user_id", "movie_id")} LEFT JOIN ({TITLES}) USING (movie_id)
"""

TOP_USERS_FOR_MOVIE = f"""
    SELECT place::INTEGER AS rank, movie_id, title, user_id, score
    FROM {_top_ten_sql(f"{_ALL_SCORES} WHERE movie_id = 100", "movie_id", "user_id")} LEFT JOIN ({TITLES}) USING (movie_id)
"""

TOP_MOVIES = f"""
    SELECT user_id, place::INTEGER AS rank, movie_id, title, score
    FROM {_top_ten_sql(_ALL_SCORES, "user_id", "movie_id")} LEFT JOIN ({TITLES}) USING (movie_id)
"""

TOP_USERS = f"""
    SELECT movie_id, place::INTEGER AS rank, user_id, score FROM {_top_ten_sql(_ALL_SCORES, "movie_id", "user_id")}
"""

TOP_UNRATED_MOVIES = f"""
    SELECT user_id, place::INTEGER AS rank, movie_id, score
    FROM {_top_ten_sql(f"{_ALL_SCORES} ANTI JOIN ratings USING (user_id, movie_id)", "user_id", "movie_id")}
"""

PAIR_PREDICTIONS = f"""
    SELECT user_id, movie_id, {_SCORE_EXPR} AS prediction
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings)
    JOIN user_factors USING (user_id) JOIN movie_factors USING (movie_id)
"""

RATING_ERRORS = f"""
    SELECT user_id, movie_id, rating, prediction, error FROM {PREDICTED_RATINGS} WHERE prediction IS NOT NULL
"""

OVERALL_ERROR = f"""
    SELECT count(*) AS n_ratings, count(*) FILTER (unknown_user) AS n_unknown_user,
           count(*) FILTER (unknown_movie) AS n_unknown_movie, count(error) AS n_matched,
           sqrt(avg(error * error)) AS rmse
    FROM {PREDICTED_RATINGS}
"""

ERROR_BY_MOVIE = f"""
    SELECT movie_id, title, count(*) AS n_ratings, count(error) AS n_matched, avg(error) AS mean_error,
           sqrt(avg(error * error)) AS rmse
    FROM {PREDICTED_RATINGS} LEFT JOIN ({TITLES}) USING (movie_id) GROUP BY movie_id, title
"""
