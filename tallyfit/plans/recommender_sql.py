"""DuckDB reference SQL for the queries in ``recommender`` that have a SQL equivalent."""

RATING_COUNTS = """
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
           (SELECT count(*) FROM ratings) - count(*) AS n_unusable
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
"""
