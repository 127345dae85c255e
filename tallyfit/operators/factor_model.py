"""Matrix factorization model that predicts a rating as the dot product of a user vector and a movie vector."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit, size, sqrt

from tallyfit.functions.vectors import constant_array, unrolled_dot
from tallyfit.operators.joins import LookupTable, lookup_join
from tallyfit.operators.ordering import top_n_rows
from tallyfit.operators.ranking import top_matches
from tallyfit.operators.ratings import MOVIE, USER
from tallyfit.sources.output_tables import SnapshotTable


@dataclass(frozen=True)
class FactorModel:
    """Two factor tables, each with a unique ``user_id`` or ``movie_id`` first and ``features`` of length ``rank``.

    Predictions are never clipped to the rating scale. Rankings break ties by the lower id.
    """

    users: DataFrame
    movies: DataFrame
    rank: int

    @classmethod
    def from_tables(cls, users: DataFrame, movies: DataFrame) -> Self:
        """Create a model from pretrained factor tables."""
        return cls(
            users.select(USER, "features"),
            movies.select(MOVIE, "features"),
            vector_length(movies),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at ``path``."""
        vectors = SnapshotTable(spark, path).read()
        return cls.from_tables(
            vectors.filter(col("side") == "user").withColumnRenamed("id", USER),
            vectors.filter(col("side") == "movie").withColumnRenamed("id", MOVIE),
        )

    @property
    def n_users(self) -> int:
        return self._keyed_vectors[0].size.n_rows

    @property
    def n_movies(self) -> int:
        return self._keyed_vectors[1].size.n_rows

    def save(self, path: str) -> None:
        """Save the user and movie factors together as a new version of the snapshot table at ``path``."""
        SnapshotTable(self.users.sparkSession, path).replace(self.vectors())

    def vectors(self) -> DataFrame:
        """Return the union of both factor tables, with ``side`` (user or movie) and ``id`` as the first columns."""
        users = self.users.select(lit("user").alias("side"), "*").withColumnRenamed(
            USER, "id"
        )
        movies = self.movies.select(lit("movie").alias("side"), "*").withColumnRenamed(
            MOVIE, "id"
        )
        return users.unionByName(movies, allowMissingColumns=True)

    def with_users(self, new_users: DataFrame) -> Self:
        """Return a copy with ``new_users`` added. Existing users keep their vectors."""
        additions = new_users.join(self.users.select(USER), USER, "anti").select(
            self.users.columns
        )
        return replace(self, users=self.users.unionByName(additions))

    def predict(self, pairs: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add ``known_user``, ``known_movie`` and ``prediction``, which is null unless both are known.

        If ``pairs`` is expensive to compute, pass a DataFrame with a similar key distribution as ``like``
        to sample for hot keys instead.
        """
        users, movies = self._keyed_vectors
        like = pairs if like is None else like
        return movies.join_to(users.join_to(pairs, "left", like), "left", like).select(
            *pairs.columns,
            isnotnull("user_vector").alias("known_user"),
            isnotnull("movie_vector").alias("known_movie"),
            unrolled_dot("user_vector", "movie_vector", self.rank).alias("prediction"),
        )

    def predict_known(
        self, pairs: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Add ``prediction`` to ``pairs``, dropping rows with an unknown user or movie."""
        predictions = self.predict(pairs, like).filter(
            col("known_user") & col("known_movie")
        )
        return predictions.select(*pairs.columns, "prediction")

    def errors(self, ratings: DataFrame, *group_cols: str) -> DataFrame:
        """Compute prediction coverage and error metrics for each group of ratings."""
        error = col("prediction") - col("rating")
        return (
            self.predict(ratings)
            .groupBy(*group_cols)
            .agg(
                count("*").alias("n_ratings"),
                count_if(~col("known_user")).alias("n_unknown_user"),
                count_if(~col("known_movie")).alias("n_unknown_movie"),
                count("prediction").alias("n_matched"),
                avg(error).alias("mean_error"),
                F.sum(error * error).alias("squared_error"),
                sqrt(avg(error * error)).alias("rmse"),
            )
        )

    def top_movies_for(self, user_id: int, n: int) -> DataFrame:
        """Return a user's top ``n`` movies as ``rank, user_id, movie_id, score``; empty for an unknown user."""
        return self._top_for(self.users, user_id, self.movies, n)

    def top_users_for(self, movie_id: int, n: int) -> DataFrame:
        """Return a movie's top ``n`` users as ``rank, movie_id, user_id, score``; empty for an unknown movie."""
        return self._top_for(self.movies, movie_id, self.users, n)

    def top_movies(self, n: int, except_pairs: DataFrame | None = None) -> DataFrame:
        """Return each user's top ``n`` movies as ``user_id, rank, movie_id, score``, excluding ``except_pairs``."""
        return top_matches(self.users, self.movies, n, except_pairs)

    def top_users(self, n: int) -> DataFrame:
        """Return each movie's top ``n`` users as ``movie_id, rank, user_id, score``."""
        return top_matches(self.movies, self.users, n)

    @cached_property
    def _keyed_vectors(self) -> tuple[LookupTable, LookupTable]:
        users = self.users.select(USER, col("features").alias("user_vector"))
        movies = self.movies.select(MOVIE, col("features").alias("movie_vector"))
        return LookupTable(users, [USER]), LookupTable(movies, [MOVIE])

    def _top_for(
        self, query_factors: DataFrame, query_id: int, candidates: DataFrame, n: int
    ) -> DataFrame:
        query_key = query_factors.columns[0]
        candidate_key = candidates.columns[0]
        query_row = query_factors.filter(col(query_key) == query_id).first()
        scored_df = candidates.withColumn(
            "subject", constant_array(query_row.features if query_row else [])
        ).select(
            lit(query_id).cast("bigint").alias(query_key),
            candidate_key,
            unrolled_dot("subject", "features", self.rank).alias("score"),
        )
        return top_n_rows(
            scored_df,
            [-col("score"), candidate_key],
            n if query_row else 0,
            numbered_as="rank",
        )


def vector_length(vectors: DataFrame) -> int:
    """Return the length of the ``features`` arrays, or 1 for an empty table, where any length is valid."""
    first_row = vectors.select(size("features")).first()
    return first_row[0] if first_row else 1


def attach_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Left join each movie's ``title`` and place it after ``movie_id``. Unmatched movies get a null title."""
    columns = list(df.columns)
    columns.insert(columns.index(MOVIE) + 1, "title")
    return lookup_join(df, titles, [MOVIE], "left").select(columns)
