from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import col, desc, expr, stddev

from tallyfit.frames import create_local_df
from tallyfit.jobs.recommend import (
    ALS_SEARCH_SPACE,
    add_new_users,
    evaluate_recommender,
    tune_als,
)
from tallyfit.operators import als_blocks
from tallyfit.operators.als import AlsSettings, fit_als, fit_als_grid, warm_start_als
from tallyfit.operators.blocks import collect_blocks
from tallyfit.operators.factor_model import FactorModel
from tallyfit.operators.joins import BROADCAST_LIMIT_SETTING
from tallyfit.operators.splits import split_by_key, split_keyless
from tallyfit.plans import inputs, recommender
from tallyfit.storage import checkpointed
from tests.support import (
    assert_close_rows,
    timestamp_at,
    make_line_rows,
    parametrize_tables,
    collect_sorted_rows,
    write_tables,
)

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def ridge_solutions(ratings, fixed_factors, penalty=0.1):
    """Return each entity's rating count and ridge solution, given (entity_id, fixed_id, rating) triples."""
    rows_by_entity = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        if fixed_id in fixed_factors:
            rows_by_entity[entity_id].append([*fixed_factors[fixed_id][-1], rating])
    solutions = {}
    for entity_id, rows in rows_by_entity.items():
        x = np.array(rows)[:, :-1]
        r = np.array(rows)[:, -1]
        solutions[entity_id] = (
            len(r),
            np.linalg.solve(
                x.T @ x + penalty * len(r) * np.eye(x.shape[1]), x.T @ r
            ).tolist(),
        )
    return solutions


def reference_als(ratings, movies, iterations):
    ratings = [
        (user, movie, rating) for user, movie, rating in ratings if movie in movies
    ]
    for _ in range(iterations):
        users = ridge_solutions(ratings, movies)
        movies = ridge_solutions(by_movie(ratings), users)
    sides = {"user": users, "movie": movies}
    return sorted(
        (side, entity_id, *solution)
        for side, solutions in sides.items()
        for entity_id, solution in solutions.items()
    )


def by_movie(ratings):
    return [(movie, user, rating) for user, movie, rating in ratings]


def rows_by_id(vectors):
    return {row[0]: row for row in collect_sorted_rows(vectors)}


def collect_rating_triples(spark, tables):
    return collect_sorted_rows(inputs.rating_history(spark, tables).drop("rated_at"))


@pytest.fixture(scope="module")
def planted(spark):
    """Noisy synthetic ratings generated from rank-2 factors, with a split column."""
    rng = np.random.default_rng(0)
    users = rng.uniform(0.3, 1.8, (120, 2))
    movies = rng.uniform(0.3, 1.8, (60, 2))
    pairs = zip(rng.integers(0, 120, 5000).tolist(), rng.integers(0, 60, 5000).tolist())
    rows = [
        (user, movie, users[user] @ movies[movie] + rng.normal(0, 0.2))
        for user, movie in pairs
    ]
    return checkpointed(split_keyless(create_local_df(spark, rows, RATING_SCHEMA)))


@pytest.fixture(scope="module")
def many_users(tmp_path_factory):
    """Synthetic tables with 3,000 ratings from 300 users and one movie title."""
    rng = np.random.default_rng(1)
    samples = rng.integers(1, (301, 21, 6), (3000, 3)).tolist()
    tables = {
        "ratings": [
            (user, movie, float(rating), timestamp_at(n))
            for n, (user, movie, rating) in enumerate(samples)
        ],
        "movie_factors": list(enumerate(rng.random((20, 3)).tolist(), start=1)),
        "title_lines": make_line_rows(["1|First"]),
    }
    return write_tables(tmp_path_factory.mktemp("many-users"), tables)


@parametrize_tables("tiny", "awkward")
def test_warm_start_matches_reference_implementation(spark, tables):
    expected = reference_als(
        collect_rating_triples(spark, tables),
        rows_by_id(inputs.stored_model(spark, tables).movies),
        iterations=10,
    )
    assert_close_rows(
        collect_sorted_rows(recommender.als_warm_start(spark, tables)), expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 26], ids=["joins", "small blocks"])
def test_join_and_block_strategies_match_reference(
    spark, tiny_tables, configure, monkeypatch, broadcast_bytes
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    monkeypatch.setattr(als_blocks, "PAIRS_PER_BLOCK", 100)
    monkeypatch.setattr(als_blocks, "MAX_RATINGS_PER_TASK", 1000)
    movies = inputs.stored_model(spark, tiny_tables).movies

    model = warm_start_als(
        inputs.rating_history(spark, tiny_tables), movies, iterations=2
    )

    assert_close_rows(
        collect_sorted_rows(model.vectors()),
        reference_als(
            collect_rating_triples(spark, tiny_tables), rows_by_id(movies), iterations=2
        ),
    )


@pytest.mark.parametrize(
    "query",
    [
        recommender.als_fit,
        recommender.als_recommend_all,
        recommender.als_warm_start,
        recommender.als_error_curve,
        recommender.als_holdout_predictions,
    ],
)
def test_ratings_are_grouped_in_small_partitions_and_iterated_in_few_tasks(
    spark, many_users, monkeypatch, query
):
    expected = collect_sorted_rows(query(spark, many_users))
    original_user_table = als_blocks._user_table
    ratings_per_partition = []
    task_counts = []

    def user_table_spy(blocks, factors):
        # At this size, each partition produces one block.
        ratings_per_partition.extend(
            als_blocks._Block(*block).user_counts.sum()
            for block in collect_blocks(blocks)
        )
        task_counts.append(blocks.rdd.getNumPartitions())
        return original_user_table(blocks, factors)

    monkeypatch.setattr(als_blocks, "RATINGS_PER_PART", 400)
    monkeypatch.setattr(als_blocks, "_user_table", user_table_spy)

    assert_close_rows(collect_sorted_rows(query(spark, many_users)), expected)
    assert max(ratings_per_partition) < 600
    assert task_counts == [2]


def test_fit_preserves_64_bit_ids_and_solves_movie_factors_last(spark, awkward_tables):
    ratings = collect_rating_triples(spark, awkward_tables)
    vectors = recommender.als_fit(spark, awkward_tables)
    users, movies = (
        rows_by_id(vectors.filter(col("side") == side).drop("side"))
        for side in ("user", "movie")
    )

    assert set(users) == {user for user, _, _ in ratings} >= {1, 1 + 2**32}
    for movie, (n_ratings, vector) in ridge_solutions(by_movie(ratings), users).items():
        assert movies.pop(movie) == (movie, n_ratings, pytest.approx(vector, abs=1e-4))
    assert not movies


def test_holdout_rmse_matches_spark_ml(planted):
    train = planted.filter("split = 'train'")
    holdout = planted.filter("split != 'train'")
    spark_als = ALS(
        rank=5, maxIter=10, regParam=0.1, userCol="user_id", itemCol="movie_id", seed=1
    ).setNumBlocks(2)
    expected = RegressionEvaluator(labelCol="rating").evaluate(
        spark_als.fit(train).transform(holdout)
    )

    rmse = fit_als(train).errors(holdout).first().rmse

    assert rmse == pytest.approx(expected, rel=0.1)
    assert rmse < 0.4 * holdout.agg(stddev("rating")).first()[0]


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 26, 2000], ids=["together", "in parts"]
)
def test_grid_fit_matches_individual_fits(planted, configure, broadcast_bytes):
    grid = {
        "a": AlsSettings(3, 2, 0.1),
        "b": AlsSettings(3, 1, 0.1),
        "c": AlsSettings(2, 3, 0.01),
    }
    individual_models = {
        name: fit_als(planted, settings) for name, settings in grid.items()
    }
    expected_errors = {
        name: model.errors(planted).first().rmse
        for name, model in individual_models.items()
    }
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)

    models = fit_als_grid(planted.repartition(3), grid)

    for name, model in individual_models.items():
        assert_close_rows(
            collect_sorted_rows(models.model(name).vectors()),
            collect_sorted_rows(model.vectors()),
        )
    assert models.rmse(planted) == (5000, pytest.approx(expected_errors))


def test_fit_is_unaffected_by_narrow_types_and_rows_with_nulls(spark):
    rows = [(1, 1, 4), (1, 2, 3), (2, 1, 5)]
    settings = AlsSettings(2, 1, 0.1)
    raw = create_local_df(
        spark,
        [*rows, (None, 3, 1), (3, 1, None)],
        "user_id int, movie_id smallint, rating int",
    )
    clean = create_local_df(spark, rows, RATING_SCHEMA)
    assert_close_rows(
        collect_sorted_rows(fit_als(raw, settings).vectors()),
        collect_sorted_rows(fit_als(clean, settings).vectors()),
    )


def test_fit_raises_on_numeric_overflow(spark):
    with pytest.raises(Exception, match="exceed double precision"):
        fit_als(create_local_df(spark, [(1, 1, 1e200), (2, 1, 3.0)], RATING_SCHEMA))


def test_rmse_counts_each_matched_rating_once(spark):
    users = create_local_df(
        spark, [(1, [3.0]), (2, [3.0])], "user_id bigint, features array<float>"
    )
    movies = create_local_df(
        spark, [(1, [1.0]), (2, [1.0])], "movie_id bigint, features array<float>"
    )
    ratings = create_local_df(
        spark, [(1, 1, 4.0), (1, 2, 3.0), (2, 1, 5.0), (9, 1, 2.0)], RATING_SCHEMA
    )
    errors = (
        FactorModel.from_tables(users, movies).errors(ratings.union(ratings)).first()
    )
    assert (errors.n_ratings, errors.n_matched, errors.rmse) == (
        8,
        6,
        pytest.approx(1.290994),
    )


@parametrize_tables("tiny", "awkward")
def test_new_user_fold_in_is_exact_and_idempotent(spark, tmp_path, tables):
    stored_model = inputs.stored_model(spark, tables)
    existing_users = rows_by_id(stored_model.users)
    solutions = ridge_solutions(
        [
            row
            for row in collect_rating_triples(spark, tables)
            if row[0] not in existing_users
        ],
        rows_by_id(stored_model.movies),
    )

    new_users = recommender.als_fold_in_users(spark, tables, str(tmp_path))
    assert_close_rows(
        collect_sorted_rows(new_users),
        sorted((user, *solution) for user, solution in solutions.items()),
    )

    updated_model = FactorModel.load(spark, str(tmp_path))
    assert add_new_users(
        updated_model, inputs.rating_history(spark, tables), str(tmp_path)
    ).isEmpty()
    expected_users = sorted(
        [*existing_users.values(), *collect_sorted_rows(new_users.drop("n_ratings"))]
    )
    assert (
        collect_sorted_rows(FactorModel.load(spark, str(tmp_path)).users)
        == expected_users
    )


@parametrize_tables("tiny", "awkward")
def test_holdout_prediction_is_null_only_for_cold_starts(spark, tables):
    rows = collect_sorted_rows(recommender.als_holdout_predictions(spark, tables))
    users, movies = (
        {row[side] for row in rows if row[3] == "train"} for side in (0, 1)
    )

    assert [row[:3] for row in rows] == collect_rating_triples(spark, tables)
    assert all(
        (prediction is not None) == (user in users and movie in movies)
        for user, movie, *_, prediction in rows
    )


def test_holdout_predictions_outperform_mean_baseline(spark, small_tables):
    rows = collect_sorted_rows(recommender.als_holdout_predictions(spark, small_tables))
    holdout = np.array(
        [(row[2], row[4]) for row in rows if row[3] != "train" and row[4] is not None]
    )
    assert np.sqrt(np.mean(np.diff(holdout) ** 2)) < 0.75 * holdout[:, 0].std()


def test_error_curve_ends_at_default_model_rmse(spark, tiny_tables):
    curve = collect_sorted_rows(recommender.als_error_curve(spark, tiny_tables))
    by_split = recommender.als_holdout_predictions(spark, tiny_tables).groupBy("split")
    errors = dict(
        by_split.agg(expr("sqrt(avg(pow(prediction - rating, 2)))")).collect()
    )
    assert [iteration for iteration, _, _ in curve] == list(range(1, 11))
    assert curve[-1] == pytest.approx((10, errors["train"], errors["validation"]))
    assert curve[0][1] > curve[-1][1]


@parametrize_tables("tiny", "awkward")
def test_recommend_all_returns_top_ten_movies_per_user(spark, tables):
    model = fit_als(inputs.rating_history(spark, tables))
    movie_ids, _, movies = map(np.array, zip(*collect_sorted_rows(model.movies)))
    titles = dict(collect_sorted_rows(inputs.titles(spark, tables)))
    recommendations = collect_sorted_rows(recommender.als_recommend_all(spark, tables))

    top_scores = [
        np.sort(movies @ vector)[::-1][:10]
        for _, _, vector in collect_sorted_rows(model.users)
    ]
    np.testing.assert_allclose(
        [score for *_, score in recommendations], np.ravel(top_scores)
    )
    assert all(
        movie in movie_ids and title == titles.get(movie)
        for _, _, movie, title, _ in recommendations
    )


@pytest.mark.parametrize(
    ("job", "subject", "other"),
    [
        (recommender.recommend_movies_job, "user_id = 196", "movie_id"),
        (recommender.recommend_users_job, "movie_id = 100", "user_id"),
    ],
)
def test_jobs_rank_all_candidates_for_one_user_or_movie(
    spark, tiny_tables, job, subject, other
):
    ratings = inputs.rating_lines(spark, tiny_tables).records()
    _, users, movies, _ = zip(*collect_sorted_rows(ratings))
    model = fit_als(ratings)
    all_pairs = create_local_df(
        spark, product(set(users), set(movies)), "user_id bigint, movie_id bigint"
    ).filter(subject)
    expected = model.predict(all_pairs).orderBy(desc("prediction")).take(10)

    actual = job(spark, tiny_tables).orderBy("rank").collect()

    assert [row.score for row in actual] == pytest.approx(
        [row.prediction for row in expected]
    )
    assert len({row[other] for row in actual}) == 10
    assert (actual[0].n_ratings, actual[0].n_users, actual[0].n_movies) == (
        len(users),
        len(set(users)),
        len(set(movies)),
    )
    assert actual[0].train_rmse == pytest.approx(model.errors(ratings).first().rmse)


def test_grid_search_saves_model_with_lowest_validation_rmse(
    spark, tiny_tables, tmp_path
):
    lines = inputs.rating_lines(spark, tiny_tables)
    trials = evaluate_recommender(lines, str(tmp_path)).orderBy("trial").collect()
    best_trial = min(trials, key=lambda trial: trial.validation_rmse)

    assert [trial[1:4] for trial in trials] == list(product(*ALS_SEARCH_SPACE.values()))
    assert all(
        t.best
        == (t.test_rmse is not None)
        == (t.n_test_matched is not None)
        == (t is best_trial)
        for t in trials
    )
    errors = FactorModel.load(spark, f"{tmp_path}/model").errors(
        split_by_key(lines.records(), "line_id"), "split"
    )
    test, train, validation = (
        row[1:]
        for row in collect_sorted_rows(
            errors.select("split", "n_ratings", "n_matched", "rmse")
        )
    )
    assert train[:2] == (best_trial.n_train, best_trial.n_train)
    assert validation == pytest.approx(
        (
            best_trial.n_validation,
            best_trial.n_validation_matched,
            best_trial.validation_rmse,
        )
    )
    assert test == pytest.approx(
        (best_trial.n_test, best_trial.n_test_matched, best_trial.test_rmse)
    )


def test_tuning_selects_first_trial_when_validation_rmse_is_null(spark):
    ratings = create_local_df(
        spark,
        [(1, 1, 4.0, "train"), (2, 2, 3.0, "validation")],
        f"{RATING_SCHEMA}, split string",
    )
    _, trials = tune_als(ratings, [AlsSettings(2, 1, 0.1), AlsSettings(2, 1, 0.2)])
    assert collect_sorted_rows(
        trials.select("trial", "validation_rmse", "best", "n_test_matched")
    ) == [
        (0, None, True, 0),
        (1, None, False, None),
    ]


@parametrize_tables("large", "awkward", "empty")
@pytest.mark.usefixtures("any_merge_tree")
def test_approx_rating_stats_are_within_tolerance(spark, tables):
    ratings = inputs.rating_history(spark, tables)
    exact = [
        ratings.select(key).distinct().count()
        for key in ("user_id", "movie_id", ["user_id", "movie_id"])
    ]
    n_ratings, *estimates = recommender.approx_rating_stats(spark, tables).first()
    assert (n_ratings, estimates) == (ratings.count(), pytest.approx(exact, rel=0.05))
