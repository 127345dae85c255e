"""Reference models used as test baselines. They share no code with the library's implementations."""

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector

from tests.support import make_examples_df, collect_sorted_rows


def auc_tolerance(n_pages):
    """Return the AUC gap allowed between two models due to random variation on ``n_pages`` examples."""
    return 0.05 + 1.5 / np.sqrt(n_pages)


def auc_from_predictions(predictions, labels):
    return (predictions[labels == 1].mean() + 1 - predictions[labels == 0].mean()) / 2


def reference_gradient_descent(x, y, step, iterations=60, fraction=1.0):
    """Yield the weights and update norm after each iteration of gradient descent."""
    weights = np.zeros(x.shape[1])
    rng = np.random.default_rng(0)
    for t in range(1, iterations + 1):
        sample_mask = rng.random(len(y)) < fraction
        residuals = np.exp(-np.logaddexp(0, -x[sample_mask] @ weights)) - y[sample_mask]
        update = step / np.sqrt(t) * x[sample_mask].T @ residuals / sample_mask.sum()
        weights = weights - update
        yield weights, np.linalg.norm(update)
        if t > 1 and np.linalg.norm(update) < 0.001 * max(np.linalg.norm(weights), 1):
            return


def reference_logistic_predictions(x, y, is_train, iterations, step, fraction):
    *_, (weights, _) = reference_gradient_descent(
        x[is_train], y[is_train], step, iterations, fraction
    )
    return x @ weights > 0


def reference_tree_predictions(spark, x, y, is_train, impurity, max_depth, max_bins):
    def make_features_df(selector):
        return make_examples_df(spark, x[selector], y[selector]).withColumn(
            "features", array_to_vector("features")
        )

    tree = DecisionTreeClassifier(
        impurity=impurity, maxDepth=max_depth, maxBins=max_bins
    ).fit(make_features_df(is_train))
    return np.array(
        collect_sorted_rows(
            tree.transform(make_features_df(slice(None))).select(
                "line_id", "prediction"
            )
        )
    )[:, 1]


class ReferenceALS:
    """NumPy implementation of alternating least squares on (user, movie, rating) tuples."""

    def __init__(self, ratings, rank=5, iterations=10, penalty=0.1):
        users, movies, values = map(np.array, zip(*ratings))
        self.user_ids, users = np.unique(users, return_inverse=True)
        self.movie_ids, movies = np.unique(movies, return_inverse=True)

        def solve_factors(indices, fixed_factors):
            gram_matrices = np.zeros((indices.max() + 1, rank, rank))
            rhs = np.zeros((indices.max() + 1, rank))
            np.add.at(
                gram_matrices,
                indices,
                fixed_factors[:, :, None] * fixed_factors[:, None, :]
                + penalty * np.eye(rank),
            )
            np.add.at(rhs, indices, fixed_factors * values[:, None])
            return np.linalg.solve(gram_matrices, rhs[..., None])[..., 0]

        movie_factors = np.random.default_rng(0).random(
            (len(self.movie_ids), rank)
        ) / np.sqrt(rank)
        for _ in range(iterations):
            user_factors = solve_factors(users, movie_factors[movies])
            movie_factors = solve_factors(movies, user_factors[users])
        self.scores = user_factors @ movie_factors.T

    def score(self, users, movies):
        return self.scores[
            np.searchsorted(self.user_ids, users),
            np.searchsorted(self.movie_ids, movies),
        ]

    def rmse(self, ratings):
        users, movies, values = map(np.array, zip(*ratings))
        is_known = np.isin(users, self.user_ids) & np.isin(movies, self.movie_ids)
        return np.sqrt(
            np.mean(
                (self.score(users[is_known], movies[is_known]) - values[is_known]) ** 2
            )
        )
