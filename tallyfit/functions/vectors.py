"""Arithmetic on feature vectors stored as plain array columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    exp,
    expr,
    from_json,
    get,
    lit,
    transform,
    when,
    zip_with,
)


def constant_array(values: Sequence, element_type: str = "double") -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays of any length, summing left to right in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def unrolled_dot(left: str, right: str, length: int) -> Column:
    """Compute ``dot`` for two named columns of short, known length, unrolled to enable Spark code generation."""
    products = (
        f"double(get(`{left}`, {i})) * get(`{right}`, {i})" for i in range(length)
    )
    return expr(" + ".join(["0D", *products]))


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function. Extreme margins give exactly 0 or 1, never NaN."""
    return 1.0 / (1.0 + exp(-margin))


def standardize(
    vector: Column, means: Sequence[float], stds: Sequence[float]
) -> Column:
    """Standardize each feature as ``(value - mean) / std``, or 0 where ``std`` is 0."""
    mean = constant_array(means)
    std = constant_array(stds)
    return transform(
        vector,
        lambda x, i: when(get(std, i) > 0, (x - mean[i]) / std[i]).otherwise(0.0),
    )
