"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyfit.plans import (
    classifiers,
    features,
    loading,
    recommender,
    scoring,
    streams,
    words,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            words,
            loading,
            streams,
            features,
            classifiers,
            recommender,
            scoring,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
