"""Tests that apply to every query in the catalog."""

import pytest

from tallyfit.plans.catalog import all_queries
from tests.support import parametrize_tables

# Global aggregates and parameter sweeps return a fixed number of rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "als_error_curve": 10,
    "als_evaluation_job": 27,
    "approx_rating_stats": 1,
    "compare_classifiers": 6,
    "logistic_evaluation": 1,
    "logistic_grid": 36,
    "rating_rmse": 1,
    "rating_stats": 1,
    "tree_depth_curve": 20,
    "tree_grid": 50,
}


@parametrize_tables("empty")
@pytest.mark.parametrize("query", all_queries().values(), ids=all_queries())
def test_runs_on_empty_tables(query, tables, result):
    assert len(result) == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)
