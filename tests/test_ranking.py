import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.frames import create_local_df
from tallyfit.operators import ranking
from tallyfit.operators.hot_keys import estimate_rows
from tallyfit.operators.joins import BROADCAST_LIMIT_SETTING
from tallyfit.operators.shortlists import approx_top_matches
from tallyfit.operators.tile_search import best_matches
from tallyfit.plans import scoring
from tallyfit.plans.inputs import stored_model
from tests.support import parametrize_tables, physical_plan, collect_sorted_rows


def brute_force_top_matches(queries, candidates, n, exclusions=()):
    rows = []
    for query_id, query in enumerate(queries):
        scores = sum((candidates * query).T)
        eligible_ids = [
            i
            for i in np.argsort(-scores, kind="stable")
            if (query_id, i) not in exclusions
        ]
        rows += [
            (query_id, rank, i, scores[i])
            for rank, i in enumerate(eligible_ids[:n], start=1)
        ]
    return rows


def make_vectors_df(spark, id_col, vectors):
    return create_local_df(
        spark, enumerate(vectors.tolist()), f"{id_col} bigint, features array<double>"
    )


def vectors_with_ties(rng, n_vectors, width=3):
    """Generate vectors with widely varying norms, including zero vectors and many duplicates."""
    vectors = rng.normal(size=(n_vectors, width)) * rng.lognormal(size=(n_vectors, 1))
    vectors[rng.random(n_vectors) < 0.3] = vectors[0]
    vectors[rng.random(n_vectors) < 0.1] = 0
    return vectors


def compute_recall(approx_matches, exact_matches):
    min_scores = {query_id: score for query_id, _, _, score in exact_matches}
    return np.mean(
        [score >= min_scores[query_id] for query_id, _, _, score in approx_matches]
    )


def get_shuffle_metrics(df, metric_name):
    """Return the metric for each shuffle, last shuffle first. The DataFrame must have been executed with AQE off."""

    def iter_exchange_metrics(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply(metric_name).value()
        for i in range(node.children().size()):
            yield from iter_exchange_metrics(node.children().apply(i))

    return list(iter_exchange_metrics(df._jdf.queryExecution().executedPlan()))


@settings(deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 2**32),
    n_queries=st.integers(1, 20),
    n_candidates=st.integers(1, 300),
    n=st.integers(1, 12),
    barred_share=st.sampled_from([0, 0.2, 0.97, 1]),
)
def test_single_tile_search_matches_brute_force(
    seed, n_queries, n_candidates, n, barred_share
):
    rng = np.random.default_rng(seed)
    queries = vectors_with_ties(rng, n_queries)
    candidates = vectors_with_ties(rng, n_candidates)
    exclusions = np.nonzero(rng.random((n_queries, n_candidates)) < barred_share)

    exclusions_table = pa.table(list(exclusions), ["query", "candidate"])
    matches = best_matches(
        np.arange(n_queries),
        queries,
        np.arange(n_candidates),
        candidates,
        n,
        exclusions_table,
    )

    assert collect_sorted_rows(matches) == brute_force_top_matches(
        queries, candidates, n, set(zip(*exclusions))
    )


def test_multi_tile_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "VECTORS_PER_BLOCK", 16)
    monkeypatch.setattr(ranking, "COPIES_WORTH_A_SHUFFLE", 4)
    rng = np.random.default_rng(1)
    queries = vectors_with_ties(rng, 40)
    candidates = vectors_with_ties(rng, 70)
    exclusions = (
        [(0, i) for i in range(70)]
        + [(1, i) for i in range(3, 70)]
        + [(q, q) for q in range(40)] * 2
    )

    matches_df = ranking.top_matches(
        make_vectors_df(spark, "user", queries),
        make_vectors_df(spark, "item", candidates),
        n=5,
        barred=create_local_df(
            spark,
            [*exclusions, (None, 1), (2, None), (99, 1), (2, 99)],
            "user bigint, item bigint",
        ),
    )

    assert matches_df.columns == ["user", "rank", "item", "score"]
    assert collect_sorted_rows(matches_df) == brute_force_top_matches(
        queries, candidates, 5, set(exclusions)
    )


def test_exclusions_per_search_are_bounded(spark, configure, monkeypatch):
    def bounded_search(query_ids, queries, candidate_ids, candidates, n, exclusions):
        if exclusions is not None and len(exclusions) > 1000:
            raise MemoryError(f"{len(exclusions)} barred pairs at once")
        return best_matches(
            query_ids, queries, candidate_ids, candidates, n, exclusions
        )

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    monkeypatch.setattr(ranking, "BARRED_PAIRS_PER_SLICE", 400)
    monkeypatch.setattr(ranking, "best_matches", bounded_search)
    rng = np.random.default_rng(3)
    queries = vectors_with_ties(rng, 200)
    candidates = vectors_with_ties(rng, 70)
    exclusions = [
        tuple(pair) for pair in np.argwhere(rng.random((200, 70)) < 0.4).tolist()
    ]
    vector_dfs = make_vectors_df(spark, "user", queries), make_vectors_df(
        spark, "item", candidates
    )

    matches_df = ranking.top_matches(
        *vector_dfs, 5, create_local_df(spark, exclusions, "user int, item int")
    )

    assert collect_sorted_rows(matches_df) == brute_force_top_matches(
        queries, candidates, 5, set(exclusions)
    )


def test_slices_without_queries_and_tiles_without_candidates_add_no_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(ranking, "VECTORS_PER_BLOCK", 1)
    monkeypatch.setattr(ranking, "BARRED_PAIRS_PER_SLICE", 1)
    monkeypatch.setattr(ranking, "TASKS_PER_CORE", 1)
    rng = np.random.default_rng(4)
    queries = vectors_with_ties(rng, 5)
    candidates = vectors_with_ties(rng, 8)
    exclusions = [
        (user, item) for user in range(40) for item in range(8) if (user + item) % 2
    ]
    vector_dfs = make_vectors_df(spark, "user", queries), make_vectors_df(
        spark, "item", candidates
    )

    matches_df = ranking.top_matches(
        *vector_dfs, 5, create_local_df(spark, exclusions, "user bigint, item bigint")
    )

    assert collect_sorted_rows(matches_df) == brute_force_top_matches(
        queries, candidates, 5, set(exclusions)
    )


def test_exclusions_are_shuffled_once_as_narrow_rows(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    rng = np.random.default_rng(5)
    queries = vectors_with_ties(rng, 200)
    candidates = vectors_with_ties(rng, 200)
    exclusions = [
        tuple(pair) for pair in np.argwhere(rng.random((200, 200)) < 0.5).tolist()
    ]
    vector_dfs = make_vectors_df(spark, "user", queries), make_vectors_df(
        spark, "item", candidates
    )

    matches_df = ranking.top_matches(
        *vector_dfs, 5, create_local_df(spark, exclusions, "user bigint, item bigint")
    )

    assert collect_sorted_rows(matches_df) == brute_force_top_matches(
        queries, candidates, 5, set(exclusions)
    )
    # Each row uses 8 bytes of overhead plus 8 for each of five columns; the few vector rows raise the mean slightly.
    assert (
        48
        <= get_shuffle_metrics(matches_df, "dataSize")[0]
        / get_shuffle_metrics(matches_df, "shuffleRecordsWritten")[0]
        < 50
    )
    assert get_shuffle_metrics(matches_df, "shuffleRecordsWritten") == [
        len(queries) + len(candidates) + len(exclusions)
    ]
    assert "HashAggregate" not in physical_plan(matches_df)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
@pytest.mark.parametrize(
    ("most_hot_queries", "n_repeats", "n_repeats_left"),
    [(10, 50, 50), (1, 50, 0), (10, 15000, 0)],
    ids=[
        "hot queries alone repeat often",
        "too many hot queries to list",
        "most queries repeat often",
    ],
)
def test_heavily_duplicated_exclusions_are_deduplicated_before_tile_shuffle(
    spark,
    configure,
    monkeypatch,
    broadcast_bytes,
    most_hot_queries,
    n_repeats,
    n_repeats_left,
):
    configure("spark.sql.adaptive.enabled", False)
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    monkeypatch.setattr(ranking, "BARRED_PAIRS_OF_A_HOT_QUERY", 1000)
    monkeypatch.setattr(ranking, "MOST_HOT_QUERIES", most_hot_queries)
    rng = np.random.default_rng(6)
    queries = vectors_with_ties(rng, 500)
    candidates = vectors_with_ties(rng, 100)
    regular_pairs = [
        tuple(pair) for pair in np.argwhere(rng.random((497, 100)) < 0.8).tolist()
    ]
    hot_key_pairs = [(498, item) for item in range(100)] * 40 + [(499, 7)] * 4000
    unmatched_pairs = [
        (None, 1),
        (498, None),
        (2, None),
        (None, None),
        (499, 999),
        (2, 999),
    ]
    exclusions = (
        regular_pairs + regular_pairs[:n_repeats] + hot_key_pairs + unmatched_pairs
    )
    vector_dfs = make_vectors_df(spark, "user", queries), make_vectors_df(
        spark, "item", candidates
    )

    matches_df = ranking.top_matches(
        *vector_dfs, 100, create_local_df(spark, exclusions, "user bigint, item bigint")
    )

    assert collect_sorted_rows(matches_df) == brute_force_top_matches(
        queries, candidates, 100, set(exclusions)
    )
    n_required_rows = (
        len(queries) + len(candidates) + len({*regular_pairs, *hot_key_pairs})
    )
    assert (
        get_shuffle_metrics(matches_df, "shuffleRecordsWritten")[0]
        == n_required_rows + n_repeats_left
    )


@pytest.mark.parametrize(
    "barred", [[], [(None, 1), (1, None), (None, None)]], ids=["no pairs", "null ids"]
)
def test_empty_or_null_exclusions_are_ignored(spark, barred):
    rng = np.random.default_rng(7)
    queries = vectors_with_ties(rng, 4)
    candidates = vectors_with_ties(rng, 6)
    vector_dfs = make_vectors_df(spark, "user", queries), make_vectors_df(
        spark, "item", candidates
    )

    matches_df = ranking.top_matches(
        *vector_dfs, 6, create_local_df(spark, barred, "user bigint, item bigint")
    )

    assert collect_sorted_rows(matches_df) == brute_force_top_matches(
        queries, candidates, 6
    )


def test_estimates_row_count_distinct_count_and_hot_keys(spark):
    users = [1] * 40000 + [2] * 20000 + [None] * 30000 + list(range(3, 30000))
    users_df = create_local_df(spark, [(user,) for user in users], "user bigint")

    estimate = estimate_rows(users_df, "user", hot_rows=1000, most_keys=10)

    assert estimate.n_rows == pytest.approx(len(users), rel=0.01)
    assert estimate.n_distinct == pytest.approx(len(set(users)), rel=0.2)
    assert estimate.hot_keys == pytest.approx({1: 40000, 2: 20000}, rel=0.2)
    assert list(
        estimate_rows(users_df, "user", hot_rows=1000, most_keys=1).hot_keys
    ) == [1]


def test_unknown_users_and_movies_get_no_recommendations(spark, awkward_tables):
    model = stored_model(spark, awkward_tables)
    assert (
        model.top_movies_for(12345, 10).count()
        == model.top_users_for(12345, 10).count()
        == 0
    )


@parametrize_tables("awkward", "tiny", "small", "large")
def test_approx_search_reaches_90_percent_recall_with_exact_scores(spark, tables):
    model = stored_model(spark, tables)
    approx_df = scoring.approx_top_movies(spark, tables)
    approx_matches = collect_sorted_rows(approx_df)
    exact_matches = collect_sorted_rows(model.top_movies(10))

    assert [row[:2] for row in approx_matches] == [row[:2] for row in exact_matches]
    assert approx_matches == sorted(
        approx_matches, key=lambda row: (row[0], -row[3], row[2])
    )
    assert model.predict(approx_df).filter("NOT score <=> prediction").isEmpty()
    assert compute_recall(approx_matches, exact_matches) >= 0.9


@pytest.mark.parametrize("width", [2, 40])
def test_approx_search_reaches_target_recall_regardless_of_memory_settings(
    spark, configure, monkeypatch, width
):
    rng = np.random.default_rng(2)
    queries = vectors_with_ties(rng, 1500, width)
    candidates = rng.normal(size=(400, width))
    vector_dfs = make_vectors_df(spark, "user", queries), make_vectors_df(
        spark, "item", candidates
    )
    approx_matches = collect_sorted_rows(approx_top_matches(*vector_dfs, 10))

    configure(BROADCAST_LIMIT_SETTING, 0)
    monkeypatch.setattr(ranking, "VECTORS_PER_BLOCK", 250)

    assert (
        0.93
        <= compute_recall(
            approx_matches, brute_force_top_matches(queries, candidates, 10)
        )
        < 1
    )
    assert collect_sorted_rows(approx_top_matches(*vector_dfs, 10)) == approx_matches
