from collections import Counter

import numpy as np
import pytest

from tallyfit.llm import queries
from tallyfit.llm.curriculum import schedule_by_source, apply_mix_plan, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    texts_by_id,
    split_on_whitespace,
)
from tests.support import physical_plan, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes):
    """Compute per-source targets with cycling weights 5, 2, 1, capping at three epochs and redistributing excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[n] for n in names if n not in targets
        )
        capped_targets = {
            n: 3 * sizes[n]
            for n in names
            if n not in targets and scale * weights[n] > 3 * sizes[n]
        }
        if not capped_targets:
            return {name: scale * weights[name] for name in names} | targets
        targets |= capped_targets


def assert_meets_targets(plan_rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan_rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(source_sizes)
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == len(row.positions) * row.size <= 3 * row.size
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


def test_plan_meets_targets_with_small_empty_null_and_skewed_sources(spark):
    rows = [(n, text, "odd") for n, text in EDGE_CASE_ROWS] + [
        (50, "", "blank"),
        (51, "a b c", None),
        (52, "a", "😀"),
    ]
    rows += [
        (n, "w " * (n % 90), ["hot", "hot", "Z", "～", ""][n % 5])
        for n in range(100, 1100)
    ]
    plan_rows = plan_mix(
        make_documents_df(spark, rows, SCHEMA), queries.CURRICULUM
    ).collect()
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (n, len(split_on_whitespace(t))) for n, t, _ in set(rows)
    )
    assert_meets_targets(plan_rows)


def test_source_mix_is_independent_of_partitioning(spark, configure, tiny_tables):
    plan_df = queries.source_mix(spark, tiny_tables)
    configure("spark.sql.shuffle.partitions", 3)
    assert collect_sorted_rows(
        queries.source_mix(spark, tiny_tables)
    ) == collect_sorted_rows(plan_df)
    assert collect_sorted_rows(plan_df["doc_id", "size"]) == sorted(
        (n, len(split_on_whitespace(t))) for n, t in texts_by_id(tiny_tables).items()
    )
    assert_meets_targets(plan_df.collect())


def test_training_order_follows_source_schedules(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (n, "two words", "early" if n < 2000 else "late" if n < 2700 else "unused")
        for n in range(3000)
    ]
    docs_df = make_documents_df(spark, rows + rows[-500:], SCHEMA)
    plan_df = plan_mix(
        docs_df, schedule_by_source({"early": (1, 0), "late": (0, 0.5, 1)})
    )

    ordered_df = apply_mix_plan(docs_df, plan_df)
    doc_ids, sources, positions = map(
        np.array, zip(*ordered_df.select("doc_id", "source", "position").collect())
    )

    assert "Python" not in physical_plan(ordered_df) and sorted(
        ordered_df.columns
    ) == sorted(docs_df.columns)
    assert Counter(doc_ids) == {
        row.doc_id: len(row.positions) for row in plan_df.collect() if row.taken
    }
    assert positions == pytest.approx(np.linspace(0, 1, 3000), abs=0.002)
    assert (sources == "late").reshape(10, -1).mean(axis=1) == pytest.approx(
        np.arange(0.05, 1, 0.1), abs=0.01
    )


def test_source_is_not_sampled_while_weight_is_zero(spark):
    docs_df = make_documents_df(spark, [(n, "word", None) for n in range(100)], SCHEMA)
    plan_df = plan_mix(docs_df, schedule_by_source({None: (1, 0, 0, 1)}), budget=5)
    positions = np.concatenate([row.positions for row in plan_df.collect()])
    assert np.histogram(positions, 3, (0, 1))[0].tolist() == [150, 0, 150]
