"""Tests for the skew-resistant operators: joins, running totals, splits and block sums."""

from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, length, spark_partition_id

from tallyfit.frames import create_local_df
from tallyfit.functions.sampling import deterministic_uniform
from tallyfit.operators import blocks, splits
from tallyfit.operators.als import AlsSettings, fit_als
from tallyfit.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from tallyfit.operators.running import with_running_totals
from tallyfit.plans import classifiers, features, loading, recommender, scoring
from tallyfit.plans.inputs import rating_history
from tallyfit.storage import SHARED_DIR_CONFIG_KEY, scratch_path, get_shared_dir
from tests.support import (
    assert_close_rows,
    parametrize_tables,
    physical_plan,
    collect_sorted_rows,
)


def skewed_rows(spark):
    """Return a DataFrame where a third of the rows have key 1 and a third have a null key."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def assert_default_split_ratios(split_names):
    counts = Counter(split_names)
    for name, ratio in zip(splits.SPLITS, splits.DEFAULT_WEIGHTS):
        assert counts[name] / counts.total() == pytest.approx(
            ratio, abs=0.01 + 2 / counts.total() ** 0.5
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
def test_lookup_join_matches_standard_join(spark, configure, how, broadcast_bytes):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    df = skewed_rows(spark)
    lookup = spark.range(1, 20_000, 2).selectExpr(
        "int(id) AS key", "string(id) AS value"
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup, "key", how))


def test_lookup_join_avoids_hot_key_skew_without_broadcast(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    lookup = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    assert (
        max_partition_size(lookup_join(skewed_rows(spark), lookup, ["key"], "left"))
        < 4_000
    )


@pytest.mark.parametrize(
    ("how", "row_key", "table_key"),
    [("inner", "id", "id"), ("left", "id", "int(id)"), ("left", "int(id)", "id")],
)
def test_large_lookup_join_bounds_partition_size_and_avoids_sort(
    spark, configure, how, row_key, table_key
):
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup = spark.range(80_000).selectExpr(
        f"{table_key} AS key", "rpad(id, 1000) AS value"
    )
    joined = lookup_join(
        spark.range(80_000).selectExpr(f"{row_key} AS key"), lookup, ["key"], how
    )

    partitions = (
        joined.groupBy(spark_partition_id())
        .agg(F.sum(length("value")).alias("n_bytes"))
        .collect()
    )

    assert sum(partition.n_bytes for partition in partitions) == 80_000_000
    assert max(partition.n_bytes for partition in partitions) < 18_000_000
    assert "Sort" not in physical_plan(joined)


@pytest.mark.parametrize(
    "query",
    [
        scoring.predict_ratings,
        scoring.join_predictions,
        scoring.rating_rmse,
        scoring.rmse_by_movie,
    ],
)
def test_predictions_scan_ratings_once_without_broadcast(
    spark, configure, tiny_tables, query
):
    expected = collect_sorted_rows(query(spark, tiny_tables))
    configure(BROADCAST_LIMIT_SETTING, 0)
    result = query(spark, tiny_tables)
    assert physical_plan(result).count("/ratings.parquet") == 1
    assert_close_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize(
    "query",
    [
        loading.read_ratings,
        loading.read_titles,
        loading.read_labelled_pages,
        loading.read_unlabelled_pages,
    ],
)
def test_readers_scan_source_table_directly(spark, tiny_tables, query):
    records = query(spark, tiny_tables)
    assert "ExistingRDD" not in physical_plan(records)
    assert [tiny_tables in file for file in records.inputFiles()] == [True]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 26])
def test_fit_cleans_up_intermediate_files(
    spark, configure, tiny_tables, broadcast_bytes
):
    def list_part_files():
        return {
            path.name
            for path in Path(get_shared_dir(spark).removeprefix("file:")).rglob(
                "part-*"
            )
        }

    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    files_before = list_part_files()
    vectors = fit_als(
        rating_history(spark, tiny_tables), AlsSettings(iterations=3)
    ).vectors()
    classifiers.tree_fit(spark, tiny_tables)
    assert list_part_files() - files_before == {
        Path(file).name for file in vectors.inputFiles()
    }


def test_running_totals_span_range_partitions_of_skewed_group(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    groups = {"hot": [n % 7 for n in range(900)], "small": [5, 0, 2], "single": [4]}
    rows = [
        (name, -n, amount)
        for name, amounts in groups.items()
        for n, amount in enumerate(amounts)
    ]
    df = create_local_df(spark, rows, "name string, place int, amount bigint")

    totals = with_running_totals(df, [desc("place")], {"so_far": "amount"}, by=["name"])

    expected = [
        (name, -n, running_total, sum(amounts))
        for name, amounts in groups.items()
        for n, running_total in enumerate(accumulate(amounts))
    ]
    assert collect_sorted_rows(
        totals.select("name", "place", "so_far", "all_amount")
    ) == sorted(expected)


def test_block_sums_are_correct_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    serialized_blocks = spark.range(0, 100, 1, 7).mapInArrow(
        lambda batches: (
            blocks.serialize_block(batch["id"].to_numpy()) for batch in batches
        ),
        blocks.BLOCK_SCHEMA,
    )
    assert blocks.sum_over_blocks(
        serialized_blocks, 7, lambda ids: np.array([ids.sum(), len(ids)])
    ).tolist() == [4950, 100]


@parametrize_tables("small", "awkward")
def test_page_split_has_default_ratios_per_label(spark, tables):
    pages = collect_sorted_rows(features.split_pages(spark, tables))
    for target_label in (0, 1):
        assert_default_split_ratios(
            split for *_, label, split in pages if label == target_label
        )


def test_splits_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(1000)
    for split_fn in (
        lambda data, seed: splits.split_by_key(data, "id", seed),
        splits.split_keyless,
    ):
        assert (
            collect_sorted_rows(split_fn(df, 1))
            == collect_sorted_rows(split_fn(df.repartition(5), 1))
            != collect_sorted_rows(split_fn(df, 2))
        )


def test_heavily_duplicated_rows_follow_default_split_ratios(spark, monkeypatch):
    monkeypatch.setattr(splits, "COPIES_PER_CHUNK", 1000)
    df = (
        skewed_rows(spark)
        .select("key")
        .union(create_local_df(spark, [(1,)], "key bigint"))
    )

    assignments = collect_sorted_rows(splits.split_keyless(df))

    assert [(key,) for key, _ in assignments] == collect_sorted_rows(df)
    assert_default_split_ratios(split for key, split in assignments if key == 1)
    assert_default_split_ratios(split for key, split in assignments if key is None)


def test_keyless_split_counts_duplicates_in_bounded_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    assignments = splits.split_keyless(
        spark.range(0, 2_000_000, 1, 1).selectExpr("id", "id / 2 AS rating")
    )
    plan = physical_plan(assignments)

    assert max_partition_size(assignments) < 550_000
    assert "Aggregate" not in plan[plan.index("Exchange") :]


def test_keyless_split_distributes_skewed_duplicates_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(splits, "ROWS_PER_PART", 2_000)
    monkeypatch.setattr(splits, "COPIES_PER_CHUNK", 100)
    assert (
        max_partition_size(splits.split_keyless(skewed_rows(spark).select("key")))
        < 4_000
    )


def test_keyless_split_assigns_by_duplicate_index_regardless_of_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(splits, "COPIES_PER_CHUNK", 300)
    counts = {(1, 4.0): 2_000, (None, None): 1_500, (2, None): 3, (None, 2.0): 2}
    counts |= {(key, 0.5): 1 + key % 3 for key in range(200)}
    indexed_rows = [
        (*row, copy_no) for row, n in counts.items() for copy_no in range(n)
    ]
    duplicates = create_local_df(
        spark, indexed_rows, "key bigint, rating double, copy_no bigint"
    )
    expected_split = splits._assign_split(
        deterministic_uniform(7, "copy_no", "key", "rating"), splits.DEFAULT_WEIGHTS
    )

    assert collect_sorted_rows(
        splits.split_keyless(duplicates.drop("copy_no"), 7)
    ) == collect_sorted_rows(duplicates.select("key", "rating", expected_split))


def test_rating_split_preserves_rows_and_includes_active_users_in_every_split(
    spark, small_tables
):
    assignments = recommender.split_ratings(spark, small_tables)
    assert collect_sorted_rows(assignments.drop("split")) == collect_sorted_rows(
        rating_history(spark, small_tables)
    )
    assert_default_split_ratios(split for *_, split in collect_sorted_rows(assignments))
    users = assignments.groupBy("user_id").agg(
        count_distinct("movie_id").alias("n"), count_distinct("split")
    )
    assert {n_splits for *_, n_splits in users.filter("n >= 300").collect()} == {3}


def fake_cluster_session(**settings):
    """Return a stub SparkSession that reports a YARN master."""
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_requires_and_uses_shared_dir_on_cluster():
    session = fake_cluster_session(**{SHARED_DIR_CONFIG_KEY: "hdfs:///work"})
    assert scratch_path(session, "model").startswith("hdfs:///work/app/model-")
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        scratch_path(fake_cluster_session(), "model")
