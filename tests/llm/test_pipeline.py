from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

import corpus_pipeline
from tallyfit.llm import queries, workspace
from tallyfit.llm.groups import salted_group_join
from tallyfit.storage import get_shared_dir, staged
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, make_documents_df
from tests.support import collect_sorted_rows, write_parquet
from tests.test_executor_loss import simulate_executor_loss

QUERIES = [
    queries.toxicity_scores,
    queries.token_counts,
    queries.quality_report,
    queries.source_mix,
    queries.near_duplicates,
    queries.exact_duplicates,
    queries.url_verdicts,
    queries.packed_pieces,
    queries.backoff_scores,
    queries.quality_scores,
    corpus_pipeline.run,
]


def write_corpus(directory, **tables):
    for name, schema in queries.SCHEMAS.items():
        write_parquet(directory / f"{name}.parquet", tables.get(name, []), schema)
    return str(directory)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus: IDs start at 100 (clean), 300 (toxic), 400 (duplicates) and 500 (near duplicates)."""
    generator = TextGenerator()
    clean = [generator.text(5) for _ in range(120)]
    toxic = [f"{generator.text()} idiot {generator.line()} loser" for _ in range(30)]
    duplicates = [text.replace(" ", "", 3) for text in clean[:10]]
    near_duplicates = [
        " ".join(generator.edited(text.split(), 1)) for text in clean[10:20]
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(clean, 100), *enumerate(toxic, 300)]
    rows += [*enumerate(duplicates, 400), *enumerate(near_duplicates, 500)]
    documents = [
        (n, text, None, [None, "a", "b"][(n or 0) % 3], None) for n, text in rows
    ]
    labels = [(n, 1, int(n >= 300)) for n in [*range(100, 200), *range(300, 320)]]
    return documents, write_corpus(
        tmp_path_factory.mktemp("planted"), documents=documents, labels=labels
    )


def test_each_stage_removes_expected_documents_despite_executor_loss(
    spark, monkeypatch, planted
):
    monkeypatch.setattr(
        workspace,
        "staged",
        lambda *args: simulate_executor_loss(spark) or staged(*args),
    )
    documents, tables_dir = planted
    results = [make_documents_df(spark, documents, queries.SCHEMAS["documents"])]
    for _, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1], tables_dir)))

    *stage_dfs, packed_df = results
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(n for [n] in df.select("doc_id").collect()) for df in stage_dfs
    )
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs)
    assert set(raw - non_toxic) == set(range(300, 330))
    assert non_toxic - exact_deduped == Counter([0, 1, 3, None, None, *range(400, 410)])
    assert set(exact_deduped - near_deduped) == set(range(500, 510))
    assert set(mixed) <= set(near_deduped) and mixed[100] == 3
    assert (
        Counter(
            row.doc_id
            for row in packed_df.filter("start = 0").select("doc_id").collect()
        )
        == mixed
    )


def test_run_retains_only_small_verdict_tables_and_output(spark, tiny_tables):
    def list_staging_dirs():
        return {
            path.name
            for path in Path(get_shared_dir(spark).removeprefix("file:")).glob(
                "local-*/*"
            )
        }

    dirs_before = list_staging_dirs()
    pieces_df = corpus_pipeline.run(spark, tiny_tables)
    assert (
        pieces_df.filter(
            "octet_length(ids) = 4 * length AND offset + length <= 1024"
        ).count()
        == pieces_df.count()
        > 200
    )
    assert {name.rpartition("-")[0] for name in list_staging_dirs() - dirs_before} == {
        "table"
    }


def test_empty_tables_produce_empty_results(spark, tmp_path):
    tables_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(
                lambda query: collect_sorted_rows(query(spark, tables_dir)), QUERIES
            )
        ) == [[]] * len(QUERIES)


def test_salted_join_spreads_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    group_sizes_df = skewed_df.groupBy("key").agg(count("*").alias("size"))
    joined_df = salted_group_join(skewed_df, group_sizes_df, ["key"], "size", "id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(group_sizes_df, "key")
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 6000
    )
