"""End-to-end tests for the CLI commands. All input files contain synthetic data."""

import random

import pytest

from tallyfit.cli import main
from tallyfit.operators.factor_model import FactorModel
from tallyfit.plans.streams_sql import MESSAGE_WORD_COUNTS
from tallyfit.sources.output_tables import SnapshotTable
from tallyfit.sources.saved_counts import read_counts
from tallyfit.sources.tables import FEED_SCHEMA, LINES_SCHEMA, RATINGS_SCHEMA
from tallyfit.streaming.running_counts import MessageWordCount, RunningWordCount
from tallyfit.streaming.window_counts import WindowCount
from tests.awkward import TABLES
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    make_line_rows,
    collect_sorted_rows,
    write_files,
    write_parquet,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def rating_files(tmp_path):
    """Ratings that increase with user ID and movie ID, plus one malformed line."""
    lines = [
        f"{user}\t{movie}\t{user * movie / 20}\t0"
        for user in range(1, 11)
        for movie in range(1, 11)
    ]
    return write_files(tmp_path / "ratings", {"a.tsv": "\n".join([*lines, "broken"])})


def test_word_count_and_merge_counts(spark, tmp_path, caplog):
    text_dir = write_files(tmp_path / "text", {"a.txt": "a b a"})
    counts_dir = f"{tmp_path}/counts"
    assert main(["word-count", text_dir, counts_dir]) == 0
    assert main(["word-count", text_dir, counts_dir]) == 1
    assert "already exists and was left untouched" in caplog.text
    assert main(["merge-counts", counts_dir, text_dir, f"{tmp_path}/merged"]) == 0
    assert collect_sorted_rows(read_counts(spark, f"{tmp_path}/merged")) == [
        ("a", 4),
        ("b", 2),
    ]

    duplicate_text_dir = write_files(tmp_path / "next day", {"b.txt": "a b a"})
    assert (
        main(["merge-counts", f"{tmp_path}/merged", text_dir, f"{tmp_path}/repeated"])
        == 0
    )
    assert (
        main(
            [
                "merge-counts",
                f"{tmp_path}/repeated",
                duplicate_text_dir,
                f"{tmp_path}/latest",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(read_counts(spark, f"{tmp_path}/latest")) == [
        ("a", 6),
        ("b", 3),
    ]


def test_streaming_from_text_files(spark, tmp_path, caplog):
    for name, text in (("1.txt", "a b a"), ("2.txt", "a")):
        input_dir = write_files(tmp_path / "inbox", {name: text})
        assert (
            main(["stream-word-count", input_dir, f"{tmp_path}/totals", "--once"]) == 0
        )
    assert (
        main(
            [
                "stream-window-count",
                input_dir,
                f"{tmp_path}/windows",
                "--once",
                "--length",
                "6",
                "--slide",
                "6",
            ]
        )
        == 0
    )

    expected = [("a", 3), ("b", 1)]
    assert "after batch 1: (a,3) (b,1)" in caplog.text
    assert (
        collect_sorted_rows(RunningWordCount(spark, f"{tmp_path}/totals").result())
        == expected
    )
    assert (
        collect_sorted_rows(
            WindowCount(spark, f"{tmp_path}/windows").result().select("word", "count")
        )
        == expected
    )


def test_landed_feed_can_be_replayed(spark, awkward_tables, tmp_path):
    write_parquet(
        tmp_path / "inbox" / "feed.parquet", TABLES["feed_lines"], FEED_SCHEMA
    )
    assert (
        main(["stream-feed", f"{tmp_path}/inbox", f"{tmp_path}/a", "land", "--once"])
        == 0
    )
    assert (
        main(
            [
                "stream-feed",
                f"{tmp_path}/a/lines",
                f"{tmp_path}/b",
                "totals-without-resends",
                "--once",
            ]
        )
        == 0
    )
    assert_matches_sql(
        MessageWordCount(spark, f"{tmp_path}/b").result(),
        MESSAGE_WORD_COUNTS,
        awkward_tables,
    )


@pytest.mark.parametrize(
    ("mode", "first_row"),
    [("1", ["1", "3", "10", "Ten"]), ("2", ["1", "3", "NULL", "10"])],
)
def test_recommend_prints_top_results(
    tmp_path, rating_files, capsys, caplog, mode, first_row
):
    titles_dir = write_files(tmp_path / "titles", {"a.txt": "10|Ten"})
    assert (
        main(
            [
                "recommend",
                rating_files,
                titles_dir,
                mode,
                "--id",
                "3",
                "--count",
                "2",
                "--iterations",
                "2",
            ]
        )
        == 0
    )

    table = [
        line.replace(" ", "").split("|")[1:5]
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    assert len(table) == 3 and table[1] == first_row
    assert "100 ratings by 10 users of 10 movies" in caplog.text


def test_recommender_tuning_and_monitoring(spark, tmp_path, rating_files):
    command = [
        "tune-recommender",
        rating_files,
        f"{tmp_path}/out",
        "--factor-rank",
        "2",
        "--iterations",
        "3",
    ]
    assert main([*command, "--strict"]) == 1
    assert main([*command, "--penalty", "5", "0.01"]) == 0
    assert (
        SnapshotTable(spark, f"{tmp_path}/out/trials")
        .read()
        .filter("best")
        .first()
        .penalty
        == 0.01
    )
    assert FactorModel.load(spark, f"{tmp_path}/out/model").rank == 2

    write_parquet(
        tmp_path / "inbox" / "new.parquet",
        [(5, 6, 1.5, timestamp_at(0)), (99, 6, 1.0, timestamp_at(0))],
        RATINGS_SCHEMA,
    )
    assert (
        main(
            [
                "stream-rating-error",
                f"{tmp_path}/inbox",
                f"{tmp_path}/job",
                f"{tmp_path}/out/model",
                "--once",
            ]
        )
        == 0
    )
    daily_metrics = SnapshotTable(spark, f"{tmp_path}/job/days").read().first()
    assert (daily_metrics.n_ratings, daily_metrics.n_matched) == (
        2,
        1,
    ) and daily_metrics.rmse < 0.2


@pytest.mark.parametrize(
    "command",
    [
        "classify-tree {} {} {} --impurity gini --max-depth 1 3 --max-bins 10",
        "classify-logistic {} {} {} --iterations 5 --step 10 --encode-from-train",
    ],
)
def test_batch_and_streaming_classification(spark, tmp_path, caplog, command):
    rng = random.Random(1)
    lines = [
        f'u\t\t\t"news"\t{n % 2 * 10}\t{rng.random()}\t{n % 2}' for n in range(200)
    ]
    labelled_dir = write_files(
        tmp_path / "labelled", {"a.tsv": "\n".join(["header", *lines])}
    )
    unlabelled_dir = write_files(
        tmp_path / "new",
        {"a.tsv": 'header\n"low"\t\t\tnews\t?\t0.5\nhigh\t\t\tart\t10\t0.5'},
    )

    assert (
        main(command.format(labelled_dir, unlabelled_dir, tmp_path / "out").split())
        == 0
    )

    predictions = (
        SnapshotTable(spark, f"{tmp_path}/out/predictions")
        .read()
        .select("url", "class_name", "test_auc")
    )
    assert collect_sorted_rows(predictions) == [
        ("high", "evergreen", 1.0),
        ("low", "ephemeral", 1.0),
    ]
    assert "200 labelled pages" in caplog.text and "low ephemeral" in caplog.text

    write_parquet(
        tmp_path / "inbox" / "new.parquet",
        make_line_rows(["header", "late\t\t\tnews\t10\t0.5"]),
        LINES_SCHEMA,
    )
    paths = [f"{tmp_path}/{name}" for name in ("inbox", "job", "out/classifier")]
    assert main(["stream-classify", *paths, "--once"]) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/job/predictions")) == [
        (2, "late", 1, "evergreen", 0)
    ]


@pytest.mark.parametrize(
    "command",
    [
        "classify-tree {} {} {} --max-depth 1 --max-bins 3",
        "classify-logistic {} {} {} --iterations 1",
    ],
)
def test_classify_rejects_unknown_categories_and_invalid_labelled_files(
    tmp_path, caplog, command
):
    pages = "\n".join(f"u\t\t\tnews\t{n}\t{n % 2}" for n in range(20))
    labelled_dir = write_files(tmp_path / "labelled", {"a.tsv": pages})
    malformed_dir = write_files(
        tmp_path / "broken", {"a.tsv": "header\nu\t\t\tnews\t1\tmaybe"}
    )
    unlabelled_dir = write_files(tmp_path / "new", {"a.tsv": "header\nu\t\t\tart\t1"})
    output_dir = tmp_path / "out"

    assert (
        main(
            [
                *command.format(labelled_dir, unlabelled_dir, output_dir).split(),
                "--strict-categories",
            ]
        )
        == 1
    )
    assert "no fitted page has the category 'art'" in caplog.text
    assert main(command.format(malformed_dir, unlabelled_dir, output_dir).split()) == 1
    assert (
        main(
            [
                *command.format(labelled_dir, unlabelled_dir, output_dir).split(),
                "--numerics",
                "22",
            ]
        )
        == 1
    )
    assert caplog.text.count("holds no usable labelled page") == 2
    assert not (output_dir / "predictions").exists()


def test_runs_query_by_name(spark, awkward_tables, tmp_path, capsys):
    assert (
        main(["query", "unseen_categories", awkward_tables, "--output", str(tmp_path)])
        == 0
    )
    assert "first_line_id" in capsys.readouterr().out
    assert collect_sorted_rows(
        SnapshotTable(spark, str(tmp_path)).read().select("category")
    ) == [("NEWS",), ("art",)]
