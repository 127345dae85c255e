from collections import Counter
from functools import partial
from unittest.mock import MagicMock

import pytest

from tallyfit.operators import joins
from tallyfit.plans import inputs, streams_sql
from tallyfit.plans.classifiers import default_logistic_classifier
from tallyfit.sources import output_tables
from tallyfit.sources.tables import FEED_SCHEMA, LINES_SCHEMA, RATINGS_SCHEMA
from tallyfit.streaming.landing import LandingJob
from tallyfit.streaming.running_counts import MessageWordCount, RunningWordCount
from tallyfit.streaming.running_updates import RunningTopWords, RunningUpdates
from tallyfit.streaming.scoring import ClassifyPages, RatingErrorMonitor
from tallyfit.streaming.sources import parquet_stream, replay
from tallyfit.streaming.window_counts import EventTimeWindowCount, WindowCount
from tests.awkward import TABLES
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    collect_sorted_rows,
    run_sql,
    write_parquet,
)


def run_with_crashes(spark, tmp_path, make_job, batches, schema=FEED_SCHEMA):
    """Restart the job for each input batch, deleting the latest checkpoint commit between runs to simulate a crash."""
    job_dir = tmp_path / "job"
    for batch_index, rows in enumerate(batches):
        for commits_dir in job_dir.glob("checkpoints/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink()
        write_parquet(tmp_path / "inbox" / f"{batch_index}.parquet", rows, schema)
        job = make_job(spark, str(job_dir))
        job.run(parquet_stream(spark, str(tmp_path / "inbox"), schema), every=None)
    return job


def in_order(rows):
    """Split rows into ordered batches, with boundaries mid-interval and between a future-dated and a late event."""
    return [rows[:1], rows[1:11], rows[11:]]


def latest_first(rows):
    return in_order(rows)[::-1]


def scattered(rows):
    return [rows[2::3], [], rows[::3], rows[1::3]]


FEED_JOBS = {
    "landing": (LandingJob, streams_sql.LANDED_LINES, scattered),
    "totals": (RunningWordCount, streams_sql.FEED_WORD_COUNTS, scattered),
    "resends": (MessageWordCount, streams_sql.MESSAGE_WORD_COUNTS, scattered),
    "windows": (WindowCount, streams_sql.WINDOW_COUNTS, in_order),
    "windows reversed": (WindowCount, streams_sql.WINDOW_COUNTS, latest_first),
    "windows overlapping": (WindowCount, streams_sql.WINDOW_COUNTS, scattered),
    "sending time": (
        EventTimeWindowCount,
        streams_sql.EVENT_TIME_WINDOW_COUNTS,
        in_order,
    ),
    "sending time reversed": (
        EventTimeWindowCount,
        streams_sql.EVENT_TIME_WINDOW_COUNTS,
        latest_first,
    ),
    "sending time overlapping": (
        EventTimeWindowCount,
        streams_sql.EVENT_TIME_WINDOW_COUNTS,
        scattered,
    ),
    "updates": (RunningUpdates, streams_sql.RUNNING_UPDATES, in_order),
    "updates out of order": (RunningUpdates, streams_sql.RUNNING_UPDATES, scattered),
    "leaders": (RunningTopWords, streams_sql.RUNNING_TOP_WORDS, in_order),
    "leaders reversed": (RunningTopWords, streams_sql.RUNNING_TOP_WORDS, latest_first),
    "leaders out of order": (RunningTopWords, streams_sql.RUNNING_TOP_WORDS, scattered),
}


@pytest.mark.parametrize(
    ("make_job", "sql", "deliver"), FEED_JOBS.values(), ids=FEED_JOBS
)
def test_output_is_exactly_once_across_crashes(
    spark, awkward_tables, tmp_path, make_job, sql, deliver
):
    job = run_with_crashes(spark, tmp_path, make_job, deliver(TABLES["feed_lines"]))
    assert_matches_sql(job.result(), sql, awkward_tables)


def test_late_ratings_are_aggregated_by_event_date(spark, awkward_tables, tmp_path):
    make_job = partial(
        RatingErrorMonitor, model=inputs.stored_model(spark, awkward_tables)
    )
    job = run_with_crashes(
        spark, tmp_path, make_job, scattered(TABLES["ratings"]), RATINGS_SCHEMA
    )
    assert_matches_sql(job.result(), streams_sql.ERROR_BY_DAY, awkward_tables)


def test_page_lines_are_classified_or_rejected_exactly_once(
    spark, awkward_tables, tmp_path
):
    make_job = partial(
        ClassifyPages, classifier=default_logistic_classifier(spark, awkward_tables)
    )
    job = run_with_crashes(
        spark,
        tmp_path,
        make_job,
        scattered(TABLES["unlabelled_page_lines"]),
        LINES_SCHEMA,
    )
    expected_rejects_df = inputs.unlabelled_page_lines(spark, awkward_tables).rejects()
    assert_matches_sql(job.result(), streams_sql.PAGE_CLASSES, awkward_tables)
    assert collect_sorted_rows(
        job.rejects.read().drop("batch_id")
    ) == collect_sorted_rows(expected_rejects_df)


def test_totals_are_correct_after_retrying_failed_updates_write(
    spark, awkward_tables, tmp_path, monkeypatch
):
    initial_rows = TABLES["feed_lines"][:5]
    remaining_rows = TABLES["feed_lines"][5:]
    job = run_with_crashes(spark, tmp_path, RunningUpdates, [initial_rows])
    write_parquet(tmp_path / "inbox" / "rest.parquet", remaining_rows, FEED_SCHEMA)
    stream_df = parquet_stream(spark, str(tmp_path / "inbox"))

    with monkeypatch.context() as patch, pytest.raises(Exception, match="on purpose"):
        patch.setattr(
            job.updates, "append", MagicMock(side_effect=OSError("on purpose"))
        )
        job.run(stream_df, every=None)
    job.run(stream_df, every=None)

    assert_matches_sql(job.result(), streams_sql.RUNNING_UPDATES, awkward_tables)
    assert collect_sorted_rows(job.totals.read()) == collect_sorted_rows(
        run_sql(streams_sql.FEED_WORD_COUNTS, awkward_tables)
    )


def test_event_time_windowing_is_stateless_and_quarantines_invalid_event_times(
    spark, tmp_path
):
    write_parquet(tmp_path / "inbox" / "all.parquet", TABLES["feed_lines"], FEED_SCHEMA)
    job = EventTimeWindowCount(spark, str(tmp_path / "job"))

    with job.running(
        parquet_stream(spark, str(tmp_path / "inbox")), every=None
    ) as queries:
        for query in queries:
            query.awaitTermination()
            assert not query.lastProgress.stateOperators

    reason_counts = Counter(row.reason for row in job.set_aside.read().collect())
    assert reason_counts == {"no_sending_time": 2, "late": 2, "clock_ahead": 1}


def test_repeated_messages_are_deduplicated_before_shuffle(spark, tmp_path):
    write_parquet(
        tmp_path / "inbox" / "all.parquet",
        [(n, timestamp_at(n), "h", timestamp_at(0), "a") for n in range(30_000)],
        FEED_SCHEMA,
    )
    job = MessageWordCount(spark, str(tmp_path / "job"))

    with job.running(parquet_stream(spark, str(tmp_path / "inbox")), every=None) as [
        query
    ]:
        query.awaitTermination()
        [state] = (
            state
            for state in query.recentProgress[0].stateOperators
            if state.operatorName == "dedupe"
        )

    assert collect_sorted_rows(job.result()) == [("a", 1)]
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_window_ends_align_with_slide_interval(spark, tmp_path):
    feed_rows = [
        (n, timestamp_at(1 + 6 * n), None, None, line)
        for n, line in enumerate(["a b a", "b c", "a", "c"])
    ]
    expected_windows = {
        -6: {"a": 2, "b": 2, "c": 1},
        6: {"a": 1, "b": 1, "c": 2},
        18: {"c": 1},
    }
    assert collect_sorted_rows(
        run_with_crashes(spark, tmp_path, WindowCount, [feed_rows]).result()
    ) == [
        (timestamp_at(start), timestamp_at(start + 18), *entry)
        for start, counts in expected_windows.items()
        for entry in counts.items()
    ]


def test_line_delivered_one_day_late_is_counted_in_original_window(spark, tmp_path):
    batches = [
        [(n, timestamp_at(seconds), None, None, "a")]
        for n, seconds in enumerate([1, 86_400, 86_401, 2])
    ]
    job = run_with_crashes(
        spark, tmp_path, partial(WindowCount, length=6, slide=6), batches
    )
    assert collect_sorted_rows(job.result().select("window_start", "count")) == [
        (timestamp_at(0), 2),
        (timestamp_at(86_400), 2),
    ]


@pytest.mark.parametrize("make_job", [RunningUpdates, MessageWordCount])
def test_small_batch_writes_only_changed_word_counts(
    spark, tmp_path, monkeypatch, make_job
):
    monkeypatch.setattr(output_tables, "BATCHES_PER_COMPACTION", 2)
    lines = [" ".join(f"w{n}" for n in range(5000)), "w1 new", "w1"]
    job = run_with_crashes(
        spark,
        tmp_path,
        make_job,
        [[(n, timestamp_at(n), None, None, line)] for n, line in enumerate(lines)],
    )

    assert collect_sorted_rows(job.totals.changes.read_batches(1, 2)) == [
        ("new", 1, 1),
        ("w1", 2, 1),
        ("w1", 3, 2),
    ]
    assert job.totals.compacted.latest_version() == 1
    assert dict(collect_sorted_rows(job.totals.read())) == Counter(
        " ".join(lines).split()
    )


def test_replays_table_in_place_in_bounded_batches(spark, awkward_tables, tmp_path):
    feed_rows = TABLES["feed_lines"]
    for file_index, rows in enumerate(
        [feed_rows[:4], feed_rows[5:9], feed_rows[9:12], feed_rows[12:], feed_rows[4:5]]
    ):
        write_parquet(
            tmp_path / "feed_lines.parquet" / f"{file_index}.parquet", rows, FEED_SCHEMA
        )
    job = RunningTopWords(spark, str(tmp_path / "job"))

    job.run_one_batch(
        parquet_stream(spark, str(tmp_path / "feed_lines.parquet"), batch_bytes=1)
    )
    assert job.updates.latest_batch() == 0

    result_df = replay(job, str(tmp_path), "feed_lines", batch_bytes=1)
    assert_matches_sql(result_df, streams_sql.RUNNING_TOP_WORDS, awkward_tables)
    assert job.updates.latest_batch() == 4


def test_state_partition_count_is_configurable(spark, tmp_path):
    write_parquet(tmp_path / "inbox" / "all.parquet", TABLES["feed_lines"], FEED_SCHEMA)
    job = RunningWordCount(spark, str(tmp_path / "job"))
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with job.running(
        parquet_stream(spark, str(tmp_path / "inbox")), every=None, state_partitions=2
    ) as [query]:
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_error_monitor_computes_model_size_once(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        joins.LookupTable.size,
        "func",
        size_spy := MagicMock(wraps=joins.LookupTable.size.func),
    )
    make_job = partial(
        RatingErrorMonitor, model=inputs.stored_model(spark, awkward_tables)
    )
    run_with_crashes(
        spark, tmp_path, make_job, in_order(TABLES["ratings"]), RATINGS_SCHEMA
    )
    assert size_spy.call_count == 2
