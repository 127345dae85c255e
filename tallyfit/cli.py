"""Command-line interface: ``python -m tallyfit COMMAND`` or ``spark-submit tallyfit/__main__.py COMMAND``."""

import argparse
import logging
import signal
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.sampling import DEFAULT_SEED
from tallyfit.jobs import classify, recommend
from tallyfit.jobs.word_count import count_text_files, merge_batch_counts
from tallyfit.operators.als import AlsSettings
from tallyfit.operators.encoding import UnknownCategoryError
from tallyfit.operators.factor_model import FactorModel
from tallyfit.operators.page_classifier import PageClassifier
from tallyfit.operators.tuning import build_settings_grid
from tallyfit.plans.catalog import all_queries
from tallyfit.session import short_job_config
from tallyfit.sources.output_tables import publish_snapshot
from tallyfit.sources.pages import most_common_width, measure_widths, parse_pages
from tallyfit.sources.parsed import MalformedLineError
from tallyfit.sources.ratings import parse_ratings
from tallyfit.sources.tables import LINES_SCHEMA, RATINGS_SCHEMA
from tallyfit.sources.text_files import UTF8, read_lines, read_numbered_lines
from tallyfit.sources.titles import parse_titles
from tallyfit.storage import scratch_path
from tallyfit.streaming.job import BATCH_SECONDS, StreamJob
from tallyfit.streaming.landing import LandingJob
from tallyfit.streaming.running_counts import MessageWordCount, RunningWordCount
from tallyfit.streaming.running_updates import RunningTopWords, RunningUpdates
from tallyfit.streaming.scoring import ClassifyPages, RatingErrorMonitor
from tallyfit.streaming.sources import parquet_stream, socket_stream, text_stream
from tallyfit.streaming.window_counts import (
    SLIDE_SECONDS,
    WINDOW_SECONDS,
    EventTimeWindowCount,
    WindowCount,
)

log = logging.getLogger("tallyfit")

Arguments = argparse.Namespace
Commands = argparse._SubParsersAction

_STREAM_FORMATS = {"text": text_stream, "feed": parquet_stream}
_FEED_JOBS = {
    "land": LandingJob,
    "totals-without-resends": MessageWordCount,
    "updates": RunningUpdates,
    "leaders": RunningTopWords,
    "sending-time-windows": EventTimeWindowCount,
}


class InvalidInputError(ValueError):
    """Raised when the input files contain no valid data for a command."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. User-correctable errors return 1; other exceptions propagate."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tallyfit {arguments.command}").config(
        map=short_job_config()
    )
    spark = (
        SparkSession.getActiveSession()
        or builder.config("spark.ui.enabled", arguments.web_ui).getOrCreate()
    )
    try:
        arguments.run(spark, arguments)
    except (
        FileExistsError,
        MalformedLineError,
        UnknownCategoryError,
        InvalidInputError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyfit", description="Count words, classify pages and recommend movies."
    )
    parser.add_argument(
        "--web-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    _add_counting_commands(subparsers)
    _add_streaming_commands(subparsers)
    _add_recommender_commands(subparsers)
    _add_classifier_commands(subparsers)

    query_parser = _add_command(subparsers, "query", _query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("tables", help="folder of Parquet tables")
    query_parser.add_argument(
        "--output", help="snapshot table to publish the whole result as"
    )
    return parser


def _add_counting_commands(subparsers: Commands) -> None:
    _add_command(
        subparsers,
        "word-count",
        _word_count,
        input="text file or folder",
        output="new folder for the counts",
    )
    merge_parser = _add_command(
        subparsers,
        "merge-counts",
        _merge_counts,
        saved="saved counts",
        input="new text",
        output="new folder for the sum",
    )
    merge_parser.add_argument(
        "--delivery",
        help="name to recognise a repeat by, instead of its file names and content",
    )


def _add_streaming_commands(subparsers: Commands) -> None:
    path_args = {
        "input": "folder in which new files appear",
        "folder": "for checkpoints and output",
    }
    count_parser = _add_command(
        subparsers, "stream-word-count", _stream_word_count, **path_args
    )

    window_parser = _add_command(
        subparsers, "stream-window-count", _stream_window_count, **path_args
    )
    window_parser.add_argument(
        "--length",
        type=int,
        default=WINDOW_SECONDS,
        help="seconds that a window covers",
    )
    window_parser.add_argument(
        "--slide",
        type=int,
        default=SLIDE_SECONDS,
        help="seconds between the ends of windows",
    )

    socket_parser = _add_command(
        subparsers,
        "socket-word-count",
        _socket_word_count,
        host="server that sends lines",
    )
    socket_parser.add_argument("port", type=int, help="its TCP port")
    socket_parser.add_argument("folder", help="new folder for checkpoints and output")

    feed_parser = _add_command(subparsers, "stream-feed", _stream_feed, **path_args)
    feed_parser.add_argument("job", choices=_FEED_JOBS, help="what to make of the feed")
    classify_parser = _add_command(
        subparsers,
        "stream-classify",
        _stream_classify,
        **path_args,
        classifier="a saved classifier",
    )
    rating_parser = _add_command(
        subparsers,
        "stream-rating-error",
        _stream_rating_error,
        **path_args,
        model="a saved factor model",
    )

    for parser in (count_parser, window_parser):
        parser.add_argument(
            "--format",
            choices=_STREAM_FORMATS,
            default="text",
            help="text files or a Parquet feed",
        )
    for parser in (
        count_parser,
        window_parser,
        feed_parser,
        classify_parser,
        rating_parser,
    ):
        parser.add_argument(
            "--once",
            action="store_true",
            help="work through the files that are there, then stop",
        )
        parser.add_argument(
            "--batch-bytes",
            type=int,
            help="most input per batch, if not 32 MiB per core",
        )
    for parser in (
        count_parser,
        window_parser,
        feed_parser,
        classify_parser,
        rating_parser,
        socket_parser,
    ):
        parser.add_argument(
            "--every", type=float, default=BATCH_SECONDS, help="seconds between batches"
        )
        parser.add_argument(
            "--state-partitions",
            type=int,
            help="fixed at the first start, if not the session's",
        )
    socket_parser.set_defaults(once=False)


def _add_recommender_commands(subparsers: Commands) -> None:
    recommend_parser = _add_command(
        subparsers,
        "recommend",
        _recommend,
        ratings="rating files",
        titles="title files",
    )
    recommend_parser.add_argument(
        "mode",
        type=int,
        choices=[1, 2],
        help="1: movies for a user, 2: users for a movie",
    )
    recommend_parser.add_argument(
        "--id",
        type=int,
        help=f"the subject, if not user {recommend.DEFAULT_USER} or movie {recommend.DEFAULT_MOVIE}",
    )
    recommend_parser.add_argument(
        "--count", type=int, default=recommend.DEFAULT_TOP_N, help="length of the list"
    )
    recommend_parser.add_argument(
        "--title-encoding", default=UTF8, help="UTF-8, ISO-8859-1 or US-ASCII"
    )
    recommend_parser.add_argument(
        "--quarantine",
        help="table to add malformed lines to, if not one in the shared folder",
    )
    for name, value in AlsSettings()._asdict().items():
        recommend_parser.add_argument(
            _to_cli_flag(name),
            type=type(value),
            default=value,
            help="setting of the model",
        )
    _add_training_options(recommend_parser, {})

    tune_parser = _add_command(
        subparsers,
        "tune-recommender",
        _tune_recommender,
        ratings="rating files",
        output="for results",
    )
    _add_training_options(tune_parser, recommend.ALS_SEARCH_SPACE)


def _add_classifier_commands(subparsers: Commands) -> None:
    path_args = {
        "labelled": "labelled page files",
        "unlabelled": "page files to classify",
        "output": "for the results",
    }
    for name, run, search_space in (
        ("classify-tree", _classify_tree, classify.TREE_SEARCH_SPACE),
        ("classify-logistic", _classify_logistic, classify.LOGISTIC_SEARCH_SPACE),
    ):
        parser = _add_command(subparsers, name, run, **path_args)
        parser.add_argument(
            "--numerics",
            type=int,
            help="numeric fields in a line, if not as in most labelled lines",
        )
        parser.add_argument(
            "--strict-categories",
            action="store_true",
            help="fail on a category without labelled pages",
        )
        parser.add_argument(
            "--encode-from-train",
            action="store_true",
            help="fit categories and scaling on train alone",
        )
        _add_training_options(parser, search_space)


def _add_command(
    subparsers: Commands,
    name: str,
    run: Callable[[SparkSession, Arguments], None],
    **positionals: str,
) -> argparse.ArgumentParser:
    """Add a subcommand using ``run``'s docstring as its help. ``positionals`` maps argument names to help text."""
    parser = subparsers.add_parser(
        name,
        help=run.__doc__,
        description=run.__doc__,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    parser.set_defaults(run=run)
    for positional, help_text in positionals.items():
        parser.add_argument(positional, help=help_text)
    return parser


def _add_training_options(
    parser: argparse.ArgumentParser, search_space: Mapping[str, Sequence]
) -> None:
    for name, values in search_space.items():
        parser.add_argument(
            _to_cli_flag(name),
            type=type(values[0]),
            nargs="+",
            default=values,
            help="values to try",
        )
    parser.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="for splits, samples and random starts",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_param_grid(settings_cls: type, arguments: Arguments) -> list:
    return build_settings_grid(
        settings_cls,
        **{name: getattr(arguments, name) for name in settings_cls._fields},
    )


def _word_count(spark: SparkSession, arguments: Arguments) -> None:
    """Count the words of text files and save them as (word,count) lines."""
    counts = count_text_files(spark, arguments.input, arguments.output)
    log.info("saved %d distinct words to %s", counts.count(), arguments.output)


def _merge_counts(spark: SparkSession, arguments: Arguments) -> None:
    """Add the words of a new delivery to saved counts."""
    changes = merge_batch_counts(
        read_lines(spark, arguments.input),
        arguments.saved,
        arguments.output,
        arguments.delivery,
    )
    log.info(
        "%s has higher counts for %d words",
        arguments.output,
        changes.filter("added_count > 0").count(),
    )


def _stream_word_count(spark: SparkSession, arguments: Arguments) -> None:
    """Keep running word totals over the files that appear in a folder."""
    lines = _STREAM_FORMATS[arguments.format](
        spark, arguments.input, batch_bytes=arguments.batch_bytes
    )
    _run_streaming_job(lines, RunningWordCount(spark, arguments.folder), arguments)


def _stream_window_count(spark: SparkSession, arguments: Arguments) -> None:
    """Count words in sliding windows over the files that appear in a folder."""
    lines = _STREAM_FORMATS[arguments.format](
        spark, arguments.input, batch_bytes=arguments.batch_bytes
    )
    _run_streaming_job(
        lines,
        WindowCount(spark, arguments.folder, arguments.length, arguments.slide),
        arguments,
    )


def _stream_feed(spark: SparkSession, arguments: Arguments) -> None:
    """Land or count a Parquet feed of lines that have senders and times."""
    feed = parquet_stream(spark, arguments.input, batch_bytes=arguments.batch_bytes)
    _run_streaming_job(
        feed, _FEED_JOBS[arguments.job](spark, arguments.folder), arguments
    )


def _stream_classify(spark: SparkSession, arguments: Arguments) -> None:
    """Classify the numbered page lines in arriving Parquet files."""
    job = ClassifyPages(
        spark, arguments.folder, PageClassifier.load(spark, arguments.classifier)
    )
    _run_streaming_job(
        parquet_stream(spark, arguments.input, LINES_SCHEMA, arguments.batch_bytes),
        job,
        arguments,
    )


def _stream_rating_error(spark: SparkSession, arguments: Arguments) -> None:
    """Track a factor model's daily error on the ratings in arriving Parquet files."""
    job = RatingErrorMonitor(
        spark, arguments.folder, FactorModel.load(spark, arguments.model)
    )
    _run_streaming_job(
        parquet_stream(spark, arguments.input, RATINGS_SCHEMA, arguments.batch_bytes),
        job,
        arguments,
    )


def _run_streaming_job(
    stream_df: DataFrame, job: StreamJob, arguments: Arguments
) -> None:
    with _stop_on_signal() as stop_event:
        job.run(
            stream_df,
            None if arguments.once else arguments.every,
            stop_event,
            arguments.state_partitions,
        )


def _socket_word_count(spark: SparkSession, arguments: Arguments) -> None:
    """Keep running word totals over the lines of one TCP connection, for trials."""
    _run_streaming_job(
        socket_stream(spark, arguments.host, arguments.port),
        RunningWordCount(spark, arguments.folder),
        arguments,
    )


@contextmanager
def _stop_on_signal() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so a stream can shut down gracefully."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _recommend(spark: SparkSession, arguments: Arguments) -> None:
    """Fit a factor model and show the best movies for a user or the best users for a movie."""
    mode = recommend.Mode(arguments.mode)
    default_id = (
        recommend.DEFAULT_USER
        if mode is recommend.Mode.MOVIES_FOR_USER
        else recommend.DEFAULT_MOVIE
    )
    recommendations = recommend.recommend(
        parse_ratings(read_numbered_lines(spark, arguments.ratings)),
        parse_titles(
            read_numbered_lines(spark, arguments.titles, arguments.title_encoding)
        ),
        mode,
        default_id if arguments.id is None else arguments.id,
        arguments.count,
        AlsSettings(arguments.factor_rank, arguments.iterations, arguments.penalty),
        arguments.seed,
        arguments.quarantine or scratch_path(spark, "quarantine"),
        arguments.strict,
    )
    recommendations.orderBy("rank").show(arguments.count, truncate=False)


def _tune_recommender(spark: SparkSession, arguments: Arguments) -> None:
    """Choose the recommender's settings by validation error and save the winning model."""
    ratings = parse_ratings(read_numbered_lines(spark, arguments.ratings))
    grid = _build_param_grid(AlsSettings, arguments)
    trials = recommend.evaluate_recommender(
        ratings, arguments.output, grid, arguments.seed, arguments.strict
    )
    trials.orderBy("trial").show(len(grid))


def _classify_tree(spark: SparkSession, arguments: Arguments) -> None:
    """Tune a decision tree on labelled pages and classify new ones."""
    _classify(spark, arguments, classify.TREE)


def _classify_logistic(spark: SparkSession, arguments: Arguments) -> None:
    """Tune logistic regression on labelled pages and classify new ones."""
    _classify(spark, arguments, classify.LOGISTIC)


def _classify(
    spark: SparkSession, arguments: Arguments, spec: classify.ClassifierSpec
) -> None:
    labelled_lines = read_numbered_lines(spark, arguments.labelled)
    n_numerics = arguments.numerics
    if n_numerics is None:
        n_numerics = (
            most_common_width(measure_widths(labelled_lines, labelled=True)) or 0
        )
    labelled = parse_pages(labelled_lines, labelled=True, n_numerics=n_numerics)
    if labelled.records().isEmpty():
        raise InvalidInputError(f"{arguments.labelled} holds no usable labelled page")
    classify.classify_pages(
        labelled,
        parse_pages(
            read_numbered_lines(spark, arguments.unlabelled),
            labelled=False,
            n_numerics=n_numerics,
        ),
        replace(spec, grid=_build_param_grid(type(spec.grid[0]), arguments)),
        arguments.output,
        arguments.seed,
        arguments.strict,
        arguments.encode_from_train,
        arguments.strict_categories,
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made query on a folder of tables and show its first rows."""
    result = all_queries()[arguments.name](spark, arguments.tables)
    if arguments.output:
        result = publish_snapshot(result, arguments.output)
    result.show(truncate=60)
