"""Mix sources to target weights over a training curriculum, using only built-in DataFrame functions.

A source's *schedule* lists its weight at evenly spaced points from the start of training to the end, with linear
interpolation in between. Its integral is the source's overall weight, which sets its target word count. The integral
up to a point is the source's cumulative demand for words; inverting it gives each document's training position.
Sorting by that position interleaves the sources so that the mix follows the schedules throughout training.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from tallyfit.frames import get_shuffle_partitions, with_columns_evaluated_once
from tallyfit.functions.sampling import DEFAULT_SEED, deterministic_uniform
from tallyfit.llm.documents import doc_key, text_or_empty
from tallyfit.llm.workspace import Workspace, workspace
from tallyfit.operators.joins import lookup_join
from tallyfit.operators.running import with_running_totals

MAX_EPOCHS = 3
BUCKETS_PER_PARTITION = 4

Schedule = Sequence[float]

# Adds a ``schedule`` column to a DataFrame with one row per ``source``.
Scheduler = Callable[[DataFrame], DataFrame]


def schedule_by_source(
    schedules: Mapping[str | None, Schedule], default: Schedule = (0.0,)
) -> Scheduler:
    """Assign schedules by source name. Unlisted sources are excluded from the mix unless ``default`` is given."""

    def assign(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), _schedule_literal(weights))
            for name, weights in schedules.items()
        )
        return sources.withColumn(
            "schedule", coalesce(*cases, _schedule_literal(default))
        )

    return assign


def schedule_round_robin(*schedules: Schedule) -> Scheduler:
    """Assign the schedules round-robin to the sources, ordered by code point with nulls last."""

    def assign(sources: DataFrame) -> DataFrame:
        with_ones = sources.withColumn("one", lit(1))
        numbered = with_running_totals(
            with_ones, [asc_nulls_last("source")], {"number": "one"}
        )
        schedule_idx = ((col("number") - 1) % len(schedules)).cast("int")
        return numbered.select(
            *sources.columns,
            get(array(*map(_schedule_literal, schedules)), schedule_idx).alias(
                "schedule"
            ),
        )

    return assign


def plan_mix(
    docs: DataFrame,
    scheduler: Scheduler,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Plan how often and when each document is sampled for training. ``docs`` must also have a ``source`` column.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to the other sources. Each source is read
    in the same seeded order every epoch, up to the document boundary nearest to its target.

    Returns one row per document and source: ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target``,
    ``taken`` (words sampled), ``positions`` (training positions between 0 and 1), ``doc_key`` and ``n_rows``. Null is
    treated as a regular source. The ``n_rows`` duplicates of a row count once. Texts without words are never sampled.
    """
    size = (
        regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))
        .cast("bigint")
        .alias("size")
    )
    with workspace(docs.sparkSession, "curriculum") as ws:
        doc_sizes = ws.stage(
            docs.groupBy(doc_key(), _source_key(), size).agg(count("*").alias("n_rows"))
        )
        random_key = deterministic_uniform(seed, "doc_key")
        bucket = floor(
            random_key * BUCKETS_PER_PARTITION * get_shuffle_partitions(docs)
        )
        bucketed = doc_sizes.withColumns({"draw": random_key, "shelf": bucket})

        # ``shelf`` is a range bucket of the random key. Summing per bucket spreads a large source across tasks.
        buckets = ws.stage(
            bucketed.groupBy("source_key", "shelf").agg(
                F.sum("size").alias("shelf_size")
            )
        )
        sources = _with_targets(buckets, scheduler, budget, max_epochs, ws)
        buckets = buckets.withColumn(
            "shelf_start", _exclusive_cumsum("shelf_size", ["source_key"], ["shelf"])
        )
        offset_in_bucket = _exclusive_cumsum(
            "size", ["source_key", "shelf"], ["draw", "doc_key"]
        )
        joined = bucketed.join(
            buckets.join(sources, "source_key"), ["source_key", "shelf"]
        )
        joined = joined.withColumn(
            "middle", col("shelf_start") + offset_in_bucket + col("size") / 2
        )

        epoch_offsets = array(
            *(col("middle") + epoch * col("source_size") for epoch in range(max_epochs))
        )
        within_target = F.filter(
            epoch_offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
        )
        positions = transform(
            within_target, lambda offset: _inverse_schedule_cdf(offset / col("target"))
        )
        plan = with_columns_evaluated_once(joined, positions=positions).select(
            col("doc_key.doc_id").alias("doc_id"),
            col("source_key.source").alias("source"),
            "size",
            "source_size",
            "target",
            (col("size") * array_size("positions")).alias("taken"),
            "positions",
            "doc_key",
            "n_rows",
        )
        return ws.keep(plan)


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, position_column: str | None = "position"
) -> DataFrame:
    """Return each document in ``docs`` once per position assigned by ``plan_mix``, globally sorted by position.

    The position is added as ``position_column``, replacing any column of that name. Pass ``None`` to omit it.
    """
    join_keys = ["doc_key", "source_key"]
    rows = docs.select(doc_key(), _source_key(), struct("*").alias("row"))
    sampled_plan = plan.filter(col("taken") > 0).select(
        "doc_key", _source_key(), "positions", "n_rows"
    )
    selected = lookup_join(rows, sampled_plan.filter("n_rows = 1"), join_keys)
    duplicates = sampled_plan.filter("n_rows > 1")
    if not duplicates.isEmpty():
        selected = selected.unionByName(
            lookup_join(rows, duplicates, join_keys).dropDuplicates(join_keys)
        )
    ordered = selected.select(
        explode("positions").alias("position"), *join_keys, "row"
    ).orderBy("position", *join_keys)
    if position_column is None:
        return ordered.select("row.*")
    other_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != position_column.lower()
    ]
    return ordered.select(*other_cols, col("position").alias(position_column))


def _with_targets(
    buckets: DataFrame,
    scheduler: Scheduler,
    budget: float,
    max_epochs: int,
    ws: Workspace,
) -> DataFrame:
    """Return ``source_size``, ``schedule``, its cumulative ``integrals`` and ``target`` for each ``source_key``."""
    source_sizes = buckets.groupBy("source_key.source").agg(
        F.sum("shelf_size").alias("source_size")
    )
    sources = ws.stage(
        scheduler(source_sizes).withColumn(
            "integrals", _cumulative_integrals(col("schedule"))
        )
    )
    weight = element_at("integrals", -1)
    max_words = max_epochs * col("source_size")

    # Redistribute the excess from capped sources to the others until no more sources reach their cap.
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = max_words <= words_per_weight * weight
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            budget * F.sum("source_size")
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)")).cast("double"),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = remaining_words / uncapped_weight
        prev_n_capped = n_capped
    target = least(max_words.cast("double"), words_per_weight * weight).alias("target")
    return sources.select(_source_key(), "source_size", "schedule", "integrals", target)


def _cumulative_integrals(schedule: Column) -> Column:
    """Integrate a schedule from the start of training to each of its points, using the trapezoidal rule."""
    n_segments = array_size(schedule) - 1

    def add_segment(acc: Column, segment: Column) -> Column:
        area = (get(schedule, segment) + get(schedule, segment + 1)) / (2 * n_segments)
        return array_append(acc, element_at(acc, -1) + area)

    return aggregate(sequence(lit(0), n_segments - 1), array(lit(0.0)), add_segment)


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Return the training position at which a source reaches ``fraction`` (between 0 and 1) of its target."""
    schedule = col("schedule")
    integrals = col("integrals")
    n_segments = array_size(schedule) - 1
    area = fraction * element_at(integrals, -1)
    segment = array_size(F.filter(integrals, lambda integral: integral < area)) - 1
    remaining_area = area - get(integrals, segment)
    weight = get(schedule, segment)
    slope = (get(schedule, segment + 1) - weight) * n_segments
    # Solve weight * t + slope * t**2 / 2 = remaining_area, in a form that also holds when the slope is zero.
    sqrt_discriminant = sqrt(
        greatest(weight * weight + 2 * slope * remaining_area, lit(0.0))
    )
    return segment / n_segments + 2 * remaining_area / (weight + sqrt_discriminant)


def _exclusive_cumsum(
    column: str, partition_by: list[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window) - col(column)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("source_key")


def _schedule_literal(schedule: Schedule) -> Column:
    if not schedule or min(schedule) < 0:
        raise ValueError(
            f"a schedule needs at least one weight and no negative one, not {schedule!r}"
        )
    weights = schedule if len(schedule) > 1 else [*schedule, *schedule]
    return array(*(lit(float(weight)) for weight in weights))
