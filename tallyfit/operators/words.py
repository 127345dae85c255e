"""Exact and sketch-based word counts over a ``line`` column.

All counts are partially aggregated before the shuffle, so a hot key produces only one row per task.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    row_number,
)

from tallyfit.functions.sketches import hll_sketch, merge_group
from tallyfit.functions.text import lines_of, words_of
from tallyfit.storage import checkpointed


def split_into_lines(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``text`` into one row per line, with ``keep_cols``, a 1-based ``line_no`` and ``line``."""
    lines = documents.select(
        *keep_cols, posexplode(lines_of(col("text"))).alias("index", "line")
    )
    return lines.select(
        *keep_cols, (col("index") + 1).cast("bigint").alias("line_no"), "line"
    )


def tokenize(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into one row per token, replacing it with a 0-based ``position`` and ``word``."""
    return lines.select(
        "*", posexplode(words_of(col("line"))).alias("position", "word")
    ).drop("line")


def count_words(lines: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return ``word, count`` grouped by ``group_cols``. ``lines`` may be a streaming DataFrame."""
    return tokenize(lines).groupBy(*group_cols, "word").count()


def word_ranking_order() -> list[Column]:
    """Return the sort order for all word rankings: ``count`` descending, then ``word`` in code point order."""
    return [desc("count"), asc("word")]


def top_words(counts: DataFrame, group_col: str, n: int) -> DataFrame:
    """Return the top ``n`` words per group, with ``group_col`` followed by ``rank, word, count``.

    Spark applies the rank limit in every task before the shuffle, which avoids shuffling entire groups.
    """
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(*word_ranking_order())
    )
    return counts.select(group_col, rank.alias("rank"), "word", "count").filter(
        col("rank") <= n
    )


def merge_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two ``word, count`` tables, summing the counts of existing words and inserting new words."""
    return left.unionByName(right).groupBy("word").agg(F.sum("count").alias("count"))


def diff_counts(saved: DataFrame, merged: DataFrame) -> DataFrame:
    """Compare each word's count before and after a merge, as ``word, saved_count, added_count, count``."""
    saved_count = coalesce("saved_count", lit(0))
    return merged.join(
        saved.withColumnRenamed("count", "saved_count"), "word", "left"
    ).select(
        "word",
        saved_count.alias("saved_count"),
        (col("count") - saved_count).alias("added_count"),
        "count",
    )


def estimate_vocabulary(lines: DataFrame, group_col: str) -> DataFrame:
    """Return the exact ``n_words`` per group, with approximate distinct word counts per group and overall.

    The input is scanned once, and only sketches are shuffled. Groups without words are kept.
    """
    words = lines.select(group_col, explode_outer(words_of(col("line"))).alias("word"))
    sketches = checkpointed(
        words.groupBy(group_col).agg(
            count("word").alias("n_words"), hll_sketch("word").alias("sketch")
        )
    )
    overall_distinct = sketches.agg(
        hll_sketch_estimate(hll_union_agg("sketch"))
    ).scalar()
    return sketches.select(
        group_col,
        "n_words",
        hll_sketch_estimate("sketch").alias("approx_distinct"),
        overall_distinct.alias("approx_distinct_overall"),
    )


def estimate_frequent_words(lines: DataFrame, share: float) -> DataFrame:
    """Return heavy hitters with a relative frequency of at least ``share``, as ``word, approx_count, n_words``.

    Builds a Misra-Gries sketch with ``16 / share`` counters in a single pass. Its count error is below
    ``share / 4`` of the total word count, so a threshold of ``0.75 * share`` gives no false negatives
    and excludes every word with a true frequency below ``share / 2``.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must lie in (0, 1], not {share}")
    n_counters = math.ceil(16 / share)
    k = math.ceil(2 / share)
    sketches = (
        tokenize(lines)
        .groupBy(merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(word, {n_counters})").alias("sketch"),
            count("*").alias("n_words"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {k})"
    )
    # Group by a constant so that input without words yields no rows instead of an empty sketch.
    summary = sketches.groupBy(lit("all")).agg(
        top_k.alias("leaders"), F.sum("n_words").alias("n_words")
    )
    return summary.select(
        inline("leaders").alias("word", "approx_count"), "n_words"
    ).filter(col("approx_count") >= 0.75 * share * col("n_words"))
