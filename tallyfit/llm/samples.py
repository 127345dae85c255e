"""Bounded samples of texts, on which the classifiers are fitted."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from tallyfit.frames import cached, union_all
from tallyfit.functions.sampling import DEFAULT_SEED
from tallyfit.llm.arrays import byte_lengths, iter_slices_by_size
from tallyfit.llm.documents import SLICE_BYTES, doc_id, map_slices, valid_utf8_text


@dataclass(frozen=True)
class SampleLimits:
    """The most distinct texts, and bytes of text, that a fit holds in memory.

    Texts are drawn whole, by a seeded hash. One that would fill over a sixteenth of the sample is passed over.
    """

    max_texts: int = 8000
    max_bytes: int = 24 << 20
    seed: int = DEFAULT_SEED


class LabelledSample(NamedTuple):
    """Texts with boolean labels. The weights restore the shares that the two labels have in the whole table."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_texts(docs: DataFrame, bound: SampleLimits) -> pa.Array:
    return (
        _sample_within_limits(docs.select(valid_utf8_text()), bound)
        .toArrow()
        .sort_by("draw")
        .column("text")
        .combine_chunks()
    )


def sample_labelled(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits,
    prepare: Callable[[pa.Array], pa.Array] | None = None,
) -> LabelledSample:
    """Draw up to half of the sample from each label. ``labels`` has ``doc_id`` and a ``label`` of 0 or 1.

    Rows with a null id or any other label are ignored, and an id with both labels has label 1. The cluster
    rewrites the texts with ``prepare`` before they are fetched.
    """
    known = (
        labels.select(doc_id(), col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .dropna()
    )
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    draw = xxhash64(lit(bound.seed), "doc_id")
    chosen = union_all(
        known.filter(col("label") == n).orderBy(draw).limit(bound.max_texts // 2)
        for n in (0, 1)
    )
    with cached(
        docs.select(doc_id(), valid_utf8_text())
        .join(broadcast(chosen), "doc_id")
        .drop("doc_id")
    ) as rows:
        drawn = _sample_within_limits(rows, bound).select("draw", "label", "text")
        if prepare:
            drawn = map_slices(
                drawn,
                lambda part: [*part.columns[:2], prepare(part["text"])],
                drawn.schema.toDDL(),
            )
        sample = drawn.toArrow().sort_by("draw")

    values = sample.column("label").to_numpy()
    share = known.agg(avg("label")).first()[0] or 0.0
    weights = (
        np.array([1 - share, share])
        * len(values)
        / np.bincount(values, minlength=2).clip(1)
    )
    return LabelledSample(
        sample.column("text").combine_chunks(), values == 1, weights[values]
    )


def split_sample(texts: pa.Array) -> list[pa.Array]:
    """A sample in the portions that a task would work on."""
    return [
        texts[span] for span in iter_slices_by_size(byte_lengths(texts), SLICE_BYTES)
    ] or [texts]


def _sample_within_limits(rows: DataFrame, bound: SampleLimits) -> DataFrame:
    """The distinct rows with the lowest ``draw`` that fit the bound, which their sizes are fetched to find."""
    size = octet_length("text")
    rows = rows.filter(size <= bound.max_bytes // 16).withColumn(
        "draw", xxhash64(lit(bound.seed), *rows.columns)
    )
    first = (
        rows.select("draw", size.alias("size"))
        .distinct()
        .orderBy("draw")
        .limit(bound.max_texts)
        .toArrow()
    )
    fitting = first.column("draw").to_numpy()[
        np.cumsum(first.column("size").to_numpy()) <= bound.max_bytes
    ]
    is_drawn = col("draw") <= int(fitting[-1]) if len(fitting) else lit(False)
    return rows.filter(is_drawn).distinct()
