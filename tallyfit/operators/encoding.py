"""Encode pages (``category`` and ``numerics``) as feature vectors."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, zip_with

from tallyfit.frames import create_local_df
from tallyfit.functions.vectors import constant_array, standardize
from tallyfit.operators.examples import UNKNOWN_SLOT, CategorySlots
from tallyfit.operators.joins import LookupTable
from tallyfit.operators.running import with_running_totals
from tallyfit.storage import staged

# Maximum number of categories indexed in the same pass as the numeric statistics. More require a separate pass.
CATEGORIES_IN_ONE_PASS = 1000


class UnknownCategoryError(ValueError):
    """Raised in strict mode for a category that was not seen during fitting."""


@dataclass(frozen=True)
class PageEncoder:
    """A one-hot category encoder and a standard scaler, fitted together.

    A vector has one 0/1 slot per category, in code point order, followed by the numeric features. ``dictionary``
    is a table of any size with each ``category``, its ``slot`` and its ``n_pages``. ``means`` and ``stds`` (sample
    standard deviations) describe the numeric features of the training pages.
    """

    dictionary: DataFrame
    n_categories: int
    n_pages: int
    means: list[float]
    stds: list[float]

    @classmethod
    def fit(cls, pages: DataFrame) -> Self:
        stats = _NumericStats.of(pages, col("numerics"), col("category"))
        if (n_categories := len(stats.groups)) <= CATEGORIES_IN_ONE_PASS:
            entries = zip(stats.groups, range(n_categories), stats.counts.tolist())
            dictionary = create_local_df(
                pages.sparkSession, entries, "category string, slot int, n_pages bigint"
            )
        else:
            dictionary = staged(index_categories(pages))
            n_categories = dictionary.count()
            stats = _NumericStats.of(pages, col("numerics"), lit("all"))
        if not n_categories:
            return cls(dictionary, 0, 0, [], [])

        scales = stats.safe_units()
        if np.any(scales != 1):
            rescaled = zip_with(
                "numerics", constant_array(scales), lambda x, scale: x / scale
            )
            stats = _NumericStats.of(pages, rescaled, lit("all"))
        (means, sum_squares), n_pages = stats.pooled(), int(stats.counts.sum())
        stds = np.sqrt(sum_squares / max(n_pages - 1, 1))
        return cls(
            dictionary,
            n_categories,
            n_pages,
            (means * scales).tolist(),
            (stds * scales).tolist(),
        )

    @property
    def n_numerics(self) -> int:
        """The number of numeric features, or 0 if the training data was empty."""
        return len(self.means)

    def examples(
        self, pages: DataFrame, scaled: bool = False, strict: bool = False
    ) -> DataFrame:
        """Add each page's category ``slot`` and numeric ``features``. Supports streaming DataFrames.

        An unknown category maps to ``UNKNOWN_SLOT``, or raises ``UnknownCategoryError`` if ``strict`` is set.
        ``scaled`` standardizes the numeric features; constant features become 0.
        """
        indexed_df = self._slots_by_category.join_to(pages, "left").fillna(
            UNKNOWN_SLOT, "slot"
        )
        if strict and (
            unknown_row := indexed_df.filter(col("slot") == UNKNOWN_SLOT)
            .select("category")
            .first()
        ):
            raise UnknownCategoryError(
                f"no fitted page has the category {unknown_row.category!r}"
            )
        numerics = col("numerics")
        return indexed_df.withColumn(
            "features",
            standardize(numerics, self.means, self.stds) if scaled else numerics,
        )

    def category_slots(self, scaled: bool = False) -> CategorySlots:
        """Return the absent and present values of each category slot. Uses about as much memory as two dense vectors."""
        if not scaled:
            return CategorySlots(
                np.zeros(self.n_categories), np.ones(self.n_categories)
            )
        stats = self._category_stats().toArrow().sort_by("slot")
        means = stats["mean"].to_numpy()
        stds = stats["std"].to_numpy()
        divisors = np.where(stds > 0, stds, np.inf)
        return CategorySlots(0.0 - means / divisors, (1 - means) / divisors)

    def encode(
        self, pages: DataFrame, scaled: bool = False, strict: bool = False
    ) -> DataFrame:
        """Like ``examples``, but add ``known_category`` and a dense ``features`` vector."""
        examples = self.examples(pages, scaled, strict)
        vectors = self.category_slots(scaled).full_vectors(examples)
        return examples.withColumns(
            {"known_category": col("slot") != UNKNOWN_SLOT, "features": vectors}
        ).drop("slot")

    def slot_stats(self) -> DataFrame:
        """Return the scaler statistics, with one row per slot."""
        rows = [
            (self.n_categories + i, *stats)
            for i, stats in enumerate(zip(self.means, self.stds))
        ]
        numeric_stats = create_local_df(
            self.dictionary.sparkSession, rows, "slot int, mean double, std double"
        )
        n_pages = lit(self.n_pages).cast("bigint").alias("n_pages")
        return (
            self._category_stats()
            .union(numeric_stats)
            .select("slot", n_pages, "mean", "std")
        )

    def _category_stats(self) -> DataFrame:
        fraction = col("n_pages") / self.n_pages
        std = sqrt(col("n_pages") * (1 - fraction) / max(self.n_pages - 1, 1))
        return self.dictionary.select("slot", fraction.alias("mean"), std.alias("std"))

    @cached_property
    def _slots_by_category(self) -> LookupTable:
        return LookupTable(self.dictionary.select("category", "slot"), ["category"])


def index_categories(pages: DataFrame) -> DataFrame:
    """Build the category dictionary (``category``, ``slot``, ``n_pages``) for any number of categories."""
    categories = pages.groupBy("category").agg(
        count("*").alias("n_pages"), lit(1).alias("one")
    )
    indexed_df = with_running_totals(categories, ["category"], {"ordinal": "one"})
    return indexed_df.select(
        "category", (col("ordinal") - 1).cast("int").alias("slot"), "n_pages"
    )


def find_unseen_categories(new_pages: DataFrame, known_pages: DataFrame) -> DataFrame:
    """Return the categories found only in ``new_pages``, with their ``n_pages`` and ``first_line_id``."""
    categories = new_pages.groupBy("category").agg(
        count("*").alias("n_pages"), F.min("line_id").alias("first_line_id")
    )
    return categories.join(
        known_pages.select("category").distinct(), "category", "anti"
    )


class _NumericStats(NamedTuple):
    """Summary statistics of the numeric features, with one row per group in code point order."""

    groups: list[str]
    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, pages: DataFrame, numerics: Column, group: Column) -> Self:
        """Collect statistics for up to ``CATEGORIES_IN_ONE_PASS`` groups, plus one to detect exceeding the limit."""
        metrics = ("count", "mean", "variance", "min", "max")
        summary = (
            Summarizer.metrics(*metrics)
            .summary(array_to_vector(numerics))
            .alias("summary")
        )
        rows = (
            pages.groupBy(group.alias("group"))
            .agg(summary)
            .orderBy("group")
            .take(CATEGORIES_IN_ONE_PASS + 1)
        )
        return cls(
            [row.group for row in rows],
            *(np.array([row.summary[name] for row in rows]) for name in metrics),
        )

    def safe_units(self) -> np.ndarray:
        """Return each feature's scale factor: its maximum magnitude if squaring would overflow or underflow, else 1."""
        magnitudes = np.maximum(-self.lowest, self.highest).max(axis=0)
        return np.where(
            (magnitudes > 1e100) | ((magnitudes > 0) & (magnitudes < 1e-100)),
            magnitudes,
            1.0,
        )

    def pooled(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the means and sums of squared deviations across all groups. Exact for constant features."""
        mean = (self.counts / self.counts.sum()) @ self.means
        sum_squares = (self.counts - 1) @ self.variances + self.counts @ (
            self.means - mean
        ) ** 2
        is_constant = self.lowest.min(axis=0) == self.highest.max(axis=0)
        return np.where(is_constant, self.lowest[0], mean), np.where(
            is_constant, 0.0, sum_squares
        )
