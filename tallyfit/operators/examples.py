"""Compact page representation used as classifier input.

A page's dense vector has one slot per category, followed by its numeric features. Inactive category slots hold the
same values for every page, so an example stores only its active ``slot`` index and its numeric ``features``.
Its size is therefore independent of the number of categories. Examples without a ``slot`` column have no categories.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, get, lit, when

from tallyfit.functions.vectors import constant_array

# Sentinel slot index for a category that is not in the dictionary.
UNKNOWN_SLOT = -1


class CategorySlots(NamedTuple):
    """The encoded value of each category slot when its category is absent and when it is present."""

    absent: np.ndarray
    present: np.ndarray

    @property
    def size(self) -> int:
        return len(self.absent)

    def full_vectors(self, examples: DataFrame) -> Column:
        """Expand compact examples into dense feature vectors."""
        slot = slot_column(examples)
        absent = constant_array(self.absent)
        active_value = array(get(constant_array(self.present), slot))
        one_hot = concat(
            F.slice(absent, 1, slot), active_value, F.slice(absent, slot + 2, self.size)
        )
        return concat(when(slot == UNKNOWN_SLOT, absent).otherwise(one_hot), "features")


NO_CATEGORIES = CategorySlots(np.zeros(0), np.zeros(0))


def slot_column(examples: DataFrame) -> Column:
    return (col("slot") if "slot" in examples.columns else lit(UNKNOWN_SLOT)).alias(
        "slot"
    )
