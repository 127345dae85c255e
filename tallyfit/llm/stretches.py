"""Allocate ids to task output in input order.

Spark assigns a table's files to tasks by size, so partition ids do not reflect the order in which a sorted table was
written. Id ranges are therefore allocated per file split for direct scans, and per partition for any other DataFrame.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    input_file_block_length,
    input_file_block_start,
    input_file_name,
    xxhash64,
)

from tallyfit.llm.groups import iter_key_runs
from tallyfit.operators.blocks import Batches

IDS_PER_PARTITION = 1 << 32
IDS_PER_STORED_BYTE = 256

# Must match the seed of Spark's ``xxhash64``.
_HASH_SEED = 42

_SPLIT = ("file", "split_start", "split_length")


@dataclass(frozen=True)
class FileSplitIndex:
    """Maps a DataFrame's file splits to id ranges. Stores eight bytes per file, far less than Spark's own scan plan."""

    file_hashes: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Index the input files by name, in natural sort order. The index is empty unless ``df`` is a direct scan."""
        is_scan = (
            df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
        )
        paths = sorted(df.inputFiles() if is_scan else [], key=_natural_sort_key)
        return cls(
            np.array(
                [xxhash.xxh64_intdigest(path.encode(), _HASH_SEED) for path in paths],
                np.uint64,
            )
        )

    def columns(self) -> list[Column]:
        """Return the file split metadata columns required by ``divide``."""
        split_columns = (
            xxhash64(input_file_name()),
            input_file_block_start(),
            input_file_block_length(),
        )
        return (
            [column.alias(name) for column, name in zip(split_columns, _SPLIT)]
            if len(self.file_hashes)
            else []
        )

    def divide(self, batches: Batches) -> Iterator[tuple[range, Batches]]:
        """Yield an id range and the batches for each split in a task. Each range is above those of all earlier splits."""
        if not len(self.file_hashes):
            yield partition_id_range(), batches
            return
        ids_per_file = np.iinfo(np.int64).max // len(self.file_hashes)
        for (file_hash, start, length), runs in groupby(
            iter_key_runs(batches, *_SPLIT), key=lambda run: run.key
        ):
            file_idx = int(
                np.flatnonzero(self.file_hashes.view(np.int64) == file_hash)[0]
            )
            id_range = range(file_idx * ids_per_file, (file_idx + 1) * ids_per_file)
            yield id_range[start * IDS_PER_STORED_BYTE :][
                : length * IDS_PER_STORED_BYTE
            ], (run.rows for run in runs)


def partition_id_range() -> range:
    """Return the id range reserved for the current partition, above those of all earlier partitions."""
    start_id = TaskContext.get().partitionId() * IDS_PER_PARTITION
    return range(start_id, start_id + IDS_PER_PARTITION)


def _natural_sort_key(name: str) -> str:
    return re.sub(r"[0-9]+", lambda match: match[0].zfill(12), name)
