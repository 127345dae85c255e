"""Parquet output tables with idempotent writes that are safe to retry.

Each write goes to its own batch or version directory, which becomes visible only once complete. Writing an
existing batch id or version is a no-op, so micro-batches can be replayed safely.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from tallyfit.frames import create_local_df
from tallyfit.storage import Location, new_folder

# Number of batches after which an upsert table compacts its changes into a snapshot.
BATCHES_PER_COMPACTION = 100


class BatchTable:
    """An append-only table with one ``batch_id=N`` partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = f"{schema}, batch_id bigint"

    def has(self, batch_id: int) -> bool:
        return self._partition(batch_id).exists()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if ``batch_id`` has already been written."""
        if not self.has(batch_id):
            _write_new_parquet(df, self._partition(batch_id))

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        if not self._root.exists():
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(str(self._root))

    def read_batches(self, first: int, last: int) -> DataFrame:
        """Read batches ``first`` to ``last`` inclusive, without listing the other partitions."""
        paths = [
            str(self._partition(batch_id))
            for batch_id in range(first, last + 1)
            if self.has(batch_id)
        ]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", str(self._root))
            .parquet(*paths)
        )

    def latest_batch(self) -> int:
        """Return the highest batch id in the table, or -1 if there are no batches."""
        matches = (
            re.fullmatch(r"batch_id=([0-9]+)", name) for name in self._root.names()
        )
        return max((int(match[1]) for match in matches if match), default=-1)

    def _partition(self, batch_id: int) -> Location:
        return self._root / f"batch_id={batch_id}"


class SnapshotTable:
    """A versioned table where each write is a full snapshot. Readers see only the latest version.

    If ``keep`` is set, this instance retains only that many of the versions it wrote, which bounds a
    stream's disk usage. Versions from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        keep: int | None = None,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._keep = keep
        self._written: list[Location] = []

    def has(self, version: int) -> bool:
        return self._folder(version).exists()

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as snapshot ``version`` (by default the next one), unless that version already exists."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        elif self.has(version):
            return
        version_dir = self._folder(version)
        _write_new_parquet(df, version_dir)
        self._written.append(version_dir)
        if self._keep is not None and len(self._written) > self._keep:
            self._written.pop(0).remove()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one earlier than ``before``.

        If there is none, return an empty DataFrame when a schema was declared, otherwise raise ``FileNotFoundError``.
        """
        version = self.latest_version(before)
        if version is not None:
            return self._spark.read.load(
                str(self._folder(version)), "parquet", self._schema
            )
        if self._schema is None:
            raise FileNotFoundError(f"nothing has been written to {self._root}")
        return create_local_df(self._spark, [], self._schema)

    def latest_version(self, before: int | None = None) -> int | None:
        versions = (
            int(name[1:])
            for name in self._root.names()
            if re.fullmatch(r"v[0-9]+", name)
        )
        return max(
            (version for version in versions if before is None or version < before),
            default=None,
        )

    def _folder(self, version: int) -> Location:
        return self._root / f"v{version:08d}"


class UpsertTable:
    """A merge-on-read table with one current row per ``key``, where each batch writes only its changed rows.

    Changes are appended to the batch table ``changes`` and periodically compacted into the snapshot table
    ``compacted``, so a read merges one snapshot with a bounded number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self.compacted = SnapshotTable(spark, f"{path}/compacted", schema, keep=2)
        self._key = key

    def has(self, batch_id: int) -> bool:
        return self.changes.has(batch_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, skipping it if ``batch_id`` has already been written."""
        self.changes.append(df, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self.compacted.replace(self.read(), batch_id)

    def read(self) -> DataFrame:
        version = self.compacted.latest_version()
        first_batch_id = 0 if version is None else version + 1
        snapshot_df = self.compacted.read(before=first_batch_id)
        changes_df = self.changes.read_batches(
            first_batch_id, self.changes.latest_batch()
        )
        combined_df = snapshot_df.withColumn("batch_id", lit(-1)).unionByName(
            changes_df
        )
        latest_cols = (
            max_by(name, "batch_id").alias(name)
            for name in snapshot_df.columns
            if name != self._key
        )
        return combined_df.groupBy(self._key).agg(*latest_cols)


def publish_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the snapshot table at ``path`` and read it back."""
    table = SnapshotTable(df.sparkSession, path, df.schema.toDDL())
    table.replace(df)
    return table.read()


def _write_new_parquet(df: DataFrame, target: Location) -> None:
    with new_folder(target) as staging_dir:
        df.write.parquet(str(staging_dir))
