"""File system utilities and the cluster's shared working directory.

Any Hadoop-compatible path is supported, so the same code runs on local disks, HDFS and cloud storage.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


class Location:
    """A file or directory on a file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> "Location":
        return Location(
            self._spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.createNewFile(self._path)

    def move_to(self, target: "Location") -> None:
        if target.exists():
            raise FileExistsError(f"{target} already exists and was left untouched")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories created by the running job."""
        self._files.delete(self._path, True)


@contextmanager
def new_folder(target: Location) -> Iterator[Location]:
    """Yield a hidden staging directory and rename it to ``target`` on success.

    Readers never see partial output, and a failed write does not block a retry. If ``target``
    already exists, ``FileExistsError`` is raised before any work is done.
    """
    if target.exists():
        raise FileExistsError(f"{target} already exists and was left untouched")
    staging_dir = target.parent / f"_staging-{uuid.uuid4().hex}"
    try:
        yield staging_dir
        staging_dir.move_to(target)
    except Exception:
        staging_dir.remove()
        raise


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    Fall back to a temporary directory only if none is configured and Spark is running in local mode.
    """
    sc = spark.sparkContext
    if (
        shared_dir := spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or sc.getCheckpointDir()
    ):
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfit-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Create a temporary directory under the shared directory and delete it when the ``with`` block exits."""
    temp_dir = Location(spark, scratch_path(spark, purpose))
    temp_dir.make_folder()
    try:
        yield temp_dir
    finally:
        temp_dir.remove()


def staged(
    df: DataFrame, base_dir: Location | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``df`` as a new Parquet table under ``base_dir``, which defaults to the shared directory.

    The table survives executor loss, and reads benefit from column pruning and predicate pushdown.
    """
    spark = df.sparkSession
    path = (
        str(base_dir / uuid.uuid4().hex) if base_dir else scratch_path(spark, "table")
    )
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()
