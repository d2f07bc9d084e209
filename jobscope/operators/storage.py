"""Written tables: lineage cuts in the shared checkpoint folder, and outputs published version by version."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting to delete the shuffle files of a query once it has ended.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the session checkpoints into (`spark.checkpoint.dir`)."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("No checkpoint folder: set spark.checkpoint.dir to a shared folder")
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/jobscope/{name}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that holds it, as Spark itself reaches it."""
    context = spark.sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(context._jsc.hadoopConfiguration())


_PUBLISHED = ".published"


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let `write` fill a new version folder under `path`, and make it the current one when it is complete.

    Returns the version's folder. The switch is one empty marker file named after
    the version: until it exists, `published` gives the version before. Older
    versions stay, since a reader may still be at them.
    """
    version = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    write(version)
    marker, files = _hadoop_path(spark, version + _PUBLISHED)
    files.createNewFile(marker)
    return version


def published(spark: SparkSession, path: str) -> str:
    """The folder of the current version of what was published under `path`."""
    folder, files = _hadoop_path(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    versions = [n.removesuffix(_PUBLISHED) for n in names if n.endswith(_PUBLISHED)]
    if not versions:
        raise FileNotFoundError(f"Nothing was published under {path}")
    return f"{path}/{max(versions)}"


def _write_scratch(df: DataFrame, name: str) -> str:
    """Write `df` as a Parquet table under the checkpoint folder; returns its path.

    The shuffle files behind the table are deleted as soon as it is written, since nothing reads them again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return path


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write `df` as a Parquet table in the shared checkpoint folder and continue from it.

    Used at branch points that several later steps read (the context matrix,
    the fan-out population, the quality rows, the scored table): the table is
    computed once, survives lost executors (it lives in shared storage, not on
    an executor), and keeps the plans of later steps short. Reading it back
    also gives Spark exact sizes for its join choices.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write_scratch(df, name))


class ScratchTables:
    """Intermediate tables of one job, which it deletes once no later step reads them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """As `materialize`, under a name that `drop` takes."""
        self._paths[name] = _write_scratch(df, name)
        return self._spark.read.schema(df.schema).parquet(self._paths[name])

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote. Nothing that still reads them may run later."""
        for name in names:
            path, files = _hadoop_path(self._spark, self._paths.pop(name))
            files.delete(path, True)
