"""Session helpers: shared storage for checkpoints and intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: Folders that ``materialize`` wrote for the innermost ``settle`` at work.
_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Intermediate tables and streaming checkpoints go below it, so that every
    executor can read them after another one is lost. Raises when the
    session names no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a reused intermediate table once and cut its lineage.

    The rows are written as Parquet below the session's checkpoint folder (a
    folder the cluster shares) and read back, so later plans read them
    instead of recomputing them, and a lost executor does not force
    recomputation from the sources. The table stays until the folder is
    cleared, unless it is made inside ``settle``.
    """
    path = fresh_path(df.sparkSession, "stage")
    df.write.mode("overwrite").parquet(path)
    staged = _staged.get()
    if staged is not None:
        staged.append(path)
    return df.sparkSession.read.parquet(path)


def settle(make: Callable[[], DataFrame]) -> DataFrame:
    """``materialize(make())``, after which the tables staged on the way are deleted.

    Use it where an operator stages much more than it returns. Nothing that
    ``make`` stages may be read afterwards but through its result.
    """
    staged: list[str] = []
    token = _staged.set(staged)
    try:
        made = make()
    finally:
        _staged.reset(token)
    result = materialize(made)
    context = made.sparkSession.sparkContext
    for path in staged:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    return result
