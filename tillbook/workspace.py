"""Materialize intermediate results so that they survive executor loss.

Everything is written under the shared folder set by ``spark.checkpoint.dir``. Jobs that write their
results clean up their temporary tables. A returned DataFrame reads its tables lazily, so those are
left to the folder's retention policy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a path in the shared folder that is unique across runs."""
    return f"{get_shared_folder(spark)}/tillbook/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as a Parquet table and return a DataFrame that reads it.

    Unlike a checkpoint, the table is compressed, supports column pruning and has accurate size
    statistics for join planning. That suits wide results, and loops, where estimation errors compound.
    """
    path = make_unique_path(df.sparkSession, "stage")
    _scratch_tables.get([]).append(path)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables that ``stage`` creates within the context, and delete them on exit."""
    token = _scratch_tables.set([])
    try:
        yield
    finally:
        staged_paths = _scratch_tables.get()
        _scratch_tables.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, staged_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
