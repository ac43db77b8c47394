"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Writer options that force a _SUCCESS marker regardless of the cluster's defaults.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in statuses or [])


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    src_path, dst_path = map(spark._jvm.org.apache.hadoop.fs.Path, (source, target))
    if not src_path.getFileSystem(spark._jsc.hadoopConfiguration()).rename(
        src_path, dst_path
    ):
        raise OSError(f"could not move {source} to {target}")
