"""Shared file source, checkpointing and query startup for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.session import temporary_conf_defaults
from tillbook.settings import Settings
from tillbook.sources.keyed_table import NUM_BUCKETS, KeyedTable
from tillbook.sources.tables import TABLE_SCHEMAS

# State never expires, so keep it on disk in RocksDB rather than on the heap. Values already set on
# the session take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, input_dir: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table_name``.

    ``max_files`` limits the number of files per micro-batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_dir, recursiveFileLookup=True)


class LiveTable(ABC):
    """A streaming table stored under ``folder`` that resumes from its checkpoints on restart.

    Rows are hash-partitioned into ``buckets`` buckets. That number must not change across restarts.
    """

    source = "pos_lines"
    id_column = "row_id"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.buckets = buckets

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, **trigger: str | bool
    ) -> list[StreamingQuery]:
        """Start the streaming queries, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        with temporary_conf_defaults(self.spark, STATE_STORE_DEFAULTS):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(stream_df).items()
            ]

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available data, then stop."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str], bucket_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a table in this job's directory that supports upserts and deletes by key."""
        path = f"{self.folder}/{name}"
        return KeyedTable(self.spark, path, schema, keys, bucket_by, self.buckets)
