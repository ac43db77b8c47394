"""Replay a stored table through a streaming job, to backfill the job's table or to test the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import temporary_conf_defaults
from tillbook.sources.files import SUCCESS_MARKER_OPTIONS, list_paths, move_path
from tillbook.sources.tables import TABLE_SCHEMAS
from tillbook.streaming.live_table import LiveTable, read_file_stream

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def replay_table(path: str, job: LiveTable, num_batches: int = 3) -> DataFrame:
    """Stream the whole Parquet table at ``path`` to the job in batches, and return the job's table.

    The table is read once and hash-partitioned by id into batches staged in the job's folder. These
    are moved to the job's input path one at a time, and the job is stopped and resumed in between.
    A restarted replay reuses the staged batches, even if the source table has changed since.
    """
    spark = job.spark
    staging_dir = f"{job.folder}/deliveries"
    if not list_paths(spark, f"{staging_dir}/_SUCCESS"):
        df = spark.read.schema(TABLE_SCHEMAS[job.source]).parquet(
            path, recursiveFileLookup=True
        )
        df = df.withColumn(
            "waiting", F.pmod(F.xxhash64(job.id_column), F.lit(num_batches))
        )
        # Allow more writers than partitions, or each task sorts all its rows by partition and spills.
        with temporary_conf_defaults(spark, {_MAX_WRITERS_CONF: str(num_batches + 1)}):
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                staging_dir, "overwrite", partitionBy="waiting"
            )

    def process_available_files() -> None:
        job.catch_up(read_file_stream(spark, f"{staging_dir}/arrived-*", job.source))

    pending_dirs = list_paths(spark, f"{staging_dir}/waiting=*")
    for batch_dir in pending_dirs:
        move_path(
            spark, batch_dir, f"{staging_dir}/arrived-{batch_dir.rpartition('=')[2]}"
        )
        process_available_files()
    if not pending_dirs:
        process_available_files()
    return job.read()
