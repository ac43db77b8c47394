"""Upserts and deletes on plain Parquet, for clusters without a table format that supports MERGE."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources.files import SUCCESS_MARKER_OPTIONS, list_paths

NUM_BUCKETS = 32

_SNAPSHOT = "snapshot"
_COMPACTED = "compacted"
_CHANGES = "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as hash-bucketed base files plus deltas.

    Each write goes to its own directory, named by kind and version, and is committed once Spark
    writes the _SUCCESS marker. As a result, a merge's cost scales with the size of its changes, a
    failed write leaves the table unchanged, and rewriting a version overwrites only that version.

    Attributes:
        spark: The Spark session.
        path: The table's root directory.
        schema: The table schema as a DDL string.
        keys: The primary key columns. They must not be null.
        bucket_by: The key columns hashed to assign a row's bucket. Defaults to all keys.
        buckets: The number of buckets. Size it for the data; it must never change for a table.
        compact_after: The number of merges that triggers compaction of the affected buckets.
        insert_only: Whether the writer guarantees that it merges only new keys. Each key then has a
            single version, so the table is read without a shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    bucket_by: Sequence[str] = ()
    buckets: int = NUM_BUCKETS
    compact_after: int = 16
    insert_only: bool = False

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if nothing has been committed."""
        return max((version for version, _ in self._complete_writes()), default=-1) + 1

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were prior to version ``before``.

        If ``near`` is given, buckets that none of its rows hash to may be pruned.
        """
        bucket_paths, delta_paths = self._live_folders(before)
        if near is None or not bucket_paths:
            df = self._resolve(bucket_paths.values(), delta_paths)
        else:
            df = self._resolve_buckets(near, bucket_paths, delta_paths)
        return df.filter("NOT _deleted").drop("_deleted")

    def changes(self, version: int) -> DataFrame:
        """Return the rows that were merged in ``version``."""
        return self._scan([self._folder(_CHANGES, version)], self.schema)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as a full snapshot of the table at ``version``."""
        typed_df = rows.selectExpr(*self._typed_columns.values(), "false AS _deleted")
        self._write_buckets(typed_df, _SNAPSHOT, version)

    def merge(
        self, changes: DataFrame, version: int, delete_where: Column | None = None
    ) -> None:
        """Upsert ``changes`` (one row per key), deleting those that match ``delete_where``."""
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        delta_df = changes.withColumn("_deleted", is_deleted).selectExpr(
            *self._typed_columns.values(), f"bigint({version}) AS _version", "_deleted"
        )
        delta_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._folder(_CHANGES, version), "overwrite"
        )
        bucket_paths, delta_paths = self._live_folders(before=version)
        delta_paths.append(self._folder(_CHANGES, version))
        if len(delta_paths) >= self.compact_after:
            # Keep tombstones so that a bucket is rewritten even if all of its rows were deleted.
            compacted_df = self._resolve_buckets(
                self._scan(delta_paths, self.schema), bucket_paths, delta_paths
            )
            self._write_buckets(compacted_df, _COMPACTED, version)

    @cached_property
    def _typed_columns(self) -> dict[str, str]:
        return {
            field.name: f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in StructType.fromDDL(self.schema)
        }

    @property
    def _bucket(self) -> Column:
        keys = [F.expr(self._typed_columns[key]) for key in self.bucket_by or self.keys]
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets))

    def _resolve_buckets(
        self, df: DataFrame, bucket_paths: dict[int, str], delta_paths: Sequence[str]
    ) -> DataFrame:
        bucket_ids = [
            bucket for (bucket,) in df.select(self._bucket).distinct().collect()
        ]
        base_paths = [
            bucket_paths[bucket] for bucket in bucket_ids if bucket in bucket_paths
        ]
        return self._resolve(base_paths, delta_paths).filter(
            self._bucket.isin(bucket_ids)
        )

    def _resolve(
        self, base_paths: Collection[str], delta_paths: Sequence[str]
    ) -> DataFrame:
        """Return the latest change for each changed key and the base rows for all other keys."""
        base_df = self._scan(base_paths, f"{self.schema}, _deleted boolean").filter(
            "NOT _deleted"
        )
        if not delta_paths:
            return base_df
        delta_df = self._scan(
            delta_paths, f"{self.schema}, _version long, _deleted boolean"
        )
        if self.insert_only:
            return delta_df.drop("_version").unionByName(base_df)
        latest_df = delta_df
        if len(delta_paths) > 1:
            window = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            latest_df = delta_df.withColumn("_age", F.row_number().over(window)).filter(
                "_age = 1"
            )
        latest_df = latest_df.drop("_age", "_version")
        if not base_paths:
            return latest_df
        return latest_df.unionByName(
            base_df.join(delta_df, list(self.keys), "left_anti")
        )

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}-{version}"

    def _write_buckets(self, df: DataFrame, kind: str, version: int) -> None:
        bucketed_df = df.withColumn("bucket", self._bucket).hint("rebalance", "bucket")
        writer = bucketed_df.sortWithinPartitions("bucket", *self.keys).write.options(
            **SUCCESS_MARKER_OPTIONS
        )
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(self._folder(kind, version), "overwrite", partitionBy="bucket")

    def _scan(self, paths: Collection[str], schema: str) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _live_folders(self, before: int | None) -> tuple[dict[int, str], list[str]]:
        """Return the latest base path for each bucket and the paths of the uncompacted deltas."""
        bucket_paths = {}
        delta_paths = []
        found_base = False
        for version, kind in sorted(self._complete_writes(), reverse=True):
            if before is not None and version >= before:
                continue
            if kind != _CHANGES:
                found_base = True
                for path in list_paths(
                    self.spark, f"{self._folder(kind, version)}/bucket=*"
                ):
                    bucket_paths.setdefault(int(path.rpartition("=")[2]), path)
            elif not found_base:
                delta_paths.append(self._folder(kind, version))
            if kind == _SNAPSHOT or len(bucket_paths) == self.buckets:
                break
        return bucket_paths, delta_paths

    def _complete_writes(self) -> list[tuple[int, str]]:
        kind_glob = f"{{{_SNAPSHOT},{_COMPACTED},{_CHANGES}}}"
        markers = list_paths(self.spark, f"{self.path}/{kind_glob}-*/_SUCCESS")
        commits = [marker.split("/")[-2].split("-") for marker in markers]
        return [(int(version), kind) for kind, version in commits]
