"""Tests for the storage location of intermediate results and their durability on executor loss."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillbook.operators.running import with_position
from tillbook.sources.files import list_paths
from tillbook.workspace import checkpoint, scratch_scope, get_shared_folder, stage


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "keep", [checkpoint, stage, lambda df: with_position(df, ["draw"])]
)
def test_results_are_not_recomputed_when_executors_are_lost(spark, keep):
    random_uuid = F.expr("reflect('java.util.UUID', 'randomUUID') AS draw")
    materialized = keep(spark.range(200).repartition(4, "id").select("id", random_uuid))
    expected = sorted(rows(materialized))
    simulate_executor_loss(spark)
    assert sorted(rows(materialized)) == expected


def test_stage_uses_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    get_shared_folder(spark)
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert all(str(tmp_path) in file for file in stage(spark.range(9)).inputFiles())
    assert any(tmp_path.iterdir())


def test_checkpoint_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint(spark.range(1))


def test_scratch_scope_deletes_only_tables_staged_in_scope(spark):
    before_scope = stage(spark.range(1))
    with scratch_scope(spark):
        in_scope = stage(before_scope)
    tables = (before_scope, in_scope, stage(before_scope))
    assert [bool(list_paths(spark, df.inputFiles()[0])) for df in tables] == [
        True,
        False,
        True,
    ]
