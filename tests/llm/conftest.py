from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.support import get_query_plan
from tillbook.workspace import checkpoint, stage


@pytest.fixture
def large_corpus(
    monkeypatch: pytest.MonkeyPatch, many_partitions: None, hot_keys: None
) -> None:
    """Force the large-input code paths: no broadcasts, hot-key salting and oversized buckets."""
    monkeypatch.setattr("tillbook.llm.corpus.MAX_BROADCAST_NUMBERS", -1)
    monkeypatch.setattr("tillbook.llm.linking.SMALL_BUCKET", 16)
    monkeypatch.setattr("tillbook.operators.joins.MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def native_only(monkeypatch: pytest.MonkeyPatch) -> Callable[[DataFrame], DataFrame]:
    """Fail if a materialized step uses Python UDFs. Return the check to apply to the result."""

    def assert_native(df: DataFrame) -> DataFrame:
        assert not re.search("Python|Pandas|Arrow", get_query_plan(df))
        return df

    monkeypatch.setattr(
        "tillbook.llm.corpus.stage", lambda df: stage(assert_native(df))
    )
    monkeypatch.setattr(
        "tillbook.operators.running.checkpoint",
        lambda df: checkpoint(assert_native(df)),
    )
    return assert_native
