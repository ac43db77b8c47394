"""Data skew tests: a hot join key must not put most of the joined rows in one partition."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import make_clean_lines, table
from tillbook.analytics.baskets import basket_pairs
from tillbook.operators import joins
from tillbook.operators.graph import connected_components


@pytest.fixture
def largest_shares(monkeypatch, many_partitions):
    """Track the largest partition's share of rows in large salted joins, by first join key."""
    max_shares = {}
    original_salted_join = joins._salted_join

    def salted_join_spy(left_df, right_df, join_keys, *args):
        joined_df = original_salted_join(left_df, right_df, join_keys, *args)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        if sum(partition_sizes) >= 200:
            max_shares[join_keys[0]] = max(
                max_shares.get(join_keys[0], 0),
                max(partition_sizes) / sum(partition_sizes),
            )
        return joined_df

    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(joins, "_salted_join", salted_join_spy)
    return max_shares


def test_connected_components_avoids_skew_on_star_graph(spark, largest_shares):
    edges_df = table(spark, "a long, b long", [(0, leaf) for leaf in range(1, 3_000)])
    assert connected_components(edges_df).select("component").distinct().count() == 1
    assert "leader" in largest_shares and max(largest_shares.values()) < 0.4


def test_basket_pairs_avoids_skew_on_best_seller(spark, largest_shares):
    sales = [
        {"number": f"B{n}-{visit}", "name": name}
        for n in range(600)
        for visit in range(3)
        for name in ("Best seller", f"P{n}")
    ]
    large_basket = [{"number": "All", "name": f"P{n}"} for n in range(600)]
    assert basket_pairs(make_clean_lines(spark, sales + large_basket)).count() == 600
    assert {"item_a", "item_b"} <= set(largest_shares) and max(
        largest_shares.values()
    ) < 0.4
