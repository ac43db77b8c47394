"""Tests that compare the skew-handling operators with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_query_plan, rows, table
from tillbook.operators import cooccurrence, graph, joins
from tillbook.operators.graph import connected_components
from tillbook.operators.joins import join_lookup, salted_join
from tillbook.operators.running import with_position, with_previous, with_running_totals
from tillbook.operators.sessions import sessionize

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 1,000 rows, about half of which have the hot key 0."""
    rng = random.Random(6)
    records = [
        (n, rng.choice([0, rng.randrange(-20, 20)]), rng.randrange(9))
        for n in range(1000)
    ]
    return table(spark, "id long, key long, value long", records)


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_running_totals_match_plain_window_and_split_hot_key(skewed):
    result_df = with_running_totals(
        skewed, [F.desc("id")], {"value": "value"}, by=["key"]
    )
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.sum("value").over(window.orderBy(F.desc("id"))),
        F.sum("value").over(window),
    )
    assert_same_rows(rows(result_df), rows(expected_df))
    assert max_partition_size(result_df) < 450


def test_positions_are_consecutive_across_partitions(skewed):
    numbered_rows = sorted(
        rows(with_position(skewed, ["value", "id"]), "value", "id", "position")
    )
    assert [position for *_, position in numbered_rows] == list(range(1, 1001))
    assert with_position(skewed.limit(0), ["id"]).isEmpty()


@pytest.mark.parametrize("by", [["key"], []])
def test_previous_values_carry_across_all_null_partitions(skewed, by):
    value = F.when(
        ~F.col("id").between(100, 900) & (F.col("value") > 5), F.struct("value", "id")
    )
    result_df = with_previous(skewed, [F.desc("id")], value, "previous", by)
    window = Window.partitionBy(*by).orderBy(F.desc("id"))
    expected_col = F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(rows(result_df), rows(skewed.select("*", expected_col)))
    assert max_partition_size(result_df) < 450


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_splits_hot_key(skewed, how):
    key_counts_df = skewed.groupBy("key").count().filter("key >= 0")
    joined_df = salted_join(
        skewed, key_counts_df, ["key"], weight="count", spread_by=["id"], how=how
    )
    assert_same_rows(rows(joined_df), rows(skewed.join(key_counts_df, "key", how)))
    assert max_partition_size(joined_df) < 300


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    skewed, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    lookup_df = table(
        skewed.sparkSession, "key long, name string", [(n, f"#{n}") for n in range(30)]
    )
    joined_df = join_lookup(skewed.repartition(8), lookup_df, ["key"], spread_by=["id"])
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
    assert_same_rows(rows(joined_df), rows(skewed.join(lookup_df, "key")))
    assert max_partition_size(joined_df) < 300


def find_reference_components(edges):
    neighbours = {}
    for a, b in edges:
        if a != b:
            neighbours.setdefault(a, set()).add(b)
            neighbours.setdefault(b, set()).add(a)
    components = set()
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*[neighbours.pop(node) for node in frontier]) - component
            )
        components.add(frozenset(component))
    return components


@pytest.mark.usefixtures("hot_keys")
def test_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(7)
    edges = [
        *pairwise(range(300)),
        *[(1000, leaf) for leaf in range(1001, 1200)],
        *[(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)],
        *[(5000, 5000), (1, 0), (0, 1)],
    ]
    components_df = connected_components(table(spark, "a long, b long", edges))
    groups = rows(components_df.groupBy("component").agg(F.collect_list("node")))

    assert {frozenset(members) for _, members in groups} == find_reference_components(
        edges
    )
    assert all(members.count(label) == 1 for label, members in groups)


def test_star_graph_converges_within_two_iterations(spark):
    edges_df = table(spark, "a long, b long", [(500, leaf) for leaf in range(5000)])
    with patch.object(
        graph, "_elect_leaders", wraps=graph._elect_leaders
    ) as elect_leaders_spy:
        sizes = rows(
            connected_components(edges_df).groupBy("component").count(), "count"
        )
    assert sizes == [(5000,)]
    assert elect_leaders_spy.call_count <= 2


def test_graph_with_only_self_loops_has_no_components(spark):
    assert rows(connected_components(table(spark, "a long, b long", [(1, 1)]))) == []


def make_basket_items(spark, baskets):
    records = [
        (n, item, len(basket)) for n, basket in enumerate(baskets) for item in basket
    ]
    return table(spark, "basket long, item long, size long", records)


@pytest.mark.parametrize("min_shared", [1, 3, 4])
def test_frequent_pairs_match_brute_force_counts(spark, monkeypatch, min_shared):
    monkeypatch.setattr(cooccurrence, "BLOCK_ITEMS", 16)
    rng = random.Random(8)
    sizes = [120, 120, 60, 25, *[rng.randint(1, 6) for _ in range(150)]]
    baskets = [sorted(rng.sample(range(130), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    pairs_df = cooccurrence.frequent_pairs(
        make_basket_items(spark, baskets), min_shared
    )

    assert_same_rows(
        rows(pairs_df),
        [(*pair, n) for pair, n in pair_counts.items() if n >= min_shared],
    )


def test_large_baskets_are_not_expanded_into_pairs(spark):
    # Each of the first two baskets would expand to about five billion pairs.
    baskets = [range(100_000), range(100_000), [3, 99_999], [5]]
    assert rows(cooccurrence.frequent_pairs(make_basket_items(spark, baskets), 3)) == [
        (3, 99_999, 3)
    ]


def test_sessions_split_only_when_inactivity_exceeds_gap(spark):
    rng, gap = random.Random(9), timedelta(minutes=30)
    intervals = [
        timedelta(0),
        timedelta(minutes=7),
        gap,
        gap + timedelta(microseconds=1),
    ]
    records, expected = [], []
    for key in range(5):
        timestamp = datetime(1969, 12, 31, 20)
        sessions = [[timestamp]]
        for interval in rng.choices(intervals, k=80):
            timestamp += interval
            if interval > gap:
                sessions.append([])
            sessions[-1].append(timestamp)
        records += [
            (key, timestamp, 2) for session in sessions for timestamp in session
        ]
        expected += [
            (key, n, s[0], s[-1], len(s), 2 * len(s)) for n, s in enumerate(sessions, 1)
        ]

    lines_df = table(spark, "key long, date timestamp_ntz, totalAmount long", records)
    assert_same_rows(rows(sessionize(lines_df, ["key"], gap)), expected)
