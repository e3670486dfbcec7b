"""Test the skew-handling operators against naive reference implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, row_number, spark_partition_id

from recordsync.operators.graph import connected_components, find_roots
from recordsync.operators.sequence import (
    OrderedGroups,
    with_group_row_number,
    with_row_number,
    plan_slices,
)
from recordsync.operators.skew import find_hot_keys, get_latest_per_key, skew_aware_join
from tests.helpers import collect_multiset, make_df, get_physical_plan, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7, a sixth have a null key, and other keys are rare."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 1000 END"
    )
    return spark.range(0, 12_000, 1, 4).selectExpr(
        "id", f"{key_expr} AS key", "xxhash64(id) AS position"
    )


def max_partition_fraction(df):
    sizes = [
        size for _, size in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_only_frequent_keys(skewed):
    assert (
        sorted(find_hot_keys(skewed, ["key"]).values())[-1] >= 5
        and len(find_hot_keys(skewed, ["key"])) == 2
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, nothing_is_small, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS found")
    salted_df = skew_aware_join(skewed, lookup_df, ["key"], ["id"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_multiset(salted_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(
    spark, skewed, nothing_is_small, setting
):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS found")
    with setting("spark.sql.adaptive.enabled", "false"), setting(
        "spark.sql.shuffle.partitions", "32"
    ):
        assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            max_partition_fraction(skew_aware_join(skewed, lookup_df, ["key"], ["id"]))
            < 0.1
        )


def test_latest_per_key_returns_whole_row_and_sorts_nulls_last(spark):
    df = make_df(
        spark,
        [(1, 1, 9, "old"), (1, 2, 0, None), (1, None, 99, "undated")],
        "k int, a int, b int, v string",
    )
    assert collect_tuples(get_latest_per_key(df, ["k"], ["a", "b"])) == [
        (1, 2, 0, None)
    ]


def test_row_numbers_are_exact_across_full_bigint_range(skewed):
    slices = plan_slices(skewed, "position")
    assert max(slices.sizes(skewed)) < 0.07 * 12_000
    numbered_rows = sorted(
        collect_tuples(with_row_number(skewed, slices), "position", "seq", "total_rows")
    )
    assert [row[1:] for row in numbered_rows] == [
        (seq, 12_000) for seq in range(12_000)
    ]


def test_slices_planned_from_a_sample_are_balanced(spark, nothing_is_small):
    skewed_df = spark.range(200_000).selectExpr(
        "if(id % 3 = 0, id, id * id) AS position"
    )
    slices = plan_slices(skewed_df, "position")
    assert len(slices) == 32 and max(slices.sizes(skewed_df)) < 0.06 * 200_000


def test_group_row_numbers_match_window_function(spark, skewed):
    groups_df = spark.range(500).selectExpr("id AS key", "-id AS detail")
    actual_df = with_group_row_number(
        skewed, groups_df, "key", plan_slices(skewed, "position")
    )
    key_window = Window.partitionBy("key")
    expected_df = skewed.join(groups_df, "key").withColumns(
        {
            "seq": row_number().over(key_window.orderBy("position")) - 1,
            "total_rows": count("*").over(key_window),
        }
    )
    assert collect_multiset(actual_df, *expected_df.columns) == collect_multiset(
        expected_df
    )


@pytest.mark.parametrize("direction", ["preceding", "following"])
@pytest.mark.parametrize("keys", ["hot", "cold"])
def test_running_aggregates_match_window_function(skewed, direction, keys):
    df = skewed if keys == "hot" else skewed.where("key <> 7")
    actual_df = getattr(OrderedGroups(df, ["key"], "position"), direction)(
        df, total=(F.sum, "id"), least=(F.min, "id")
    )
    order = asc("position") if direction == "preceding" else desc("position")
    window = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {"total": F.sum("id").over(window), "least": F.min("id").over(window)}
    )
    assert ("_slice" in get_physical_plan(actual_df)) == (keys == "hot")
    assert collect_multiset(actual_df, *expected_df.columns) == collect_multiset(
        expected_df
    )


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


def test_find_roots_handles_deep_chains_and_cycles(spark, any_size):
    chain = {node: node - 1 for node in range(1, 150)}
    star = {node: 40 for node in range(1000, 1400)}
    cycles = {200: 200, 201: 202, 202: 203, 203: 201, 204: 201, 205: 204}
    parents = chain | star | cycles

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_roots(make_df(spark, list(parents.items()), "node int, target int"))
    assert collect_multiset(roots_df) == Counter(
        (node, *find_root_and_depth(node)) for node in parents
    )


def test_connected_components_match_breadth_first_search(spark, any_size):
    rng = random.Random(3)
    edges = (
        [(node, node + 1) for node in range(120)]
        + [(500, leaf) for leaf in range(501, 900)]
        + [(950, 950)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)

    def find_reachable_nodes(start):
        visited, frontier = {start}, {start}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
            visited |= frontier
        return frozenset(visited)

    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(make_df(spark, edges, "a int, b int"))
    ):
        nodes_by_component[component].add(node)
    assert {frozenset(members) for members in nodes_by_component.values()} == {
        find_reachable_nodes(node) for node in neighbours
    }


def test_empty_graphs(spark):
    assert collect_tuples(find_roots(make_df(spark, [], "node int, target int"))) == []
    assert (
        collect_tuples(connected_components(make_df(spark, [], "a int, b int"))) == []
    )
