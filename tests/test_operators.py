"""Tests comparing the generic operators with plain Python reference implementations."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from dealerlake.operators.components import connected_components
from dealerlake.operators.groups import with_group_totals, with_running_sums
from dealerlake.operators.ranking import top_per_group
from dealerlake.operators.repeats import deduplicate_within_partitions
from dealerlake.operators.succession import align_with_previous_period
from dealerlake.session import session_settings
from tests.support import make_df, collect_sorted

SCHEMA = "key string, id int, amount int"


@pytest.fixture(scope="module")
def groups():
    """Generate rows by key: a hot key, a null key and many small groups, with many tied amounts."""
    rng = random.Random(3)
    rows_by_key = defaultdict(list)
    for row_id in range(4000):
        key = rng.choice(["hot", None, str(rng.randrange(200))])
        rows_by_key[key].append((key, row_id, rng.choice([0, 0, rng.randint(-50, 50)])))
    return rows_by_key


@pytest.fixture
def table(spark, groups):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield make_df(spark, SCHEMA, [row for rows in groups.values() for row in rows])


def largest_first(rows):
    return sorted(rows, key=lambda row: (-row[2], row[1]))


def test_group_totals_are_added_to_every_row(table, groups):
    result_df = with_group_totals(
        table, ["key"], "id", least=(F.min, "id"), sum=(F.sum, "amount")
    )
    totals = {
        key: (rows[0][1], sum(row[2] for row in rows)) for key, rows in groups.items()
    }
    assert set(collect_sorted(result_df)) == {
        (*row, *totals[key]) for key in groups for row in groups[key]
    }
    assert result_df.count() == table.count()


def test_running_sums_accumulate_across_partitions(table, groups):
    result_df = with_running_sums(
        table, ["key"], [desc("amount"), "id"], so_far="amount"
    )
    expected = set()
    for rows in map(largest_first, groups.values()):
        sums = list(accumulate(row[2] for row in rows))
        expected |= {
            (row[1], running_sum, sums[-1]) for row, running_sum in zip(rows, sums)
        }
    assert collect_sorted(result_df.select("id", "so_far", "so_far_total")) == sorted(
        expected
    )


@pytest.mark.parametrize("size", [3, 1200])
def test_top_per_group_returns_ranked_top_n_rows(table, groups, size):
    result_df = top_per_group(table, ["key"], [desc("amount"), "id"], size, "rank")
    ranked_groups = (
        enumerate(largest_first(rows)[:size], 1) for rows in groups.values()
    )
    expected = [(row[1], rank) for top_rows in ranked_groups for rank, row in top_rows]
    assert collect_sorted(result_df.select("id", "rank")) == sorted(expected)


def test_align_with_previous_period_handles_gaps(spark):
    df = make_df(
        spark, "_periodo string, amount int", [("01", 1), ("04", 4), ("05", 5)]
    )
    assert collect_sorted(align_with_previous_period(df, ["01", "04", "05"])) == [
        ("04", 1, True, "01"),
        ("04", 4, False, "01"),
        ("05", 4, True, "04"),
        ("05", 5, False, "04"),
    ]


def test_partition_deduplication_preserves_distinct_rows_and_limits_duplicates(spark):
    distinct_rows = [(None, None, None), ("hot", 1, 1), ("hot", 1, 2)]
    deduplicated = collect_sorted(
        deduplicate_within_partitions(make_df(spark, SCHEMA, distinct_rows * 5000))
    )
    assert set(deduplicated) == set(distinct_rows)
    assert len(deduplicated) <= 2 * len(distinct_rows)


def reference_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a and b and a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    components = set()
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        components.add(frozenset(component))
    return components


@pytest.mark.parametrize("chunk_edges", [100, 100_000])
def test_connected_components_handles_long_chains_and_large_star_graphs(
    spark, chunk_edges
):
    rng = random.Random(4)
    edges = list(pairwise(f"chain{i:04}" for i in range(2000)))
    edges += [("hub", f"leaf{i}") for i in range(1500)]
    edges += [(str(rng.randrange(2000)), str(rng.randrange(2000))) for _ in range(1000)]
    edges += [("loop", "loop"), ("open", None), (None, None), *edges[:10]]

    members = defaultdict(list)
    labels_df = connected_components(
        make_df(spark, "a string, b string", edges), chunk_edges
    )
    for node, component in collect_sorted(labels_df):
        members[component].append(node)
    assert set(map(frozenset, members.values())) == reference_components(edges)
    assert all(nodes.count(component) == 1 for component, nodes in members.items())
