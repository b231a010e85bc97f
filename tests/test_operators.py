"""Tests that the skew-handling operators match naive reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby, pairwise, permutations
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    last,
    lit,
    spark_partition_id,
    struct,
)

from tests.awkward import generate_edge_case_tables
from tests.building import parse_time, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from uptally.definitions import load_definition
from uptally.operators import graph
from uptally.operators.joins import COPIES_PER_CHUNK, repeat_rows
from uptally.operators.ranking import compute_value_ranks
from uptally.operators.timeline import (
    Timeline,
    find_state_runs,
    with_previous,
    with_running_values,
)
from uptally.plans import presets

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "17",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def events(spark) -> DataFrame:
    """Build skewed events: a hot key with long state runs, sparser keys and a single-row key."""
    rng = Random(0)
    rows = [("lone", 5, True, None)]
    for key, size, flip_probability in [
        ("hot", 500, 0.08),
        ("busy", 200, 0.7),
        ("sparse", 12, 0.5),
    ]:
        state = False
        for time in sorted(rng.sample(range(-300, 300), size)):
            state ^= rng.random() < flip_probability
            rows.append((key, time, state, rng.choice([None] * 12 + [-2, 7])))
    return spark.createDataFrame(
        rows, "key string, time int, state boolean, value int"
    ).cache()


@pytest.fixture(
    params=[1, 7, 10_000, "equal size"], ids=lambda width: f"slices of {width}"
)
def timeline(configure, request) -> Timeline:
    if request.param == "equal size":
        configure(MANY_PARTITIONS_CONF)
        return Timeline(["key"], ["time"])
    return Timeline(["key"], ["time"], floor(col("time") / request.param))


def reference_window() -> Window:
    return Window.partitionBy("key").orderBy("time")


def test_with_previous(events, timeline):
    expected = events.withColumn(
        "previous", lag(struct("time", "value")).over(reference_window())
    )
    assert_same_rows(with_previous(events, timeline, "time", "value"), expected)


def test_with_running_values(events, timeline):
    value = col("value")
    expected = events.select(
        "*",
        coalesce(F.sum(value).over(reference_window()), lit(0)),
        last(value, ignorenulls=True).over(reference_window()),
    )
    assert_same_rows(
        with_running_values(events, timeline, {"total": value}, {"seen": value}),
        expected,
    )


def test_find_state_runs(events, timeline):
    expected = []
    for key, rows in groupby(sorted(events.collect()), lambda row: row.key):
        runs = [list(run) for _, run in groupby(rows, lambda row: row.state)]
        for run, next_run in pairwise([*runs, None]):
            end_time = next_run and next_run[0].time
            if run[0].state:
                expected.append((key, run[0].time, end_time, len(run), run is runs[0]))
    assert_same_rows(find_state_runs(events, timeline, "state", True), expected)


@pytest.mark.parametrize(
    "name", ["work_intervals", "status_dwell_times", "status_history_audit"]
)
def test_range_partitioned_skewed_hour_matches_sql(spark, configure, tmp_path, name):
    configure(MANY_PARTITIONS_CONF)
    site = generate_edge_case_tables(seed=1)
    for edit in site["changegroup"][::3]:
        edit.update(issueid=1, created=parse_time("10-09 10:00"))
    folder = str(write_tables(tmp_path, site))
    assert_matches_sql(
        getattr(presets, name)(spark, folder), folder, load_definition(name)
    )


def test_compute_value_ranks(spark):
    values = [
        -1e12,
        -3.0,
        -2.999,
        0.0,
        0.0,
        -0.0,
        1e-9,
        5.0,
        5.0,
        5.0001,
        1e300,
        float("inf"),
    ]
    df = spark.createDataFrame(
        [(key, v) for key in "ab" for v in values], "key string, v double"
    )
    expected = [
        (key, value, n, sum(other < value for other in values))
        for key in "ab"
        for value, n in Counter(values).items()
    ]
    assert_same_rows(compute_value_ranks(df, ["key"], "v"), expected)


def test_repeat_rows(spark):
    counts = [0, 1, COPIES_PER_CHUNK, 2 * COPIES_PER_CHUNK + 1]
    df = spark.createDataFrame([(n, n) for n in counts], "id long, copies long")
    repeated = repeat_rows(df, "copies")
    assert_same_rows(repeated.groupBy("id").count(), [(n, n) for n in counts[1:]])


def brute_force_clusters(occurrences: list[tuple], min_occasions: int) -> list[tuple]:
    occasions = defaultdict(set)
    adjacency = defaultdict(set)
    for (node, *group_key), (other, *other_group_key) in permutations(occurrences, 2):
        if node != other and group_key == other_group_key:
            occasions[node, other].add(group_key[0])
    for (node, other), shared in occasions.items():
        if len(shared) >= min_occasions:
            adjacency[node].add(other)
    rows = []
    for node, neighbors in adjacency.items():
        visited, frontier = {node}, {node}
        while frontier:
            frontier = {dst for src in frontier for dst in adjacency[src]} - visited
            visited |= frontier
        rows.append((node, min(visited), len(visited), len(neighbors)))
    return rows


@pytest.mark.parametrize(("min_occasions", "max_paired"), [(1, 4), (3, 4), (3, 1024)])
def test_clusters_match_brute_force(spark, min_occasions, max_paired):
    rng, occurrences = Random(min_occasions), []
    for node_pool in [
        range(12),
        range(8, 20),
        range(30, 38),
        range(40, 50),
        range(60, 62),
    ]:
        for _ in range(7):
            size = min(len(node_pool), rng.choice([2, 2, 3, 3, 7, 9]))
            group_key = (node_pool.start * 10 + rng.randrange(6), rng.choice("ab"))
            occurrences += [(node, *group_key) for node in rng.sample(node_pool, size)]
    df = spark.createDataFrame(
        occurrences * 2, "node long, occasion long, place string"
    )
    expected = brute_force_clusters(occurrences, min_occasions)
    assert len({row[1] for row in expected}) > 2
    assert_same_rows(
        graph.cluster_by_cooccurrence(df, min_occasions, max_paired), expected
    )


@pytest.mark.parametrize("min_occasions", [1, 4])
def test_partially_overlapping_large_groups_match_brute_force(
    spark, monkeypatch, min_occasions
):
    monkeypatch.setattr(graph, "BLOCK_COHORTS", 8)
    rng = Random(1)
    groups = [(n // 2, "ab"[n % 2], 30) for n in range(8)]
    groups += [(n % 6, str(n), 3) for n in range(40)]
    occurrences = [
        (node, *key) for *key, size in groups for node in rng.sample(range(90), size)
    ]
    df = spark.createDataFrame(occurrences, "node long, occasion long, place string")
    actual = graph.cluster_by_cooccurrence(df, min_occasions, max_paired=4)
    assert_same_rows(actual, brute_force_clusters(occurrences, min_occasions))


def test_large_group_pairs_are_generated_across_tasks_and_not_shuffled(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "8"})
    num_nodes = 1500
    large_group = spark.range(num_nodes).selectExpr(
        "id AS node", "1 AS occasion", "1 AS place"
    )
    pairs = graph.count_shared_occasions(large_group).withColumn(
        "task", spark_partition_id()
    )
    per_task = [count for _, count in pairs.groupBy("task").count().collect()]
    assert (
        sum(per_task) == num_nodes * (num_nodes + 1) // 2
        and max(per_task) < sum(per_task) / 3
    )
    assert get_physical_plan(pairs).count("Exchange") == 1


def test_large_group_is_clustered_without_materializing_pairs(spark):
    num_nodes = 100_000
    large_groups = spark.range(num_nodes).selectExpr(
        "id node", "explode(array(1, 2, 3)) occasion", "0 place"
    )
    grouped = graph.cluster_by_cooccurrence(large_groups, min_occasions=3).groupBy(
        "cluster_id", "cluster_size", "links"
    )
    assert_same_rows(grouped.count(), [(0, num_nodes, num_nodes - 1, num_nodes)])


def test_many_small_groups_do_not_split_large_group_cohort(spark):
    num_nodes, group_size = 60_000, 20
    nodes = spark.range(num_nodes).withColumnRenamed("id", "node")
    large_groups = nodes.selectExpr(
        "node", "explode(array(1, 2)) AS occasion", "-1L AS place"
    )
    small_groups = nodes.selectExpr("node", "3", f"node div {group_size}")
    grouped = graph.cluster_by_cooccurrence(
        large_groups.union(small_groups), min_occasions=3
    ).groupBy("cluster_size", "links")
    assert_same_rows(grouped.count(), [(group_size, group_size - 1, num_nodes)])


def test_long_chain_is_one_connected_component(spark):
    chain = Random(0).sample(range(1000), 1000)
    edges = spark.createDataFrame(
        [*pairwise(chain), (5001, 5000)], "node long, other long"
    )
    expected = [(node, 0) for node in range(1, 1000)] + [(5001, 5000)]
    assert_same_rows(graph.connected_components(edges), expected)
