"""Tests that compare multi-row operators with Python reference implementations on skewed data."""

import statistics
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    floor,
    lit,
    repeat,
    spark_partition_id,
)

from flagfall.operators import graphs
from flagfall.operators.bloom import build_bloom_filter, probe_bloom_filter
from flagfall.operators.joins import SaltedJoiner, lookup_join
from flagfall.operators.quantiles import median_value, percentile_value, rank_values
from flagfall.operators.scans import (
    add_row_numbers,
    add_window_aggregates,
    add_range_buckets,
)
from flagfall.operators.versions import greatest_per_key
from flagfall.plans.bronze import browsing
from flagfall.plans.networks.tracts import tract_flow_rank
from flagfall.session import session_settings
from tests.support import (
    to_multiset,
    dataset_path,
    make_df,
    plan_of,
    collect_rows,
    run_sql,
)


def generate_skewed_rows(count=900):
    rng = Random(5)
    keys = rng.choices(["hot", None, "a", "b"], [6, 1, 2, 1], k=count)
    return [
        (key, position, rng.choice([None, *range(-40, 40)]))
        for position, key in enumerate(keys)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_standard_join(spark, as_if_large, how):
    df = make_df(spark, generate_skewed_rows() * 2, "key string, place int, value int")
    lookup_df = make_df(
        spark, [("hot", 1), ("a", 2), (None, 3), ("z", 4)], "key string, found int"
    )
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_is_broadcast_only_within_threshold(spark):
    df = spark.range(10)
    # This text compresses to almost nothing in Parquet but takes 200 KB in memory.
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), 2000))
    for threshold, join_strategy in (
        ("1mb", "BroadcastHashJoin"),
        ("100kb", "SortMergeJoin"),
    ):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            plan = plan_of(lookup_join(df, lookup_df, ["id"]))
        assert join_strategy in next(
            line for line in plan.splitlines() if "Join" in line
        )


def test_salting_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(30_000).withColumn("key", expr("if(id < 20000, 0, id)"))
    joined_df = SaltedJoiner(df, ["key"]).join(spark.range(30_000).toDF("key"))
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.sum("count"), F.max("count") < 9000).first() == (
        30_000,
        True,
    )


def test_window_aggregates_accumulate_across_buckets(spark):
    rows = generate_skewed_rows()
    totals = Counter()
    expected = []
    for key, _, value in rows:
        totals[key] += value or 0
    preceding_values = defaultdict(list)
    for key, position, value in rows:
        preceding_aggs = sum(preceding_values[key]), max(
            preceding_values[key], default=None
        )
        expected.append((key, position, value, *preceding_aggs, totals[key]))
        preceding_values[key] += [] if value is None else [value]

    result_df = add_window_aggregates(
        make_df(spark, rows, "key string, place int, value int"),
        by=["key"],
        order_by=["place"],
        slice_by=floor(col("place") / 7),
        sum_before={"sum": "value"},
        max_before={"max": "value"},
        sum_of_group={"total": "value"},
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_single_key_is_split_into_balanced_range_buckets(spark, as_if_large):
    df = spark.range(8000).withColumn("key", lit("hot"))
    bucket_sizes_df = add_range_buckets(df, ["key", "id"]).groupBy("slice_no").count()
    assert bucket_sizes_df.agg(F.count("*"), F.max("count") < 2000).first() == (8, True)


def test_row_numbers_are_assigned_per_group(spark, as_if_large):
    rows = generate_skewed_rows()
    row_numbers = Counter()
    expected = []
    group_sizes = Counter(key for key, _, _ in rows)
    for row in reversed(rows):
        row_numbers[row[0]] += 1
        expected.append((*row, row_numbers[row[0]], group_sizes[row[0]]))
    df = make_df(spark, rows, "key string, place int, value int")
    assert to_multiset(add_row_numbers(df, [desc("place")], by=["key"])) == to_multiset(
        expected
    )


def test_shallow_and_deep_pagination_return_each_row_once(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(browsing, "_SHALLOW_ROWS", 8)
    values = [None, *sorted([1, 2, 3] * 3)]
    df = make_df(spark, [(value,) for value in reversed(values)], "value int")
    pages = [
        sorted(collect_rows(browsing.paginate_rows(df, page, 4)))
        for page in (1, 2, 3, 4)
    ]
    assert [len(page) for page in pages] == [4, 4, 2, 0]
    assert [row for page in pages for row in page] == list(enumerate(values, start=1))


def test_quantiles_are_exact(spark):
    rows = [
        *generate_skewed_rows(),
        ("single", 0, 7),
        ("pair", 0, 1),
        ("pair", 1, 2),
        ("none", 0, None),
    ]
    expected = {"none": (None, None, None)}
    for key in {row[0] for row in rows} - {"none"}:
        values = sorted(
            value for row_key, _, value in rows if row_key == key and value is not None
        )
        percentiles = [
            values[-(-len(values) * percent // 100) - 1] for percent in (25, 95)
        ]
        expected[key] = (*percentiles, statistics.median(values))

    df = make_df(spark, rows, "key string, place int, value int")
    counts_df = df.groupBy("key", "value").agg(F.count("value").alias("value_rows"))
    agg_exprs = [
        percentile_value("value", 25),
        percentile_value("value", 95),
        median_value("value"),
    ]
    quantiles_df = (
        rank_values(counts_df, ["key"], "value").groupBy("key").agg(*agg_exprs)
    )
    assert {key: tuple(values) for key, *values in quantiles_df.collect()} == expected


def test_greatest_per_key_returns_entire_row(spark):
    rows = [
        ("k", 1, "z", "z"),
        ("k", 2, None, "z"),
        ("k", 2, "a", None),
        ("k", None, "z", "z"),
    ]
    versions_df = make_df(spark, rows, "key string, time int, x string, y string")
    deduplicated_df = greatest_per_key(
        versions_df, ["key"], ["time"], copies=F.count("*")
    )
    assert collect_rows(deduplicated_df) == [("k", 2, "a", None, 4)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_bloom_filter(spark.range(20_000), capacity=20_000)
    matches_df = probe_bloom_filter(
        spark.range(120_000), ["id"], bloom_filter, "maybe"
    ).filter("maybe")
    true_positives, false_positives = matches_df.agg(
        count_if(col("id") < 20_000), F.count("*") - 20_000
    ).first()
    assert true_positives == 20_000
    assert false_positives < 100


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = Random(2).sample(range(100, 228), 128)
    edges = [*zip(path_nodes, path_nodes[1:]), *((99, leaf) for leaf in range(50, 99))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    expected = (
        dict.fromkeys(path_nodes, 100)
        | dict.fromkeys(range(50, 100), 50)
        | {1: 1, 2: 1, 3: 1}
    )
    components_df = graphs.connected_components(
        make_df(spark, edges, "source int, target int")
    )
    assert to_multiset(components_df) == to_multiset(expected.items())


def test_connected_components_on_random_graph(spark, as_if_large):
    rng = Random(4)
    edges = [tuple(rng.sample(range(600), 2)) for _ in range(250)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node |= dict.fromkeys(merged, merged)
    components_df = graphs.connected_components(
        make_df(spark, edges, "source int, target int")
    )
    assert to_multiset(components_df) == to_multiset(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_shortest_paths_minimize_distance_then_hops(spark):
    edges = [(node, node + 1, 1) for node in range(9)]
    edges += [(0, 9, 10), (0, 2, 2), (9, 0, 1), (20, 0, 1)]
    edges_df = make_df(spark, edges, "source int, target int, weight long")
    paths_df = graphs.shortest_paths(edges_df, make_df(spark, [(0,)], "node int"))
    assert sorted(collect_rows(paths_df)) == [
        (0, 0, 0),
        (1, 1, 1),
        *((n, n, n - 1) for n in range(2, 10)),
    ]


def solve_exact_page_rank(edges):
    """Solve the PageRank linear system and return (node, out-weight, in-weight, score) rows."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    teleport_vector = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport_vector
    )
    approx_scores = [pytest.approx(score, rel=1e-7) for score in scores]
    return list(zip(nodes, out_weights[:, 0], weights.sum(axis=0), approx_scores))


def test_page_rank_with_dangling_nodes(spark):
    edges = [
        (1, 2, 3),
        (1, 3, 1),
        (2, 3, 1),
        (4, 1, 5),
        (2, 5, 2),
        (3, 1, 1),
        (3, 6, 4),
    ]
    ranks_df = graphs.page_rank(
        make_df(spark, edges, "source int, target int, weight long")
    )
    assert sorted(collect_rows(ranks_df)) == solve_exact_page_rank(edges)


def test_tract_flow_rank_matches_exact_page_rank(spark):
    edges_query = """
        SELECT pickup_census_tract AS source, dropoff_census_tract AS target, 1 FROM trip_telemetry
        WHERE trim(source) <> '' AND trim(target) <> '' AND source <> target
    """
    expected = solve_exact_page_rank(
        collect_rows(run_sql(edges_query, dataset_path("sf0.01")))
    )
    assert (
        sorted(collect_rows(tract_flow_rank(spark, dataset_path("sf0.01")))) == expected
    )
