"""Test connected components against a pure-Python reference implementation."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from beatbook.operators import hotspots, near_repeats
from beatbook.operators.components import (
    Axis,
    connected_components,
    grid_components,
    rename_nodes,
)
from beatbook.operators.relational import create_small_dataframe
from beatbook.plans import places
from beatbook.sources.tables import load_reports
from tests.compare import assert_matches_sql


def reference_components(edges: list[tuple[int, int]]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {component for component in component_by_node.values() if len(component) > 1}


@pytest.mark.parametrize("edges_per_task", [0, 100, 10**6])
def test_components_match_reference_on_path_star_and_random_graphs(
    spark, edges_per_task
):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [
        (-(2**63), 1000 + n) for n in range(200)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    edges += [(5000, 5000), (7, 6), (6, 7)]
    edges_df = create_small_dataframe(spark, edges, "a bigint, b bigint")
    roots = connected_components(edges_df, edges_per_task, hot_rows=50)
    nodes_by_root = {}
    for node, root in roots.collect():
        nodes_by_root.setdefault(root, []).append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(
        map(sorted, reference_components(edges))
    )
    assert all(root in nodes for root, nodes in nodes_by_root.items())


def test_star_graph_contraction_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    star_edges = session.range(1, 8001).selectExpr("id % 1 AS a", "id AS b")
    renamed = rename_nodes(
        star_edges, "a", session.range(1).selectExpr("id", "-1L").hint("merge"), 1000
    )
    partition_counts = renamed.groupBy("a", spark_partition_id()).count().collect()
    assert {row.a for row in partition_counts} == {-1} and max(
        row["count"] for row in partition_counts
    ) < 3000


def test_diagonal_through_block_corners_is_one_component(spark):
    points = spark.range(-40, 40).selectExpr(
        "id AS x", "-id - 1 AS y", "id AS node", "2L AS weight"
    )
    labelled = grid_components(
        points, [Axis("x", 1, 4), Axis("y", 1, 4)], edges_per_task=5
    )
    assert labelled.count() == 80
    totals = labelled.select(
        "component", "component_points", "component_weight"
    ).distinct()
    assert totals.collect() == [(-40, 80, 160)]


@pytest.mark.parametrize("block", [1, 3])
def test_chains_and_regions_are_independent_of_block_size(
    spark, awkward_dir, small_dir, block
):
    reports = load_reports(spark, awkward_dir)
    chains = hotspots.near_repeat_chains(
        reports, block_cells=block, block_days=block + 2
    )
    assert_matches_sql(chains, places.NEAR_REPEAT_CHAINS_SQL, awkward_dir)
    regions = hotspots.hotspot_regions(
        load_reports(spark, small_dir), block_cells=block
    )
    assert_matches_sql(regions, places.HOTSPOT_REGIONS_SQL, small_dir)


def test_near_repeat_risk_is_independent_of_block_size(spark, awkward_dir):
    reports = load_reports(spark, awkward_dir)
    risk = near_repeats.near_repeat_risk(reports, block_cells=5, block_days=20)
    assert_matches_sql(risk, places.NEAR_REPEAT_RISK_SQL, awkward_dir)
