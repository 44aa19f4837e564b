"""Tests for connected components on graphs that are worst cases for naive label propagation."""

from random import Random

import pytest

from tests.support import collect_rows, session_settings
from txrisk.operators.components import (
    EDGES_PER_TASK_SETTING,
    connected_components_by_min_node,
)
from txrisk.operators.rings import find_rings
from txrisk.sources.tables import create_local_dataframe


def reference_connected_components(edges):
    components = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, components))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("edges_per_task", ["400", "500000"])
def test_components_match_reference_for_long_chain_star_and_random_edges(
    spark, edges_per_task
):
    rng = Random(2)
    chain_edges = [(node, node + 1) for node in range(-1500, -1)]
    star_edges = [(5000, node) for node in range(5000, 6500)]
    random_edges = [(rng.randrange(1000), rng.randrange(1000)) for _ in range(500)]
    edges = chain_edges + star_edges + random_edges + random_edges[:50]
    nodes_by_component = {}
    with session_settings(spark, {EDGES_PER_TASK_SETTING: edges_per_task}):
        for node, component in collect_rows(
            connected_components_by_min_node(
                create_local_dataframe(spark, edges, "a bigint, b bigint")
            )
        ):
            nodes_by_component.setdefault(component, []).append(node)
    assert sorted(
        map(sorted, nodes_by_component.values())
    ) == reference_connected_components(edges)
    assert all(
        component == min(nodes) for component, nodes in nodes_by_component.items()
    )


def test_customer_and_terminal_with_same_id_are_not_linked(spark):
    rows = [
        (1, 1, 2, 1),
        (2, 2, 3, 1),
        (3, 9, 3, 1),
        (4, 1, 3, 0),
        (5, 1, None, 1),
        (6, 2, None, 1),
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "tx_id bigint, customer_id bigint, terminal_id bigint, tx_fraud int",
    )
    assert sorted(collect_rows(find_rings(df))) == [
        (1, 1, 1, 1, 1),
        (2, 2, 2, 1, 2),
        (9, 2, 2, 1, 2),
    ]
