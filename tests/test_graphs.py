"""Tests for the graph operators, with partitions small enough to force multiple iterations."""

import random

import pytest
from pytest import approx

from streetpulse.operators.components import connected_components
from streetpulse.operators.shortest_paths import distances_to_sources
from streetpulse.settings import ROWS_PER_KEY
from tests.support.geometry import shortest_path_lengths
from tests.support.results import collect_sorted_tuples


def test_connected_components_of_chain_star_self_loop_and_pair(spark, configure):
    configure(ROWS_PER_KEY, 900)
    chain = random.Random(1).sample(range(3000), 3000)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(5001, 6500))]
    edges += [(7000, 7000), (7001, 7002), (7002, 7001)]
    components_df = connected_components(spark.createDataFrame(edges, ["src", "dst"]))
    nodes_by_component = {}
    for node, component in collect_sorted_tuples(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [list(range(3000)), list(range(5000, 6500)), [7000], [7001, 7002]]
    assert list(nodes_by_component.values()) == expected


def test_shortest_paths_that_leave_and_reenter_partitions(spark, configure):
    configure(ROWS_PER_KEY, 70)
    rng = random.Random(2)
    edges = [(n, n + 1, rng.uniform(0, 5), n // 50 % 3) for n in range(200)]
    edges += [(rng.randrange(200), rng.randrange(200), 9.0, 1) for _ in range(40)]
    edges += [(3, 3, 1.0, 0), (3, 4, 0.0, 2), (900, 901, 1.0, 0)]
    sources = [0, 60, 120, 180]
    expected_distances = shortest_path_lengths([edge[:3] for edge in edges], sources)
    result_df = distances_to_sources(
        spark.createDataFrame(edges, ["src", "dst", "length", "locality"]),
        spark.createDataFrame([(node,) for node in sources], ["node"]),
    )
    nodes = [*range(201), 900, 901]
    assert collect_sorted_tuples(result_df) == [
        (node, approx(expected_distances.get(node))) for node in nodes
    ]
