"""Compare the iterative graph operators with Python reference implementations on long chains, cycles and hubs."""

import random
from unittest.mock import Mock

import pytest

from jobloom.operators import graphs
from tests import plain_python as plain
from tests.support import assert_same_rows, create_local_df


@pytest.fixture
def stored_passes(monkeypatch) -> Mock:
    monkeypatch.setattr(
        graphs, "materialize_counted", spy := Mock(wraps=graphs.materialize_counted)
    )
    return spy


def test_find_roots_converges_in_few_iterations_on_long_chain(spark, stored_passes):
    chain = [(node, node - 1) for node in range(1, 1001)]
    cycle = [(2000 + offset, 2000 + (offset + 1) % 7) for offset in range(7)] + [
        (2100, 2101),
        (2101, 2003),
    ]
    special_cases = [
        (3000, 3000),
        (3001, None),
        (3002, None),
        (3002, 3001),
        (3002, 500),
        (-1, 3001),
        (-1, 3001),
    ]
    edges = (
        chain + cycle + special_cases + [(4000 + offset, 700) for offset in range(500)]
    )
    roots_df = graphs.find_roots(
        create_local_df(spark, edges, "node bigint, parent bigint"), "node", "parent"
    )
    assert_same_rows(roots_df, plain.chain_roots(edges))
    assert stored_passes.call_count <= 12


def test_find_roots_when_all_nodes_are_in_a_cycle(spark):
    edges_df = create_local_df(
        spark, [("a", "b"), ("b", "a")], "node string, parent string"
    )
    assert_same_rows(
        graphs.find_roots(edges_df, "node", "parent"),
        [("a", None, None, True), ("b", None, None, True)],
    )


def test_group_by_shared_values_converges_in_few_iterations_on_long_chain(
    spark, stored_passes
):
    rng = random.Random(11)
    chain = [
        (node, f"link {node + offset}") for node in range(600) for offset in (0, 1)
    ]
    hub = [(node, "placeholder") for node in range(1000, 1400)]
    random_edges = [
        (rng.randrange(1350, 2000), f"value {rng.randrange(700)}") for _ in range(900)
    ]
    edges = (
        chain + hub + random_edges + [(-5, None), (-6, None), (-7, "own"), (-7, "own")]
    )
    components_df = graphs.group_by_shared_values(
        create_local_df(spark, edges, "node bigint, value string"), "node", "value"
    )
    assert_same_rows(
        components_df, [row for row in plain.connected_components(edges) if row[2] > 1]
    )
    assert stored_passes.call_count <= 20
