"""Compare the in-task and join-based graph algorithms with brute-force implementations."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtally.graphs import START_STEP, in_task, units
from fundtally.graphs.components import connected_components
from fundtally.operators import dependencies
from fundtally.workspace import GrowingTable, LoopTable
from tests import tables
from tests.compare import sort_rows, rows


def find_ancestors(links):
    ancestors = {step: set() for edge in links for step in edge}
    for _ in ancestors:
        for step, parent in links:
            ancestors[step] |= {parent} | ancestors[parent]
    return ancestors


def longest_chains(weighted):
    ancestors = find_ancestors([edge[:2] for edge in weighted])
    steps = {step for step, _, _ in weighted}

    @cache
    def path_length(step):
        return step and max(
            path_length(parent) + weight for s, parent, weight in weighted if s == step
        )

    def can_start(step):
        return all(
            node in steps and node not in ancestors[node]
            for node in ancestors[step] - {0}
        )

    return [(step, path_length(step) if can_start(step) else None) for step in steps]


def cycle_groups(links):
    ancestors = find_ancestors(links)
    components = {
        step: [node for node in ancestors[step] if step in ancestors[node]]
        for step in ancestors
    }
    return [
        (step, min(members), len(members))
        for step, members in components.items()
        if members
    ]


def reach_counts(links):
    ancestors = {step: nodes - {step} for step, nodes in find_ancestors(links).items()}
    return [
        (step, len(ancestors[step]), sum(step in a for a in ancestors.values()))
        for step in ancestors
    ]


def implied_links(links):
    ancestors = find_ancestors(links)
    intermediates = {
        (step, parent): [
            via for s, via in links if s == step and parent in ancestors[via]
        ]
        for step, parent in links
    }
    transitive_edges = [
        (*edge, min(nodes)) for edge, nodes in intermediates.items() if nodes
    ]
    return [] if cycle_groups(links) else transitive_edges


BRUTE_FORCE = [longest_chains, cycle_groups, reach_counts, implied_links]


def make_graph_input(algorithm, links):
    links = sorted((step, parent) for step, parent in links if step != START_STEP)
    if algorithm is not longest_chains:
        return links
    return [(step, parent, (step + parent) % 4) for step, parent in links]


@pytest.mark.parametrize("question", BRUTE_FORCE)
@settings(max_examples=300, deadline=None, database=None)
@given(
    links=st.sets(st.tuples(st.integers(0, 8), st.integers(0, 8))),
    acyclic=st.booleans(),
)
def test_in_task_algorithms_match_brute_force(question, links, acyclic):
    if acyclic:
        links = {(max(edge), min(edge)) for edge in links if edge[0] != edge[1]}
    links = make_graph_input(question, links)
    assert sort_rows(getattr(in_task, question.__name__)(links)) == sort_rows(
        question(links)
    )


def make_random_graph(rng):
    """Return random edges that may form cycles. Step IDs are unordered and may be negative."""
    steps = [0, *rng.sample([*range(-70, 0), *range(1, 200)], rng.choice([2, 8, 14]))]
    edges = {
        (step, rng.choice(steps[:index]))
        for index, step in enumerate(steps[1:], start=1)
        for _ in range(rng.randint(1, 3))
    }
    num_extra_edges = rng.choice([0, 0, 2, 9])
    return edges | {
        tuple(rng.choices([*steps, 999], k=2)) for _ in range(num_extra_edges)
    }


def make_edges_df(spark, links):
    columns = ["unit_nbr", "step", "parent", "weight"][: len(links[0])]
    return spark.createDataFrame(links, ", ".join(f"{name} long" for name in columns))


@pytest.mark.parametrize("question", BRUTE_FORCE)
def test_join_based_algorithms_match_brute_force(spark, small_tasks, question):
    rng = random.Random(3)
    graphs = {
        unit: make_graph_input(question, make_random_graph(rng)) for unit in range(60)
    }
    edges_df = make_edges_df(
        spark, [(unit, *edge) for unit, graph in graphs.items() for edge in graph]
    )
    expected = [
        (unit, *row) for unit, graph in graphs.items() for row in question(graph)
    ]
    assert rows(getattr(units, question.__name__)(edges_df)) == sort_rows(expected)


@pytest.fixture
def passes(monkeypatch):
    """Record checkpoint calls in a list, one entry per iteration."""
    calls = []
    save = LoopTable.save
    add = GrowingTable.add
    monkeypatch.setattr(
        GrowingTable, "add", lambda *args: calls.append("settling") or add(*args)
    )
    monkeypatch.setattr(
        LoopTable, "save", lambda *args: calls.append("doubling") or save(*args)
    )
    return calls


def test_long_chain_converges_in_few_iterations(spark, small_tasks, passes):
    chain = [0, *random.Random(1).sample(range(1, 5000), 1000)]
    edges_df = make_edges_df(
        spark, [(1, step, parent, 1) for parent, step in zip(chain, chain[1:])]
    )
    assert (
        rows(units.compute_longest_paths(edges_df), "length", "step")
        == list(enumerate(chain))[1:]
    )
    assert len(passes) <= 11


def test_deep_multi_parent_graph_is_resolved_in_blocks(spark, monkeypatch, passes):
    monkeypatch.setattr(in_task, "MAX_LINKS", 500)
    edges = {
        (1, step, max(step - offset, 0), 1)
        for step in range(1, 601)
        for offset in (1, 2, 3)
    }
    lengths_df = units.compute_longest_paths(make_edges_df(spark, sorted(edges)))
    assert rows(lengths_df, "step", "length") == [
        (step, step) for step in range(1, 601)
    ]
    assert passes.count("settling") <= 9


def test_deep_graph_with_cycles_shuffled_ids_and_large_weights(spark, passes):
    rng = random.Random(5)
    step_ids = rng.sample(range(1, 10**6), 12_501)
    layers = [
        [START_STEP] * 3,
        *[step_ids[start : start + 50] for start in range(0, 12_500, 50)],
    ]
    edge_weights = {
        (step, parent): rng.randrange(10**12)
        for parents, layer in zip(layers, layers[1:])
        for step in layer
        for parent in rng.sample(parents, 3)
    }
    edge_weights |= {
        (step_ids[-1], step_ids[-1]): 10**12,
        (layers[245][0], layers[248][0]): 10**12,
    }
    edge_weights |= {(layers[248][0], layers[245][0]): 10**12}
    weighted_edges = [(*edge, weight) for edge, weight in edge_weights.items()]
    assert len(weighted_edges) > in_task.MAX_LINKS
    lengths_df = units.compute_longest_paths(
        make_edges_df(spark, [(1, *edge) for edge in weighted_edges])
    )
    expected = sort_rows(in_task.longest_chains(weighted_edges))
    assert rows(lengths_df, "step", "length") == expected
    assert 2 < sum(length is None for _, length in expected) < 300
    assert passes.count("settling") <= 4 and len(passes) <= 18


def test_detects_small_cycle_in_large_graph(spark, small_tasks):
    edges_df = make_edges_df(
        spark, [(1, step, step - 1) for step in range(1, 20)] + [(1, 9, 11)]
    )
    assert rows(units.find_cyclic_components(edges_df)) == [
        (1, step, 9, 3) for step in (9, 10, 11)
    ]


def test_connected_components_of_long_chain_star_and_isolated_node(spark, passes):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, node) for node in range(400, 450)],
        (700, 700),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([*range(400, 450), 500], 400)
        | {700: 700}
    )
    assert rows(components_df) == sorted(expected.items())
    assert len(passes) <= 10


def test_step_levels_with_fan_out_and_fan_in(spark):
    layers = [[0], [1], [2], [3, 4], [5, 6, 7, 8, 9], [10], [11], [12], [13]]
    edges = [
        (1, s, p)
        for parents, layer in zip(layers, layers[1:])
        for s in layer
        for p in parents
    ]
    rules_df = tables.make_input_df(
        spark, "dependency_rule", "unit_nbr step_seq_id step_dep_id", edges
    )
    levels_df = dependencies.compute_step_levels(
        rules_df, tables.make_input_df(spark, "prog_name", "", [])
    )
    expected = [(step, level) for level, layer in enumerate(layers) for step in layer]
    assert rows(levels_df, "step_seq_id", "level") == expected[1:]
