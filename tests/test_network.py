"""Core numbers, critical links and negative cycles against plain searches."""

import random
from collections import defaultdict

import pytest

from corvane.operators.cycles import negative_cycle_report

SCHEMA = "src string, dst string, weight bigint"


def random_edges(seed, n_nodes, n_edges, weights=(0, 9)):
    draw = random.Random(seed)
    node = lambda: f"n{draw.randrange(n_nodes)}"
    return [(node(), node(), draw.randint(*weights)) for _ in range(n_edges)]


CHAIN = [(f"c{i}", f"c{i + 1}", None) for i in range(9)]
CLIQUE = [(f"k{i}", f"k{j}", 1) for i in range(5) for j in range(i)]
GRAPHS = [random_edges(1, 40, 45) + CHAIN, random_edges(2, 30, 90) + [("alone", "alone", 1)],
          CHAIN + CLIQUE + [("c9", "k0", 3), ("k0", "c9", 3), ("c9", "k0", 3)]]


def neighbours_of(edges):
    near = defaultdict(set)
    for a, b, _ in edges:
        near[a] |= {b} - {a}
        near[b] |= {a} - {b}
    return near


def reach(near, start, closed=frozenset()):
    seen, todo = {start}, [start]
    while todo:
        a = todo.pop()
        for b in near[a]:
            if b not in seen and frozenset((a, b)) != closed:
                seen.add(b)
                todo.append(b)
    return seen


NEGATIVE = [
    random_edges(5, 12, 24, (-3, 9)),
    # Two negative cycles that share a part, a self-loop, a zero cycle and nodes behind and before them.
    [("a", "b", 1), ("b", "c", -4), ("c", "a", 2), ("c", "d", 1), ("d", "c", -2), ("d", "x", 1), ("x", "y", -9),
     ("s", "s", -1), ("s", "t", 5), ("z1", "z2", 3), ("z2", "z1", -3), ("before", "a", -7)],
    [(f"r{i}", f"r{(i + 1) % 11}", -11 if i == 4 else 1) for i in range(11)] + [("r3", "r9", 2**62), ("r2", "r0", 0)],
    [("a", "b", -5), ("b", "c", -5)],
]


@pytest.mark.parametrize("edges", NEGATIVE)
def test_negative_cycles(spark, edges):
    nodes = sorted({x for a, b, _ in edges for x in (a, b)})
    weight, cost = {}, defaultdict(lambda: float("inf"))
    for a, b, w in edges:
        weight[a, b] = cost[a, b] = min(w, cost[a, b])
    # Passing over all nodes repeatedly also finds walks that use a cycle often.
    for _ in range(3):
        for via in nodes:
            for a in nodes:
                for b in nodes:
                    cost[a, b] = max(min(cost[a, b], cost[a, via] + cost[via, b]), -1e30)
    on = {a for a in nodes if cost[a, a] < 0}
    after = {b for a in on for b in nodes if cost[a, b] < float("inf")} - on
    rows = negative_cycle_report(spark.createDataFrame(edges, SCHEMA)).collect()
    assert {r.node: r.status for r in rows} == {
        a: "on_cycle" if a in on else "after_cycle" if a in after else "sound" for a in nodes}
    assert len(rows) == len(nodes)
    for r in rows:
        assert (r.cycle is not None) == (r.node in on)
        if r.cycle:
            assert r.cycle[0] == r.cycle[-1] and len(set(r.cycle)) == len(r.cycle) - 1
            assert sum(weight[step] for step in zip(r.cycle, r.cycle[1:])) < 0
            assert cost[r.node, r.cycle[0]] < float("inf") and cost[r.cycle[0], r.node] < float("inf")
