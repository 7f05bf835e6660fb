import random

import pytest

from corvane.operators import graph as g
from corvane.plans.graph import run_shortest_path_report

from tests.conftest import edges_df, lines_df

GRAPH1 = "N0,N1,4 N0,N2,3 N1,N2,2 N1,N3,2 N2,N3,7 N3,N4,2 N4,N0,4 N4,N1,4 N4,N5,6"
GRAPH2 = "N1,N0,8 N1,N2,9 N1,N3,6 N2,N0,9 N2,N1,2 N2,N5,4 N5,N1,8 N6,N2,5 N6,N4,8 N7,N6,6"


def _report(spark, text, source):
    dist = g.shortest_paths(edges_df(spark, text), source)
    rows = g.path_report(dist, source).orderBy("position").collect()
    return [f"{r.node},{r.cost},{r.path}" for r in rows]


@pytest.mark.parametrize("text,source,expected", [
    (GRAPH1, "N0", ["N2,3,N0-N2", "N1,4,N0-N1", "N3,6,N0-N1-N3", "N4,8,N0-N1-N3-N4",
                    "N5,14,N0-N1-N3-N4-N5"]),
    (GRAPH2, "N1", ["N3,6,N1-N3", "N0,8,N1-N0", "N2,9,N1-N2", "N5,13,N1-N2-N5", "N4,-1,",
                    "N6,-1,", "N7,-1,"]),
    (GRAPH2, "N7", ["N6,6,N7-N6", "N2,11,N7-N6-N2", "N1,13,N7-N6-N2-N1", "N4,14,N7-N6-N4",
                    "N5,15,N7-N6-N2-N5", "N3,19,N7-N6-N2-N1-N3", "N0,20,N7-N6-N2-N0"]),
    ("A,B,1 A,C,1 B,D,1 C,D,1", "A", ["B,1,A-B", "C,1,A-C", "D,2,A-B-D"]),
    ("A,B,2 A,C,5 C,B,-4", "A", ["B,1,A-C-B", "C,5,A-C"]),
    ("A,B,2000000000 B,C,2000000000", "A", ["B,2000000000,A-B", "C,4000000000,A-B-C"]),
    ("A,B,5 A,B,2 B,B,0", "A", ["B,2,A-B"]),
    ("A,B,1", "Z", ["A,-1,", "B,-1,"]),
    ("A,B,0 B,A,0 B,C,1", "A", ["B,0,A-B", "C,1,A-B-C"]),
])
def test_path_goldens(spark, text, source, expected):
    assert _report(spark, text, source) == expected


def test_negative_cycle_warns(spark):
    with pytest.warns(UserWarning, match="negative cycle"):
        got = _report(spark, "A,B,1 B,C,-3 C,B,1", "A")
    assert got == ["C,-2,A-B-C", "B,-1,A-B-C-B"]


def _brute_force(edges, source):
    nodes = {x for e in edges for x in e[:2]}
    best = {source: (0, 0, (source,))} if source in nodes else {}
    for _ in range(len(nodes)):
        new = dict(best)
        for a, b, w in edges:
            if a in best:
                c, h, p = best[a]
                cand = (c + w, h + 1, p + (b,))
                if b not in new or cand < new[b]:
                    new[b] = cand
        best = new
    return best


def test_random_graphs_match_brute_force(spark):
    rnd = random.Random(11)
    for trial in range(3):
        n = 12
        edges = [(f"V{rnd.randrange(n)}", f"V{rnd.randrange(n)}", rnd.randint(0, 4)) for _ in range(30)]
        df = spark.createDataFrame(edges, "src string, dst string, weight bigint")
        got = {r.node: (r.cost, r.hops, tuple(r.path))
               for r in g.shortest_paths(df, "V0").collect() if r.cost is not None}
        assert got == _brute_force(edges, "V0")


def test_report_job_writes_one_ordered_file(spark, scratch):
    # Made-up raw graph file with a header, a blank line and bad weights.
    text = ["src,dst,weight", "N0,N1,4", "N0,N2,3", "", "N1,N2,2", "N2, N3,1", "N1,N3,x"]
    run = run_shortest_path_report(spark, lines_df(spark, text, "graph_000001.csv"), "N0",
                                   f"{scratch}/run")
    import glob
    parts = glob.glob(f"{run.report_text}/part-*")
    assert len(parts) == 1
    # " N3" sorts before "N1" at equal cost: a space is below any letter.
    assert open(parts[0]).read().splitlines() == ["N2,3,N0-N2", " N3,4,N0-N2- N3", "N1,4,N0-N1"]
    assert (run.n_blank, run.n_rejected) == (1, 2)
    with pytest.raises(Exception, match="invalid edge line"):
        run_shortest_path_report(spark, lines_df(spark, text), "N0", f"{scratch}/strict", strict=True)


def test_multi_source(spark):
    df = edges_df(spark, "A,B,1 B,C,1 A,C,5 C,A,1")
    got = {(r.source, r.node): (r.cost, r.hops) for r in g.multi_source_shortest_paths(df, ["A", "C", "Q"]).collect()}
    assert got == {("A", "A"): (0, 0), ("A", "B"): (1, 1), ("A", "C"): (2, 2),
                   ("C", "C"): (0, 0), ("C", "A"): (1, 1), ("C", "B"): (2, 2)}


def test_components(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "f"), ("g", "g")],
                               "src string, dst string").withColumn("weight", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1))
    wcc = {r.node: (r.component, r.size) for r in g.weakly_connected_components(df).collect()}
    assert wcc == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
                   "e": ("e", 2), "f": ("e", 2), "g": ("g", 1)}
    scc = {r.node: (r.component, r.size) for r in g.strongly_connected_components(df).collect()}
    assert scc == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1),
                   "e": ("e", 1), "f": ("f", 1), "g": ("g", 1)}


def test_pagerank_matches_dense_solution(spark):
    import numpy as np
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a"), ("c", "e"), ("a", "b")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.rank for r in g.link_pagerank(df).collect()}
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    links = sorted(set(edges))
    n, d = len(nodes), 0.85
    out = {u: sum(1 for a, _ in links if a == u) for u in nodes}
    m = np.zeros((n, n))
    for a, b in links:
        m[idx[b], idx[a]] = 1 / out[a]
    for u in nodes:
        if out[u] == 0:
            m[:, idx[u]] = 1 / n
    pr = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    for u in nodes:
        assert abs(got[u] - pr[idx[u]]) / pr[idx[u]] < 1e-4


def test_triangles_and_hops(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "b"), ("a", "a")],
                               "src string, dst string")
    tri = {r.node: (r.degree, r.triangles) for r in g.link_triangles(df).collect()}
    assert tri == {"a": (2, 1), "b": (3, 2), "c": (3, 2), "d": (2, 1)}
    hops = {r.node: (r.hops, r.n_parents) for r in g.hop_distances(df, "a").collect()}
    assert hops == {"a": (0, 0), "b": (1, 1), "c": (2, 1), "d": (3, 1)}


def test_neighbourhood_sketch(spark):
    chain = [(f"n{i}", f"n{i + 1}") for i in range(6)] + [("n0", "x")]
    df = spark.createDataFrame(chain, "src string, dst string")
    got = {r.node: r.approx_reach for r in g.approx_neighbourhood_size(df).collect()}
    assert got["n0"] == 5 and got["n5"] == 2 and got["n6"] == 1 and got["x"] == 1


def test_edge_text_files(spark, scratch):
    from corvane.sources.text_lines import read_edges
    # Made-up graph file: a header line and one bad weight among valid edges.
    with open(f"{scratch}/graph_000001.csv", "w") as f:
        f.write("src,dst,weight\nN0,N1,4\nN1,N2,-2\nN2,N0,x\n")
    got = sorted((r.src, r.dst, r.weight) for r in read_edges(spark, f"{scratch}/graph_000001.csv", on_error="drop").collect())
    assert got == [("N0", "N1", 4), ("N1", "N2", -2)]
    with pytest.raises(Exception, match="invalid edge line"):
        read_edges(spark, f"{scratch}/graph_000001.csv").collect()


def _kruskal(rows):
    """Links of the forest by the textbook rule: take each link, lightest
    first, that joins two trees."""
    best = {}
    for a, b, w in rows:
        if w is not None and a != b:
            key = (min(a, b), max(a, b))
            best[key] = min(w, best.get(key, w))
    tree = {n: n for key in best for n in key}

    def root(n):
        while tree[n] != n:
            n = tree[n]
        return n

    kept = set()
    for w, a, b in sorted((w, a, b) for (a, b), w in best.items()):
        if root(a) != root(b):
            tree[root(a)] = root(b)
            kept.add((a, b, w))
    return kept


def test_minimum_spanning_forest_with_ties(spark):
    rng = random.Random(11)
    rows = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}", rng.choice([None, -1, 1, 2, 3])) for _ in range(110)]
    rows += [("x", "y", 4), ("y", "x", 4), ("z", "z", 1)]
    got = g.minimum_spanning_forest(spark.createDataFrame(rows, "src string, dst string, weight bigint")).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == _kruskal(rows)


def test_minimum_spanning_forest_of_the_road_network(spark, data_root):
    edges = spark.read.parquet(f"{data_root}/sf0.01/edges.parquet").select("src", "dst", "weight")
    assert set(map(tuple, g.minimum_spanning_forest(edges).collect())) == _kruskal(map(tuple, edges.collect()))


def _exchanges_above(plan: str, scan: str) -> list[str]:
    """Exchanges between each cached edge table and the join that reads it."""
    found = []
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if scan in line:
            depth = len(line) - len(line.lstrip(" :+-*|"))
            for above in reversed(lines[:i]):
                indent = len(above) - len(above.lstrip(" :+-*|"))
                if indent < depth:
                    depth = indent
                    if "Join" in above:
                        break
                    if "Exchange" in above:
                        found.append(above.strip())
    return found


def test_rounds_move_no_edges(spark):
    links = [(f"n{i}", f"n{(i * 7 + k) % 900}", 1) for i in range(900) for k in range(3)]
    hub = [("hub", f"n{i % 900}", 2 + i % 5) for i in range(6000)]
    for rows in (links, links + hub):
        edges = spark.createDataFrame(rows, "src string, dst string, weight bigint")
        placed = g.PlacedEdges(edges)
        starts = spark.createDataFrame([("hub",), ("n5",), ("nowhere",)], "node string")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            found = placed.leaving(starts)
            expected = sorted(r for r in rows if r[0] in ("hub", "n5"))
            assert sorted((r.src, r.dst, r.weight) for r in found.collect()) == expected
            plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
            assert "InMemoryTableScan" in plan and not _exchanges_above(plan, "InMemoryTableScan")
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        placed.release()
