"""Weighted directed graphs held as edge tables ``src, dst, weight``.

Node names are exact, case-sensitive text; nodes exist only as endpoints.
Iterative algorithms run a short driver loop over distributed rounds: each
round is a join of the *frontier* (the rows that changed in the previous
round) with the edges, followed by one aggregate per node.  The state is
checkpointed every round into the session's checkpoint folder, which cuts
the lineage and survives the loss of executors.  Nothing but counts and
flags reaches the driver.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.operators.ordering import ordered_positions
from corvane.session import checkpointed


_cut = checkpointed


class _Rounds:
    """Keeps the state of an iterative job recoverable and its plan small.

    Every round the state is checkpointed, which cuts the lineage that a lost
    executor would replay and keeps the logical plan from growing with the
    rounds.  Planning a plan that grows costs more than writing the state.
    """

    def __init__(self):
        self.held = None

    def keep(self, df: DataFrame) -> DataFrame:
        out = _cut(df)
        if self.held is not None:
            self.held.unpersist()
        self.held = out
        return out


class PlacedEdges:
    """Edges that are dealt to tasks by source node once and stay there.

    Every round of an iterative job joins its rows with the same edges.  They
    are partitioned by ``src``, sorted and persisted, so a round moves only its
    own rows.  A node with more edges than a fair share of a task has them cut
    into blocks that different tasks hold; the rows of such a node go to all
    its blocks.  At most ``BLOCKS_PER_TASK`` nodes for each task can be that busy.
    """

    BLOCKS_PER_TASK = 4

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        fair = max(1000, edges.count() // (tasks * self.BLOCKS_PER_TASK))
        busy = (edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > fair)
                .select("src", F.ceil(F.col("n") / fair).cast("int")).collect())
        self._busy = spark.createDataFrame(
            busy, f"_busy {edges.schema['src'].dataType.simpleString()}, _blocks int") if busy else None
        keys = ["src"]
        if busy:
            edges = (edges.join(F.broadcast(self._busy), F.col("src") == F.col("_busy"), "left")
                     .withColumn("_block", F.expr("coalesce(pmod(xxhash64(dst), _blocks), 0)"))
                     .drop("_busy", "_blocks"))
            keys.append("_block")
        self._edges = edges.repartition(tasks, *keys).sortWithinPartitions(*keys).persist()

    def leaving(self, rows: DataFrame) -> DataFrame:
        """The rows, each with every edge that leaves its ``node``."""
        if self._busy is None:
            return rows.join(self._edges, rows["node"] == self._edges["src"])
        spread = (rows.join(F.broadcast(self._busy), F.col("node") == F.col("_busy"), "left")
                  .withColumn("_at", F.explode(F.expr("sequence(0L, coalesce(_blocks, 1) - 1L)")))
                  .drop("_busy", "_blocks"))
        return spread.join(self._edges, (F.col("node") == F.col("src")) & (F.col("_at") == F.col("_block"))
                           ).drop("_at", "_block")

    def release(self) -> None:
        self._edges.unpersist()


def graph_nodes_of(edges: DataFrame) -> DataFrame:
    """Distinct endpoints of all edges."""
    return (edges.select(F.col("src").alias("node"))
            .unionByName(edges.select(F.col("dst").alias("node"))).distinct())


def weighted_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("weight").isNotNull()).select("src", "dst", "weight")


def cheapest_links(edges: DataFrame) -> DataFrame:
    """One row per ordered node pair: least non-null weight and counts."""
    return edges.groupBy("src", "dst").agg(
        F.min("weight").alias("weight"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("weight").alias("n_weights")
    ).withColumn("is_loop", F.col("src") == F.col("dst"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every node with its out and in row counts and distinct neighbours."""
    out = edges.groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("out_rows"), F.count_distinct("dst").alias("out_nodes"))
    inc = edges.groupBy(F.col("dst").alias("node")).agg(
        F.count(F.lit(1)).alias("in_rows"), F.count_distinct("src").alias("in_nodes"))
    zero = F.lit(0).cast("bigint")
    return out.join(inc, "node", "full").select(
        "node", F.coalesce("out_rows", zero).alias("out_rows"),
        F.coalesce("in_rows", zero).alias("in_rows"),
        F.coalesce("out_nodes", zero).alias("out_nodes"),
        F.coalesce("in_nodes", zero).alias("in_nodes"))


def seed_distances(nodes: DataFrame, source: str, with_path: bool = True) -> DataFrame:
    """The source at cost 0 and 0 hops, its route the source alone; empty
    when the source is not a node.  Unreached nodes are absent."""
    cols = ["node", F.lit(0).cast("bigint").alias("cost"), F.lit(0).alias("hops")]
    if with_path:
        cols.append(F.array(F.col("node")).alias("path"))
    return nodes.filter(F.col("node") == F.lit(source)).select(*cols)


def extend_paths(frontier: DataFrame, edges: DataFrame | PlacedEdges,
                 keys: list[str] | None = None) -> DataFrame:
    """Follow every outgoing edge of the frontier rows: add its weight and a
    hop, and append its target to the route when routes are kept.  Extra
    key columns (such as a source) are carried along."""
    group = [k for k in (keys or ["node"]) if k != "node"]
    if isinstance(edges, PlacedEdges):
        j = edges.leaving(frontier)
    else:
        j = frontier.join(edges, frontier["node"] == edges["src"])
    cols = [F.col(k) for k in group] + [
        F.col("dst").alias("node"), (F.col("cost") + F.col("weight")).alias("cost"),
        (F.col("hops") + 1).alias("hops")]
    if "path" in frontier.columns:
        cols.append(F.array_append(F.col("path"), F.col("dst")).alias("path"))
    return j.select(*cols)


def cheapest_paths(candidates: DataFrame, distances: DataFrame,
                   keys: list[str] | None = None) -> DataFrame:
    """Per key, the best of the held distance and the candidates, ordered by
    cost, then hops, then route; ``_new`` tells whether a candidate won.

    The flag is the last field of the minimised struct, so on an exact tie
    the held row wins.  ``min`` over a struct is a partial aggregate, so a
    node offered by many predecessors is reduced before the shuffle."""
    keys = keys or ["node"]
    fields = ["cost", "hops"] + (["path"] if "path" in distances.columns else [])
    merged = (distances.select(*keys, *fields).withColumn("_new", F.lit(False))
              .unionByName(candidates.select(*keys, *fields).withColumn("_new", F.lit(True))))
    return (merged.groupBy(*keys).agg(F.min(F.struct(*fields, "_new")).alias("_b"))
            .select(*keys, *[F.col(f"_b.{f}").alias(f) for f in fields + ["_new"]]))


def _relax(dist: DataFrame, edges: DataFrame, keys: list[str], max_rounds: int,
           frontier: DataFrame | None = None) -> tuple[DataFrame, bool]:
    """Bellman-Ford from the seed rows in ``dist`` (keys, cost, hops and,
    when routes are kept, path).

    After round k every key holds the best walk of at most k edges, ordered
    by cost, then hops, then node sequence.  Only rows that changed are
    extended in the next round, and on an exact tie the held row wins, so
    the frontier shrinks.  Returns the distances and whether round
    ``max_rounds + 1`` would still lower a cost (a negative cycle).  A
    ``frontier`` may be given when only some rows of ``dist`` are new.
    """
    dist = _cut(dist)
    frontier = dist if frontier is None else _cut(frontier)
    rounds, edges = _Rounds(), PlacedEdges(edges)
    for _ in range(max_rounds):
        best = rounds.keep(cheapest_paths(extend_paths(frontier, edges, keys), dist, keys))
        frontier = best.filter("_new").drop("_new")
        dist = best.drop("_new")
        if frontier.isEmpty():
            edges.release()
            return dist, False
    # Round max_rounds + 1: does any cost still go down?
    probe = extend_paths(frontier, edges, keys).groupBy(*keys).agg(F.min("cost").alias("_c"))
    improving = not probe.join(dist, keys).filter(F.col("_c") < F.col("cost")).isEmpty()
    edges.release()
    return dist, improving


def shortest_paths(edges: DataFrame, source: str, max_rounds: int | None = None) -> DataFrame:
    """Cheapest walk of at most V edges from ``source`` to every node.

    Rows with a null weight are ignored; V is the number of remaining
    nodes.  Among walks of least cost the one with fewest edges wins, then
    the smallest node sequence.  Unreachable nodes have null cost, hops and
    path; a source that is not a node leaves every node unreachable.  A
    warning is issued when a cost still improves after V rounds.
    """
    e = weighted_edges(edges)
    nodes = _cut(graph_nodes_of(e))
    v = nodes.count()
    rounds = v if max_rounds is None else max_rounds
    dist, improving = _relax(seed_distances(nodes, source), e, ["node"], rounds)
    if improving:
        warnings.warn(f"a cost from {source!r} still improves after {rounds} rounds: "
                      "the graph has a negative cycle reachable from the source")
    return nodes.join(dist, "node", "left").select("node", "cost", "hops", "path")


def multi_source_shortest_paths(edges: DataFrame, sources: list[str],
                                max_rounds: int | None = None) -> DataFrame:
    """Least cost and fewest hops from each source to every node it reaches.

    All sources relax together: the state is keyed by (source, node)."""
    e = weighted_edges(edges)
    nodes = _cut(graph_nodes_of(e))
    v = nodes.count()
    seed = nodes.filter(F.col("node").isin(sources)).select(
        F.col("node").alias("source"), "node", F.lit(0).cast("bigint").alias("cost"),
        F.lit(0).alias("hops"))
    dist, improving = _relax(seed, e, ["source", "node"], v if max_rounds is None else max_rounds)
    if improving:
        warnings.warn("a cost still improves after V rounds: negative cycle")
    return dist.select("source", "node", "cost", "hops")


def path_report(dist: DataFrame, source: str) -> DataFrame:
    """Every node but the source: cost (-1 if unreachable), path text ('' if
    unreachable), and its position: reachable nodes by cost, then node,
    then unreachable nodes by node."""
    rows = dist.filter(F.col("node") != F.lit(source))
    ranked = ordered_positions(rows, [F.col("cost").asc_nulls_last(), F.col("node").asc()])
    return ranked.select(
        "node", F.coalesce(F.col("cost"), F.lit(-1).cast("bigint")).alias("cost"),
        F.coalesce(F.array_join("path", "-"), F.lit("")).alias("path"),
        F.col("position").cast("bigint"))


def hop_distances(edges: DataFrame, source: str) -> DataFrame:
    """Breadth-first hop counts from ``source`` and the number of distinct
    parents one level closer.  Each round joins only the newest level."""
    links = _cut(edges.select("src", "dst").distinct())
    nodes = graph_nodes_of(links)
    level = nodes.filter(F.col("node") == F.lit(source)).select(
        "node", F.lit(0).alias("hops"), F.lit(0).cast("bigint").alias("n_parents"))
    seen = _cut(level)
    level = seen
    k = 0
    rounds, placed = _Rounds(), PlacedEdges(links)
    while not level.isEmpty():
        k += 1
        nxt = (placed.leaving(level.select("node"))
               .groupBy(F.col("dst").alias("node"))
               .agg(F.count_distinct("src").alias("n_parents"))
               .join(seen, "node", "left_anti")
               .select("node", F.lit(k).alias("hops"), "n_parents"))
        seen = rounds.keep(seen.unionByName(nxt))
        level = seen.filter(F.col("hops") == k)
    placed.release()
    return seen


def _min_label_propagation(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Each node takes the smallest label that reaches it along ``links``
    (src -> dst).  Only nodes whose label dropped are propagated."""
    labels = _cut(labels)
    frontier = labels
    rounds, placed = _Rounds(), PlacedEdges(links)
    while True:
        offers = (placed.leaving(frontier)
                  .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("_offer")))
        merged = (labels.join(offers, "node", "left")
                  .select("node", F.least("label", "_offer").alias("label"),
                          F.coalesce(F.col("_offer") < F.col("label"), F.lit(False)).alias("_new")))
        merged = rounds.keep(merged)
        frontier = merged.filter("_new").select("node", "label")
        labels = merged.select("node", "label")
        if frontier.isEmpty():
            placed.release()
            return labels


def _with_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of its
    neighbourhood (the node included)."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
    return (both.filter(F.col("b") > F.col("a")).join(low, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(low, "a").select(F.col("b").alias("a"), "m")
            .unionByName(low.select("a", "m"))
            .filter(F.col("a") != F.col("m"))
            .select("a", F.col("m").alias("b")).distinct())


def weakly_connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node, links taken both ways; labelled by the
    smallest node name in it.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its smallest node in
    O(log^2 n) rounds, independent of the diameter; neighbourhood minima
    are partial aggregates, so hubs are reduced before each shuffle.
    """
    nodes = graph_nodes_of(edges.select("src", "dst"))
    pairs = _cut(edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                 .filter(F.col("a") != F.col("b")).distinct())
    while True:
        nxt = _cut(_small_star(_large_star(pairs)))
        unchanged = (nxt.count() == pairs.count()
                     and nxt.join(pairs, ["a", "b"], "left_anti").isEmpty())
        pairs = nxt
        if unchanged:
            break
    # Converged: every non-root node a links to its root b, the component minimum.
    root = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = nodes.join(root, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    return _with_sizes(labels)


def _trim(remaining: DataFrame, links: DataFrame) -> tuple[list[DataFrame], DataFrame, DataFrame]:
    """Peel nodes with no in-link or no out-link among the remaining nodes,
    again and again until none is left; each is a component of its own.
    Returns the peeled node sets, the rest, and the links among the rest.
    Only the shrinking node set is checkpointed in each iteration."""
    peeled = []
    while True:
        live = (links.join(remaining.withColumnRenamed("node", "src"), "src", "left_semi")
                .join(remaining.withColumnRenamed("node", "dst"), "dst", "left_semi"))
        core = (live.select(F.col("src").alias("node")).distinct()
                .join(live.select(F.col("dst").alias("node")).distinct(), "node"))
        rest = _cut(remaining.join(core, "node", "left_semi"))
        if rest.count() == remaining.count():
            return peeled, remaining, _cut(live)
        peeled.append(remaining.join(rest, "node", "left_anti"))
        remaining = rest


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Strongly connected components by trimming and forward-backward
    colouring.

    Nodes without an in- or out-link among the remaining nodes are
    components of their own and are peeled first, repeatedly, which clears
    chains and other acyclic parts without colouring them.  Forward
    propagation then colours each node with the smallest node that reaches
    it.  A node whose colour is itself is a root; the nodes of the same
    colour that reach the root backwards form its component, of which the
    root is the smallest member.  Those components are removed and the rest
    trimmed and coloured again.
    """
    links = _cut(edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct())
    remaining = _cut(graph_nodes_of(edges.select("src", "dst")))
    parts = []
    while not remaining.isEmpty():
        peeled, remaining, live = _trim(remaining, links)
        parts.extend(p.select("node", F.col("node").alias("component")) for p in peeled)
        if remaining.isEmpty():
            break
        colours = _min_label_propagation(remaining.select("node", F.col("node").alias("label")), live)
        roots = colours.filter(F.col("node") == F.col("label"))
        # Backward reach from each root inside its colour class.
        rev = _cut(live.join(colours.withColumnRenamed("node", "src").withColumnRenamed("label", "_cs"), "src")
                   .join(colours.withColumnRenamed("node", "dst").withColumnRenamed("label", "_cd"), "dst")
                   .filter(F.col("_cs") == F.col("_cd"))
                   .select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("_cs").alias("colour")))
        reached = _cut(roots.select("node", F.col("label").alias("component"), F.lit(0).alias("_r")))
        frontier = reached
        i, rounds = 0, _Rounds()
        while not frontier.isEmpty():
            i += 1
            step = (frontier.join(rev, (frontier["node"] == rev["src"]) & (frontier["component"] == rev["colour"]))
                    .select(F.col("dst").alias("node"), "component").distinct()
                    .join(reached, ["node"], "left_anti").withColumn("_r", F.lit(i)))
            reached = rounds.keep(reached.unionByName(step))
            frontier = reached.filter(F.col("_r") == i)
        found = _cut(reached.drop("_r"))
        parts.append(found)
        remaining = _cut(remaining.join(found, "node", "left_anti"))
    if not parts:
        return edges.sparkSession.createDataFrame([], "node string, component string, size bigint")
    done = parts[0]
    for part in parts[1:]:
        done = done.unionByName(part)
    return _with_sizes(_cut(done))


def link_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
                  unroll: int = 10) -> DataFrame:
    """PageRank over the distinct links with src <> dst.

    Rank mass of nodes without out-links is spread evenly over all nodes,
    like the teleport mass.  With both spread evenly, the ranks are the
    solution y of y = d * M y + (1 - d) / N, in which dangling mass is
    simply dropped, scaled to sum to one.  That iteration needs no global
    sum per round, so ``unroll`` rounds run as one plan between
    checkpoints, and one sum at the end normalises.  Iteration stops when
    no value moves by more than ``tol`` relative over a block of rounds;
    the error left is then below tol / (1 - damping).
    """
    links = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    nodes = graph_nodes_of(edges.select("src", "dst"))
    out = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("_out"))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    # A zero-weight link from every node to itself keeps every node in each
    # round's output, so a round reads the previous round exactly once.
    weighted = PlacedEdges(links.join(out.withColumnRenamed("node", "src"), "src")
                    .select("src", "dst", (F.lit(damping) / F.col("_out")).alias("_share"))
                    .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                              F.lit(0.0).alias("_share"))))
    teleport = (1 - damping) / n

    def step(state: DataFrame) -> DataFrame:
        return (weighted.leaving(state).groupBy(F.col("dst").alias("node"))
                .agg((F.lit(teleport) + F.sum(F.col("y") * F.col("_share"))).alias("y")))

    state = _cut(nodes.select("node", F.lit(1.0 / n).alias("y")))
    while True:
        block = state
        for _ in range(unroll):
            block = step(block)
        # The change over a whole block bounds the change of its last round.
        block = _cut(block.join(state.withColumnRenamed("y", "_start"), "node"))
        moved = block.agg(F.max(F.abs(F.col("y") - F.col("_start")) / F.col("y"))).first()[0]
        state = block.drop("_start")
        if moved is None or moved < tol:
            break
    weighted.release()
    total = state.select(F.sum("y")).scalar()
    return _cut(state.select("node", (F.col("y") / total).alias("rank")))


def link_triangles(edges: DataFrame) -> DataFrame:
    """Triangles through each node of the undirected simple graph.

    Edges are oriented from the lower to the higher (degree, name), so each
    node pairs only its higher neighbours; a node's out-degree is then at
    most about the square root of twice the edge count, which bounds the
    wedges even around hubs.  A wedge closes when its two ends are linked;
    each triangle is found once, at its lowest vertex.
    """
    from corvane.operators.pairs import group_pairs
    und = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")) \
        .filter(F.col("a") != F.col("b")).distinct()
    und = _cut(und)
    deg = (und.select(F.col("a").alias("node")).unionByName(und.select(F.col("b").alias("node")))
           .groupBy("node").agg(F.count(F.lit(1)).alias("degree")))
    da = deg.select(F.col("node").alias("a"), F.col("degree").alias("da"))
    db = deg.select(F.col("node").alias("b"), F.col("degree").alias("db"))
    a_first = F.struct("da", "a") < F.struct("db", "b")
    oriented = _cut(und.join(da, "a").join(db, "b").select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("low"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("high")))
    wedges = group_pairs(oriented, "low", "high", [])
    closing = oriented.select(F.col("low").alias("x"), F.col("high").alias("y"))
    # Both orientations of the closing link, so the wedge's ends match in any order.
    closing = closing.unionByName(closing.select(F.col("y").alias("x"), F.col("x").alias("y")))
    tri = wedges.join(closing, (wedges["high1"] == closing["x"]) & (wedges["high2"] == closing["y"]),
                      "left_semi")
    per_node = (tri.select(F.explode(F.array("low", "high1", "high2")).alias("node"))
                .groupBy("node").agg(F.count(F.lit(1)).alias("triangles")))
    all_nodes = graph_nodes_of(edges.select("src", "dst"))
    return (all_nodes.join(deg, "node", "left").join(per_node, "node", "left")
            .select("node", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def approx_neighbourhood_size(edges: DataFrame, hops: int = 3, lg_k: int = 12) -> DataFrame:
    """Estimated number of nodes within ``hops`` directed links, self included.

    Every node starts with a HyperLogLog sketch of itself; each round a node
    merges the sketches of its out-neighbours into its own.  Sketch merges
    are partial aggregates, so hubs are combined before the shuffle and the
    state per node stays a few kilobytes whatever its reach.
    """
    links = _cut(edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct())
    nodes = graph_nodes_of(edges.select("src", "dst"))
    sk = _cut(nodes.groupBy("node").agg(F.hll_sketch_agg("node", lg_k).alias("sk")))
    for _ in range(hops):
        pulled = links.join(sk.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "sk")
        sk = _cut(sk.unionByName(pulled).groupBy("node").agg(F.hll_union_agg("sk").alias("sk")))
    return sk.select("node", F.hll_sketch_estimate("sk").alias("approx_reach"))


def path_tree(dist: DataFrame) -> DataFrame:
    """The shortest-path tree of a ``shortest_paths`` result: each reached
    node with its parent on the chosen route (null for the source).  Routes
    are rebuilt by following parents, and the table grows with the number
    of nodes rather than with the total length of all routes."""
    return dist.filter(F.col("cost").isNotNull()).select(
        "node", F.when(F.col("hops") > 0, F.element_at("path", -2)).alias("parent"), "cost", "hops")


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """The lightest set of undirected links that connects what all links do.

    Rows without a weight and loops are ignored.  Links rank by weight, then
    by their two node names, which makes the forest unique.  In each round
    every part of the network takes its first link to another part (Boruvka);
    joined parts become one, and of the links between two parts only the
    first is kept.  At least half of the parts vanish per round.
    """
    link = F.struct("weight", "node1", "node2")

    def first_links(ends: DataFrame) -> DataFrame:
        a, b = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        return _cut(ends.filter(F.col("a") != F.col("b")).groupBy(a, b).agg(F.min("link").alias("link")))

    links = first_links(edges.filter(F.col("weight").isNotNull())
                        .select(F.least("src", "dst").alias("node1"), F.greatest("src", "dst").alias("node2"), "weight")
                        .select(F.col("node1").alias("a"), F.col("node2").alias("b"), link.alias("link")))
    forest = links.select("link.node1", "link.node2", "link.weight").limit(0)
    while not links.isEmpty():
        ends = links.select("a", "link", "b").unionByName(
            links.select(F.col("b").alias("a"), "link", F.col("a").alias("b")))
        taken = _cut(ends.groupBy("a").agg(F.min(F.struct("link", "b")).alias("_t"))
                     .select("a", "_t.b", "_t.link"))
        forest = forest.unionByName(taken.select("link.node1", "link.node2", "link.weight"))
        parts = _cut(weakly_connected_components(taken.select(F.col("a").alias("src"), F.col("b").alias("dst")))
                     .select("node", "component"))
        links = first_links(
            links.join(parts.toDF("a", "_a"), "a").join(parts.toDF("b", "_b"), "b")
            .select(F.col("_a").alias("a"), F.col("_b").alias("b"), "link"))
    # Two parts may take the same link.
    return forest.distinct()
