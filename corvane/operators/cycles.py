"""Cycles of negative total weight, which leave route costs without a minimum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.operators.graph import PlacedEdges, graph_nodes_of, strongly_connected_components
from corvane.session import checkpointed

# Sums of many BIGINT weights may not fit BIGINT.
COST = "decimal(38,0)"


def _on_closed_walks(links: DataFrame) -> DataFrame:
    """The links left after nodes without a way in or out are removed again
    and again, for as long as a negative link is among them."""
    left = links.count()
    while True:
        ends = links.select(F.col("src").alias("node")).intersect(links.select(F.col("dst").alias("node")))
        links = checkpointed(links.join(ends.toDF("src"), "src", "left_semi").join(ends.toDF("dst"), "dst", "left_semi"))
        if links.filter(F.col("weight") < 0).isEmpty():
            return links.limit(0)
        before, left = left, links.count()
        if left == before:
            return links


def _parent_cycles(parents: DataFrame) -> DataFrame | None:
    """``node, leader`` of the nodes on cycles of a table ``node, parent``; the
    leader is the smallest node of the cycle.

    Pointers double their length each round.  One as long as there are nodes
    either ran out at a node without a parent or ends on a cycle.
    """
    jump = checkpointed(parents.select("node", F.col("parent").alias("to"), F.least("node", "parent").alias("leader")))
    n, span = jump.count(), 1
    while span < n:
        jump = checkpointed(jump.join(jump.toDF("to", "_to", "_leader"), "to")
                            .select("node", F.col("_to").alias("to"), F.least("leader", "_leader").alias("leader")))
        if jump.isEmpty():
            return None
        span *= 2
    return jump.join(jump.select(F.col("to").alias("node")).distinct(), "node").select("node", "leader") if n else None


def _cycle_arrays(members: DataFrame) -> DataFrame:
    """``component, cycle`` from ``component, node, parent, leader``: the nodes
    in link order from the leader, which is repeated at the end."""
    steps = checkpointed(members.select(
        "component", "node", F.when(F.col("node") != F.col("leader"), F.col("parent")).alias("to"),
        (F.col("node") != F.col("leader")).cast("bigint").alias("step")))
    while not steps.filter(F.col("to").isNotNull()).isEmpty():
        ahead = steps.select(F.col("node").alias("to"), F.col("to").alias("_to"), F.col("step").alias("_step"))
        steps = checkpointed(steps.join(ahead, "to", "left").select(
            "component", "node", F.col("_to").alias("to"),
            (F.col("step") + F.coalesce("_step", F.lit(0))).alias("step")))
    nodes = F.sort_array(F.collect_list(F.struct("step", "node")))["node"]
    return (steps.groupBy("component").agg(nodes.alias("_nodes"))
            .select("component", F.array_append("_nodes", F.col("_nodes")[0]).alias("cycle")))


def negative_cycles(links: DataFrame) -> DataFrame:
    """``node, cycle`` for every node that a closed walk of negative weight
    passes through; ``cycle`` visits no node twice and lies on such a walk.

    Such a walk stays within one strongly connected part, and all nodes of a
    part with a negative cycle are on one.  Inside the parts all costs start at
    zero and fall along links, each node remembering where its cost came from.
    If these parents form a cycle, its weight is negative.  That is looked for
    after 1, 2, 4, ... rounds; a part leaves the loop once it has a cycle, and
    the loop ends when no cost falls any more.
    """
    spark = links.sparkSession
    none = spark.createDataFrame([], "node string, cycle array<string>")
    links = _on_closed_walks(checkpointed(links.groupBy("src", "dst").agg(F.min("weight").alias("weight"))))
    if links.isEmpty():
        return none
    parts = checkpointed(strongly_connected_components(links).select("node", "component"))
    inner = (links.join(parts.toDF("src", "component"), "src").join(parts.toDF("dst", "_other"), "dst")
             .filter(F.col("component") == F.col("_other")).drop("_other"))
    suspects = checkpointed(inner.filter(F.col("weight") < 0).select("component").distinct())
    placed = PlacedEdges(inner.join(suspects, "component", "left_semi").select("src", "dst", "weight"))
    state = checkpointed(parts.join(suspects, "component", "left_semi").select(
        "node", "component", F.lit(0).cast(COST).alias("cost"), F.lit(None).cast("string").alias("parent"),
        F.lit(True).alias("fell")))
    found, done = [], 0
    while not state.filter("fell").isEmpty():
        offers = (placed.leaving(state.filter("fell").select("node", "cost")).groupBy(F.col("dst").alias("node"))
                  .agg(F.min(F.struct((F.col("cost") + F.col("weight")).cast(COST).alias("cost"), "src")).alias("_o")))
        falls = F.coalesce(F.col("_o.cost") < F.col("cost"), F.lit(False))
        state = checkpointed(state.join(offers, "node", "left").select(
            "node", "component", F.when(falls, F.col("_o.cost")).otherwise(F.col("cost")).alias("cost"),
            F.when(falls, F.col("_o.src")).otherwise(F.col("parent")).alias("parent"), falls.alias("fell")))
        done += 1
        if done & (done - 1):
            continue
        looped = _parent_cycles(state.filter(F.col("parent").isNotNull()).select("node", "parent"))
        if looped is not None:
            members = checkpointed(looped.join(state.select("node", "component", "parent"), "node"))
            first = members.groupBy("component").agg(F.min("leader").alias("leader"))
            found.append(_cycle_arrays(members.join(first, ["component", "leader"])))
            state = checkpointed(state.join(first, "component", "left_anti"))
    placed.release()
    for cycles in found:
        none = none.unionByName(parts.join(cycles, "component").select("node", "cycle"))
    return none


def _reached(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """The seeds and every node that a directed walk from one of them reaches."""
    seen = checkpointed(seeds.select("node", F.lit(0).alias("_round")))
    placed, done = PlacedEdges(links.select("src", "dst")), 0
    while not seen.filter(F.col("_round") == done).isEmpty():
        found = placed.leaving(seen.filter(F.col("_round") == done).select("node")).select(F.col("dst").alias("node"))
        done += 1
        seen = checkpointed(seen.unionByName(
            found.distinct().join(seen, "node", "left_anti").withColumn("_round", F.lit(done))))
    placed.release()
    return seen.select("node")


def negative_cycle_report(edges: DataFrame) -> DataFrame:
    """Which nodes have no cheapest route because of a negative cycle.

    ``on_cycle``: a closed walk of negative weight passes through the node, and
    ``cycle`` shows the cycle behind it.  ``after_cycle``: such a node leads to
    it.  All others are ``sound``.
    """
    links = edges.select("src", "dst", "weight")
    cycles = checkpointed(negative_cycles(links))
    nodes = graph_nodes_of(links)
    if cycles.isEmpty():
        return nodes.select("node", F.lit("sound").alias("status"), F.lit(None).cast("array<string>").alias("cycle"))
    reached = _reached(cycles, links).withColumn("_reached", F.lit(True))
    return nodes.join(cycles, "node", "left").join(reached, "node", "left").select(
        "node", F.when(F.col("cycle").isNotNull(), "on_cycle").when(F.col("_reached"), "after_cycle")
        .otherwise("sound").alias("status"), "cycle")
