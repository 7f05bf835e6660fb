"""Queries whose result SQL cannot state, checked by brute force, round
trips or held-out accuracy on the sf0.01 tables."""

import collections
import math

import pytest
from pyspark.sql import functions as F
from corvane.operators import catalog as cat
from corvane.operators import graph as g
from corvane.operators import names as op
from corvane.plans.catalog import live_catalog_export
from corvane.streaming.graph import IncrementalShortestPaths
from corvane.tables import DATASET_TABLES


def test_strong_components_match_reachability(spark, data_root):
    edges = spark.read.parquet(f"{data_root}/sf0.01/edges.parquet")
    adj = collections.defaultdict(set)
    for r in edges.select("src", "dst").collect():
        adj[r.src].add(r.dst)
    nodes = set(adj) | {v for s in adj.values() for v in s}

    def reach(u):
        seen, todo = {u}, [u]
        while todo:
            for y in adj[todo.pop()]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        return seen

    reached = {u: reach(u) for u in nodes}
    want = {u: min(v for v in reached[u] if u in reached[v]) for u in nodes}
    got = {r.node: r.component for r in g.strongly_connected_components(edges).collect()}
    assert got == want


def test_distinct_name_estimates(spark, data_root):
    people = spark.read.parquet(f"{data_root}/sf0.01/people.parquet")
    exact = {(r.source, False): r.n for r in op.valid_names(people).groupBy("source")
             .agg(F.count_distinct("canonical").alias("n")).collect()}
    exact[(None, True)] = op.valid_names(people).select("canonical").distinct().count()
    got = {(r.source, r.is_total): r.approx_names for r in op.approx_distinct_names(people).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(0.05 * n, 2)


def test_live_catalog_round_trip(spark, data_root):
    data = f"{data_root}/sf0.001"
    got = live_catalog_export(spark, data)
    for name in DATASET_TABLES:
        schema = spark.read.parquet(f"{data}/{name}.parquet").schema
        rows = got.filter(F.col("table_name") == name).orderBy("ordinal").collect()
        assert [r.column_name for r in rows] == [f.name for f in schema.fields]
        assert [r.ordinal for r in rows] == list(range(1, len(schema.fields) + 1))
    ns, tables, cols = cat.export_session_catalog(spark, [got.first().namespace])
    assert tables.count() == len(DATASET_TABLES)


def test_incremental_routes_equal_batch_routes(spark, data_root, scratch):
    edges = spark.read.parquet(f"{data_root}/sf0.001/edges.parquet")
    stored = edges.withColumn("_k", F.monotonically_increasing_id())
    bounds = sorted(r._k for r in stored.select("_k").collect())
    cuts = [bounds[len(bounds) * i // 4] for i in range(4)] + [bounds[-1] + 1]
    for lo, hi in zip(cuts, cuts[1:]):
        (stored.filter((F.col("_k") >= lo) & (F.col("_k") < hi)).drop("_k").coalesce(1)
         .write.mode("append").parquet(f"{scratch}/in"))
    job = IncrementalShortestPaths(spark, "J0", f"{scratch}/links", f"{scratch}/dist")
    stream = spark.readStream.schema(edges.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    q = job.start(stream, f"{scratch}/checkpoint")
    q.awaitTermination()
    last = max(p["batchId"] for p in q.recentProgress)
    got = {r.node: (r.cost, r.hops) for r in job.result(last).collect()}
    want = {r.node: (r.cost, r.hops) for r in g.shortest_paths(edges, "J0").collect() if r.cost is not None}
    assert got == want and len(got) > 1
