"""Graph jobs over the ``edges`` link table and the ``edge_lines`` files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.operators import cycles, network
from corvane.operators import graph as g
from corvane.session import work_dir
from corvane.sources.edge_lines import classify_edge_lines, parse_edge_lines
from corvane.sources.text_sinks import write_paths_text
from corvane.tables import read_table

LINK_SOURCE = "J0"
HUBS = [f"J{i}" for i in range(16)]


@dataclass
class PathRun:
    quarantine: str
    report_text: str
    report: DataFrame
    n_blank: int
    n_rejected: int


def run_shortest_path_report(spark: SparkSession, lines: DataFrame, source: str, out_dir: str,
                             strict: bool = False) -> PathRun:
    """Whole job: parse graph lines, find cheapest routes from ``source``,
    and write ``node,cost,path`` lines in position order to one file.

    Rejected non-blank lines go to a quarantine table (strict mode fails on
    the first instead); a warning is issued for a negative cycle."""
    quarantine = f"{out_dir}/quarantine"
    (classify_edge_lines(lines).filter(F.col("reason") != "valid")
     .select("file", "line_no", F.col("line").alias("text"), "reason").write.parquet(quarantine))
    counts = {r["reason"]: r["n"] for r in spark.read.parquet(quarantine)
              .groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    edges = parse_edge_lines(lines, strict=strict)
    dist = g.shortest_paths(edges, source)
    report = g.path_report(dist, source)
    report.write.parquet(f"{out_dir}/report_table")
    report = spark.read.parquet(f"{out_dir}/report_table")
    write_paths_text(report, f"{out_dir}/report", single_file=True)
    n_blank = counts.get("blank", 0)
    return PathRun(quarantine, f"{out_dir}/report", report, n_blank, sum(counts.values()) - n_blank)


def shortest_path_report(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_shortest_path_report(spark, read_table(spark, data_dir, "edge_lines"), "N0",
                                   work_dir(spark, "shortest_path_report"))
    return run.report


def path_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent of every node reached from the link source on its chosen route."""
    return g.path_tree(g.shortest_paths(read_table(spark, data_dir, "edges"), LINK_SOURCE))


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.graph_nodes(read_table(spark, data_dir, "edges"))


def cheapest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.cheapest_links(read_table(spark, data_dir, "edges"))


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.shortest_paths(read_table(spark, data_dir, "edges"), LINK_SOURCE)


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.hop_distances(read_table(spark, data_dir, "edges"), LINK_SOURCE)


def multi_source_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.multi_source_shortest_paths(read_table(spark, data_dir, "edges"), HUBS)


def weakly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.weakly_connected_components(read_table(spark, data_dir, "edges"))


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.strongly_connected_components(read_table(spark, data_dir, "edges"))


def link_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.link_pagerank(read_table(spark, data_dir, "edges"))


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.link_triangles(read_table(spark, data_dir, "edges"))


def minimum_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.minimum_spanning_forest(read_table(spark, data_dir, "edges"))


def link_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.core_numbers(read_table(spark, data_dir, "edges"))


def critical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.critical_links(read_table(spark, data_dir, "edges"))


def negative_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw graph files for negative cycles before routes are computed."""
    return cycles.negative_cycle_report(parse_edge_lines(read_table(spark, data_dir, "edge_lines")))


def approx_neighbourhood_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.approx_neighbourhood_size(read_table(spark, data_dir, "edges"), hops=3)


CHEAPEST_LINKS_SQL = """
SELECT src, dst, min(weight) AS weight, count(*) AS n_rows, count(DISTINCT weight) AS n_weights,
       src = dst AS is_loop
FROM edges GROUP BY src, dst
"""

GRAPH_NODES_SQL = """
WITH o AS (SELECT src AS node, count(*) AS out_rows, count(DISTINCT dst) AS out_nodes FROM edges GROUP BY 1),
i AS (SELECT dst AS node, count(*) AS in_rows, count(DISTINCT src) AS in_nodes FROM edges GROUP BY 1)
SELECT node, coalesce(out_rows, 0) AS out_rows, coalesce(in_rows, 0) AS in_rows,
       coalesce(out_nodes, 0) AS out_nodes, coalesce(in_nodes, 0) AS in_nodes
FROM o FULL JOIN i USING (node)
"""

LINK_TRIANGLES_SQL = """
WITH u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
adj AS (SELECT a AS x, b AS y FROM u UNION ALL SELECT b, a FROM u),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
deg AS (SELECT x AS node, count(*) AS degree FROM adj GROUP BY x),
tri AS (SELECT u1.a, u1.b, u2.b AS c FROM u u1 JOIN u u2 ON u1.a = u2.a AND u1.b < u2.b
        JOIN u u3 ON u3.a = u1.b AND u3.b = u2.b),
per AS (SELECT node, count(*) AS triangles FROM
        (SELECT a AS node FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) GROUP BY node)
SELECT node, coalesce(degree, 0) AS degree, coalesce(triangles, 0) AS triangles
FROM nodes LEFT JOIN deg USING (node) LEFT JOIN per USING (node)
"""

HOP_DISTANCES_SQL = """
WITH RECURSIVE bfs(node, hops) USING KEY (node) AS (
  SELECT 'J0', 0 FROM (SELECT src AS n FROM edges UNION SELECT dst FROM edges) WHERE n = 'J0'
  UNION
  SELECT e.dst, min(b.hops) + 1 FROM bfs b JOIN edges e ON e.src = b.node
  LEFT JOIN recurring.bfs r ON r.node = e.dst
  WHERE r.node IS NULL GROUP BY e.dst)
SELECT b.node, CAST(b.hops AS INTEGER) AS hops,
       (SELECT count(DISTINCT e.src) FROM edges e JOIN bfs p ON p.node = e.src
        WHERE e.dst = b.node AND p.hops = b.hops - 1) AS n_parents
FROM bfs b
"""

WEAKLY_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE adj AS (
  SELECT src AS x, dst AS y FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
lab(node, label) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT a.y, min(l.label) FROM lab l JOIN adj a ON a.x = l.node
  JOIN recurring.lab cur ON cur.node = a.y
  GROUP BY a.y, cur.label HAVING min(l.label) < cur.label)
SELECT node, label AS component, count(*) OVER (PARTITION BY label) AS size FROM lab
"""

# Frontier Bellman-Ford: only rows that improved recurse; ties keep the held row.
_ROUTES = """
WITH RECURSIVE
e AS ({edges}),
nodes AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
d(source, node, best) USING KEY (source, node) AS (
  SELECT node, node, {{'c': 0::BIGINT, 'h': 0, 'p': [node]}} FROM nodes WHERE node IN ({sources})
  UNION
  SELECT d.source, e.dst,
         min({{'c': d.best.c + e.weight, 'h': d.best.h + 1, 'p': list_append(d.best.p, e.dst)}})
  FROM d JOIN e ON e.src = d.node
  LEFT JOIN recurring.d r ON r.source = d.source AND r.node = e.dst
  GROUP BY d.source, e.dst, r.best
  HAVING r.best IS NULL
      OR min({{'c': d.best.c + e.weight, 'h': d.best.h + 1, 'p': list_append(d.best.p, e.dst)}}) < r.best)
"""

SHORTEST_PATHS_SQL = _ROUTES.format(
    edges="SELECT src, dst, weight FROM edges WHERE weight IS NOT NULL", sources="'J0'") + """
SELECT n.node, d.best.c AS cost, CAST(d.best.h AS INTEGER) AS hops, d.best.p AS path
FROM nodes n LEFT JOIN d ON d.node = n.node
"""

MULTI_SOURCE_SHORTEST_PATHS_SQL = _ROUTES.format(
    edges="SELECT src, dst, weight FROM edges WHERE weight IS NOT NULL",
    sources=", ".join(f"'J{i}'" for i in range(16))) + """
SELECT source, node, best.c AS cost, CAST(best.h AS INTEGER) AS hops FROM d
"""

SHORTEST_PATH_REPORT_SQL = _ROUTES.format(
    edges="""SELECT f[1] AS src, f[2] AS dst, CAST(f[3] AS BIGINT) AS weight
             FROM (SELECT line, string_split(line, ',') AS f FROM edge_lines)
             WHERE line <> '' AND len(f) >= 3 AND f[1] <> '' AND f[2] <> ''
               AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL""",
    sources="'N0'") + """
SELECT n.node, coalesce(d.best.c, -1) AS cost, coalesce(array_to_string(d.best.p, '-'), '') AS path,
       row_number() OVER (ORDER BY d.best.c NULLS LAST, n.node) AS position
FROM nodes n LEFT JOIN d ON d.node = n.node WHERE n.node <> 'N0'
"""

PATH_TREE_SQL = _ROUTES.format(
    edges="SELECT src, dst, weight FROM edges WHERE weight IS NOT NULL", sources="'J0'") + """
SELECT node, CASE WHEN best.h > 0 THEN best.p[-2] END AS parent, best.c AS cost,
       CAST(best.h AS INTEGER) AS hops
FROM d
"""
