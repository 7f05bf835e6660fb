"""Catalog report jobs over a data set folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from corvane.operators import catalog as cat
from corvane.operators import dependencies
from corvane.session import work_dir
from corvane.tables import DATASET_TABLES, read_table, read_tables, table_path


def _catalog(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "namespaces"), read_table(spark, data_dir, "catalog_tables"),
            read_table(spark, data_dir, "catalog_columns"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.table_row_counts(read_tables(spark, data_dir))


def dataset_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.dataset_catalog_report(read_tables(spark, data_dir))


def dataset_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.column_profile(cat.value_counts(read_tables(spark, data_dir)))


def functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimal column sets that determine another column, for every table."""
    return dependencies.functional_dependencies(read_tables(spark, data_dir))


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "foreign_key_candidates")
    cat.value_counts(read_tables(spark, data_dir)).write.parquet(path)
    return cat.foreign_key_candidates(spark.read.parquet(path))


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.column_inventory(*_catalog(spark, data_dir), namespace="public")


def table_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.table_signatures(*_catalog(spark, data_dir), namespace="public")


def namespace_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.namespace_schema_diff(*_catalog(spark, data_dir), a="public", b="staging")


def key_column_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.key_column_search(*_catalog(spark, data_dir))


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_rollup(*_catalog(spark, data_dir))


def catalog_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_orphans(*_catalog(spark, data_dir))


def live_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the data set's tables in a fresh database of the session
    catalog, export that catalog as the three metadata tables, and return
    its column inventory (every table, all columns).

    The tables are registered as external Parquet tables, so nothing is
    copied; the database lives below the shared work folder.
    """
    db = f"corvane_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{work_dir(spark, 'live_catalog')}'")
    for name in DATASET_TABLES:
        spark.catalog.createTable(f"{db}.{name}", path=table_path(data_dir, name), source="parquet")
    namespaces, tables, columns = cat.export_session_catalog(spark, [db])
    return (columns.join(tables, "table_id").join(namespaces, "namespace_id")
            .select("namespace", "table_name", "kind", "column_name", "ordinal", "type_name"))


_LIVE = "ordinal >= 1 AND NOT is_dropped"

COLUMN_INVENTORY_SQL = f"""
SELECT t.table_id, t.table_name, c.column_name, c.ordinal
FROM catalog_tables t JOIN catalog_columns c USING (table_id)
WHERE t.kind = 'r' AND {_LIVE}
  AND t.namespace_id IN (SELECT namespace_id FROM namespaces WHERE namespace = 'public')
"""

TABLE_SIGNATURES_SQL = f"""
SELECT t.table_id, t.table_name,
       t.table_name || '(' || string_agg(c.column_name, ', ' ORDER BY c.ordinal) || ')' AS signature
FROM catalog_tables t JOIN catalog_columns c USING (table_id)
WHERE t.kind = 'r' AND {_LIVE}
  AND t.namespace_id IN (SELECT namespace_id FROM namespaces WHERE namespace = 'public')
GROUP BY t.table_id, t.table_name
"""

NAMESPACE_SCHEMA_DIFF_SQL = f"""
WITH rel AS (
  SELECT t.table_id, t.table_name, n.namespace = 'public' AS in_a
  FROM catalog_tables t JOIN namespaces n USING (namespace_id)
  WHERE t.kind = 'r' AND n.namespace IN ('public', 'staging')),
sig AS (
  SELECT r.table_id, r.table_name, r.in_a,
         r.table_name || '(' || coalesce(string_agg(c.column_name, ', ' ORDER BY c.ordinal), '') || ')' AS signature
  FROM rel r LEFT JOIN (SELECT * FROM catalog_columns WHERE {_LIVE}) c USING (table_id)
  GROUP BY 1, 2, 3),
a AS (SELECT table_name, list_sort(list_distinct(list(signature))) AS s, count(*) AS n
      FROM sig WHERE in_a GROUP BY 1),
b AS (SELECT table_name, list_sort(list_distinct(list(signature))) AS s, count(*) AS n
      FROM sig WHERE NOT in_a GROUP BY 1)
SELECT coalesce(a.table_name, b.table_name) AS table_name, coalesce(a.n, 0) AS n_a,
       coalesce(b.n, 0) AS n_b, coalesce(a.n > 0 AND b.n > 0 AND a.s = b.s, false) AS same
FROM a FULL JOIN b USING (table_name)
"""

KEY_COLUMN_SEARCH_SQL = f"""
SELECT t.table_id, n.namespace, t.table_name, t.kind, c.column_name, c.ordinal
FROM catalog_columns c JOIN catalog_tables t USING (table_id)
LEFT JOIN namespaces n USING (namespace_id)
WHERE {_LIVE} AND (lower(c.column_name) = 'id' OR lower(c.column_name) LIKE '%\\_id' ESCAPE '\\')
"""

CATALOG_ROLLUP_SQL = f"""
WITH nc AS (SELECT table_id, count(*) AS c FROM catalog_columns WHERE {_LIVE} GROUP BY 1),
rel AS (SELECT n.namespace, t.kind, coalesce(nc.c, 0) AS c
        FROM catalog_tables t LEFT JOIN namespaces n USING (namespace_id) LEFT JOIN nc USING (table_id))
SELECT namespace, kind,
       CAST(CASE grouping(namespace, kind) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS n_relations, sum(c)::BIGINT AS n_columns
FROM rel GROUP BY ROLLUP (namespace, kind) HAVING count(*) > 0
"""

CATALOG_ORPHANS_SQL = """
SELECT 'column' AS problem, table_id, NULL::BIGINT AS namespace_id, column_name AS name, ordinal
FROM catalog_columns WHERE table_id NOT IN (SELECT table_id FROM catalog_tables)
UNION ALL
SELECT 'relation', table_id, namespace_id, table_name, NULL::INTEGER
FROM catalog_tables WHERE namespace_id NOT IN (SELECT namespace_id FROM namespaces)
"""

TABLE_ROW_COUNTS_SQL = """
WITH c AS (
  SELECT 'ratings' AS table_name, count(*) AS ntuples FROM ratings
  UNION ALL SELECT 'rating_lines', count(*) FROM rating_lines
  UNION ALL SELECT 'edge_lines', count(*) FROM edge_lines
  UNION ALL SELECT 'edges', count(*) FROM edges
  UNION ALL SELECT 'people', count(*) FROM people
  UNION ALL SELECT 'watchlist', count(*) FROM watchlist
  UNION ALL SELECT 'namespaces', count(*) FROM namespaces
  UNION ALL SELECT 'catalog_tables', count(*) FROM catalog_tables
  UNION ALL SELECT 'catalog_columns', count(*) FROM catalog_columns)
SELECT table_name, ntuples, CAST(row_number() OVER (ORDER BY table_name) AS INTEGER) AS position FROM c
"""

DATASET_CATALOG_REPORT_SQL = """
WITH cols AS (
  SELECT table_name, CAST(count(*) AS INTEGER) AS n_columns,
         table_name || '(' || string_agg(column_name, ', ' ORDER BY column_index) || ')' AS signature
  FROM duckdb_columns()
  WHERE table_name IN ('ratings', 'rating_lines', 'edge_lines', 'edges', 'people', 'watchlist',
                       'namespaces', 'catalog_tables', 'catalog_columns')
  GROUP BY table_name),
c AS (
  SELECT 'ratings' AS table_name, count(*) AS ntuples FROM ratings
  UNION ALL SELECT 'rating_lines', count(*) FROM rating_lines
  UNION ALL SELECT 'edge_lines', count(*) FROM edge_lines
  UNION ALL SELECT 'edges', count(*) FROM edges
  UNION ALL SELECT 'people', count(*) FROM people
  UNION ALL SELECT 'watchlist', count(*) FROM watchlist
  UNION ALL SELECT 'namespaces', count(*) FROM namespaces
  UNION ALL SELECT 'catalog_tables', count(*) FROM catalog_tables
  UNION ALL SELECT 'catalog_columns', count(*) FROM catalog_columns)
SELECT c.table_name, c.ntuples, cols.n_columns, cols.signature FROM c JOIN cols USING (table_name)
"""
