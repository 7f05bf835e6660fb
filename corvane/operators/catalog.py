"""Catalog reports: row counts and column signatures.

Two inputs are supported: a mapping of table names to DataFrames (counted
and described directly), and an exported database catalog held as three
metadata tables (namespaces, relations and columns), which may be large and
is processed with joins and aggregates like any other data.

Live user columns are those with ordinal >= 1 that are not dropped; system
columns carry ordinals below 1.  Relation kind 'r' is an ordinary table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row count of every table, empty ones included, in name order.

    One plan: a count per table, unioned, so the counts run in parallel.
    Positions are ranks of the names as binary text, known before any data
    is read.
    """
    order = {name: i + 1 for i, name in enumerate(sorted(tables, key=lambda n: n.encode()))}
    parts = [df.agg(F.count(F.lit(1)).alias("ntuples"))
             .select(F.lit(name).alias("table_name"), "ntuples",
                     F.lit(order[name]).cast("int").alias("position"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def schema_signature(name: str, schema: T.StructType) -> str:
    """``name(col1, col2, ...)`` from the top-level columns in stored order."""
    return f"{name}({', '.join(f.name for f in schema.fields)})"


def dataset_catalog_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and column signature of every table."""
    parts = [df.agg(F.count(F.lit(1)).alias("ntuples"))
             .select(F.lit(name).alias("table_name"), "ntuples",
                     F.lit(len(df.schema.fields)).cast("int").alias("n_columns"),
                     F.lit(schema_signature(name, df.schema)).alias("signature"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def live_columns(columns: DataFrame) -> DataFrame:
    return columns.filter((F.col("ordinal") >= 1) & ~F.col("is_dropped"))


def _relations_in(namespaces: DataFrame, tables: DataFrame, namespace: str,
                  kind: str = "r") -> DataFrame:
    ns = namespaces.filter(F.col("namespace") == F.lit(namespace)).select("namespace_id")
    return tables.filter(F.col("kind") == kind).join(ns, "namespace_id", "left_semi")


def column_inventory(namespaces: DataFrame, tables: DataFrame, columns: DataFrame,
                     namespace: str = "public") -> DataFrame:
    """Live user columns of the ordinary tables of one namespace."""
    rel = _relations_in(namespaces, tables, namespace).select("table_id", "table_name")
    return rel.join(live_columns(columns), "table_id").select(
        "table_id", "table_name", "column_name", "ordinal")


def _signature(name_col: str, cols_col: str) -> F.Column:
    names = F.transform(F.sort_array(F.col(cols_col)), lambda x: x["column_name"])
    return F.concat(F.col(name_col), F.lit("("), F.array_join(names, ", "), F.lit(")"))


def table_signatures(namespaces: DataFrame, tables: DataFrame, columns: DataFrame,
                     namespace: str = "public") -> DataFrame:
    """``table(col1, col2, ...)`` per ordinary table with live columns."""
    inv = column_inventory(namespaces, tables, columns, namespace)
    g = inv.groupBy("table_id", "table_name").agg(
        F.collect_list(F.struct("ordinal", "column_name")).alias("_cols"))
    return g.select("table_id", "table_name", _signature("table_name", "_cols").alias("signature"))


def namespace_schema_diff(namespaces: DataFrame, tables: DataFrame, columns: DataFrame,
                          a: str = "public", b: str = "staging") -> DataFrame:
    """Compare the ordinary tables of two namespaces by name and signature.

    Set equality of signatures is decided with two aggregates: per
    (table_name, signature) how many relations of each side carry it, then
    per table_name whether any signature is present on one side only.
    """
    ns = (namespaces.filter(F.col("namespace").isin(a, b))
          .select("namespace_id", (F.col("namespace") == F.lit(a)).alias("_in_a")))
    rel = tables.filter(F.col("kind") == "r").join(ns, "namespace_id") \
        .select("table_id", "table_name", "_in_a")
    live = live_columns(columns).select("table_id", F.struct("ordinal", "column_name").alias("c"))
    sig = (rel.join(live, "table_id", "left")
           .groupBy("table_id", "table_name", "_in_a")
           .agg(F.collect_list("c").alias("_cols"))
           .select("table_name", "_in_a", _signature("table_name", "_cols").alias("signature")))
    per_sig = sig.groupBy("table_name", "signature").agg(
        F.count_if(F.col("_in_a")).alias("na"), F.count_if(~F.col("_in_a")).alias("nb"))
    per_name = per_sig.groupBy("table_name").agg(
        F.sum("na").alias("n_a"), F.sum("nb").alias("n_b"),
        F.count_if((F.col("na") > 0) != (F.col("nb") > 0)).alias("_one_sided"))
    return per_name.select(
        "table_name", F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"),
        ((F.col("n_a") > 0) & (F.col("n_b") > 0) & (F.col("_one_sided") == 0)).alias("same"))


def _ascii_lower(c: F.Column) -> F.Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key_column_search(namespaces: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Live columns named ``id`` or ``*_id`` (ASCII case folded), any namespace."""
    low = _ascii_lower(F.col("column_name"))
    keys = live_columns(columns).filter((low == "id") | low.endswith("_id"))
    rel = tables.join(namespaces, "namespace_id", "left")
    return keys.join(rel, "table_id").select(
        "table_id", "namespace", "table_name", "kind", "column_name", "ordinal")


def catalog_rollup(namespaces: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Relation and live-column counts by (namespace, kind), per namespace
    and in total; ``grouping_id`` tells the levels apart even where the
    namespace itself is null (relations of unknown namespaces)."""
    ncols = live_columns(columns).groupBy("table_id").agg(F.count(F.lit(1)).alias("_c"))
    rel = (tables.join(namespaces, "namespace_id", "left").join(ncols, "table_id", "left")
           .select("namespace", "kind", F.coalesce("_c", F.lit(0)).alias("_c")))
    r = rel.rollup("namespace", "kind").agg(
        F.count(F.lit(1)).alias("n_relations"), F.sum("_c").cast("bigint").alias("n_columns"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return r.select("namespace", "kind", level.cast("int").alias("level"),
                    "n_relations", "n_columns")


def catalog_orphans(namespaces: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns of unknown relations and relations in unknown namespaces."""
    cols = columns.join(tables, "table_id", "left_anti").select(
        F.lit("column").alias("problem"), "table_id",
        F.lit(None).cast("bigint").alias("namespace_id"),
        F.col("column_name").alias("name"), "ordinal")
    rels = tables.join(namespaces, "namespace_id", "left_anti").select(
        F.lit("relation").alias("problem"), "table_id", "namespace_id",
        F.col("table_name").alias("name"), F.lit(None).cast("int").alias("ordinal"))
    return cols.unionByName(rels)


def export_session_catalog(spark: SparkSession, databases: list[str] | None = None
                           ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The session catalog as namespaces, catalog_tables and catalog_columns.

    Spark keeps no information schema, so this lists the catalog through
    ``spark.catalog``: metadata only, proportional to the number of tables,
    never to their data.  Views are kind 'v', tables 'r'; ids are positions
    in the listing.
    """
    dbs = databases or [d.name for d in spark.catalog.listDatabases()]
    ns_rows, tab_rows, col_rows = [], [], []
    for ns_id, db in enumerate(dbs, start=1):
        ns_rows.append((ns_id, db))
        for t in spark.catalog.listTables(db):
            if t.isTemporary:
                continue
            table_id = len(tab_rows) + 1
            kind = "v" if t.tableType == "VIEW" else "r"
            tab_rows.append((table_id, ns_id, t.name, kind))
            for pos, c in enumerate(spark.catalog.listColumns(f"{db}.{t.name}"), start=1):
                col_rows.append((table_id, c.name, pos, c.dataType, False))
    namespaces = spark.createDataFrame(ns_rows, "namespace_id bigint, namespace string")
    tables = spark.createDataFrame(
        tab_rows, "table_id bigint, namespace_id bigint, table_name string, kind string")
    columns = spark.createDataFrame(
        col_rows, "table_id bigint, column_name string, ordinal int, type_name string, is_dropped boolean")
    return namespaces, tables, columns


def _exact_text(name: str, kind: T.DataType):
    """Text that two values of one type share only if they are equal."""
    column = F.col(f"`{name}`")
    if isinstance(kind, T.TimestampType):
        column = F.unix_micros(column)
    return F.base64(column) if isinstance(kind, T.BinaryType) else column.cast("string")


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, ordinal, type_name, value, n): how many rows
    of each column hold each value, null included.

    Each table is read once, and equal values are counted before they are
    shuffled.  A null with count 0 stands for every column, so those of empty
    tables are there too.  Meant for columns of plain, not nested, types.
    """
    parts = []
    for name, df in tables.items():
        cells = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), _exact_text(f.name, f.dataType).alias("value"))
                          for i, f in enumerate(df.schema.fields)])
        counts = (df.select(F.inline(cells)).groupBy("ordinal", "value").agg(F.count(F.lit(1)).alias("n")))
        columns = df.sparkSession.createDataFrame(
            [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
            "ordinal int, column_name string, type_name string")
        every = columns.select("ordinal", F.lit(None).cast("string").alias("value"),
                               F.lit(0).cast("bigint").alias("n"))
        parts.append(counts.unionByName(every).join(F.broadcast(columns), "ordinal").select(
            F.lit(name).alias("table_name"), "column_name", "ordinal", "type_name", "value", "n"))
    return reduce(DataFrame.unionByName, parts)


def column_profile(counts: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values and the most frequent value's rows of every
    column of ``value_counts``, and whether it holds every value once."""
    known = F.col("value").isNotNull()
    zero = F.lit(0).cast("bigint")
    g = counts.groupBy("table_name", "column_name", "ordinal").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(~known, F.col("n"))), zero).alias("n_null"),
        F.count("value").alias("n_distinct"), F.coalesce(F.max(F.when(known, F.col("n"))), zero).alias("n_top"))
    return g.withColumn("is_key", (F.col("n_null") == 0) & (F.col("n_distinct") == F.col("n_rows")))


def foreign_key_candidates(counts: DataFrame) -> DataFrame:
    """Columns whose values occur in a key column of the same type, with the
    rows that would break the reference.

    ``counts`` comes from ``value_counts`` and is used several times: store it
    first.  A value meets each key column at most once, so the join makes no
    more rows than values times key columns.
    """
    profile = column_profile(counts)
    keys = profile.filter(F.col("is_key") & (F.col("n_rows") > 0)).select("table_name", "column_name")
    values = counts.filter(F.col("value").isNotNull())
    parents = values.join(F.broadcast(keys), ["table_name", "column_name"]).select(
        F.col("table_name").alias("parent_table"), F.col("column_name").alias("parent_column"), "type_name", "value")
    found = (values.join(parents, ["type_name", "value"])
             .filter((F.col("table_name") != F.col("parent_table")) | (F.col("column_name") != F.col("parent_column")))
             .groupBy("table_name", "column_name", "parent_table", "parent_column")
             .agg(F.count(F.lit(1)).alias("n_matched"), F.sum("n").alias("_rows")))
    return found.join(F.broadcast(profile), ["table_name", "column_name"]).select(
        F.col("table_name").alias("child_table"), F.col("column_name").alias("child_column"),
        "parent_table", "parent_column", F.col("n_distinct").alias("n_values"), "n_matched",
        (F.col("n_rows") - F.col("n_null") - F.col("_rows")).alias("n_orphan_rows"))
