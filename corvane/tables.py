"""Reading the tables of a data set folder.

A data set folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reads go through ``spark.read.parquet`` so that column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the data set that the jobs read, in the order they are listed.
DATASET_TABLES = ("ratings", "rating_lines", "edge_lines", "edges", "people",
                  "watchlist", "namespaces", "catalog_tables", "catalog_columns")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str,
                names: tuple[str, ...] = DATASET_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
