"""Approximate and sampled answers over the ``ratings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvane.operators import sketches as sk
from corvane.tables import read_table


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.approx_distinct_raters(read_table(spark, data_dir, "ratings"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.approx_rating_quantiles(read_table(spark, data_dir, "ratings"))


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.heavy_hitter_items(read_table(spark, data_dir, "ratings"), k=20)


def similar_items_by_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.similar_items_by_raters(read_table(spark, data_dir, "ratings"))


# The counts are exact, so SQL states the result: the most rated items, at
# least N / 200 rows each, at most twenty.
HEAVY_HITTER_ITEMS_SQL = """
WITH c AS (
  SELECT TRY_CAST(item_id AS BIGINT) AS item, count(*) AS approx_count FROM ratings
  WHERE regexp_full_match(item_id, '[0-9]+') AND TRY_CAST(item_id AS BIGINT) IS NOT NULL GROUP BY 1)
SELECT item, approx_count, CAST(row_number() OVER (ORDER BY approx_count DESC, item) AS INTEGER) AS rank
FROM c WHERE approx_count >= (SELECT count(*) FROM ratings) / 200.0
ORDER BY approx_count DESC, item LIMIT 20
"""
