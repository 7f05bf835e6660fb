"""Jobs over the ``ratings`` event table and the raw line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvane.functions.numbers import item_number
from corvane.operators import ratings as rt
from corvane.persistent import job_table
from corvane.session import checkpointed, work_dir
from corvane.sources import edge_lines as el
from corvane.sources import rating_lines as rl
from corvane.sources.lookup_layout import write_for_lookups
from corvane.tables import read_table


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.item_rating_stats(read_table(spark, data_dir, "ratings"))


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.user_activity_stats(read_table(spark, data_dir, "ratings"))


def monthly_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.monthly_rating_histogram(read_table(spark, data_dir, "ratings"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.late_arrival_report(read_table(spark, data_dir, "ratings"))


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.redelivery_audit(read_table(spark, data_dir, "ratings"))


def item_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.item_spelling_map(read_table(spark, data_dir, "ratings"))


def item_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.item_rating_drift(read_table(spark, data_dir, "ratings"))


def item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.item_transitions(read_table(spark, data_dir, "ratings"))


def stratified_rating_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "ratings")
    return rt.stratified_sample(r, fraction=0.01, seed=17).select(
        "rating_id", "user_id", "item_id", "rating", "rated_at", "ingested_at")


def merge_current_ratings(spark: SparkSession, current: DataFrame | None, batch: DataFrame,
                          out_path: str) -> DataFrame:
    """Merge one batch of rating events into the current-ratings table.

    The new version is written to ``out_path`` and read back, which makes
    it durable and cuts the lineage.  Merging is a ``max`` by (rated_at,
    rating_id) per key, so re-running a batch or receiving an older row
    late changes nothing.
    """
    incoming = rt.current_rating_rows(batch)
    merged = incoming if current is None else rt.latest_per_key(
        current.unionByName(incoming), ["user_id", "item"], ["rated_at", "rating_id"],
        ["item_id", "rating"])
    merged.select("user_id", "item", "item_id", "rating", "rated_at", "rating_id") \
        .write.parquet(out_path)
    return spark.read.parquet(out_path)


def ratings_current_upsert(spark: SparkSession, data_dir: str, n_batches: int = 4,
                           table_dir: str | None = None) -> DataFrame:
    """Merge the ratings into the current table in ``n_batches`` slices of
    ingestion time, oldest first, as a scheduled loader would.  The table is
    the one that earlier runs over the same data set have left."""
    ratings = read_table(spark, data_dir, "ratings")
    first, last = ratings.agg(F.unix_micros(F.min("ingested_at")), F.unix_micros(F.max("ingested_at"))).first()
    if first is None:
        return rt.current_rating_rows(ratings)
    table = job_table(spark, "ratings_current", data_dir, table_dir)
    # Timestamp constants reach the scan as pushed filters, so a slice skips
    # the row groups of the others.
    edges = [F.timestamp_micros(F.lit(first + (last - first) * i // n_batches)) for i in range(1, n_batches)]
    t = F.col("ingested_at")
    for start, end in zip([None, *edges], [*edges, None]):
        own = ratings if start is None else ratings.filter(t >= start)
        own = own if end is None else own.filter(t < end)
        merged = table.update(lambda current, path, own=own: merge_current_ratings(spark, current, own, path))
    return merged


def write_rating_lookups(ratings: DataFrame, path: str) -> None:
    """Store every rating event once, for lookups by user or by item number."""
    events = ratings.dropDuplicates(["rating_id"]).select(
        "rating_id", "user_id", item_number(F.col("item_id")).alias("item"), "rating", "rated_at")
    write_for_lookups(checkpointed(events), "user_id", "item", path)


def ratings_lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{work_dir(spark, 'ratings_lookup_layout')}/ratings"
    write_rating_lookups(read_table(spark, data_dir, "ratings"), path)
    return spark.read.parquet(path)


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from raw lines; rejected lines go to a quarantine table."""
    lines = read_table(spark, data_dir, "rating_lines")
    rl.rejected_rating_lines(lines).write.parquet(f"{work_dir(spark, 'rating_lines')}/quarantine")
    return rl.parse_rating_lines(lines)


def rating_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.rating_file_quality(read_table(spark, data_dir, "rating_lines"))


def parse_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges from raw lines; rejected lines go to a quarantine table."""
    lines = read_table(spark, data_dir, "edge_lines")
    el.rejected_edge_lines(lines).write.parquet(f"{work_dir(spark, 'edge_lines')}/quarantine")
    return el.parse_edge_lines(lines)


def edge_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return el.edge_file_quality(read_table(spark, data_dir, "edge_lines"))


_ITEM = "CASE WHEN regexp_full_match(item_id, '[0-9]+') THEN TRY_CAST(item_id AS BIGINT) END"
_UNIQUE = f"(SELECT DISTINCT ON (rating_id) *, {_ITEM} AS item FROM ratings)"

ITEM_RATING_STATS_SQL = f"""
SELECT item, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       CAST(count(DISTINCT item_id) AS INTEGER) AS n_spellings
FROM {_UNIQUE} WHERE rating IS NOT NULL AND item IS NOT NULL GROUP BY item
"""

USER_ACTIVITY_STATS_SQL = f"""
SELECT user_id, count(*) AS n_events, count(rating) AS n_rated, count(DISTINCT item) AS n_items,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at, avg(rating) AS avg_rating
FROM {_UNIQUE} GROUP BY user_id
"""

MONTHLY_RATING_HISTOGRAM_SQL = f"""
SELECT month, rating, grouping(month, rating) > 0 AS is_total, count(*) AS n
FROM (SELECT CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month, rating
      FROM {_UNIQUE}) GROUP BY ROLLUP (month, rating)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3600) AS n_late,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share, max(delay) AS max_delay_s
FROM (SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day,
             (epoch_us(ingested_at) - epoch_us(rated_at)) / 1e6 AS delay FROM {_UNIQUE})
GROUP BY day
"""

REDELIVERY_AUDIT_SQL = """
SELECT rating_id, count(*) AS n_copies,
       count(DISTINCT (user_id, item_id, rating, rated_at, ingested_at)) AS n_variants,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM ratings GROUP BY rating_id HAVING count(*) > 1
"""

ITEM_SPELLING_MAP_SQL = f"""
SELECT item_id, {_ITEM} AS item,
       CASE WHEN {_ITEM} IS NULL THEN NULL
            WHEN length(CAST({_ITEM} AS VARCHAR)) >= 7 THEN CAST({_ITEM} AS VARCHAR)
            ELSE lpad(CAST({_ITEM} AS VARCHAR), 7, '0') END AS canonical,
       count(*) AS n_rows
FROM ratings GROUP BY item_id
"""

RATINGS_CURRENT_UPSERT_SQL = f"""
SELECT user_id, item, arg_max(item_id, (rated_at, rating_id)) AS item_id,
       arg_max(rating, (rated_at, rating_id)) AS rating, max(rated_at) AS rated_at,
       arg_max(rating_id, (rated_at, rating_id)) AS rating_id
FROM (SELECT *, {_ITEM} AS item FROM ratings WHERE rating IS NOT NULL)
WHERE item IS NOT NULL GROUP BY user_id, item
"""

_RATING_FIELDS = """
  SELECT file, line_no, line, string_split(line, '::') AS f FROM rating_lines"""

PARSE_RATING_LINES_SQL = f"""
SELECT file, line_no, f[1] AS user_id, f[2] AS item_id, CAST(f[2] AS BIGINT) AS item_no,
       CAST(f[3] AS INTEGER) AS rating,
       CASE WHEN len(f) >= 4 AND regexp_full_match(f[4], '[0-9]+')
            THEN make_timestamp(TRY_CAST(f[4] AS BIGINT) * 1000000) END AS rated_at
FROM ({_RATING_FIELDS})
WHERE line <> '' AND len(f) >= 3 AND f[1] <> ''
  AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

RATING_FILE_QUALITY_SQL = f"""
WITH c AS (
  SELECT file, line, len(f) AS nf,
    CASE WHEN line = '' THEN 'blank' WHEN len(f) < 3 THEN 'short' WHEN f[1] = '' THEN 'empty_user'
         WHEN NOT regexp_full_match(f[2], '[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'bad_item'
         WHEN NOT regexp_full_match(f[3], '[0-9]+') OR TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'bad_rating'
         ELSE 'valid' END AS reason
  FROM ({_RATING_FIELDS})),
rep AS (SELECT file, sum(n - 1) AS n_repeated
        FROM (SELECT file, line, count(*) AS n FROM c WHERE reason <> 'blank' GROUP BY 1, 2) GROUP BY 1)
SELECT file, count(*) AS n_lines,
  count(*) FILTER (WHERE reason = 'blank') AS n_blank, count(*) FILTER (WHERE reason = 'valid') AS n_valid,
  count(*) FILTER (WHERE reason = 'short') AS n_short,
  count(*) FILTER (WHERE reason = 'empty_user') AS n_empty_user,
  count(*) FILTER (WHERE reason = 'bad_item') AS n_bad_item,
  count(*) FILTER (WHERE reason = 'bad_rating') AS n_bad_rating,
  CAST(coalesce(any_value(rep.n_repeated), 0) AS BIGINT) AS n_repeated,
  count(*) FILTER (WHERE reason = 'valid' AND nf = 3) AS n_three_field
FROM c LEFT JOIN rep USING (file) GROUP BY file
"""

_EDGE_FIELDS = """
  SELECT file, line_no, line, string_split(line, ',') AS f,
         CASE WHEN regexp_full_match(string_split(line, ',')[3], '-?[0-9]+')
              THEN TRY_CAST(string_split(line, ',')[3] AS BIGINT) END AS w
  FROM edge_lines"""

PARSE_EDGE_LINES_SQL = f"""
SELECT file, line_no, f[1] AS src, f[2] AS dst, w AS weight FROM ({_EDGE_FIELDS})
WHERE line <> '' AND len(f) >= 3 AND f[1] <> '' AND f[2] <> '' AND w IS NOT NULL
"""

EDGE_FILE_QUALITY_SQL = f"""
WITH c AS (
  SELECT file, f[1] AS src, f[2] AS dst, w,
    CASE WHEN line = '' THEN 'blank' WHEN len(f) < 3 THEN 'short'
         WHEN f[1] = '' OR f[2] = '' THEN 'empty_node' WHEN w IS NULL THEN 'bad_weight'
         ELSE 'valid' END AS reason
  FROM ({_EDGE_FIELDS}))
SELECT file, count(*) AS n_lines,
  count(*) FILTER (WHERE reason = 'blank') AS n_blank, count(*) FILTER (WHERE reason = 'valid') AS n_valid,
  count(*) FILTER (WHERE reason = 'short') AS n_short,
  count(*) FILTER (WHERE reason = 'empty_node') AS n_empty_node,
  count(*) FILTER (WHERE reason = 'bad_weight') AS n_bad_weight,
  count(*) FILTER (WHERE reason = 'valid' AND src = dst) AS n_self_loops,
  count(*) FILTER (WHERE reason = 'valid' AND w < 0) AS n_negative
FROM c GROUP BY file
"""

ITEM_RATING_DRIFT_SQL = f"""
WITH m AS (
  SELECT item, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month,
         count(*) AS n_ratings, avg(rating) AS avg_rating
  FROM {_UNIQUE} WHERE rating IS NOT NULL AND item IS NOT NULL GROUP BY 1, 2)
SELECT item, month, n_ratings, avg_rating,
       lag(avg_rating) OVER (PARTITION BY item ORDER BY month) AS prev_avg_rating,
       avg_rating - lag(avg_rating) OVER (PARTITION BY item ORDER BY month) AS change
FROM m
"""

ITEM_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (rating_id) rating_id, user_id, rated_at, TRY_CAST(item_id AS BIGINT) AS item
           FROM ratings WHERE rating IS NOT NULL),
s AS (SELECT user_id, item AS to_item,
             lag(item) OVER (PARTITION BY user_id ORDER BY rated_at, rating_id) AS from_item FROM r),
g AS (SELECT from_item, to_item, count(*) AS n_steps, count(DISTINCT user_id) AS n_users
      FROM s WHERE from_item <> to_item GROUP BY from_item, to_item)
SELECT from_item, to_item, n_steps, n_users, n_steps / sum(n_steps) OVER (PARTITION BY from_item) AS share
FROM g
"""

RATINGS_LOOKUP_LAYOUT_SQL = """
SELECT DISTINCT rating_id, user_id, CAST(item_id AS BIGINT) AS item, rating, rated_at FROM ratings
"""
