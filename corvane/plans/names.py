"""Person-name jobs over the ``people`` and ``watchlist`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvane.operators import names as op
from corvane.persistent import job_table
from corvane.session import work_dir
from corvane.tables import read_table


def _people(spark, data_dir):
    return read_table(spark, data_dir, "people")


def validate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.validate_names(_people(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def parse_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.parse_names(_people(spark, data_dir))


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.canonical_names(_people(spark, data_dir))


def family_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.family_names(_people(spark, data_dir))


def given_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.given_names(_people(spark, data_dir))


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.display_names(_people(spark, data_dir))


def filter_by_name_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.filter_by_name_range(_people(spark, data_dir), ("Ka", "A"), ("Mo", "A"))


def sort_by_name_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.sort_by_name_topk(_people(spark, data_dir), k=100)


def group_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.group_by_name(_people(spark, data_dir))


def join_on_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.join_on_name(_people(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def compare_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.compare_names(_people(spark, data_dir))


def duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.duplicate_people(_people(spark, data_dir))


def family_name_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.family_name_frequency(_people(spark, data_dir), k=50)


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.similar_names(_people(spark, data_dir))


def watchlist_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.watchlist_screening(_people(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def watchlist_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.watchlist_reconciliation(_people(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def watchlist_name_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.watchlist_name_neighbours(_people(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def watchlist_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.watchlist_lookback(_people(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def name_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.name_quality_report(_people(spark, data_dir))


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.approx_distinct_names(_people(spark, data_dir))


def name_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.name_change_history(_people(spark, data_dir))


def write_bucketed_names(spark: SparkSession, people: DataFrame, table: str, location: str,
                         n_buckets: int = 64) -> DataFrame:
    """Distinct valid rows in a table bucketed and sorted by canonical name.

    Equal canonical names hash to the same bucket, so an equality lookup on
    ``canonical`` reads one bucket file per writer task instead of all.
    """
    rows = op.valid_names(people.dropDuplicates()).select("person_id", "updated_at", "canonical")
    (rows.write.bucketBy(n_buckets, "canonical").sortBy("canonical")
     .option("path", location).saveAsTable(table))
    return spark.table(table)


def bucket_by_name(spark: SparkSession, data_dir: str, table: str = "people_by_name") -> DataFrame:
    """Write the bucketed names as ``table``, which takes the place of what an
    earlier run registered under that name.  A table that owns its files isn't
    replaced."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is a table of another kind; choose another name")
        spark.sql(f"DROP TABLE {table}")  # the files of an external table stay
    return write_bucketed_names(spark, _people(spark, data_dir), table,
                                work_dir(spark, "bucket_by_name"), 64)


def write_clustered_names(spark: SparkSession, people: DataFrame, path: str,
                          n_files: int | None = None) -> DataFrame:
    """Distinct valid rows written in name order, one name range per file.

    Range partitioning samples the names to pick boundaries, so files cover
    disjoint ranges of (family, given) and each is sorted; Parquet keeps
    min and max statistics of both columns, which lets a range filter skip
    the files and row groups outside it.
    """
    n = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = op.valid_names(people.dropDuplicates()).select("person_id", "updated_at", "family", "given")
    (rows.repartitionByRange(n, "family", "given").sortWithinPartitions("family", "given")
     .write.parquet(path))
    return spark.read.parquet(path)


def cluster_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_clustered_names(spark, _people(spark, data_dir), work_dir(spark, "cluster_by_name"))


def merge_current_names(spark: SparkSession, current: DataFrame | None, batch: DataFrame,
                        out_path: str) -> DataFrame:
    """Merge a batch of name versions into the current-names table.

    The merge keeps, per person, the latest version by (updated_at,
    raw_name, source); re-running a batch or an older version arriving late
    changes nothing.  Each merge writes a new version and reads it back.
    """
    versions = batch.select("person_id", "updated_at", "raw_name", "source")
    if current is not None:
        versions = versions.unionByName(current.select("person_id", "updated_at", "raw_name", "source"))
    op.current_names(versions).write.parquet(out_path)
    return spark.read.parquet(out_path)


def people_current_names(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the registrations into the table of current names that earlier
    runs over the same data set have left."""
    table = job_table(spark, "people_current", data_dir, table_dir)
    return table.update(lambda current, path: merge_current_names(spark, current, _people(spark, data_dir), path))


def load_name_registry(spark: SparkSession, people: DataFrame, out_dir: str,
                       strict: bool = False) -> DataFrame:
    """Typed, canonical name table plus a quarantine of invalid rows.

    Strict mode fails on the first invalid name and quotes it."""
    op.name_registry(people, strict).write.parquet(f"{out_dir}/names")
    op.invalid_name_rows(people).write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/names")


def name_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_name_registry(spark, _people(spark, data_dir), work_dir(spark, "name_registry"))


_W = "[A-Z][A-Za-z''-]+"
_P = f"{_W}( {_W})*"
_VALID = f"regexp_full_match(raw_name, '{_P}, ?{_P}')"
_FAM = f"CASE WHEN {_VALID} THEN regexp_extract(raw_name, '^({_P}), ?({_P})$', 1) END"
_GIV = f"CASE WHEN {_VALID} THEN regexp_extract(raw_name, '^({_P}), ?({_P})$', 3) END"
_PARTS = f"(SELECT *, {_VALID} AS is_valid, {_FAM} AS family, {_GIV} AS given, {_FAM} || ',' || {_GIV} AS canonical FROM people)"
_CURRENT = f"""(SELECT *, {_VALID} AS is_valid, {_FAM} AS family, {_GIV} AS given,
    {_FAM} || ',' || {_GIV} AS canonical
  FROM (SELECT * FROM people QUALIFY row_number() OVER (PARTITION BY person_id
        ORDER BY updated_at DESC, raw_name DESC NULLS LAST, source DESC NULLS LAST) = 1))"""

VALIDATE_NAMES_SQL = f"""
SELECT raw_name, {_VALID} AS is_valid, count(*) FILTER (WHERE p) AS n_people,
       count(*) FILTER (WHERE NOT p) AS n_watchlist
FROM (SELECT raw_name, true AS p FROM people UNION ALL SELECT raw_name, false FROM watchlist)
WHERE raw_name IS NOT NULL GROUP BY raw_name
"""

PARSE_NAMES_SQL = f"SELECT DISTINCT raw_name, {_FAM} AS family, {_GIV} AS given FROM people WHERE raw_name IS NOT NULL"

CANONICAL_NAMES_SQL = f"SELECT DISTINCT raw_name, {_FAM} || ',' || {_GIV} AS canonical FROM people WHERE raw_name IS NOT NULL"

FAMILY_NAMES_SQL = f"SELECT person_id, updated_at, {_FAM} AS family FROM people"

GIVEN_NAMES_SQL = f"SELECT person_id, updated_at, {_GIV} AS given FROM people"

DISPLAY_NAMES_SQL = f"SELECT person_id, updated_at, split_part({_GIV}, ' ', 1) || ' ' || {_FAM} AS display FROM people"

FILTER_BY_NAME_RANGE_SQL = f"""
SELECT person_id, updated_at, family, given FROM {_PARTS}
WHERE is_valid AND (family > 'Ka' OR (family = 'Ka' AND given >= 'A'))
  AND (family < 'Mo' OR (family = 'Mo' AND given < 'A'))
"""

SORT_BY_NAME_TOPK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY family, given, person_id, updated_at) AS INTEGER) AS position,
       person_id, updated_at, family, given
FROM (SELECT DISTINCT * FROM {_PARTS} WHERE is_valid)
ORDER BY family, given, person_id, updated_at LIMIT 100
"""

GROUP_BY_NAME_SQL = f"""
SELECT family, given, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons,
       count(DISTINCT raw_name) AS n_spellings
FROM {_PARTS} WHERE is_valid GROUP BY family, given
"""

JOIN_ON_NAME_SQL = f"""
WITH w AS (SELECT entry_id, {_FAM} AS family,
                  {_GIV} AS given FROM watchlist WHERE {_VALID})
SELECT DISTINCT p.person_id, w.entry_id, p.family, p.given
FROM {_PARTS} p JOIN w ON p.family = w.family AND p.given = w.given WHERE p.is_valid
"""

COMPARE_NAMES_SQL = f"""
SELECT person_id, arg_min(canonical, (updated_at, family, given)) AS first_name,
       arg_max(canonical, (updated_at, family, given)) AS latest_name,
       CAST(CASE WHEN arg_min((family, given), (updated_at, family, given))
                      < arg_max((family, given), (updated_at, family, given)) THEN -1
                 WHEN arg_min((family, given), (updated_at, family, given))
                      > arg_max((family, given), (updated_at, family, given)) THEN 1
                 ELSE 0 END AS INTEGER) AS cmp
FROM {_PARTS} WHERE is_valid GROUP BY person_id
"""

DUPLICATE_PEOPLE_SQL = f"""
SELECT canonical, count(*) AS n_persons, list_sort(list(person_id)) AS person_ids
FROM {_CURRENT} WHERE is_valid GROUP BY canonical HAVING count(*) >= 2
"""

FAMILY_NAME_FREQUENCY_SQL = f"""
WITH c AS (SELECT family FROM {_CURRENT} WHERE is_valid),
g AS (SELECT family, count(*) AS n_persons FROM c GROUP BY family)
SELECT CAST(row_number() OVER (ORDER BY n_persons DESC, family) AS INTEGER) AS rank, family, n_persons,
       n_persons / (SELECT count(*) FROM c) AS share
FROM g ORDER BY n_persons DESC, family LIMIT 50
"""

SIMILAR_NAMES_SQL = f"""
WITH c AS (SELECT canonical, count(*) AS n FROM {_PARTS} WHERE is_valid GROUP BY canonical)
SELECT a.canonical AS name1, b.canonical AS name2, a.n AS n1, b.n AS n2
FROM c a JOIN c b ON a.canonical < b.canonical
  AND abs(length(a.canonical) - length(b.canonical)) <= 1
  AND levenshtein(a.canonical, b.canonical) = 1
"""

WATCHLIST_SCREENING_SQL = f"""
WITH w AS (SELECT entry_id, list_code, added_at, {_FAM} AS family,
                  {_GIV} AS given FROM watchlist WHERE {_VALID} AND removed_at IS NULL)
SELECT c.person_id, w.entry_id, w.list_code, c.canonical, w.added_at <= c.updated_at AS listed_before_update
FROM {_CURRENT} c JOIN w ON c.family = w.family AND c.given = w.given WHERE c.is_valid
"""

NAME_QUALITY_REPORT_SQL = f"""
SELECT source, count(*) AS n_rows, count(*) FILTER (WHERE raw_name IS NULL) AS n_null,
       count(*) FILTER (WHERE {_VALID}) AS n_valid,
       count(*) FILTER (WHERE raw_name IS NOT NULL AND NOT {_VALID}) AS n_invalid,
       count(*) FILTER (WHERE regexp_matches(raw_name, '[^\\x00-\\x7F]')) AS n_nonascii
FROM people GROUP BY source
"""

PEOPLE_CURRENT_NAMES_SQL = f"""
SELECT person_id, updated_at, source, raw_name, is_valid, canonical FROM {_CURRENT}
"""

NAME_CHANGE_HISTORY_SQL = f"""
WITH v AS (SELECT person_id, updated_at, canonical,
                  lag(canonical) OVER (PARTITION BY person_id ORDER BY updated_at, canonical) AS prev
           FROM {_PARTS} WHERE is_valid),
s AS (SELECT * FROM v WHERE prev IS NULL OR prev <> canonical)
SELECT person_id, canonical, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY person_id ORDER BY updated_at, canonical) AS valid_to,
       lead(updated_at) OVER (PARTITION BY person_id ORDER BY updated_at, canonical) IS NULL AS is_current
FROM s
"""

NAME_REGISTRY_LOAD_SQL = f"""
SELECT DISTINCT person_id, updated_at, source, raw_name, family, given, canonical
FROM {_PARTS} WHERE raw_name IS NULL OR is_valid
"""

BUCKET_BY_NAME_SQL = f"SELECT person_id, updated_at, canonical FROM (SELECT DISTINCT * FROM {_PARTS} WHERE is_valid)"

CLUSTER_BY_NAME_SQL = f"SELECT person_id, updated_at, family, given FROM (SELECT DISTINCT * FROM {_PARTS} WHERE is_valid)"

WATCHLIST_RECONCILIATION_SQL = f"""
WITH p AS (SELECT family, given, count(*) AS n FROM {_CURRENT} WHERE is_valid GROUP BY family, given),
w AS (SELECT {_FAM} AS family, {_GIV} AS given, count(*) AS n
      FROM watchlist WHERE removed_at IS NULL AND {_VALID} GROUP BY 1, 2)
SELECT family, given, coalesce(p.n, 0) AS n_persons, coalesce(w.n, 0) AS n_entries,
       CASE WHEN w.n IS NULL THEN 'people_only' WHEN p.n IS NULL THEN 'list_only' ELSE 'both' END AS status
FROM p FULL JOIN w USING (family, given)
"""

WATCHLIST_NAME_NEIGHBOURS_SQL = f"""
WITH w AS (SELECT entry_id, ({_FAM}, {_GIV}) AS name FROM watchlist WHERE removed_at IS NULL AND {_VALID}),
p AS (SELECT (family, given) AS name, count(DISTINCT person_id) AS n FROM {_PARTS} WHERE is_valid GROUP BY 1),
f AS (SELECT w.entry_id, w.name, max(p.name) FILTER (WHERE p.name < w.name) AS lo,
             min(p.name) FILTER (WHERE p.name > w.name) AS hi,
             coalesce(max(p.n) FILTER (WHERE p.name = w.name), 0) AS n_same
      FROM w LEFT JOIN p ON true GROUP BY 1, 2)
SELECT entry_id, name[1] || ',' || name[2] AS name, n_same, lo[1] || ',' || lo[2] AS previous_name,
       hi[1] || ',' || hi[2] AS next_name
FROM f
"""

WATCHLIST_LOOKBACK_SQL = f"""
WITH v AS (SELECT person_id, updated_at, max(canonical) AS canonical FROM {_PARTS} WHERE is_valid GROUP BY ALL),
c AS (SELECT * FROM v QUALIFY canonical IS DISTINCT FROM lag(canonical) OVER (PARTITION BY person_id ORDER BY updated_at)),
p AS (SELECT *, lead(updated_at) OVER (PARTITION BY person_id ORDER BY updated_at) AS carried_to FROM c),
w AS (SELECT DISTINCT entry_id, list_code, {_FAM} || ',' || {_GIV} AS canonical, added_at, removed_at
      FROM watchlist WHERE {_VALID})
SELECT person_id, entry_id, list_code, canonical, greatest(updated_at, added_at) AS hit_from,
       least(carried_to, removed_at) AS hit_to
FROM p JOIN w USING (canonical)
WHERE greatest(updated_at, added_at) < coalesce(least(carried_to, removed_at), 'infinity'::TIMESTAMPTZ)
"""
