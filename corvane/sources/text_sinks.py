"""Writers of the ordered text reports, and readers that parse them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_corating_text(lists: DataFrame, path: str) -> None:
    """Lines ``(item1,item2)<TAB>[(user,r1,r2),...]`` ordered by the item
    numbers.  A global sort range-partitions the lines, so part files are
    in order and each is sorted."""
    from corvane.operators.corating import sort_item_pairs
    (sort_item_pairs(lists)
     .select(F.concat(F.lit("("), "item1", F.lit(","), "item2", F.lit(")\t"), "raters")
             .alias("value"))
     .write.text(path))


def read_corating_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines of ``write_corating_text``.  Only a line feed ends a line."""
    pattern = r"(?s)\A\(([^,]*),([^)]*)\)\t(.*)\z"
    t = spark.read.text(path, lineSep="\n")
    return t.select(F.regexp_extract("value", pattern, 1).alias("item1"),
                    F.regexp_extract("value", pattern, 2).alias("item2"),
                    F.regexp_extract("value", pattern, 3).alias("raters"))


def parse_raters(text: Column) -> Column:
    """The co-ratings in ``[(user,r1,r2),...]`` as an array of structs.  A user
    may hold commas and brackets, but ``),(`` always separates two entries."""
    entry = r"(?s)\A(.*),([0-9]+),([0-9]+)\z"
    entries = F.split(F.regexp_extract(text, r"(?s)\A\[\((.*)\)\]\z", 1), r"\),\(", -1)
    return F.transform(entries, lambda e: F.struct(
        F.regexp_extract(e, entry, 1).alias("user_id"),
        F.regexp_extract(e, entry, 2).try_cast("int").alias("rating1"),
        F.regexp_extract(e, entry, 3).try_cast("int").alias("rating2")))


def write_paths_text(report: DataFrame, path: str, single_file: bool = True) -> None:
    """Lines ``node,cost,A-B-C`` in position order; unreachable is ``node,-1,``.

    ``single_file`` writes one part file; the order of a sorted DataFrame
    survives ``coalesce(1)``.
    """
    lines = report.orderBy("position").select(
        F.concat_ws(",", "node", F.col("cost").cast("string"), "path").alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.text(path)


def read_paths_text(spark: SparkSession, path: str) -> DataFrame:
    t = spark.read.text(path)
    parts = F.split("value", ",", -1)
    return t.select(F.get(parts, 0).alias("node"), F.get(parts, 1).cast("bigint").alias("cost"),
                    F.get(parts, 2).alias("path"))
