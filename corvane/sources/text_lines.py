"""Raw text files as ``file, line_no, line`` rows.

Large files are split across tasks.  Within a split, rows keep their order
and ``monotonically_increasing_id`` increases along them, so a line's number
is the number of lines in the file's earlier splits plus its index in its
own split.  The per-split line counts form a small table (one row per
split), which turns ids into exact 1-based line numbers without moving any
file into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file`` is the whole path, so files of one name in several folders keep
    apart."""
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_id"))
    splits = raw.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_start", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (raw.join(offsets, ["_path", "_start"])
            .select(F.col("_path").alias("file"), (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
                    "line"))


def read_ratings(spark: SparkSession, paths: str | list[str], on_error: str = "fail") -> DataFrame:
    """Typed ratings from ``user::item::rating[::epoch]`` text files.

    Blank lines are skipped.  A line that does not parse stops the job and is
    quoted; ``on_error='drop'`` leaves such lines out (see
    ``rejected_rating_lines`` to keep them)."""
    from corvane.sources.rating_lines import parse_rating_lines
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    return parse_rating_lines(read_text_lines(spark, paths), strict=on_error == "fail")


def read_edges(spark: SparkSession, paths: str | list[str], on_error: str = "fail") -> DataFrame:
    """Typed weighted edges from ``src,dst,weight`` text files (no header,
    quoting or trimming); ``on_error`` as in ``read_ratings``."""
    from corvane.sources.edge_lines import parse_edge_lines
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    return parse_edge_lines(read_text_lines(spark, paths), strict=on_error == "fail")
