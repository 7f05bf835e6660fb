"""Positions in a total order without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvane.session import checkpointed


def ordered_positions(df: DataFrame, order: list) -> DataFrame:
    """Adds a 1-based ``position`` in the given total order, without moving
    all rows into one task.

    The rows are range-sorted and numbered with increasing ids within each
    partition; a small table of per-partition counts (one row per
    partition) turns those into consecutive positions.
    """
    s = checkpointed(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_id"), 33)
    sizes = s.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"),
                                            F.min("_id").alias("_first"))
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", "_first",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    return (s.join(F.broadcast(offsets), part == F.col("_p"))
            .withColumn("position", F.col("_before") + F.col("_id") - F.col("_first") + 1)
            .drop("_id", "_p", "_first", "_before"))


def with_neighbours(df: DataFrame, order: list, value: Column) -> DataFrame:
    """Adds ``before`` and ``after``: the nearest non-null ``value`` among the
    rows before and behind each row in the given total order.

    The rows are range-sorted, so even a key with a large share of them spans
    many tasks.  Values are looked up inside runs of at most 131072 rows, which
    bounds a task's memory; a table of one row per run brings in what lies
    beyond its ends.
    """
    s = checkpointed(df.withColumn("_value", value).orderBy(*order)
                     .withColumn("_id", F.monotonically_increasing_id())
                     .withColumn("_p", F.shiftright("_id", 17)))
    held = F.when(F.col("_value").isNotNull(), F.struct("_id", "_value"))
    ends = s.groupBy("_p").agg(F.min(held)["_value"].alias("_first"), F.max(held)["_value"].alias("_last"))

    def nearest(column: str, window) -> Column:
        # Frames that grow from the start are computed in one pass.
        return F.last(column, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    beyond = ends.select("_p", nearest("_last", Window.orderBy("_p")).alias("_below"),
                         nearest("_first", Window.orderBy(F.desc("_p"))).alias("_above"))
    inside = Window.partitionBy("_p")
    return (s.join(F.broadcast(beyond), "_p")
            .withColumn("before", F.coalesce(nearest("_value", inside.orderBy("_id")), "_below"))
            .withColumn("after", F.coalesce(nearest("_value", inside.orderBy(F.desc("_id"))), "_above"))
            .drop("_p", "_id", "_value", "_below", "_above"))
