"""Raw graph lines: ``src,dst,weight``.

A line splits on ``,``.  It is valid when it has at least three fields, both
node names are non-empty, and the weight is ASCII digits with an optional
leading ``-`` that fits BIGINT.  Nothing is trimmed, so ``' N5'`` is a node
name and ``' 3'`` an invalid weight; a header line is invalid; extra fields
are ignored; case is kept.  Empty lines are blank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.functions.numbers import signed_digits_to_long

REASONS = ("blank", "short", "empty_node", "bad_weight", "valid")


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), ",", -1)
    df = lines.select(
        "file", "line_no", "line",
        F.size(parts).alias("n_fields"),
        F.get(parts, 0).alias("src"),
        F.get(parts, 1).alias("dst"),
        signed_digits_to_long(F.get(parts, 2)).alias("weight"))
    reason = (F.when(F.col("line") == "", "blank")
              .when(F.col("n_fields") < 3, "short")
              .when((F.col("src") == "") | (F.col("dst") == ""), "empty_node")
              .when(F.col("weight").isNull(), "bad_weight")
              .otherwise("valid"))
    return df.withColumn("reason", reason)


def parse_edge_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed directed edges, one per valid line, repeated lines included.

    In strict mode the first rejected non-blank line raises an error; the
    check and the filter are one expression, so no bad line is dropped
    before it is checked."""
    keep = F.col("reason") == "valid"
    if strict:
        message = F.concat(F.lit("invalid edge line "), F.col("file"), F.lit(":"),
                           F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"),
                           F.lit("): "), F.col("line"))
        keep = F.when(~F.col("reason").isin("valid", "blank"), F.raise_error(message)).otherwise(keep)
    return classify_edge_lines(lines).filter(keep).select("file", "line_no", "src", "dst", "weight")


def rejected_edge_lines(lines: DataFrame) -> DataFrame:
    return (classify_edge_lines(lines)
            .filter(~F.col("reason").isin("valid", "blank"))
            .select("file", "line_no", F.col("line").alias("text"), "reason"))


def edge_file_quality(lines: DataFrame) -> DataFrame:
    """Per-file counts of blank, valid and rejected lines, loops and negatives."""
    c = classify_edge_lines(lines)
    valid = F.col("reason") == "valid"
    return c.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REASONS],
        F.count_if(valid & (F.col("src") == F.col("dst"))).alias("n_self_loops"),
        F.count_if(valid & (F.col("weight") < 0)).alias("n_negative"),
    ).select("file", "n_lines", "n_blank", "n_valid", "n_short", "n_empty_node",
             "n_bad_weight", "n_self_loops", "n_negative")
