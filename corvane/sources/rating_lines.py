"""Raw rating lines: ``user::item::rating[::epoch_seconds]``.

A line splits on ``::``.  It is valid when it has at least three fields, the
user is non-empty, and the item and rating are ASCII digits that fit BIGINT
and INT.  Nothing is trimmed, so ``' 3'`` is a bad rating.  Fields after the
third are ignored, except that an all-digit fourth field is the epoch second
of the rating.  Empty lines are blank and are skipped without complaint.

The input is any DataFrame with ``file``, ``line_no`` and ``line`` columns,
for example a Parquet table of lines or ``spark.read.text`` with the file
name and position added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane.functions.numbers import digits_to_int, digits_to_long
from corvane.functions.times import epoch_seconds_to_timestamp

REASONS = ("blank", "short", "empty_user", "bad_item", "bad_rating", "valid")


def _fields(line: Column) -> Column:
    return F.split(line, "::", -1)


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and the first reason that applies."""
    parts = _fields(F.col("line"))
    df = lines.select(
        "file", "line_no", "line",
        F.size(parts).alias("n_fields"),
        F.get(parts, 0).alias("user_id"),
        F.get(parts, 1).alias("item_id"),
        digits_to_long(F.get(parts, 1)).alias("item_no"),
        digits_to_int(F.get(parts, 2)).alias("rating"),
        epoch_seconds_to_timestamp(digits_to_long(F.get(parts, 3))).alias("rated_at"))
    reason = (F.when(F.col("line") == "", "blank")
              .when(F.col("n_fields") < 3, "short")
              .when(F.col("user_id") == "", "empty_user")
              .when(F.col("item_no").isNull(), "bad_item")
              .when(F.col("rating").isNull(), "bad_rating")
              .otherwise("valid"))
    return df.withColumn("reason", reason)


def _keep_valid(strict: bool):
    """Filter condition keeping valid lines.  In strict mode a rejected
    non-blank line raises an error quoting it.  The check and the filter are
    one expression, so the optimizer cannot drop bad lines before the check
    runs."""
    valid = F.col("reason") == "valid"
    if not strict:
        return valid
    message = F.concat(F.lit("invalid rating line "), F.col("file"), F.lit(":"),
                       F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"),
                       F.lit("): "), F.col("line"))
    bad = ~F.col("reason").isin("valid", "blank")
    return F.when(bad, F.raise_error(message)).otherwise(valid)


def parse_rating_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed ratings, one row per valid line, repeated lines included."""
    return (classify_rating_lines(lines).filter(_keep_valid(strict))
            .select("file", "line_no", "user_id", "item_id", "item_no", "rating", "rated_at"))


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that do not parse, with their text and reason."""
    return (classify_rating_lines(lines)
            .filter(~F.col("reason").isin("valid", "blank"))
            .select("file", "line_no", F.col("line").alias("text"), "reason"))


def rating_file_quality(lines: DataFrame) -> DataFrame:
    """Per-file counts of blank, valid and rejected lines by reason.

    A repeated line is one equal in text to an earlier non-blank line of the
    same file: per (file, text) every copy after the first is a repeat, so
    the count is rows minus distinct texts and needs no ordering.
    """
    c = classify_rating_lines(lines)
    per_file = c.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REASONS],
        F.count_if((F.col("reason") == "valid") & (F.col("n_fields") == 3)).alias("n_three_field"))
    repeats = (c.filter(F.col("reason") != "blank")
               .groupBy("file", "line").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("file").agg(F.sum(F.col("n") - 1).alias("n_repeated")))
    return (per_file.join(repeats, "file", "left")
            .select("file", "n_lines", "n_blank", "n_valid", "n_short", "n_empty_user",
                    "n_bad_item", "n_bad_rating",
                    F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
                    "n_three_field"))

