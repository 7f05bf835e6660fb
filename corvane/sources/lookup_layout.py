"""A stored table whose files serve lookups by either of two columns.

Each column's values are cut into slices of about equal row counts.  Rows are
stored along a curve that interleaves the bits of both slice numbers, so every
file holds a narrow range of both columns, and Parquet's minima and maxima let
a filter on either column pass over most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20000
LEAST_FILES = 64


def _slice_number(column: str, ends: list) -> Column:
    """How many slices end at or below the value; 0 for null."""
    return sum((F.coalesce(F.col(column) >= F.lit(end), F.lit(False)).cast("int") for end in ends), F.lit(0))


def write_for_lookups(rows: DataFrame, first: str, second: str, path: str,
                      rows_per_file: int = 2_000_000, bits: int = 5) -> None:
    """Write ``rows`` to a new table at ``path`` for lookups by ``first`` or ``second``.

    Slice ends come from a sample of about ``SAMPLE_ROWS`` rows.  They only
    affect how evenly files fill, not what is stored.  Values so frequent that
    they fill several slices keep one, whose rows spread over many files.
    """
    n = rows.count()
    sample = rows.select(first, second).sample(min(1.0, SAMPLE_ROWS / max(n, 1)), seed=11).collect()
    curve = F.lit(0)
    for place, column in enumerate((second, first)):
        values = sorted(r[column] for r in sample if r[column] is not None)
        ends = sorted({values[len(values) * k >> bits] for k in range(1, 1 << bits)}) if values else []
        number = _slice_number(column, ends)
        for bit in range(bits):
            curve = curve + F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), 2 * bit + place)
    order = ["_curve", first, second]
    (rows.withColumn("_curve", curve).repartitionByRange(max(LEAST_FILES, n // rows_per_file), *order)
     .sortWithinPartitions(*order).drop("_curve").write.parquet(path))
