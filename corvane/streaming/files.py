"""Exactly-once ingestion of rating files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from corvane.sources.rating_lines import parse_rating_lines, rejected_rating_lines


def ingest_rating_files(lines: DataFrame, target: str, quarantine: str, checkpoint: str,
                        available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse a stream of rating-line files into a typed ratings table.

    Two queries share the source: valid rows go to ``target`` and rejected
    non-blank lines to ``quarantine``.  Both use Spark's file sink, whose
    commit log makes a batch visible all at once and exactly once; the file
    source hands whole files to a batch, so a file is never half visible.
    Each query records its progress in its own checkpoint and resumes from
    it after a stop.
    """
    def run(df: DataFrame, path: str, name: str) -> StreamingQuery:
        w = (df.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    return (run(parse_rating_lines(lines), target, "ratings"),
            run(rejected_rating_lines(lines), quarantine, "quarantine"))
