"""Streaming merge of person-name versions into a current-names table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvane.functions.names import is_valid_name
from corvane.operators.names import current_versions
from corvane.streaming.state import VersionedTable


class PeopleUpsert:
    """Keeps one row per person: the version with the latest updated_at,
    ties to the largest raw_name (null last).  Each batch is merged with the
    previous version of the table; the merge is a ``max``, so an older
    version arriving late never replaces a newer one and a retried batch
    gives the same table."""

    SCHEMA = "person_id bigint, updated_at timestamp, raw_name string, source string"

    def __init__(self, spark, table: str):
        self.table = VersionedTable(spark, table, self.SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("person_id", "updated_at", "raw_name", "source")
        merged = current_versions(self.table.before(batch_id).unionByName(rows))
        self.table.write(batch_id, merged)

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return (stream.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def result(self, last_batch: int) -> DataFrame:
        t = self.table.read_version(last_batch)
        return t.select("person_id", "updated_at", "raw_name",
                        is_valid_name(F.col("raw_name")).alias("is_valid"))
