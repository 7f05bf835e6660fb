"""Single-source route costs kept current while links stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvane.operators.graph import _relax, cheapest_paths
from corvane.session import checkpointed
from corvane.streaming.state import VersionedTable


class IncrementalShortestPaths:
    """Least cost and fewest hops from ``source`` over the links seen so far.

    Links are only ever added.  Each batch appends its links to the link
    table and relaxes from the reached endpoints of the new links, starting
    from the previous distances; only rows that improve travel further.
    Distances are written as a new version per batch.
    """

    DIST = "node string, cost bigint, hops int"

    def __init__(self, spark, source: str, links: str, dist: str):
        self.spark, self.source, self.links = spark, source, links
        self.dist = VersionedTable(spark, dist, self.DIST)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("weight").isNotNull()).select("src", "dst", "weight")
        new.write.mode("overwrite").parquet(f"{self.links}/batch={batch_id:09d}")
        links = (self.spark.read.parquet(self.links).filter(F.col("batch") <= batch_id)
                 .select("src", "dst", "weight"))
        dist = self.dist.before(batch_id)
        if dist.isEmpty():
            # The source enters once it is an endpoint of some link.
            dist = (links.filter((F.col("src") == self.source) | (F.col("dst") == self.source))
                    .select(F.lit(self.source).alias("node"),
                            F.lit(0).cast("bigint").alias("cost"), F.lit(0).alias("hops")).distinct())
        # Every reached node that starts a new link can improve its targets.
        starts = dist.join(new.select(F.col("src").alias("node")).distinct(), "node", "left_semi")
        relaxed = self._relax_from(dist, starts, links)
        self.dist.write(batch_id, relaxed)

    def _relax_from(self, dist: DataFrame, starts: DataFrame, links: DataFrame) -> DataFrame:
        n_nodes = (links.select(F.col("src").alias("n")).unionByName(links.select(F.col("dst").alias("n")))
                   .distinct().count())
        # Offer the new links' sources once, then iterate from the improved rows.
        first = (starts.join(links, starts["node"] == links["src"])
                 .select(F.col("dst").alias("node"), (F.col("cost") + F.col("weight")).alias("cost"),
                         (F.col("hops") + 1).alias("hops")))
        seed = checkpointed(cheapest_paths(first, dist))
        improved = seed.filter("_new").drop("_new")
        base = seed.drop("_new")
        out, _ = _relax(base, links, ["node"], n_nodes, frontier=improved)
        return out

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return (stream.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def result(self, last_batch: int) -> DataFrame:
        return self.dist.read_version(last_batch)
