"""Balanced shards by vector bin packing.

Documents with equal texts form a group that stays together.  Each group has a
size in bytes, tokens and rows; it goes to the shard whose remaining capacity
has the largest dot product with that size.  Small groups are packed by the
bundle, and a group that no shard can hold is dealt out in pieces, so the driver
places a bounded number of units however many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvane.llm.text import stored

BUNDLES = 4096
UNITS_PER_SHARD = 64


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``sizes``, largest first: where the dot product
    of the row with what is left of an equal share is highest."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    left = np.full((shards, sizes.shape[1]), 1 / shards)
    chosen = np.zeros(len(sizes), np.int32)
    for i in np.argsort(-share.sum(axis=1), kind="stable"):
        chosen[i] = np.argmax(left @ share[i])
        left[chosen[i]] -= share[i]
    return chosen


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text",
                  tokens: Column | None = None) -> DataFrame:
    """(key, size, text_crc32, shard, slot) of every row.

    ``size`` is the text's bytes plus one, ``slot`` counts the rows of a shard
    from 0 without gaps.  ``tokens`` is a column over ``docs`` that estimates
    a document's tokens; by default its words.  A null text has no bytes and
    no tokens.  Repeated rows and null keys are placed like any others.  Only
    a group larger than a whole shard is split.
    """
    spark = docs.sparkSession
    raw = F.coalesce(docs[text], F.lit(""))
    tokens = F.regexp_count(raw, F.lit("[^ \\t-\\r]+")) if tokens is None else F.coalesce(tokens, F.lit(0))
    rows = stored(docs.select(
        docs[key].alias("key"), (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(F.encode(raw, "utf-8")).alias("text_crc32"), tokens.cast("long").alias("tokens"),
        F.xxhash64(raw).alias("group"), F.monotonically_increasing_id().alias("row")))

    measures = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"),
                F.count(F.lit(1)).alias("rows")]
    total = rows.agg(*measures).first()
    units = shards * UNITS_PER_SHARD
    share = F.greatest(*(F.col(c) / max(total[c] or 0, 1) for c in ("bytes", "tokens", "rows")))
    # At most 3 * units groups can hold more than 1 / units of one measure.
    large = (rows.groupBy("group").agg(*measures).withColumn("share", share)
             .where(F.col("share") > 1 / units)
             .select("group", F.when(F.col("share") > 1 / shards, F.ceil(F.col("share") * units))
                     .otherwise(1).alias("pieces")).collect())
    large = spark.createDataFrame([(r[0], int(r[1])) for r in large], "group bigint, pieces int")
    dealt = (rows.join(F.broadcast(large), "group", "left")
             .withColumn("piece", F.when(F.col("pieces").isNotNull(), F.expr("row % pieces")).otherwise(-1))
             .withColumn("unit", F.when(F.col("piece") < 0, F.expr(f"pmod(group, {BUNDLES})"))
                         .otherwise(F.col("group"))))

    sizes = dealt.groupBy("unit", "piece").agg(*measures).orderBy("unit", "piece").collect()
    vectors = np.array([[r.bytes, r.tokens, r.rows] for r in sizes], float).reshape(-1, 3)
    filled, placed = [0] * shards, []
    for r, shard in zip(sizes, pack(vectors, shards).tolist()):
        placed.append((r.unit, r.piece, shard, filled[shard]))
        filled[shard] += r.rows
    placed = spark.createDataFrame(placed, "unit bigint, piece bigint, shard int, first bigint")
    return (dealt.withColumn("nth", F.expr("row_number() over (partition by unit, piece order by row)"))
            .join(F.broadcast(placed), ["unit", "piece"])
            .select(F.col("key").alias(key), "size", "text_crc32", "shard",
                    (F.col("first") + F.col("nth") - 1).alias("slot")))
