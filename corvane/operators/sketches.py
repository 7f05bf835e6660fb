"""Approximate answers from mergeable sketches.

Sketches are built per task and merged in the shuffle, so each costs one
small partial aggregate however hot a key is: HyperLogLog++ for distinct
counts, quantile summaries for percentiles, and MinHash signatures for set
similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.functions.numbers import item_number
from corvane.operators.corating import user_item_sets
from corvane.operators.pairs import group_pairs
from corvane.session import checkpointed


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raters per item (non-null ratings).

    ``rsd`` is the relative standard error of HyperLogLog++; at 1% an
    estimate beyond 8% is an eight-sigma event, and small sets are counted
    almost exactly in the sketch's sparse form."""
    r = (ratings.filter(F.col("rating").isNotNull())
         .select("user_id", item_number(F.col("item_id")).alias("item"))
         .filter(F.col("item").isNotNull()))
    return r.groupBy("item").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate median and 90th percentile per item.

    ``percentile_approx`` keeps a mergeable quantile summary with rank
    error at most n / accuracy."""
    r = (ratings.filter(F.col("rating").isNotNull()).dropDuplicates(["rating_id"])
         .select(item_number(F.col("item_id")).alias("item"), "rating")
         .filter(F.col("item").isNotNull()))
    g = r.groupBy("item").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("item", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"))


def heavy_hitter_items(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The k most rated items, all rows counted.

    Counting every item is a partial aggregate whose shuffle carries one
    row per item and task, so the counts are exact at no extra cost over a
    frequency sketch.  Items below N / (10 k) rows are never reported."""
    r = ratings.select(item_number(F.col("item_id")).alias("item"))
    n = ratings.select(F.count(F.lit(1))).scalar()
    counts = r.filter(F.col("item").isNotNull()).groupBy("item").agg(
        F.count(F.lit(1)).alias("approx_count"))
    top = (counts.filter(F.col("approx_count") >= n / F.lit(10 * k))
           .orderBy(F.col("approx_count").desc(), F.col("item").asc()).limit(k))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("approx_count").desc(), F.col("item").asc())
    return top.select("item", "approx_count", F.row_number().over(w).cast("int").alias("rank"))


def minhash_signatures(sets: DataFrame, key: str, member: str, n_hashes: int) -> DataFrame:
    """Per key, the minimum of ``n_hashes`` seeded hashes over its members,
    as rows (key, h, value); the minimum is a partial aggregate."""
    hashed = sets.select(key, F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(n_hashes - 1)),
        lambda i: F.xxhash64(F.col(member), i))).alias("h", "value"))
    return hashed.groupBy(key, "h").agg(F.min("value").alias("value"))


def similar_items_by_raters(ratings: DataFrame, min_raters: int = 20, threshold: float = 0.5,
                            rows_per_band: int = 3, bands: int = 25) -> DataFrame:
    """Item pairs with rater-set Jaccard of at least ``threshold``.

    Locality-sensitive hashing proposes candidates: MinHash signatures are
    cut into bands, and items that agree on a whole band share a bucket.
    With 3 rows per band and 25 bands a pair of similarity 0.6 becomes a
    candidate with probability 0.998, one of 0.3 with about 0.5.  Each
    candidate's Jaccard is then computed exactly from the rater sets, so
    the reported value has no estimation error and no pair below the
    threshold is returned.  Candidates whose numbers of raters are too far
    apart for the threshold are dropped before that.
    """
    ui = user_item_sets(ratings)
    sizes = ui.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    ui = ui.join(sizes.filter(F.col("n") >= min_raters), "item")
    sig = minhash_signatures(ui, "item", "user_id", rows_per_band * bands)
    band = sig.groupBy("item", (F.col("h") / rows_per_band).cast("int").alias("band")).agg(
        F.xxhash64(F.sort_array(F.collect_list(F.struct("h", "value")))).alias("bucket"))
    # Pairing reads the buckets several times; the signatures behind them are computed once.
    buckets = checkpointed(band.join(sizes, "item").select(F.struct("band", "bucket").alias("bucket"), "item", "n"))
    candidates = (group_pairs(buckets, "bucket", "item", ["n"])
                  .filter(F.least("n1", "n2") / F.greatest("n1", "n2") >= threshold).select("item1", "item2").distinct())
    a = ui.select(F.col("item").alias("item1"), "user_id", F.col("n").alias("n1"))
    b = ui.select(F.col("item").alias("item2"), "user_id", F.col("n").alias("n2"))
    inter = (candidates.join(a, "item1").join(b, ["item2", "user_id"])
             .groupBy("item1", "item2").agg(F.count(F.lit(1)).alias("common"),
                                             F.max("n1").alias("n1"), F.max("n2").alias("n2")))
    j = F.col("common") / (F.col("n1") + F.col("n2") - F.col("common"))
    return inter.select("item1", "item2", j.alias("est_jaccard")).filter(F.col("est_jaccard") >= threshold)
