import random

from pyspark.sql import functions as F

from corvane.operators.ordering import with_neighbours


def test_neighbours_cross_partitions(spark):
    rng = random.Random(5)
    # One key holds most rows, and long stretches have no value at all.
    rows = [("k" if i % 10 else f"k{i}", i, i if rng.random() < 0.05 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, i int, v int").repartition(5)
    got = {r.i: (r.before, r.after) for r in with_neighbours(df, ["k", "i"], F.col("v")).collect()}
    rows.sort()
    for n, (_, i, _) in enumerate(rows):
        before = [v for _, _, v in rows[:n] if v is not None]
        after = [v for _, _, v in rows[n + 1:] if v is not None]
        assert got[i] == (before[-1] if before else None, after[0] if after else None)


def test_neighbours_are_found_across_long_runs(spark):
    ids = spark.range(0, 300_000, 1, 1)
    value = F.when(F.col("id").isin(5, 299_000), F.col("id"))
    got = with_neighbours(ids, ["id"], value).filter(F.col("id").isin(5, 6, 200_000, 299_999)).orderBy("id")
    assert [tuple(r) for r in got.select("id", "before", "after").collect()] == [
        (5, None, 299_000), (6, 5, 299_000), (200_000, 5, 299_000), (299_999, 299_000, None)]
