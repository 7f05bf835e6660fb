"""Files of the lookup table hold narrow ranges of both columns."""

from pyspark.sql import functions as F

from corvane.plans.ratings import write_rating_lookups


def test_lookups_pass_over_most_files(spark, data_root, scratch):
    ratings = spark.read.parquet(f"{data_root}/sf0.01/ratings.parquet")
    write_rating_lookups(ratings, f"{scratch}/ratings")
    files = spark.read.parquet(f"{scratch}/ratings").groupBy("_metadata.file_path").agg(
        *(f(c).alias(f"{c}_{f.__name__}") for c in ("user_id", "item") for f in (F.min, F.max))).collect()
    for column in ("user_id", "item"):
        values = [r[0] for r in spark.read.parquet(f"{scratch}/ratings").select(column).distinct().collect()]
        read = [sum(f[f"{column}_min"] <= v <= f[f"{column}_max"] for f in files) for v in values]
        assert max(read) < len(files) / 2 and sum(read) / len(read) < len(files) / 4
