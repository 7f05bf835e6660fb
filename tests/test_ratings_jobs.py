import math

from pyspark.sql import functions as F
from corvane.plans.ratings import merge_current_ratings

from tests.conftest import ratings_df


def test_merge_is_idempotent_and_keeps_newer_rows(spark, scratch):
    batch = ratings_df(spark, [("u", "0001", 3), ("u", "1", 5), ("v", "2", 4)])
    once = merge_current_ratings(spark, None, batch, f"{scratch}/v0")
    twice = merge_current_ratings(spark, once, batch, f"{scratch}/v1")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {(r.user_id, r.item): (r.item_id, r.rating) for r in twice.collect()} == {
        ("u", 1): ("1", 5), ("v", 2): ("2", 4)}
    # A late row that is older than the stored one does not replace it.
    late = batch.filter(F.col("rating_id") == 1)
    after = merge_current_ratings(spark, twice, late, f"{scratch}/v2")
    assert {(r.user_id, r.item): r.rating for r in after.collect()} == {("u", 1): 5, ("v", 2): 4}
