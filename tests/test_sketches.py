import random

from corvane.operators import sketches as sk

from tests.conftest import ratings_df


def test_similar_items_finds_overlapping_rater_sets(spark):
    rnd = random.Random(5)
    users = [f"u{i}" for i in range(200)]
    base = rnd.sample(users, 60)
    triples = [(u, "1", 5) for u in base]
    triples += [(u, "2", 5) for u in base[:50] + rnd.sample(users, 5)]      # near copy of item 1
    triples += [(u, "3", 5) for u in rnd.sample(users, 60)]                 # unrelated
    got = {(r.item1, r.item2): r.est_jaccard for r in sk.similar_items_by_raters(ratings_df(spark, triples)).collect()}
    s1 = {u for u, i, _ in triples if i == "1"}
    s2 = {u for u, i, _ in triples if i == "2"}
    assert set(got) == {(1, 2)}
    assert abs(got[(1, 2)] - len(s1 & s2) / len(s1 | s2)) < 1e-12


def test_signatures_are_computed_once(spark):
    triples = [(f"u{i}", item, 5) for item in ("1", "2") for i in range(20)] + [(f"u{i}", "3", 5) for i in range(41)]
    similar = sk.similar_items_by_raters(ratings_df(spark, triples))
    assert "posexplode" not in similar._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in similar.collect()] == [(1, 2, 1.0)]


def test_distinct_and_quantiles(spark):
    triples = [(f"u{i % 300}", "7", 1 + i % 10) for i in range(1000)]
    r = ratings_df(spark, triples)
    est = sk.approx_distinct_raters(r).first().approx_users
    assert abs(est - 300) <= 0.08 * 300
    q = sk.approx_rating_quantiles(r).first()
    assert q.n == 1000 and 4 <= q.p50 <= 6 and 8 <= q.p90 <= 10
