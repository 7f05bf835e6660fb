"""Item set rules against counting every set of every user."""

from collections import Counter
from itertools import combinations

import pytest

from corvane.operators.item_sets import item_set_rules
from tests.conftest import ratings_df


def test_rules_of_all_sizes(spark):
    baskets = {f"u{i}": {1, 2} | ({3} if i % 2 else {4}) | ({5, 6} if i % 3 == 0 else set()) for i in range(12)}
    baskets |= {"lone": {7}, "wide": set(range(1, 30))}
    rows = [(u, f"{item:07d}" if item % 2 else str(item), 5) for u, items in baskets.items() for item in sorted(items)]
    rows += rows[:7] + [("u1", "8", None), ("unrated", "1", None)]
    counts = Counter(s for items in baskets.values()
                     for k in range(1, 6) for s in combinations(sorted(items), k))
    want = {}
    for s, n in counts.items():
        if n >= 3 and len(s) > 1:
            for then in s:
                rest = tuple(i for i in s if i != then)
                share = n / counts[rest]
                want[",".join(map(str, rest)), then] = (n, share, share / (counts[then,] / len(baskets)))
    got = item_set_rules(ratings_df(spark, rows), least_users=3).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.n_users, r.confidence, r.lift) == pytest.approx(want[r.if_items, r.then_item])


def test_one_user_rated_thousands_of_frequent_items(spark):
    # Every item has a second rater of its own, so it is frequent; "pair" shares two items with "wide".
    rows = [("wide", str(i), 5) for i in range(3000)] + [(f"u{i}", str(i), 5) for i in range(2, 3000)]
    rows += [("pair", "0", 5), ("pair", "1", 5)]
    got = item_set_rules(ratings_df(spark, rows), least_users=2).collect()
    assert sorted((r.if_items, r.then_item, r.n_users, r.confidence) for r in got) == [("0", 1, 2, 1.0), ("1", 0, 2, 1.0)]
