"""Functional dependencies against comparing every pair of rows."""

import random
from itertools import combinations

from corvane.operators.dependencies import _Repeats, functional_dependencies


def minimal_sets(columns, rows):
    found = set()
    for c, dependent in enumerate(columns):
        others, known = [i for i in range(len(columns)) if i != c], []
        for size in range(len(columns)):
            for left in combinations(others, size):
                if any(set(k) <= set(left) for k in known):
                    continue
                if all(a[c] == b[c] for a, b in combinations(rows, 2) if all(a[i] == b[i] for i in left)):
                    known.append(left)
                    found.add((",".join(columns[i] for i in left), dependent))
    return found


def test_minimal_determinants(spark):
    draw = random.Random(4)
    rows = []
    for _ in range(40):
        a, b, d = draw.choice(["x", "X", None]), draw.choice([1, 2, 3, None]), draw.randrange(5)
        # e follows from a and b together, f from d; g is always the same.
        rows.append((a, b, d, f"{a}{b}", None if d == 2 else d // 2, "same"))
    rows += rows[:5]
    columns = ["a", "b", "d", "e", "f", "g"]
    swapped = [(None, "v"), ("v", None), ("v", "v"), (None, None)]
    tables = {"wide": (columns, rows, "a string, b int, d int, e string, f int, g string"),
              "nulls": (["p", "q"], swapped, "p string, q string"), "empty": (["p", "q"], [], "p string, q string"),
              "single": (["p", "q"], [("v", None)], "p string, q string")}
    got = functional_dependencies({n: spark.createDataFrame(r, s) for n, (_, r, s) in tables.items()}).collect()
    want = {(n, *f) for n, (c, r, _) in tables.items() for f in minimal_sets(c, r)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_wider_sets_read_only_rows_that_share_a_mostly_unique_value(spark):
    # Every tenth key comes twice, and so does a missing one; the copies agree in "a" but not in "b".
    rows = [(i, i % 3, i % 2) for i in range(100)] + [(i, i % 3, 1 - i % 2) for i in range(0, 100, 10)]
    rows += [(None, 1, 0), (None, 1, 1)]
    table = spark.createDataFrame(rows, "key int, a int, b int")
    repeats = _Repeats({"t": table}, 0)
    alone = repeats.count([("t", frozenset([c])) for c in table.columns])
    assert list(alone.values()) == [11, 109, 110]
    assert repeats.source("t", frozenset(["key", "a"])).count() == 22
    assert repeats.source("t", frozenset(["a", "b"])).count() == 112
    assert repeats.count([("t", frozenset(["key", "a"])), ("t", frozenset(["key", "b"]))]) == {
        ("t", frozenset(["key", "a"])): 11, ("t", frozenset(["key", "b"])): 0}
    got = {tuple(r) for r in functional_dependencies({"t": table}, narrow_rows=0).collect()}
    assert got == {("t", *f) for f in minimal_sets(table.columns, rows)}
