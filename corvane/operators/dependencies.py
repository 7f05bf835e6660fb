"""Which columns of a table determine which others."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.session import checkpointed

FOUND = "table_name string, determinant string, dependent string"


def _hashes(table: DataFrame, columns: frozenset) -> tuple[str, str]:
    """SQL for 128 bits of hash of a combination of values.  Null has a mark of
    its own, so it equals null alone."""
    names = ["`" + c.replace("`", "``") + "`" for c in table.columns if c in columns]
    held = "".join(f", {c} IS NULL, {c}" for c in names)
    return f"xxhash64('x'{held})", f"xxhash64('y'{held})"


def _repeated(sources: list[tuple[DataFrame, frozenset]]) -> DataFrame:
    """``set`` (a place in ``sources``), ``x``, ``y`` (hashes) and ``n`` (rows) of
    every value combination that more than one row of its table has."""
    by_table: dict[int, list[int]] = {}
    for i, (table, _) in enumerate(sources):
        by_table.setdefault(id(table), []).append(i)
    parts = []
    for own in by_table.values():
        hashes = {i: _hashes(*sources[i]) for i in own}
        marks = ", ".join(f"struct({i} AS set, {x} AS x, {y} AS y)" for i, (x, y) in hashes.items())
        parts.append(sources[own[0]][0].selectExpr(f"inline(array({marks}))"))
    return (reduce(DataFrame.unionByName, parts).groupBy("set", "x", "y").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


class _Repeats:
    """Counts, for sets of columns, the rows that repeat an earlier row's values.

    A row with a value that no other row has repeats nothing in any set with
    that column.  So in tables of at least ``narrow_rows`` rows, sets with a
    column of mostly unique values read only the rows that share its value.
    """

    def __init__(self, tables: dict[str, DataFrame], narrow_rows: int):
        self.tables, self.narrow_rows = tables, narrow_rows
        self.rows = {name: table.count() for name, table in tables.items()}
        self.narrow: dict[tuple[str, str], tuple[int, DataFrame]] = {}

    def source(self, name: str, columns: frozenset) -> DataFrame:
        narrow = [self.narrow[name, c] for c in sorted(columns) if (name, c) in self.narrow]
        return min(narrow, key=lambda x: x[0])[1] if narrow else self.tables[name]

    def count(self, sets: list[tuple[str, frozenset]]) -> dict[tuple[str, frozenset], int]:
        """The repeating rows of all sets, counted in one job."""
        if not sets:
            return {}
        repeated = _repeated([(self.source(*s), s[1]) for s in sets])
        single = any(len(columns) == 1 and self.rows[name] >= self.narrow_rows for name, columns in sets)
        if single:
            repeated = checkpointed(repeated)
        found = {sets[r["set"]]: r for r in repeated.groupBy("set").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups")).collect()}
        for i, (name, columns) in enumerate(sets if single else []):
            shared = found[name, columns]["n"] if (name, columns) in found else 0
            if len(columns) == 1 and self.rows[name] >= self.narrow_rows and 2 * shared <= self.rows[name]:
                x, y = _hashes(self.tables[name], columns)
                values = repeated.filter(F.col("set") == i).select(F.col("x").alias("_x"), F.col("y").alias("_y"))
                rows = self.tables[name].join(values, (F.expr(x) == F.col("_x")) & (F.expr(y) == F.col("_y")), "left_semi")
                self.narrow[name, *columns] = shared, checkpointed(rows)
        return dict.fromkeys(sets, 0) | {s: r["n"] - r["groups"] for s, r in found.items()}


def functional_dependencies(tables: dict[str, DataFrame], narrow_rows: int = 1_000_000) -> DataFrame:
    """Every minimal set of columns that determines another column.

    A set determines a column if adding the column leaves the number of rows
    that repeat an earlier combination as it is (see ``_Repeats``).  Sets grow by one column a round, and one
    job counts all sets of a round in all tables.  A set stays out once a part
    of it determines the rest of it or is a key, since nothing minimal can
    contain it.  Only these counts reach the driver.  Their number can double
    with every column, so the search suits tables of up to some 20 columns.
    """
    empty = frozenset()
    repeats = _Repeats(tables, narrow_rows)
    counts = {(name, empty): max(rows - 1, 0) for name, rows in repeats.rows.items()}
    level = list(counts)
    found: dict[tuple[str, str], list[frozenset]] = {(n, c): [] for n, t in tables.items() for c in t.columns}
    while level:
        open_pairs = [(name, left, c) for name, left in level for c in tables[name].columns
                      if c not in left and not any(known <= left for known in found[name, c])]
        wider = sorted({(name, left | {c}) for name, left, c in open_pairs}, key=lambda s: (s[0], sorted(s[1])))
        counts |= repeats.count(wider)
        free = set(wider)
        for name, left, c in open_pairs:
            if counts[name, left | {c}] == counts[name, left]:
                found[name, c].append(left)
                free.discard((name, left | {c}))
        before = set(level)
        level = [(name, columns) for name, columns in free
                 if all((name, frozenset(part)) in before for part in combinations(columns, len(columns) - 1))]
    rows = [(name, ",".join(c for c in tables[name].columns if c in left), dependent)
            for (name, dependent), sets in found.items() for left in sets]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, FOUND)
