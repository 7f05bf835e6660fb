"""Table jobs over person names.

Every function takes a DataFrame with a raw name column and works through
the column expressions of ``corvane.functions.names``: no row enters
Python.  Names compare by the (family, given) pair, never by the joined
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvane.functions import names as nm
from corvane.operators.ordering import with_neighbours

COMPARISONS = ("<", "<=", "=", "<>", ">", ">=")


def with_name_parts(df: DataFrame, raw: str = "raw_name") -> DataFrame:
    """Adds ``is_valid``, ``family``, ``given`` and ``canonical``."""
    fam, giv = nm.family_of(F.col(raw)), nm.given_of(F.col(raw))
    return df.select("*", nm.is_valid_name(F.col(raw)).alias("is_valid"),
                     fam.alias("family"), giv.alias("given"),
                     nm.canonical_of(fam, giv).alias("canonical"))


def valid_names(df: DataFrame, raw: str = "raw_name") -> DataFrame:
    """Rows with a valid name, with their parts."""
    return with_name_parts(df, raw).filter(F.col("is_valid"))


def validate_names(people: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every distinct non-null raw name of both tables, flagged, with counts."""
    tagged = (people.select("raw_name", F.lit(True).alias("_p"))
              .unionByName(watchlist.select("raw_name", F.lit(False).alias("_p")))
              .filter(F.col("raw_name").isNotNull()))
    g = tagged.groupBy("raw_name").agg(F.count_if(F.col("_p")).alias("n_people"),
                                       F.count_if(~F.col("_p")).alias("n_watchlist"))
    return g.select("raw_name", nm.is_valid_name(F.col("raw_name")).alias("is_valid"),
                    "n_people", "n_watchlist")


def distinct_raw_names(people: DataFrame) -> DataFrame:
    return people.select("raw_name").filter(F.col("raw_name").isNotNull()).distinct()


def parse_names(people: DataFrame) -> DataFrame:
    d = distinct_raw_names(people)
    return d.select("raw_name", nm.family_of(F.col("raw_name")).alias("family"),
                    nm.given_of(F.col("raw_name")).alias("given"))


def canonical_names(people: DataFrame) -> DataFrame:
    d = distinct_raw_names(people)
    return d.select("raw_name", nm.canonical_name(F.col("raw_name")).alias("canonical"))


def family_names(people: DataFrame) -> DataFrame:
    return people.select("person_id", "updated_at", nm.family_of(F.col("raw_name")).alias("family"))


def given_names(people: DataFrame) -> DataFrame:
    return people.select("person_id", "updated_at", nm.given_of(F.col("raw_name")).alias("given"))


def display_names(people: DataFrame) -> DataFrame:
    raw = F.col("raw_name")
    return people.select("person_id", "updated_at",
                         nm.display_of(nm.family_of(raw), nm.given_of(raw)).alias("display"))


def compare_names_by(op: str, left: tuple[Column, Column], right: tuple[Column, Column]) -> Column:
    """``left <op> right`` for two names given as (family, given) columns.
    Null if a part that decides is null.

    Written on the leaf columns rather than a struct, so that bounds on a
    stored (family, given) table reach the Parquet scan as pushed filters."""
    (f, g), (of, og) = left, right
    if op == "=":
        return (f == of) & (g == og)
    if op == "<>":
        return (f != of) | (g != og)
    if op == "<":
        return (f < of) | ((f == of) & (g < og))
    if op == "<=":
        return (f < of) | ((f == of) & (g <= og))
    if op == ">":
        return (f > of) | ((f == of) & (g > og))
    if op == ">=":
        return (f > of) | ((f == of) & (g >= og))
    raise ValueError(f"comparison must be one of {COMPARISONS}, not {op!r}")


def name_predicate(op: str, family: str, given: str) -> Column:
    """``(family, given) <op>`` a literal name."""
    return compare_names_by(op, (F.col("family"), F.col("given")), (F.lit(family), F.lit(given)))


def raw_name_predicate(op: str, left: str, right: str) -> Column:
    """``left <op> right`` for two columns of raw names; null unless both are
    valid."""
    return compare_names_by(op, *((nm.family_of(F.col(c)), nm.given_of(F.col(c))) for c in (left, right)))


def filter_by_name(named: DataFrame, op: str, family: str, given: str) -> DataFrame:
    """Rows whose (family, given) name compares ``op`` against a literal."""
    return named.filter(name_predicate(op, family, given))


def filter_by_name_range(people: DataFrame, lower: tuple[str, str],
                         upper: tuple[str, str]) -> DataFrame:
    """Valid rows with lower <= name < upper, in name order."""
    v = valid_names(people)
    v = filter_by_name(filter_by_name(v, ">=", *lower), "<", *upper)
    return v.select("person_id", "updated_at", "family", "given")


def sort_by_name_topk(people: DataFrame, k: int = 100, descending: bool = False) -> DataFrame:
    """The first k distinct valid rows in name order (or its reverse), then
    by person and time.

    ``orderBy().limit()`` plans a top-k: each task keeps its own k best
    rows and only those reach the final merge."""
    v = valid_names(people.dropDuplicates())
    names = [F.col(c).desc() if descending else F.col(c).asc() for c in ("family", "given")]
    order = [*names, "person_id", "updated_at"]
    return v.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "person_id", "updated_at", "family", "given")


def group_by_name(people: DataFrame) -> DataFrame:
    v = valid_names(people)
    return v.groupBy("family", "given").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("person_id").alias("n_persons"),
        F.count_distinct("raw_name").alias("n_spellings"))


def join_on_name(people: DataFrame, watchlist: DataFrame, how: str = "inner") -> DataFrame:
    """Person and watch-list rows that carry the same name.

    ``how`` is any equi-join type of Spark; ``left_semi`` and ``left_anti``
    return the persons with and without an entry, without ``entry_id``.  Rows
    without a valid name take no part.  Both sides are reduced to distinct
    (id, family, given) before the join, so repeated versions of a person do
    not multiply the matches."""
    p = valid_names(people).select("person_id", "family", "given").distinct()
    w = valid_names(watchlist).select("entry_id", "family", "given").distinct()
    joined = p.join(w, ["family", "given"], how)
    return joined.select(*(c for c in ("person_id", "entry_id", "family", "given") if c in joined.columns))


def current_versions(people: DataFrame) -> DataFrame:
    """Each person's current row: latest updated_at; ties to the largest
    raw_name as binary text, null last.  A struct ``max`` is a partial
    aggregate; a null field sorts lowest, so a null name loses ties."""
    best = people.groupBy("person_id").agg(
        F.max(F.struct("updated_at", "raw_name", "source")).alias("_c"))
    return best.select("person_id", "_c.updated_at", "_c.raw_name", "_c.source")


def current_names(people: DataFrame) -> DataFrame:
    c = with_name_parts(current_versions(people))
    return c.select("person_id", "updated_at", "source", "raw_name", "is_valid", "canonical")


def name_change_history(people: DataFrame) -> DataFrame:
    """Validity intervals, one per run of equal canonical names per person."""
    v = valid_names(people).select("person_id", "updated_at", "canonical")
    w = Window.partitionBy("person_id").orderBy("updated_at", "canonical")
    starts = (v.withColumn("_prev", F.lag("canonical").over(w))
              .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("canonical"))))
    return starts.select(
        "person_id", "canonical", F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def name_registry(people: DataFrame, strict: bool = False) -> DataFrame:
    """Distinct rows with a valid or null name, typed and canonical.

    In strict mode an invalid name raises an error quoting it; the check is
    part of the filter expression itself, so it runs on every row read."""
    d = with_name_parts(people.dropDuplicates())
    keep = F.col("raw_name").isNull() | F.col("is_valid")
    if strict:
        message = F.concat(F.lit('invalid person name: "'), F.col("raw_name"), F.lit('"'))
        keep = F.when(keep, F.lit(True)).otherwise(F.raise_error(message))
    return d.filter(keep).select(
        "person_id", "updated_at", "source", "raw_name", "family", "given", "canonical")


def invalid_name_rows(people: DataFrame) -> DataFrame:
    d = with_name_parts(people.dropDuplicates())
    return d.filter(~F.col("is_valid")).select(
        "person_id", "updated_at", "source", F.col("raw_name").alias("rejected_text"))


def compare_names(people: DataFrame) -> DataFrame:
    """Each person's first valid name against the latest, -1, 0 or 1."""
    v = valid_names(people)
    g = v.groupBy("person_id").agg(
        F.min(F.struct("updated_at", "family", "given")).alias("_f"),
        F.max(F.struct("updated_at", "family", "given")).alias("_l"))
    return g.select(
        "person_id",
        nm.canonical_of(F.col("_f.family"), F.col("_f.given")).alias("first_name"),
        nm.canonical_of(F.col("_l.family"), F.col("_l.given")).alias("latest_name"),
        nm.compare_parts(F.col("_f.family"), F.col("_f.given"),
                         F.col("_l.family"), F.col("_l.given")).alias("cmp"))


def _valid_current(people: DataFrame) -> DataFrame:
    return with_name_parts(current_versions(people)).filter(F.col("is_valid"))


def duplicate_people(people: DataFrame) -> DataFrame:
    c = _valid_current(people)
    g = c.groupBy("canonical").agg(F.count(F.lit(1)).alias("n_persons"),
                                   F.sort_array(F.collect_list("person_id")).alias("person_ids"))
    return g.filter(F.col("n_persons") >= 2)


def family_name_frequency(people: DataFrame, k: int = 50) -> DataFrame:
    """The k most common families among valid current names, with shares.

    The share's denominator is a scalar subquery, planned once and handed
    to the main plan as a value."""
    c = _valid_current(people).select("family")
    total = c.select(F.count(F.lit(1))).scalar()
    g = c.groupBy("family").agg(F.count(F.lit(1)).alias("n_persons"))
    top = g.orderBy(F.col("n_persons").desc(), F.col("family").asc()).limit(k)
    w = Window.orderBy(F.col("n_persons").desc(), F.col("family").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "family", "n_persons",
                      (F.col("n_persons") / total).alias("share"))


def similar_names(people: DataFrame) -> DataFrame:
    """Pairs of distinct canonical names one character edit apart.

    Deletion neighbourhoods: a name yields itself and each string with one
    character deleted, tagged with the deleted position.  Two names of
    equal length differing by one substitution share a deletion at the same
    position; names one insertion apart share the shorter name itself.  Two
    equi-joins on these keys find every pair exactly, with no pairwise
    comparison of unrelated names.

    A name has as many variants as characters, which the planner's size
    estimates miss, so the joins are told not to broadcast them.
    """
    counts = (valid_names(people).groupBy("canonical").agg(F.count(F.lit(1)).alias("n"))
              .select("canonical", F.struct("canonical", "n").alias("x")))
    variants = counts.select(
        F.col("x").alias("y"),
        F.posexplode(F.expr(
            "transform(sequence(1, char_length(canonical)), "
            "i -> concat(substr(canonical, 1, i - 1), substr(canonical, i + 1)))")
        ).alias("pos", "variant"))
    substitutions = (variants.withColumnRenamed("y", "x").join(variants.hint("merge"), ["variant", "pos"])
                     .filter(F.col("x.canonical") < F.col("y.canonical")).select("x", "y"))
    insertions = (counts.withColumnRenamed("canonical", "variant").join(variants.hint("merge"), "variant")
                  .select("x", "y"))
    pairs = (substitutions.unionByName(insertions)
             .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return pairs.select(F.col("a.canonical").alias("name1"), F.col("b.canonical").alias("name2"),
                        F.col("a.n").alias("n1"), F.col("b.n").alias("n2"))


def watchlist_screening(people: DataFrame, watchlist: DataFrame) -> DataFrame:
    c = _valid_current(people).select("person_id", "updated_at", "family", "given", "canonical")
    w = valid_names(watchlist.filter(F.col("removed_at").isNull())).select(
        "entry_id", "list_code", "added_at", "family", "given")
    return c.join(w, ["family", "given"]).select(
        "person_id", "entry_id", "list_code", "canonical",
        (F.col("added_at") <= F.col("updated_at")).alias("listed_before_update"))


def name_quality_report(people: DataFrame) -> DataFrame:
    raw = F.col("raw_name")
    valid = nm.is_valid_name(raw)
    return people.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(raw.isNull()).alias("n_null"),
        F.count_if(valid).alias("n_valid"), F.count_if(raw.isNotNull() & ~valid).alias("n_invalid"),
        F.count_if(raw.isNotNull() & ~nm.is_ascii(raw)).alias("n_nonascii"))


def approx_distinct_names(people: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct canonical names per source and overall.

    HyperLogLog++ sketches are built per task and merged, so the estimate
    costs one small aggregate; ``rsd`` is the relative standard error."""
    v = valid_names(people).select("source", "canonical")
    g = v.rollup("source").agg(F.approx_count_distinct("canonical", rsd).alias("approx_names"),
                               F.grouping_id().alias("_g"))
    return g.select(F.when(F.col("_g") == 0, F.col("source")).alias("source"),
                    (F.col("_g") == 1).alias("is_total"), "approx_names")


def _active_entries(watchlist: DataFrame) -> DataFrame:
    return valid_names(watchlist.filter(F.col("removed_at").isNull())).select("entry_id", "family", "given")


def watchlist_reconciliation(people: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every name that people now carry or that an active entry lists, with
    the number of both and the side or sides it stands on."""
    carried = valid_names(current_versions(people)).select(
        "family", "given", F.lit(1).alias("_person"), F.lit(0).alias("_entry"))
    listed = _active_entries(watchlist).select(
        "family", "given", F.lit(0).alias("_person"), F.lit(1).alias("_entry"))
    names = carried.unionByName(listed).groupBy("family", "given").agg(
        F.sum("_person").alias("n_persons"), F.sum("_entry").alias("n_entries"))
    return names.withColumn("status", F.when(F.col("n_entries") == 0, "people_only")
                            .when(F.col("n_persons") == 0, "list_only").otherwise("both"))


def watchlist_name_neighbours(people: DataFrame, watchlist: DataFrame) -> DataFrame:
    """For every active entry with a valid name: how many people ever carried
    that name, and the nearest other people's names below and above it."""
    entries = _active_entries(watchlist)
    names = (valid_names(people).select("family", "given", "person_id")
             .unionByName(entries.select("family", "given", F.lit(None).cast("bigint").alias("person_id")))
             .groupBy("family", "given").agg(F.count_distinct("person_id").alias("n_same")))
    name = nm.canonical_of(F.col("family"), F.col("given"))
    placed = with_neighbours(names, ["family", "given"], F.when(F.col("n_same") > 0, name))
    return entries.join(placed, ["family", "given"]).select(
        "entry_id", name.alias("name"), "n_same", F.col("before").alias("previous_name"),
        F.col("after").alias("next_name"))


def carried_names(people: DataFrame) -> DataFrame:
    """``person_id, canonical, carried_from, carried_to``: the unbroken periods in
    which people carry a name; ``carried_to`` is null while it lasts.

    Versions without a valid name are left out, and of versions of the same
    moment the largest name counts.  Neighbouring versions are compared across
    a range sort, so one person's long history is spread over many tasks.
    """
    versions = valid_names(people).groupBy("person_id", "updated_at").agg(F.max("canonical").alias("canonical"))
    order = ["person_id", "updated_at"]
    same_person = F.col("before.person_id") == F.col("person_id")
    changes = (with_neighbours(versions, order, F.struct("person_id", "canonical"))
               .filter(~F.coalesce(same_person & (F.col("before.canonical") == F.col("canonical")), F.lit(False)))
               .drop("before", "after"))
    return with_neighbours(changes, order, F.struct("person_id", "updated_at")).select(
        "person_id", "canonical", F.col("updated_at").alias("carried_from"),
        F.when(F.col("after.person_id") == F.col("person_id"), F.col("after.updated_at")).alias("carried_to"))


def watchlist_lookback(people: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every period in which a person carried a name while an entry with that
    name was active, however both have changed since."""
    entries = valid_names(watchlist).select("entry_id", "list_code", "canonical", "added_at", "removed_at").distinct()
    # greatest and least pass over nulls, which stand for periods that last.
    return (carried_names(people).join(entries, "canonical")
            .select("person_id", "entry_id", "list_code", "canonical",
                    F.greatest("carried_from", "added_at").alias("hit_from"),
                    F.least("carried_to", "removed_at").alias("hit_to"))
            .filter(F.col("hit_to").isNull() | (F.col("hit_from") < F.col("hit_to"))))
