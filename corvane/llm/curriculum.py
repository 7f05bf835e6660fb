"""Mix sources to target weights that change over the course of training.

Each source has a schedule of weights.  The schedule's integral sets the
source's share of the mix; its running integral says how many of the source's
words training has asked for at any time.  A document takes the next words of
its source's demand, in an order that a hash draws, so inverting the running
integral gives the time at which training reaches the document.  A source whose
target exceeds its words is read again from the start.

Running sums are taken within range-sorted partitions and carried from one to
the next, so a source may be as large as the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvane.llm.text import stored
from corvane.operators.ordering import ordered_positions

WORDS = "[^ \\t-\\r]+"


def target_sizes(sources: DataFrame, amount: float, most_repeats: float) -> DataFrame:
    """Adds ``target`` to (source, size, weight): shares by weight of
    ``amount`` times all sizes.  A share stops at ``most_repeats`` times its
    source's size, and the others take over what is beyond."""
    if amount > most_repeats:
        raise ValueError("the mix asks for more than all sources may repeat")
    limit, level, stopped = F.col("size") * most_repeats, 0.0, None
    while True:
        # Sources below the level are full; the rest share what is left.
        full = limit <= F.col("weight") * level
        now = sources.agg(F.sum("size").alias("all"), F.count_if(full).alias("full"),
                          F.sum(F.when(full, limit)).alias("taken"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if now["full"] == stopped or not now["weight"]:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))
        stopped = now["full"]
        level = max(level, ((now["all"] or 0) * amount - (now["taken"] or 0)) / now["weight"])


def time_of(share: Column, schedule: Column) -> Column:
    """When the running integral of a schedule reaches a share of the whole.

    A schedule lists weights at equal steps from time 0 to time 1, with straight
    lines between them.
    """
    step = 1 / (F.size(schedule) - 1)
    areas = F.transform(F.slice(schedule, 2, F.size(schedule) - 1),
                        lambda w, i: (w + F.get(schedule, i)) / 2 * step)
    whole = F.aggregate(areas, F.lit(0.0), lambda a, b: a + b)
    # Walk to the step in which the area runs out.
    start = F.struct(F.lit(0).alias("at"), (share * whole).alias("left"), F.lit(False).alias("over"))
    found = F.aggregate(areas, start, lambda s, area: F.when(
        s["over"] | (s["left"] <= area), F.struct(s["at"].alias("at"), s["left"].alias("left"), F.lit(True).alias("over")))
        .otherwise(F.struct((s["at"] + 1).alias("at"), (s["left"] - area).alias("left"), F.lit(False).alias("over"))))
    a, b = F.get(schedule, found["at"]), F.get(schedule, found["at"] + 1)
    root = F.sqrt(F.greatest(a * a + 2 * (b - a) * found["left"] / step, F.lit(0.0)))
    within = F.when(found["left"] > 0, 2 * found["left"] / (a + root)).otherwise(0.0)
    return F.least(found["at"] * step + within, F.lit(1.0))


def _places(rows: DataFrame) -> DataFrame:
    """Adds ``start``: the words of the source that come before the row."""
    order = ["source", "drawn", "size", "row"]
    placed = stored(rows.orderBy(*order).withColumn("part", F.spark_partition_id())
                    .withColumn("nth", F.monotonically_increasing_id()))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("source", "part").agg(F.sum("size").alias("n"))
    carried = sums.select("source", "part", F.sum("n").over(
        before.partitionBy("source").orderBy("part")).alias("carried"))
    inside = placed.withColumn("inside", F.sum("size").over(before.partitionBy("source", "part").orderBy("nth")))
    return (inside.alias("i").join(carried.alias("c"), F.expr("i.source <=> c.source and i.part = c.part"))
            .select("i.*", (F.coalesce("inside", F.lit(0)) + F.coalesce("carried", F.lit(0))).alias("start")))


def mix_documents(docs: DataFrame, schedules: DataFrame, amount: float = 1.0, most_repeats: int = 2,
                  key: str = "doc_id", text: str = "text", source: str = "source",
                  size: Column | None = None, seed: int = 0) -> DataFrame:
    """(key, source, size, source_size, target, taken, draws) of every row.

    ``schedules`` has the columns source and schedule (see ``time_of``), and
    every source of ``docs`` must have a row, the null source too.  ``size`` is a column over
    ``docs`` and counts words by default; a null text has none.  The mix takes
    ``amount`` times all words, but no source more than ``most_repeats`` times.

    ``draws`` lists when the document is read and how many of its words: the
    document at the end of a source's target is cut short.  ``taken`` sums these
    words.  Documents without words are never drawn.  Repeated rows and null
    keys are placed like any others; the same rows and seed give the same mix.
    """
    words = F.regexp_count(F.coalesce(docs[text], F.lit("")), F.lit(WORDS)) if size is None else size
    rows = stored(docs.select(
        docs[key].alias("key"), docs[source].alias("source"), F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), docs[key]).alias("drawn"), F.monotonically_increasing_id().alias("row")))
    weight = F.expr("aggregate(slice(schedule, 2, size(schedule) - 1), 0d, (a, w) -> a + w)"
                    " + aggregate(slice(schedule, 1, size(schedule) - 1), 0d, (a, w) -> a + w)") / (
        2 * (F.size("schedule") - 1))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size"))
    sources = stored(sizes.alias("n").join(schedules.alias("s"), F.expr("n.source <=> s.source"), "left").select(
        "n.source", "size", F.when(F.size("schedule") > 1, F.expr("transform(schedule, w -> double(w))")).otherwise(
            F.raise_error(F.lit("a source has no schedule of two weights at least"))).alias("schedule")
    ).withColumn("weight", weight))
    targets = target_sizes(sources, amount, most_repeats).select(
        "source", F.col("size").alias("source_size"), "target", "schedule")

    found = _places(rows).alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))

    def draw(turn: Column) -> Column:
        first = F.col("start") + turn * F.col("source_size")
        taken = F.least(F.greatest(F.round("target").cast("long") - first, F.lit(0)), F.col("size"))
        share = (first + taken / 2) / F.greatest("target", F.lit(1.0))
        return F.struct(time_of(share, F.col("schedule")).alias("time"), taken.alias("words"))

    turns = F.expr(f"sequence(0L, {int(most_repeats) - 1}L)")
    return (found.select("key", "d.source", "size", "source_size", "target",
                         F.filter(F.transform(turns, draw), lambda d: d["words"] > 0).alias("draws"))
            .select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                    F.aggregate("draws", F.lit(0).cast("long"), lambda n, d: n + d["words"]).alias("taken"), "draws"))


def training_order(mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """(position, key, time, words): one row for each time that a document is
    read, numbered from 1 in the order of training."""
    drawn = mix.select(mix[key].alias("key"), F.inline("draws"))
    return ordered_positions(drawn, ["time", "key", "words"]).select(
        "position", F.col("key").alias(key), "time", "words")
