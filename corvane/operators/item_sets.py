"""Sets of items that many users rated in full, and the rules they yield."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.operators.corating import user_item_sets
from corvane.operators.pairs import group_pairs
from corvane.session import checkpointed

RULES = "if_items string, then_item bigint, n_users bigint, confidence double, lift double"


def frequent_item_sets(user_items: DataFrame, min_users: int) -> DataFrame:
    """``items`` (ascending), ``n_users`` of every set of items that ``min_users``
    or more users rated in full.  ``user_items`` holds distinct (user_id, item)
    rows without nulls.

    Sets grow by one item a round.  A set is written from its rarest item to its
    most common one.  Two frequent sets that differ only in their last item make
    a longer one, whose users are those that both have.  A row holds one set and
    one user, so a long history or a popular item is spread over many tasks.
    """
    found = []
    common = user_items.groupBy("item").agg(F.count(F.lit(1)).alias("n_users")).filter(F.col("n_users") >= min_users)
    held = checkpointed(user_items.join(common, "item").select(
        F.array().cast("array<bigint>").alias("begin"), F.struct("n_users", "item").alias("last"), "user_id"))
    level = checkpointed(common.select(F.array("item").alias("items"), "n_users"))
    while not level.isEmpty():
        found.append(level.select(F.array_sort("items").alias("items"), "n_users"))
        pairs = group_pairs(held.select(F.struct("begin", "user_id").alias("_of"), "last"), "_of", "last", [])
        grown = checkpointed(pairs.groupBy(F.col("_of.begin").alias("begin"), "last1", "last2")
                             .agg(F.count(F.lit(1)).alias("n_users")).filter(F.col("n_users") >= min_users))
        longer = F.concat("begin", F.array("last1.item"))
        level = grown.select(F.concat(longer, F.array("last2.item")).alias("items"), "n_users")
        # Users of the rarer set that have the other one too.
        held = checkpointed(grown.drop("n_users").join(held.withColumnRenamed("last", "last1"), ["begin", "last1"])
                            .join(held.withColumnRenamed("last", "last2"), ["begin", "last2", "user_id"], "left_semi")
                            .select(longer.alias("begin"), F.col("last2").alias("last"), "user_id"))
    return reduce(DataFrame.unionByName, found, level)


def item_set_rules(ratings: DataFrame, one_user_in: int = 20000, least_users: int = 10) -> DataFrame:
    """Who rated ``if_items`` also rated ``then_item``: one row for every
    frequent set of two or more items and every item in it.

    A set is frequent if one in ``one_user_in`` users, and at least
    ``least_users``, rated all of it.  ``lift`` compares the confidence with the
    share of all users who rated ``then_item``.
    """
    # A missing user id counts as one user; the prefix keeps it apart from all others.
    user = F.coalesce(F.concat(F.lit("u"), "user_id"), F.lit(""))
    user_items = checkpointed(user_item_sets(ratings).withColumn("user_id", user))
    n = user_items.select("user_id").distinct().count()
    if n == 0:
        return ratings.sparkSession.createDataFrame([], RULES)
    sets = checkpointed(frequent_item_sets(user_items, max(least_users, -(-n // one_user_in))))
    rules = (sets.filter(F.size("items") > 1)
             .select("items", "n_users", F.explode("items").alias("then_item"))
             .withColumn("if_items", F.array_join(F.array_remove("items", F.col("then_item")), ",")))
    held = sets.select(F.array_join("items", ",").alias("if_items"), F.col("n_users").alias("_if"))
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("then_item"), F.col("n_users").alias("_then"))
    confidence = F.col("n_users") / F.col("_if")
    return rules.join(held, "if_items").join(single, "then_item").select(
        "if_items", "then_item", "n_users", confidence.alias("confidence"),
        (confidence / (F.col("_then") / F.lit(n))).alias("lift"))
