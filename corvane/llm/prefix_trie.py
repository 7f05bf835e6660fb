"""The trie of conversation beginnings, to see what prompt caching would save.

A node is a distinct sequence of first turns.  Its digest is the exclusive or
of its turns' hashes with their places, so a window over each conversation
gives the digests of all its beginnings, and grouping by digest gives the
nodes.  No text is shuffled.

Figures of whole subtrees come from node tables in flat arrays.  A table has a
minimal perfect hash from digests to slots; a slot keeps its digest, so a
lookup of a node that lies elsewhere is noticed.  Sums go from slot to parent
slot, deepest nodes first.

Nodes that one conversation alone reaches need no table: they have one leaf
and save nothing.  The others are cut into shards at nodes with few members,
and what lies above the cuts is a small table of its own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvane.llm.text import mixed, stored
from corvane.operators.ordering import ordered_positions

BLOCK_BITS = 12
SHARD_MEMBERS = 1 << 12
MOST_CUTS = 1 << 12
_NODE = ("key bigint, check bigint, up_key bigint, up_check bigint, depth bigint, conv bigint, up_conv bigint, "
         "n_convs bigint, n_children bigint, n_leaves bigint, saved bigint")


class PerfectHash:
    """Gives each of n distinct 128-bit keys a slot of its own from 0 to n - 1.

    Every level is a bitmap twice the size of the keys that are left.  Keys
    that are alone in their place stay there, the others go down a level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, placed, rest = [], 0, keys
        while len(rest):
            size = 2 * len(rest)
            place = self._place(rest, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append((alone, np.cumsum(alone) + (placed - 1)))
            placed += int(alone.sum())
            rest = rest[~alone[place]]
        self.keys = np.empty_like(keys)
        self.keys[self._slots(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        # Levels take turns between the halves of the keys, so keys that agree
        # in one half still part.
        return (mixed(keys[:, level % 2] + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        out, on = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, ranks) in enumerate(self.levels):
            place = self._place(keys[on], level, len(alone))
            here = alone[place]
            out[on[here]] = ranks[place[here]]
            on = on[~here]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slots; -1 for keys that have none."""
        slots = self._slots(keys)
        if len(self.keys):
            slots[(self.keys[slots] != keys).any(axis=1)] = -1
        return slots


def _summed(nodes: pd.DataFrame) -> pd.DataFrame:
    """Adds to ``n_leaves`` and ``saved`` of every node those of its subtree."""
    def digests(key: str, check: str, rows=slice(None)) -> np.ndarray:
        return np.stack([nodes[c][rows].to_numpy(np.int64) for c in (key, check)], axis=1).view(np.uint64)

    slots = PerfectHash(digests("key", "check"))
    own = slots.find(digests("key", "check"))
    up = np.full(len(nodes), -1)
    has = nodes["up_key"].notna().to_numpy()
    up[has] = slots.find(digests("up_key", "up_check", has))
    parents, depths = np.empty(len(nodes), np.int64), np.empty(len(nodes), np.int64)
    parents[own], depths[own] = up, nodes["depth"]
    sums = np.empty((len(nodes), 2), np.int64)
    sums[own] = nodes[["n_leaves", "saved"]]
    order = np.argsort(-depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        level = level[parents[level] >= 0]
        np.add.at(sums, parents[level], sums[level])
    return nodes.assign(n_leaves=sums[own, 0], saved=sums[own, 1])


def _summed_group(table: pa.Table) -> pa.Table:
    # Arrow types keep 64-bit digests whole where a column has nulls.
    frame = table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
    full = [c for c in frame if not c.startswith("up_")]
    done = _summed(frame.astype({c: np.int64 for c in full}))
    return pa.Table.from_pandas(done, schema=table.schema, preserve_index=False)


def _packed(batches):
    """Sorted (key, check, conv) rows as lists of ids in text form."""
    for batch in batches:
        if not batch.num_rows:
            continue
        key, check, conv = (batch.column(i).to_numpy() for i in range(3))
        cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(check) != 0)) + 1
        starts, ids = [0, *cuts.tolist()], conv.tolist()
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c[starts]) for c in (key, check, conv)), pa.array(texts, pa.string())],
            names=["key", "check", "first", "ids"])


def _digested(batches):
    """One SHA-256 for each key over its lists in order."""
    def out(done):
        return pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.int64()),
             pa.array([d[2].hexdigest() for d in done], pa.string())], names=["key", "check", "ends_sha256"])

    open_key, done = None, []
    for batch in batches:
        for key, check, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
            if (key, check) == open_key:
                done[-1][2].update(b"," + ids.encode())
            else:
                open_key = key, check
                done.append((key, check, hashlib.sha256(ids.encode())))
        if len(done) > 1:
            yield out(done[:-1])
            done = done[-1:]
    if done:
        yield out(done)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(key, check, ends_sha256) of the ascending ids per node.  Ranges sort the
    ids, however many one node has; only packed lists meet in its digest."""
    order = ["key", "check", "conv"]
    packed = (ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_packed, "key bigint, check bigint, first bigint, ids string"))
    return (packed.repartition("key", "check").sortWithinPartitions("key", "check", "first")
            .mapInArrow(_digested, "key bigint, check bigint, ends_sha256 string"))


def beginnings(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
               turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv, depth, key, check, up_key, up_check, size, length): one row for
    each beginning of each conversation, the empty one included."""
    said = [F.coalesce(turns[c], F.lit("")) for c in (role, text)]
    rows = turns.where(turns[conversation].isNotNull()).select(
        turns[conversation].cast("long").alias("conv"), turns[turn].alias("turn"),
        *(F.xxhash64(F.lit(k), *said).alias(f"said{k}") for k in (1, 2)), F.length(said[1]).cast("long").alias("size"))
    placed = ordered_positions(rows, ["conv", F.col("turn").asc_nulls_first(), "said1", "said2"])
    spans = placed.groupBy("conv").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("length"))
    numbered = placed.join(spans, "conv").withColumn("depth", F.col("position") - F.col("start") + 1).select(
        "conv", "depth", "size", "length", F.shiftright("depth", BLOCK_BITS).alias("block"),
        *(F.xxhash64(f"said{k}", "depth").alias(f"hash{k}") for k in (1, 2)))

    # Digests run within blocks of a conversation, then from block to block.
    inside = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (numbered.where(F.col("length") >= 1 << BLOCK_BITS).groupBy("conv", "block")
              .agg(*(F.bit_xor(f"hash{k}").alias(f"all{k}") for k in (1, 2)))
              .select("conv", "block", *(F.bit_xor(f"all{k}").over(before).alias(f"before{k}") for k in (1, 2))))
    run = numbered.withColumns({f"run{k}": F.bit_xor(f"hash{k}").over(inside) for k in (1, 2)})
    key, check = (F.col(f"run{k}").bitwiseXOR(F.coalesce(f"before{k}", F.lit(0))) for k in (1, 2))
    deeper = run.join(blocks, ["conv", "block"], "left").select(
        "conv", "depth", key.alias("key"), check.alias("check"), key.bitwiseXOR(F.col("hash1")).alias("up_key"),
        check.bitwiseXOR(F.col("hash2")).alias("up_check"), "size", "length")
    if conversations is not None:
        known = conversations.select(conversations[conversation].cast("long").alias("conv")).dropna()
        spans = (known.distinct().join(spans, "conv", "full")
                 .select("conv", F.coalesce("length", F.lit(0)).alias("length")))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    return deeper.unionByName(spans.select(
        "conv", zero.alias("depth"), zero.alias("key"), zero.alias("check"), none.alias("up_key"),
        none.alias("up_check"), zero.alias("size"), "length"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text",
                shard_members: int = SHARD_MEMBERS) -> DataFrame:
    """One row for each distinct beginning, from the empty one at depth 0.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that start so,
    ``parent_conv_id`` that of the beginning one turn shorter (null at depth
    0).  ``n_children`` counts the beginnings one turn longer, ``n_leaves``
    those below that nothing continues.  ``saved_tokens`` sums, over the node
    and all below, the last text's characters times the members beyond the
    first: what need not be read again if beginnings are cached.
    ``ends_sha256`` digests the ids of the conversations that end here.

    Turns follow their number, null first; turns with equal numbers have a
    fixed order.  A null role or text is empty, and turns without a
    conversation id are left out.  ``conversations`` may name further
    conversations, which have no turns.  No conversations give no rows.
    """
    rows = stored(beginnings(turns, conversations, conversation, turn, role, text))
    nodes = stored(rows.groupBy("key", "check").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("length"),
        *(F.min(c).alias(c) for c in ("depth", "size", "up_key", "up_check"))))
    parents = nodes.select(F.col("key").alias("up_key"), F.col("check").alias("up_check"),
                           F.col("conv").alias("up_conv"), F.col("n_convs").alias("up_n"))
    children = nodes.where("depth > 0").groupBy(F.col("up_key").alias("key"), F.col("up_check").alias("check")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone"))
    found = stored(nodes.join(parents, ["up_key", "up_check"], "left").join(children, ["key", "check"], "left").select(
        "key", "check", "up_key", "up_check", "depth", "conv", "up_conv", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("length") == F.col("depth"), 1).otherwise(
            F.when(F.col("n_convs") == 1, 1).otherwise(F.col("alone"))).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), "up_n"))

    # At most MOST_CUTS nodes of a depth have more members than a shard.
    total = nodes.where("depth = 0").agg(F.max("n_convs")).first()[0] or 0
    most = max(shard_members, total // MOST_CUTS)
    shared = found.where("n_convs > 1")
    low = shared.where(F.col("n_convs") <= most)
    cuts = low.where(F.coalesce("up_n", F.lit(most + 1)) > most).select("key", "check")
    shards = rows.join(cuts, ["key", "check"]).select(
        "conv", F.expr(f"pmod(xxhash64(key), {1 + total // most})").alias("shard"))
    columns = [field.split()[0] for field in _NODE.split(", ")]
    lower = stored(low.join(shards, "conv").groupBy("shard").applyInArrow(
        lambda table: _summed_group(table.select(columns)), _NODE))

    below = lower.join(cuts, ["key", "check"], "left_semi").groupBy(
        F.col("up_key").alias("key"), F.col("up_check").alias("check")).agg(
        F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    upper = (shared.where(F.col("n_convs") > most).join(below, ["key", "check"], "left")
             .withColumn("n_leaves", F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)))
             .withColumn("saved", F.col("saved") + F.coalesce("more_saved", F.lit(0)))
             .select(*columns).groupBy().applyInArrow(_summed_group, _NODE))

    ends = _end_digests(rows.where("depth = length"))
    return (found.where("n_convs = 1").select(*columns).unionByName(lower).unionByName(upper)
            .join(ends, ["key", "check"], "left")
            .select(F.col("conv").alias("conv_id"), "depth", F.col("up_conv").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
