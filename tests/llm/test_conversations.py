"""The trie of conversation beginnings against a plain one; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from corvane.llm import prefix_trie

TURNS = "conv_id int, turn int, role string, text string, key string"


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], children[node]
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + (len(own) - 1) * len(node[-1][1] if node else "")
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_members", [2, 20, prefix_trie.SHARD_MEMBERS])
def test_trie(spark, shard_members):
    draw = random.Random(1)
    rows = [(None, 1, "user", "no conversation", "x")]
    conversations = {900: [], 901: []}
    for conv in range(120):
        turns = [(draw.choice(["user", "", "é"]), draw.choice(["hi", "", "日本", "more"]))
                 for _ in range(draw.choice([1, 2, 3, 7]))] if conv % 3 else [("user", "copied"), ("", "x")] * 4
        conversations[conv] = turns
        rows += [(conv, i * 2 if i else None, role or None, text or None, "x") for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    more = spark.createDataFrame([(900,), (901,), (3,), (900,), (None,)], "conv_id int")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), more, shard_members=shard_members)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(conversations)


def test_long_conversations_that_share_all_but_the_end(spark):
    turns = {c: [("user", f"t{i}") for i in range(9000)] + [("user", f"end {c}")] for c in range(3)}
    rows = [(c, i, role, text, None) for c, own in turns.items() for i, (role, text) in enumerate(own)]
    found = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert len(found) == 9001 + 3
    assert found[0, 0].n_leaves == found[0, 9000].n_children == 3
    assert found[0, 0].saved_tokens == 2 * sum(len(f"t{i}") for i in range(9000))


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_perfect_hash_of_keys_that_agree_in_a_half():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (500, 2), dtype=np.uint64)
    keys[:250, 0] = keys[0, 0]
    keys[250:, 1] = keys[400, 1]
    slots = prefix_trie.PerfectHash(keys)
    assert sorted(slots.find(keys)) == list(range(500))
    assert (slots.find(keys ^ np.uint64(1)) == -1).all()
