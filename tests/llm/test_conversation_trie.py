"""The prefix trie of conversations against one built node by node."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from storefeed.llm import conversation_trie
from storefeed.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        saved = sum((len(members[v]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", v[-1][1])) for v in below if v)
        leaves = sum(not any(len(w) == len(v) + 1 and w[:-1] == v for w in below) for v in below)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(v) == len(node) + 1 for v in below), leaves, saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def trie(spark, conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, TURNS), every).collect()), key=str)


# Made-up turns; few of them, so that openings recur.
@pytest.mark.parametrize("shard_bytes", [60, 400, 10 << 20])
def test_nodes_equal_brute_force_however_many_shards(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(conversation_trie, "SHARD_BYTES", shard_bytes)
    rng = random.Random(shard_bytes)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "hi", "how are you", "ça va bien ?"]))
    made = {rng.randrange(-50, 20_000): [turn() for _ in range(rng.randrange(5))] for _ in range(60)}
    made |= {30_000 + k: [("user", "hi")] * 3 for k in range(40)}                # copies
    made |= {40_000 + k: [("user", "hi")] * (k + 1) for k in range(8)}           # each the start of the next
    assert trie(spark, made) == brute_force(made)


def test_copies_over_several_blocks_of_ids_end_at_one_node(spark):
    made = {k * 3_000: [("user", "same words")] for k in range(12)}
    assert trie(spark, made) == brute_force(made)


def test_turn_order_nulls_and_repeats(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 5, "", ""), (2, 1, "user", "first"), (2, 5, "", ""),
            (None, 0, "user", "nobody's")]
    found = {(r.depth, r.conv_id, r.n_convs) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 2, 1)}


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    assert [r.n_convs for r in prefix_trie(none, spark.range(3).toDF("conv_id")).collect()] == [3]


def test_a_long_conversation_and_extra_columns(spark):
    rows = spark.range(3_000).selectExpr("7L conv_id", "id turn", "'user' role", "'again' text", "'x' path", "1 shard")
    nodes = prefix_trie(rows)
    assert nodes.count() == 3_001
    assert nodes.agg({"saved_tokens": "max"}).first()[0] == 0
