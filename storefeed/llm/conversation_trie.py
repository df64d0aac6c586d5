"""Prefix trie of conversations: how many share which opening turns, and what that saves.

Each turn becomes a fixed-width id (a digest of role and text, then its number of
words) and each conversation the string of its turns' ids. Equal conversations
collapse. The distinct ones are sorted by Spark into range shards, so that those
with the same opening stand together, and a frequent opening may cover many
shards. A shard numbers its turn ids and grows a ternary search tree, inserting
the middle sequence first, then the middles of both halves, and so on; no level
leans to one side. One pass from the last node to the first adds up members,
leaves and savings. Only nodes on the border of two shards occur twice; what
shards report of those is made to add up, and is merged by key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefeed.llm.shared import written

TURN = 20               # bytes of a turn's id: 16 of its digest, 4 of its number of words
SHARD_BYTES = 10 << 20  # aim of id bytes per shard, about half a million turns
NOBODY = hashlib.sha256().hexdigest()
PART = ("shard long, key binary, depth long, conv_id long, parent_key binary, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): each conversation as the ids of its turns in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn_id = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(n_words), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", turn_id.alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))  # null turns first
    return (rows.where("conv_id is not null").groupBy("conv_id")
            .agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["id"]), "")).alias("path")))


def sequences(conversations: DataFrame) -> DataFrame:
    """Distinct paths in range shards: (shard, path, n, least, ends), from (conv_id, path).

    ``ends`` is the SHA-256 of the path's conversation ids in order, joined by
    commas. Ids are joined in blocks first, so that a path of very many
    conversations reaches its shard as few rows, which are hashed one by one.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = written(conversations.groupBy("path", F.shiftright("conv_id", 12).alias("block"))
                     .agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), ids.alias("ids")), "paths")
    size = blocks.agg(F.sum(F.length("path") + 32)).first()[0] or 0

    def collapse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, path, n, least, digest = TaskContext.get().partitionId(), None, 0, 0, None
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                if row.path == path:
                    n, least = n + row.n, min(least, row.least)
                    digest.update(b"," + row.ids.encode())
                    continue
                if path is not None:
                    rows.append((shard, path, n, least, digest.hexdigest()))
                path, n, least, digest = row.path, row.n, row.least, hashlib.sha256(row.ids.encode())
            yield pd.DataFrame(rows, columns=["shard", "path", "n", "least", "ends"])
        if path is not None:
            yield pd.DataFrame([(shard, path, n, least, digest.hexdigest())], columns=["shard", "path", "n", "least", "ends"])

    return written(blocks.repartitionByRange(1 + size // SHARD_BYTES, "path").sortWithinPartitions("path", "block")
                   .mapInPandas(collapse, "shard long, path binary, n long, least long, ends string"), "sequences")


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """Number of turns two paths have in common at their start; -1 if one is missing."""
    if a is None or b is None:
        return -1
    size = min(len(a), len(b)) // TURN
    x, y = (np.frombuffer(p, f"V{TURN}", size) for p in (a, b))
    return int(np.argmin(np.r_[x == y, False]))


class Tree:
    """Ternary search tree over numbered turns; node 0 is the root, before any turn."""

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.down, self.up = [-1], [0], [0], [0], [0]

    def _new(self, turn: int, up: int) -> int:
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.down, 0), (self.up, up)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> list[int]:
        """Add a sequence; return its nodes from the root on."""
        nodes = [0]
        for turn in turns:
            side, at = self.down, nodes[-1]
            while side[at]:
                at = side[at]
                if turn == self.turn[at]:
                    break
                side = self.low if turn < self.turn[at] else self.high
            else:
                side[at] = at = self._new(turn, nodes[-1])
            nodes.append(at)
        return nodes


def middles_first(n: int) -> Iterator[int]:
    """0 to n - 1: the middle, then the middles of both halves, and so on."""
    todo = [(0, n)]
    for start, end in todo:
        if start < end:
            middle = (start + end) // 2
            yield middle
            todo += [(start, middle), (middle + 1, end)]


def grow(shard: int, rows: pd.DataFrame, before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """What a shard knows of each of its nodes.

    ``before`` and ``after`` are the neighbouring shards' nearest paths. A node
    that they share gets a key. It counts as a node in the first of its shards
    only, so that its numbers add up over the shards.
    """
    rows = rows.sort_values("path", ignore_index=True)
    every = np.frombuffer(b"".join(rows["path"]), np.uint8).reshape(-1, TURN)
    distinct, codes = np.unique(every, axis=0, return_inverse=True)
    words = [*distinct[:, 16:].copy().view(">u4").ravel().tolist(), 0]  # the root's turn, -1, has none
    codes, ends = codes.ravel().tolist(), [0, *np.cumsum(rows["path"].map(len) // TURN).tolist()]
    tree, last = Tree(), {}
    for k in middles_first(len(rows)):
        last[tree.insert(codes[ends[k]:ends[k + 1]])[-1]] = k
    size, up = len(tree.turn), tree.up
    n, least, digest = [0] * size, [2**63 - 1] * size, [None] * size
    for node, k in last.items():
        n[node], least[node], digest[node] = int(rows["n"][k]), int(rows["least"][k]), rows["ends"][k]

    keys, old = [None] * size, [False] * size
    final = len(rows) - 1
    for k, neighbour in ((0, before), (final, after)):
        path, so_far = rows["path"][k], hashlib.sha256()
        nodes = tree.insert(codes[ends[k]:ends[k + 1]])
        for d in range(shared_turns(path, neighbour) + 1):
            so_far.update(path[(d - 1) * TURN:d * TURN] if d else b"")
            keys[nodes[d]] = so_far.digest()
            old[nodes[d]] |= neighbour is before
    goes_on = shared_turns(rows["path"][final], after) * TURN == len(rows["path"][final])  # into the next shard

    depth, children, leaves, saved = [0] * size, [0] * size, [0] * size, [0] * size
    for node in range(1, size):
        depth[node] = depth[up[node]] + 1
    for node in range(size - 1, -1, -1):  # children come after their parents
        if not tree.down[node] and not (goes_on and last.get(node) == final):
            leaves[node] = 1
        saved[node] += (n[node] - (not old[node])) * words[tree.turn[node]]
        if node:
            above = up[node]
            n[above] += n[node]
            least[above] = min(least[above], least[node])
            children[above] += not old[node]
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    parent_key = [None] + [keys[up[v]] for v in range(1, size)]
    parent = [None] + [least[up[v]] if keys[up[v]] is None else None for v in range(1, size)]
    return pd.DataFrame({"shard": shard, "key": keys, "depth": depth, "conv_id": least, "parent_key": parent_key,
                         "parent_conv_id": pd.array(parent, "Int64"), "n_convs": n, "n_children": children,
                         "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": digest})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for the first d turns (role and text) of its members;
    the root, of depth 0, for all conversations. Columns: ``conv_id``, the node's
    smallest member; ``depth``; ``parent_conv_id``, the same of the node one turn
    shorter (root: null); ``n_convs``, ``n_children`` and ``n_leaves`` (nodes
    without children at or below it); ``saved_tokens``, the words that storing each
    turn at or below the node once would save; ``ends_sha256``, a digest of the
    members that end here, in order.

    ``conversations`` (conv_id) may name conversations without any turn, which
    end at the root. A null role or text is empty; null turns come first, and
    turns with the same number are ordered by a digest. Repeated rows are turns
    of their own. Rows without a conv_id belong to no conversation. Without
    conversations there is no node. One conversation must fit into a task, at 20
    bytes a turn.
    """
    rows = sequences(paths(turns, conversations))
    order = Window.orderBy("shard")  # one row per shard
    edges = (rows.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("final"))
             .select("shard", F.lag("final").over(order).alias("before"), F.lead("first").over(order).alias("after")))

    def grown(shard: tuple, rows: pd.DataFrame, edge: pd.DataFrame) -> pd.DataFrame:
        return grow(int(shard[0]), rows, edge["before"][0], edge["after"][0])

    parts = written(rows.groupBy("shard").cogroup(edges.groupBy("shard")).applyInPandas(grown, PART), "nodes")
    border = parts.where("key is not null")
    merged = border.groupBy("key").agg(
        F.min("shard").alias("shard"), *(F.min(c).alias(c) for c in ("depth", "conv_id", "parent_key", "parent_conv_id")),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"))
    # A node on the border tells its least member to its children shard by shard, so that none has all to serve.
    parents = (border.select("shard", "key").join(merged.select("key", F.col("conv_id").alias("parent")), "key")
               .withColumnRenamed("key", "parent_key"))
    nodes = parts.where("key is null").unionByName(merged)
    below = nodes.where("parent_key is not null").join(parents, ["shard", "parent_key"])
    return (nodes.where("parent_key is null").withColumn("parent", F.col("parent_conv_id"))
            .unionByName(below).select(
                "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                "saved_tokens", F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256")))
