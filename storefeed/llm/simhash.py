"""Near-duplicate groups of documents by SimHash and vantage-point trees.

A fingerprint has 64 bits; documents link when theirs differ in at most
``max_bits``. Equal fingerprints collapse first, so copies cost one row. The
distinct ones are searched with vantage-point trees over the Hamming distance:

* the bits are dealt into bands; two fingerprints within ``max_bits`` differ by
  at most ``max_bits // bands`` bits in some band, so each band has a tree of
  its own that is searched with that much smaller radius;
* a tree node splits by distance to a vantage point. By the triangle inequality
  only points within the radius of the border can have partners on the other
  side, and those alone also visit it;
* the upper levels, grown from a bounded sample, deal the fingerprints into
  shards for Spark to shuffle; each shard grows its own lower levels.

A shard reports one link per member of a group, never all pairs, and the links
of all shards are joined by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefeed.llm.components import connected_components
from storefeed.llm.shared import written

SEED = 42
SAMPLE = 16_384        # fingerprints the shared upper levels are grown from
SHARD_ROWS = 20_000    # aim of rows per shard
LEAF = 256             # points compared directly
WORDS_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, ASCII letters lower-cased.

    Bit k is set if it is set in over half of the shingles' XXH64 hashes, each
    repeat counted. Fewer words than a shingle count as one shingle; none: 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist()
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, n, WORDS_AT_ONCE):
        hashes = np.array([digest(line[a:b], SEED) for a, b in
                           zip(starts[k:k + WORDS_AT_ONCE], ends[k:k + WORDS_AT_ONCE])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """(id, fp): the fingerprint of every row as a signed 64-bit integer."""
    kind = documents.schema[id_col].dataType.simpleString()

    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fps = np.array([fingerprint(t, shingle) for t in frame["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"id": frame["id"], "fp": fps})

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInPandas(compute, f"id {kind}, fp long")


def distance(a: np.ndarray, b: np.ndarray, mask: int) -> np.ndarray:
    return np.bitwise_count((a ^ b) & np.uint64(mask))


def split_point(points: np.ndarray, mask: int) -> tuple[int, int] | None:
    """(vantage point, border distance) that parts ``points`` best, or None if they can't be parted.

    Candidates are few points spread over the set; the one with the most even
    split wins. Points at the border distance lie inside.
    """
    best = None
    for k in np.unique(np.linspace(0, len(points) - 1, 5).astype(int)):
        d = distance(points, points[k], mask)
        inside = np.cumsum(np.bincount(d, minlength=65))
        border = int(np.argmin(np.abs(inside - len(points) / 2)))
        uneven = abs(int(inside[border]) - len(points) / 2)
        if inside[border] < len(points) and (best is None or uneven < best[0]):
            best = uneven, int(points[k]), border
    return best and best[1:]


def grow(points: np.ndarray, mask: int, depth: int) -> tuple | None:
    """Upper levels of a tree as (vantage, border, inside, outside); None is a shard."""
    split = split_point(points, mask) if depth and len(points) >= 32 else None
    if split is None:
        return None
    d = distance(points, np.uint64(split[0]), mask)
    return *split, grow(points[d <= split[1]], mask, depth - 1), grow(points[d > split[1]], mask, depth - 1)


def deal(tree: tuple | None, points: np.ndarray, mask: int, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, positions in ``points``) of every shard a point lives in or must visit."""
    todo, shard = [(tree, np.arange(len(points)))], 0
    while todo:
        node, at = todo.pop()
        if node is None:
            yield shard, at
            shard += 1
            continue
        d = distance(points[at], np.uint64(node[0]), mask)
        # A pair across the border has its inner point within the radius of it.
        todo += [(node[3], at[d > node[1] - radius]), (node[2], at[d <= node[1]])]


def links(points: np.ndarray, mask: int, radius: int, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``points`` within ``max_bits``, as arrays of positions.

    ``points`` differ; only pairs within ``radius`` under ``mask`` need be found.
    """
    found, todo = [], [(np.arange(len(points)), mask, radius)]
    while todo:
        at, mask, radius = todo.pop()
        own = points[at]
        split = split_point(own, mask) if len(at) > LEAF else None
        if split is None and len(at) > LEAF and mask != 2**64 - 1:
            todo.append((at, 2**64 - 1, max_bits))  # equal in this band: part by all bits
        elif split:
            d = distance(own, np.uint64(split[0]), mask)
            inner, outer = at[d <= split[1]], at[d > split[1] - radius]
            if len(outer) < len(at):
                todo += [(inner, mask, radius), (outer, mask, radius)]
                continue
            found += _direct(points, at, max_bits)
        else:
            found += _direct(points, at, max_bits)
    return found


def _direct(points: np.ndarray, at: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compare all of ``at`` in blocks; each group yields links from one member to the rest."""
    own, near = points[at], np.zeros(len(at), bool)
    for k in range(0, len(at), 1024):
        near[k:k + 1024] = (np.bitwise_count(own[k:k + 1024, None] ^ own) <= max_bits).sum(axis=1) > 1
    found, left = [], np.flatnonzero(near)
    while len(left):
        group, edge, left = [left[:1]], left[:1], left[1:]
        while len(edge) and len(left):
            hit = np.zeros(len(left), bool)
            for k in range(0, len(edge), 1024):
                hit |= (np.bitwise_count(own[edge[k:k + 1024], None] ^ own[left]) <= max_bits).any(axis=0)
            edge, left = left[hit], left[~hit]
            group.append(edge)
        members = at[np.concatenate(group)]
        found.append((np.full(len(members) - 1, members[0]), members[1:]))
    return found


def first_reachable(n: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the first one that the links (u, v) connect it to."""
    first = np.arange(n)
    while True:
        a, b = first[u], first[v]
        if (a == b).all():
            return first
        np.minimum.at(first, np.maximum(a, b), np.minimum(a, b))
        while (first[first] != first).any():
            first = first[first]


def near_links(distinct: DataFrame, max_bits: int = 3, bands: int = 2) -> DataFrame:
    """Links (u, v) between the distinct fingerprints ``fp`` that connect every near pair."""
    masks = [sum(1 << k for k in range(64) if k * bands // 64 == band) for band in range(bands)]
    radius = max_bits // bands
    rows = distinct.count()
    sample = np.array([r[0] for r in distinct.orderBy(F.xxhash64("fp")).limit(SAMPLE).collect()], np.int64).view(np.uint64)
    depth = max(0, int(np.ceil(np.log2(max(1, rows) / SHARD_ROWS))))
    trees = [grow(sample, mask, depth) for mask in masks]

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = frame["fp"].to_numpy(np.int64)
            for band, (tree, mask) in enumerate(zip(trees, masks)):
                for shard, at in deal(tree, points.view(np.uint64), mask, radius):
                    yield pd.DataFrame({"band": band, "shard": shard, "fp": points[at]})

    def search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(frame["fp"].to_numpy(np.int64))
        pairs = links(points.view(np.uint64), masks[int(key[0])], radius, max_bits)
        ends = [np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, int) for k in (0, 1)]
        first = first_reachable(len(points), *ends)
        member = np.flatnonzero(first < np.arange(len(points)))
        return pd.DataFrame({"u": points[member], "v": points[first[member]]})

    dealt = distinct.select("fp").mapInPandas(shards, "band int, shard int, fp long")
    return dealt.groupBy("band", "shard").applyInPandas(search, "u long, v long")


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of ``documents``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits. Texts without words (null, empty, blank) have
    fingerprint zero and link like any other. A null id never names a group
    that has another id. Repeated rows stay.
    """
    prints = written(fingerprints(documents, id_col, text_col, shingle), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("least"))
    groups = connected_components(near_links(distinct, max_bits))
    labels = (distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("component", F.coalesce("component", "fp")))
    least = labels.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labels.join(least, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
