"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are cut into segments; from a segment's mean and deviation alone follows
a lower bound of the squared distance of two vectors, and with their lengths an
upper bound of their inner product:

    q.x <= sum over segments of n * (mean_q * mean_x + dev_q * dev_x)

A rotation, which changes no inner product, first brings most of the vectors'
spread into few leading components, where segments are short. The bounds are taken
with few, then more segments. A query's most promising candidates get their exact
products first; of the others, only those whose bound reaches the kth best of these
get theirs.

Queries and candidates are dealt into a grid of bounded blocks, one task a
cell, so neither side has to fit anywhere as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = (1, 4, 16)          # segments per level
CANDIDATES_PER_CELL = 8_192
QUERIES_PER_CELL = 2_048
BLOCK = 256                  # queries taken at once
DENSE = 0.1                  # from this share of remaining pairs on, products are cheaper as one matrix


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: float = 256.0) -> DataFrame:
    """(id, v): floor(scale * x) per component; rows without id, or with a null, NaN
    or infinite component, or without a vector, are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(id_col).alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of integers; shorter vectors are filled with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), max([1, *sizes])), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, weighted so that a dot product gives the bound.

    Segments grow in length from the first component to the last.
    """
    edges = np.unique(np.geomspace(1, rows.shape[1] + 1, segments + 1).round().astype(int) - 1)
    size = np.diff(edges)
    mean = np.add.reduceat(rows, edges[:-1], axis=1) / size
    square = np.add.reduceat(rows * rows, edges[:-1], axis=1) / size
    dev = np.sqrt(np.maximum(square - mean * mean, 0))
    return np.hstack([mean * np.sqrt(size), dev * np.sqrt(size)])


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(query, row, score) of each query's best k rows, ties to the smaller id, and the number of exact products."""
    width = max(queries.shape[1], rows.shape[1])
    queries, rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, rows))
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width
    exact = np.float64 if reach < 2**52 else np.int64  # doubles hold these sums exactly
    q, x = queries.astype(exact), rows.astype(exact)
    real = rows.astype(float)
    _, axes = np.linalg.eigh(real.T @ real)
    axes = axes[:, ::-1]  # the widest spread first
    levels = [(_statistics(queries @ axes, n), _statistics(real @ axes, n)) for n in LEVELS]
    slack = 1 + 1e-9 * reach  # for rounding
    found, products = [], 0
    for start in range(0, len(q), BLOCK):
        part = slice(start, start + BLOCK)
        other = ids != query_ids[part, None]
        least = np.full(len(other), -np.inf)
        if len(x) > k + 1:
            of_q, of_x = levels[-1]
            means = of_x.shape[1] // 2
            promising = np.where(other, of_q[part, :means] @ of_x[:, :means].T, -np.inf)
            first = np.argpartition(-promising, k - 1, axis=1)[:, :k]
            scores = np.einsum("qd,qkd->qk", q[part], x[first])
            least = np.where(np.take_along_axis(other, first, 1).all(axis=1), scores.min(axis=1), -np.inf)
            products += first.size
        open_ = other
        for of_q, of_x in levels:
            open_ = open_ & (of_q[part] @ of_x.T + slack >= least[:, None])
        if open_.mean() > DENSE:
            products += open_.size
            product = q[part] @ x.T
            at, row = np.nonzero(open_ & (product >= least[:, None]))
            score = product[at, row]
        else:
            at, row = np.nonzero(open_)
            products += len(at)
            score = np.concatenate([np.zeros(0, exact), *(
                np.einsum("pd,pd->p", q[part][at[some:some + 65_536]], x[row[some:some + 65_536]])
                for some in range(0, len(at), 65_536))])
        order = np.lexsort((ids[row], -score, at))
        at, row, score = at[order], row[order], score[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        found.append((at[rank < k] + start, row[rank < k], score[rank < k]))
    return *(np.concatenate(c) for c in zip(*found)), products


def _deal(n: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")


def _every(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best candidates but itself.

    Both inputs are (id, v) as of ``quantised``. Vectors of different lengths
    compare as if filled with zeros. A query id given twice counts once; a
    query without candidates has no rows.
    """
    queries = queries.groupBy("id").agg(F.max("v").alias("v"))
    across = max(1, -(-candidates.count() // CANDIDATES_PER_CELL))
    down = max(1, -(-queries.count() // QUERIES_PER_CELL))
    left = queries.withColumn("down", _deal(down)).withColumn("across", _every(across))
    right = candidates.withColumn("across", _deal(across)).withColumn("down", _every(down))

    def cell(own: pa.Table, rows: pa.Table) -> pa.Table:
        names = [own["id"].to_numpy(), rows["id"].to_numpy()]
        if len(own) and len(rows):
            at, row, score, _ = best_in_block(_matrix(own["v"]), names[0], _matrix(rows["v"]), names[1], k)
            columns = names[0][at], names[1][row], score.astype(np.int64)
        else:
            columns = [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    best = (left.groupBy("across", "down").cogroup(right.groupBy("across", "down"))
            .applyInArrow(cell, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
