"""Periodic runs of words: stretches that repeat one short sequence over and over.

A run of period q is a stretch whose words q apart are identical. It shows as a
diagonal in the grid of equal words: each word has an earlier occurrence q
words before, and so has the next one. The grid is never built. Each word is
followed through its latest earlier occurrence only, once per scale k, where it
counts as equal with the 2**k words that end in it. Within a run of four periods
or more, the latest earlier occurrence at the scale of its period (2**k is
the power of two from q up) lies exactly q before, for over q words in a row: a
nearer one would give the run a smaller period. So one diagonal is active at a
scale; words with the same lag lengthen it, and where the lag changes it ends
and is a run if it is long enough. Time is n log n and memory follows the
text's length, however repetitive it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = "array<struct<start: long, length: long, period: long>>"


def periodic_runs(words: list[bytes], times: int = 4, least: int = 6) -> np.ndarray:
    """All maximal runs as rows (start, length, period), by start, then period.

    A run has its smallest period and at least ``times`` (3 or more) periods and
    ``least`` words.
    """
    if times < 3:
        raise ValueError("runs of fewer than 3 periods don't show at a single scale")
    codes: dict[bytes, int] = {}
    context = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    if len(codes) < 65_536:
        context = context.astype(np.uint16)  # sorted much faster
    n, width, runs = len(words), 1, [np.zeros((0, 3), np.int64)]
    at = np.arange(n)  # last words of the contexts that occur more than once
    while len(at) and (width // 2 + 1) * times <= n:
        order = np.argsort(context, kind="stable")
        same = context[order[1:]] == context[order[:-1]]
        lag = np.zeros(len(at), np.int64)
        lag[order[1:][same]] = (at[order[1:]] - at[order[:-1]])[same]
        # A diagonal goes on while neighbouring words have the same lag.
        begins = np.flatnonzero(np.r_[True, (np.diff(lag) != 0) | (np.diff(at) != 1)])
        ends, period = np.r_[begins[1:], len(at)] - 1, lag[begins]
        start = at[begins] - width + 1 - period
        length = at[ends] - start + 1
        long = (period > width // 2) & (period <= width) & (length >= np.maximum(least, times * period))
        runs.append(np.stack([start, length, period], axis=1)[long])
        # Contexts of twice the width: pairs of contexts that both occur more than once.
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        rank = np.zeros(len(at), np.int64)
        rank[order] = np.cumsum(np.r_[0, ~same]) if len(at) else 0
        at, rank = at[again], rank[again]
        before = np.searchsorted(at, at - width)
        paired = at[np.minimum(before, len(at) - 1)] == at - width if len(at) else again[:0]
        context = (rank[before[paired]] * n + rank[paired])
        at, width = at[paired], 2 * width
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stay when every run keeps only its first period."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:n]) == 0


def find_runs(documents: DataFrame, text_col: str = "text", times: int = 4, least: int = 6) -> DataFrame:
    """``documents`` with ``runs``, every run of the text, and ``collapsed``, the text without the repeats.

    Words are what white space (ASCII) parts. ``collapsed`` keeps a run's first
    period and joins the words left by one space. Null and empty texts have no
    runs and collapse to the empty text. Every row gives one row; columns of
    these two names are replaced.
    """
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                words = (text or b"").split()
                runs = periodic_runs(words, times, least)
                if len(runs):
                    words = [words[k] for k in np.flatnonzero(kept_words(len(words), runs)).tolist()]
                rows.append((list(map(tuple, runs.tolist())), b" ".join(words).decode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    found = F.pandas_udf(find, f"runs {RUN}, collapsed string")(F.col(text_col).cast("string").cast("binary"))
    own = [F.col(f"`{c}`") for c in documents.columns if c not in ("runs", "collapsed")]
    return documents.select(*own, found.alias("_found")).select(*own, "_found.*")
