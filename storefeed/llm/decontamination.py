"""Find benchmark passages in documents, also with a few edits.

A passage of m characters with at most k edits still shares m - q + 1 - k*q of
its q-grams with the original (the q-gram lemma), and all of them lie close to
one diagonal (position in the document minus position in the passage). So each
document's q-grams are looked up among the benchmark's and counted in
overlapping bands of diagonals; a band that reaches the count is verified by
banded alignment. Passages too short for an edit must occur word for word, between
word borders.

Text is compared in lower case with single spaces. Long texts are searched in
overlapping parts, so that memory doesn't grow with a text's length, however often
it repeats itself.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefeed.llm.shared import shared_folder

Q = 10
EDITS = 0.07            # edits allowed per character of a passage
BENCHMARK_CHARS = 4 << 20  # characters of the benchmark looked up in one pass over the documents
TABLE_BITS = 22
CHARS_AT_ONCE = 1 << 18    # of a text; parts overlap by more than a passage
PAIRS_AT_ONCE = 1 << 20    # equal q-grams counted at once
TOKEN = re.compile(r"\w+|[^\w\s]")


def plain(text: str | None) -> str:
    return " ".join(text.lower().split()) if text else ""


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the Q characters from each position."""
    if len(text) < Q:
        return np.zeros(0, np.uint32)
    one = text * np.uint32(0x9E3779B1)
    one ^= one >> np.uint32(15)
    two = one[:-1] * np.uint32(0x85EBCA6B) + one[1:]
    four = two[:-2] * np.uint32(0xC2B2AE35) + two[2:]
    eight = four[:-4] * np.uint32(0x27D4EB2F) + four[4:]
    mixed = eight[:-2] * np.uint32(0x165667B1) + two[8:]
    mixed ^= mixed >> np.uint32(16)
    return mixed * np.uint32(0x7FEB352D)


def budget(size: int | np.ndarray) -> int | np.ndarray:
    """Edits allowed in a passage; few enough that shared q-grams must remain."""
    return np.minimum((size * EDITS), (size - Q) // Q).astype(int)


class Benchmark:
    """The q-grams of a bounded number of passages, ready for look-up."""

    def __init__(self, items: list[tuple[int, str]]):
        whole = [(item, plain(text)) for item, text in items]
        self.short = defaultdict(list)  # by their first word or sign
        for item, text in whole:
            if budget(len(text)) < 1 and (first := TOKEN.search(text)):
                self.short[first[0]].append((item, text))
        texts = [(item, characters(text)) for item, text in whole if budget(len(text)) >= 1]
        self.items, self.texts = [i for i, _ in texts], [t for _, t in texts]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = budget(sizes)
        self.least = sizes - Q + 1 - self.edits * Q
        self.overlap = int((sizes + self.edits).max(initial=0)) + 1
        hashes = [gram_hashes(t) for t in self.texts]
        all_ = np.concatenate([np.zeros(0, np.uint32), *hashes])
        order = np.argsort(all_, kind="stable")
        self.hashes = all_[order]
        self.item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.at = np.concatenate([np.zeros(0, int), *(np.arange(len(h)) for h in hashes)])[order]
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[self.hashes >> np.uint32(32 - TABLE_BITS)] = True

    def shared(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(passage, diagonal) of every q-gram that the text shares with one, in bounded groups."""
        grams = gram_hashes(text)
        hits = np.flatnonzero(self.known[grams >> np.uint32(32 - TABLE_BITS)])
        low = np.searchsorted(self.hashes, grams[hits], "left")
        count = np.searchsorted(self.hashes, grams[hits], "right") - low
        before = np.cumsum(count) - count
        cuts = np.flatnonzero(np.diff(before // PAIRS_AT_ONCE)) + 1
        for part in np.split(np.arange(len(hits)), cuts):
            many = count[part]
            entry = np.repeat(low[part] - np.cumsum(many) + many, many) + np.arange(many.sum())
            yield self.item[entry], np.repeat(hits[part], many) - self.at[entry]

    def regions(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(passage, first diagonal, last diagonal) of neighbouring bands with enough shared q-grams."""
        keys, counts = [np.zeros(0, int)], [np.zeros(0, int)]
        origin = 2 * self.overlap  # keeps bands above 0, as diagonals may start before the text
        for passage, diagonal in self.shared(text):
            # k edits move an alignment by at most k diagonals.
            key, count = np.unique(passage * (1 << 40) + (diagonal + origin) // (self.edits[passage] + 1), return_counts=True)
            # Each band is two steps wide and overlaps the next, so one holds the whole alignment.
            keys += [key, key - 1]
            counts += [count, count]
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, np.concatenate(counts), len(keys))
        keys = keys[total >= self.least[keys >> 40]]
        for run in np.split(keys, np.flatnonzero(np.diff(keys) > 1) + 1) if len(keys) else ():
            passage, first, last = int(run[0] >> 40), int(run[0] & ((1 << 40) - 1)), int(run[-1] & ((1 << 40) - 1))
            step = int(self.edits[passage]) + 1
            yield passage, first * step - origin, (last + 2) * step - 1 - origin

    def short_matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item, 0, start, end) of the first place of each short passage that cuts no word."""
        seen = set()
        for token in TOKEN.finditer(text) if self.short else ():
            for item, passage in self.short.get(token[0], ()):
                start, end = token.start(), token.start() + len(passage)
                if (item, passage) not in seen and text.startswith(passage, start) and not re.fullmatch(r"\w\w", text[end - 1:end + 1]):
                    seen.add((item, passage))
                    yield item, 0, start, end

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item, edits, start, end) of the best place of each passage within its budget."""
        text = plain(text)
        whole, best = characters(text), {}
        step = max(CHARS_AT_ONCE, self.overlap)
        for offset in range(0, max(1, len(whole) - self.overlap), step):
            part = whole[offset:offset + step + self.overlap]
            for passage, first, last in self.regions(part):
                found = align(self.texts[passage], part, first, last)
                if found and found[0] <= self.edits[passage]:
                    found = found[0], found[1] + offset, found[2] + offset
                    best[passage] = min(found, best.get(passage, found))
        return [*((self.items[p], *found) for p, found in sorted(best.items())), *self.short_matches(text)]


def align(passage: np.ndarray, text: np.ndarray, first: int, last: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the passage in the text, within diagonals ``first`` to ``last``.

    Row by row through the passage; column k of a row is diagonal ``first + k``.
    The alignment may start and end anywhere in the band.
    """
    width, far = last - first + 1, len(passage) + len(text) + 1
    place = np.arange(width)
    diagonal = first + place
    cost = np.where((diagonal >= 0) & (diagonal <= len(text)), 0, far)
    start = diagonal.copy()
    padded = np.concatenate([text, [0]]).astype(np.int64)
    for row, char in enumerate(passage):
        at = row + diagonal
        inside = (at >= 0) & (at < len(text))
        wrong = padded[np.where(inside, at, -1)] != char
        step = np.where(inside, cost + wrong, far)
        skip = np.append(cost[1:] + 1, far)  # a passage character that the text lacks
        skip[(at + 1 < 0) | (at + 1 > len(text) + 1)] = far
        origin = np.where(skip < step, np.append(start[1:], 0), start)
        step = np.minimum(step, skip)
        # Extra text characters: the cheapest cell to the left, one edit a column.
        left = np.minimum.accumulate((step - place) * width + place)
        source = left % width
        cost, start = left // width + place, origin[source]
    end = int(np.argmin(cost))
    return (int(cost[end]), int(start[end]), int(len(passage) + diagonal[end])) if cost[end] < far else None


def contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id_col, item_id, edits, start, end): documents that hold a benchmark passage.

    Clean documents have no row. Positions count characters of the text in lower
    case with single spaces. Null texts hold nothing; null and blank passages are
    not looked for. The benchmark is taken in blocks of bounded size, each in one
    pass over the documents.
    """
    spark = documents.sparkSession
    schema = f"{id_col} {documents.schema[id_col].dataType.simpleString()}, item_id long, edits int, start int, end int"
    path = shared_folder(spark, "contaminated")
    texts = documents.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    spark.createDataFrame([], schema).write.parquet(path)

    def scan(block: list[tuple[int, str]]) -> None:
        passages = Benchmark(block)

        def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found = [(doc, *match) for doc, text in zip(frame[id_col], frame["text"]) for match in passages.matches(text)]
                yield pd.DataFrame(found, columns=[id_col, "item_id", "edits", "start", "end"])

        texts.mapInPandas(search, schema).write.mode("append").parquet(path)

    block, size = [], 0
    rows = benchmark.select(F.col(item_col).cast("long"), F.col(item_text_col)).where(F.col(item_text_col).isNotNull())
    for item, text in rows.distinct().toLocalIterator():
        if block and size + len(text) > BENCHMARK_CHARS:
            scan(block)
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        scan(block)
    return spark.read.schema(schema).parquet(path)
