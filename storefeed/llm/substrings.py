"""Exact removal of repeated substrings by sorted suffixes.

A byte goes if some string of ``length`` bytes that covers it also starts
earlier in the corpus. Sorting every suffix would cost a hundred times the
corpus, so suffixes are taken at anchors: in each window of ``length`` bytes the
``GRAM`` bytes with the smallest hash are its anchor, so equal windows have
equal anchors at equal places. Then:

1. Neighbouring windows with one anchor form a stretch. Stretches are dealt by
   their anchor's hash; one that occurs earlier as a whole is repeated whole.
2. What is left open are first occurrences whose anchor also stands in other
   surroundings: the ends of repeated passages, a few percent of the text. Their
   suffixes from the anchor on are range-partitioned by their leading bytes with
   sampled splitters; each bucket sorts its windows by multikey quicksort and
   compares neighbours. Where a splitter falls within one anchor's suffixes, the
   windows around it are compared across buckets.

Step 1 compares 128 bits of hashes, step 2 the bytes themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefeed.llm.shared import slices, written

GRAM = 32
WINDOWS_AT_ONCE = 1 << 19          # positions fit into the low 20 bits of a hash
POSITION = np.uint64((1 << 20) - 1)
TEXT_PER_PART = 16 << 20           # bytes of text whose stretches are compared in one task
SLICE_BYTES = 8 << 20              # text taken at once in a task
ROWS_AT_ONCE = 4_096               # open stretches sorted together, unless one anchor has more
NO_ID = -(2**63)
STRETCH = np.dtype([("gram", "u8"), ("whole", "u8"), ("doc", "i8"), ("lo", "i4"), ("n", "u1"), ("at", "u1")])
SPANS = "doc long, lo int, n int, at int, open boolean"
# Powers of one odd base, and a value for each byte, as 64-bit numbers.
POWER = {1: np.uint64(0x9E3779B97F4A7C15)}
for _n in (2, 4, 8, 16, 32, 64):
    POWER[_n] = np.uint64(pow(int(POWER[1]), _n, 2**64))
BYTE = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def hashed(hashes: dict[int, np.ndarray], at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position, put together from powers of two."""
    total, n = np.zeros(len(at), np.uint64), 64
    while length:
        while length >= n:
            total = total * POWER[n] + hashes[n][at]
            at, length = at + n, length - n
        n //= 2
    return total


def stretches(text: np.ndarray, doc: int, length: int) -> list[np.ndarray]:
    """The stretches of a text: windows lo..lo+n whose anchor stands ``at`` bytes behind lo."""
    found, reach = [], length - GRAM + 1
    for start in range(0, len(text) - length + 1, WINDOWS_AT_ONCE):
        piece = text[start:start + WINDOWS_AT_ONCE + length - 1]
        hashes = {1: BYTE[piece]}
        for n in (2, 4, 8, 16, 32, 64):
            half = hashes[n // 2]
            hashes[n] = half[:-(n // 2)] * POWER[n // 2] + half[n // 2:]
        gram = (hashes[GRAM] ^ (hashes[GRAM] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        # Sliding minimum; the position in the low bits settles ties to the left.
        least, n = gram & ~POSITION | np.arange(len(gram), dtype=np.uint64), 1
        while 2 * n <= reach:
            least, n = np.minimum(least[:-n], least[n:]), 2 * n
        if reach > n:
            least = np.minimum(least[:n - reach], least[reach - n:])
        anchor = (least & POSITION).astype(np.int64)
        lo = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        hi = np.append(lo[1:], len(anchor)) - 1
        # The first and the last window cover the stretch.
        whole = (hashed(hashes, lo, length) * np.uint64(0xD6E8FEB86659FD93)
                 ^ hashed(hashes, hi, length) * np.uint64(0xA0761D6478BD642F) ^ (hi - lo).astype(np.uint64))
        out = np.empty(len(lo), STRETCH)
        out["gram"], out["whole"], out["doc"], out["lo"] = gram[anchor[lo]], whole, doc, lo + start
        out["n"], out["at"] = hi - lo, anchor[lo] - lo
        found.append(out)
    return found


def earliest(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first occurrences, rows that repeat an earlier one whole), both by content and place."""
    rows = rows[np.lexsort((rows["lo"], rows["doc"], rows["whole"], rows["gram"]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows["gram"][1:] != rows["gram"][:-1]) | (rows["whole"][1:] != rows["whole"][:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(rows) else np.zeros(0, int)
    # A row given twice is one place, not a repeat.
    return rows[new], rows[(rows["doc"] != rows["doc"][first]) | (rows["lo"] != rows["lo"][first])]


def multikey_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, group) that sorts rows of big-endian words; equal rows share a group.

    After each word only rows that still tie with a neighbour are sorted on.
    """
    order = np.argsort(words[:, 0], kind="stable")
    change = np.ones(len(words), bool)
    change[1:] = words[order[1:], 0] != words[order[:-1], 0]
    for column in range(1, words.shape[1]):
        alone = change & np.append(change[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            break
        group, own = np.cumsum(change)[tied], words[order[tied], column]
        again = np.lexsort((own, group))
        order[tied] = order[tied[again]]
        own = own[again]
        change[tied[1:]] |= (own[1:] != own[:-1]) & (group[1:] == group[:-1])
    return order, np.cumsum(change)


def _table(rows: np.ndarray, is_open: bool) -> pa.RecordBatch:
    columns = [pa.array(rows["doc"])] + [pa.array(rows[c].astype(np.int32)) for c in ("lo", "n", "at")]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(rows), is_open))], names=["doc", "lo", "n", "at", "open"])


def repeated_stretches(texts: DataFrame, length: int) -> DataFrame:
    """Stretches repeated whole, and those left open, as SPANS."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // TEXT_PER_PART))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, 1, SLICE_BYTES)):
            rows = [s for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for s in stretches(np.frombuffer(text.as_buffer() or b"", np.uint8), doc, length)]
            if not rows:
                continue
            # Repeats within the batch need no shuffle: a hot passage leaves here once.
            rows, repeats = earliest(np.concatenate(rows))
            part = (rows["gram"] >> np.uint64(24)) % np.uint64(parts)
            blobs = [(int(part[0]), True, repeats.tobytes())]
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            blobs += [(int(part[at[0]]), False, rows[at].tobytes()) for at in np.split(order, cuts)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blobs)], names=["part", "repeats", "rows"])

    def compare(group: pa.Table) -> pa.Table:
        blobs = {flag: [np.frombuffer(b.as_buffer(), STRETCH) for b, r in zip(group["rows"], group["repeats"].to_pylist())
                        if r == flag] for flag in (True, False)}
        rows, repeats = earliest(np.concatenate(blobs[False] or [np.zeros(0, STRETCH)]))
        other = np.zeros(len(rows), bool)  # the anchor stands in other surroundings too
        same = rows["gram"][1:] == rows["gram"][:-1]
        other[1:] |= same
        other[:-1] |= same
        done = [repeats, *blobs[True]]
        return pa.Table.from_batches([*(_table(r, False) for r in done), _table(rows[other], True)])

    dealt = texts.select("doc", F.col("text").cast("binary")).mapInArrow(deal, "part long, repeats boolean, rows binary")
    return dealt.groupBy("part").applyInArrow(compare, SPANS)


def compare_open(texts: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """Repeated windows among the open stretches, as SPANS."""
    places = (spans.where("open").groupBy("doc")
              .agg(F.collect_list(F.struct("lo", "n", "at")).alias("places")))
    rows = (texts.join(places, "doc").select("doc", F.col("text").cast("binary").alias("text"), F.explode("places").alias("p"))
            .select("doc", "p.*", F.expr("substring(text, p.lo + 1, p.n + %d)" % length).alias("bytes"))
            .withColumn("suffix", F.expr("substring(bytes, at + 1)")))

    def windows(table: pa.Table) -> tuple[np.ndarray, ...]:
        counts = table["n"].to_numpy().astype(np.int64) + 1
        row = np.repeat(np.arange(len(counts)), counts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
        sizes = counts + length - 1
        start = (np.cumsum(sizes) - sizes)[row] + step
        padded = np.zeros((len(row), -(-length // 8) * 8), np.uint8)
        padded[:, :length] = np.lib.stride_tricks.sliding_window_view(data, length)[start]
        return row, step, padded.view(">u8").astype(np.uint64), padded

    def judge(table: pa.Table, edges: set[bytes]) -> pa.RecordBatch:
        row, step, words, padded = windows(table)
        doc, lo = table["doc"].to_numpy()[row], table["lo"].to_numpy()[row] + step
        order, group = multikey_order(words)
        order = order[np.lexsort((lo[order], doc[order], group))]
        first = order[np.searchsorted(group, group)]
        repeats = np.zeros(len(row), bool)
        repeats[order] = (doc[order] != doc[first]) | (lo[order] != lo[first])
        # Windows of an anchor that may go on in the next bucket are compared once more.
        grams = [s[:GRAM] in edges for s in table["suffix"].to_pylist()]
        edge = ~repeats & np.array(grams, bool)[row]
        out = np.flatnonzero(repeats | edge)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[out]), pa.array(lo[out].astype(np.int32)),
             pa.array([padded[k, :length].tobytes() if edge[k] else None for k in out], pa.binary())],
            names=["doc", "lo", "bytes"])

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort a bucket in pieces that keep each anchor's suffixes together."""
        held, count, edges = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if edges is None:
                edges = {batch["suffix"][0].as_py()[:GRAM]}
            held.append(batch)
            count += batch.num_rows
            if count < ROWS_AT_ONCE:
                continue
            table = pa.Table.from_batches(held)
            grams = [s[:GRAM] for s in table["suffix"].to_pylist()]
            cut = next((k for k in range(count - 1, 0, -1) if grams[k] != grams[k - 1]), 0)
            if cut:
                yield judge(table.slice(0, cut), edges)
                held, count = table.slice(cut).to_batches(), count - cut
        if count:
            table = pa.Table.from_batches(held)
            yield judge(table, edges | {table["suffix"][count - 1].as_py()[:GRAM]})

    sorted_ = rows.repartitionByRange("suffix").sortWithinPartitions("suffix")
    found = written(sorted_.mapInArrow(bucket, "doc long, lo int, bytes binary"), "windows")
    order = Window.partitionBy("bytes").orderBy("doc", "lo")
    across = (found.where("bytes is not null").distinct().withColumn("k", F.row_number().over(order)).where("k > 1"))
    return (found.where("bytes is null").select("doc", "lo").union(across.select("doc", "lo"))
            .selectExpr("doc", "lo", "0 as n", "0 as at", "false as open"))


def removed(size: int, spans: np.ndarray, length: int) -> np.ndarray:
    """Edges of the maximal removed runs of a text: start, end, start, end, ..."""
    change = np.zeros(size + 1, np.int32)
    starts, ends = np.minimum(spans[:, 0], size), np.minimum(spans[:, 0] + spans[:, 1] + length, size)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Per row: id_col, n_bytes, runs (array of removed [start, end) in bytes), kept_sha256, kept.

    ``kept`` are the remaining UTF-8 bytes; cutting may split a character, so
    they are binary. Null texts count as empty. Documents are ordered by id, a
    null id first. Rows that share an id count as one document at one place.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    texts = documents.select(key.alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    long_enough = texts.where(F.octet_length("text") >= length)
    spans = written(repeated_stretches(long_enough, length), "stretches")
    spans = spans.where("not open").union(compare_open(long_enough, spans, length))
    per_doc = spans.groupBy("doc").agg(F.collect_list(F.struct("lo", "n")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, 1, SLICE_BYTES)):
            out = []
            for doc, text, own in zip(*(batch.column(k) for k in range(3))):
                text, runs = text.as_py(), np.zeros(0, np.int64)
                if own.is_valid:
                    fields = own.values.flatten()
                    runs = removed(len(text), np.stack([f.to_numpy() for f in fields], axis=1).astype(np.int64), length)
                edges = [0, *runs.tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((doc.as_py(), len(text), runs.reshape(-1, 2).tolist(), hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types],
                names=["doc", "n_bytes", "runs", "kept_sha256", "kept"])

    types = [pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string(), pa.binary()]
    joined = texts.join(per_doc, "doc", "left").select("doc", F.col("text").cast("binary"), "spans")
    made = joined.mapInArrow(cut, "doc long, n_bytes long, runs array<array<long>>, kept_sha256 string, kept binary")
    own_id = F.when(F.col("doc") != NO_ID, F.col("doc")).cast(documents.schema[id_col].dataType)
    return made.select(own_id.alias(id_col), "n_bytes", "runs", "kept_sha256", "kept")
