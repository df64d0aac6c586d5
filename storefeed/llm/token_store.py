"""Token ids of a corpus as a bit-plane-shuffled, compressed table.

Ids of all documents, in ascending id order, form one stream per shard. The
stream is cut into blocks of a fixed number of ids; a block is transposed into
planes (all lowest bytes, then all second bytes, ... or single bits), and each
plane is compressed with zstandard on its own, so the nearly constant high
planes cost almost nothing.

A store is a folder with two Parquet tables:

* ``blocks``: shard, chunk, n_ids, the planes, and which documents end where;
* ``index``: per chunk, the corpus-wide position of its first id.

Shards are ranges of document ids, so ascending (shard, chunk) is the order of
the corpus. Null texts count as empty. A null document id sorts first.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storefeed.llm.shared import slices

BLOCK_IDS = 65_536
BLOCKS = ("shard int, chunk int, n_ids int, first_doc long, doc_ids array<long>, "
          "doc_ends array<int>, planes array<binary>")
PIECES = ("shard int, doc_no long, doc_id long, chunk int, at int, n_ids int, crc long, ids binary")
# Words held at once; beyond it the memory starts anew.
REMEMBERED_WORDS = 250_000
# Text encoded at once, in bytes: bounds a task's memory whatever the batch size.
SLICE_BYTES = 4 << 20
# Where a word of Latin letters ends and its punctuation starts.
WORD_END = "([a-zß-öø-ÿ])([.,:;!?#$%&*|])"


class WordEncoder:
    """Ids of texts for tokenizers that drop white space, encoding each word once.

    Holds for tokenizers that ignore case, never merge across white space and
    part letters from punctuation; other tokenizers take ``whole_texts``.
    """

    def __init__(self, tokenizer: str, whole_texts: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.whole_texts = whole_texts
        self.known: dict[str, bytes] = {}
        if not whole_texts and hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)  # words are remembered here, and its memory outlives the task
        added = [str(t.content).lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = "|".join(map(re.escape, added)) or "$^"
        # Byte-level models store plain letters as themselves, so such words can skip normalising.
        probe = self.tokenizer.encode("probe", add_special_tokens=False).ids
        self.letters_as_is = [t.id for t in self.tokenizer.model.tokenize("probe")] == probe

    def _learn(self, words: list[str]) -> None:
        tokenize = self.tokenizer.model.tokenize
        other = []
        for word in words:
            if self.letters_as_is and word.isascii() and word.isalpha():
                self.known[word] = array("I", [token.id for token in tokenize(word)]).tobytes()
            else:
                other.append(word)
        for word, encoding in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = array("I", encoding.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids per text, all ids one after another)."""
        texts_lower = pc.ascii_lower(texts)
        # Text that spells out an added token is read as that token, but only as a whole.
        if self.whole_texts or pc.any(pc.match_substring_regex(texts_lower, self.added)).as_py():
            rows = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            counts = np.array([len(r) for r in rows], np.int64)
            return counts, np.array([i for r in rows for i in r], np.uint32)
        texts = pc.replace_substring_regex(texts_lower, WORD_END, r"\1 \2")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        unique = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if new := [w for w in unique if w not in self.known]:
            self._learn(new)
        ids = [self.known[w] for w in unique]
        lengths = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        first = np.cumsum(lengths, dtype=np.int32) - lengths
        index = coded.indices.to_numpy(zero_copy_only=False)
        each = lengths[index]
        ends = np.concatenate([[0], np.cumsum(each, dtype=np.int64)])
        at = np.repeat((first[index] - ends[:-1]).astype(np.int32), each)
        at += np.arange(len(at), dtype=np.int32)
        offsets = words.offsets.to_numpy()
        return np.diff(ends[offsets - offsets[0]]), flat[at]


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Transpose ids into 4 byte planes (or 32 bit planes), each compressed."""
    planes = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little").T, axis=1) if bits else planes.T
    pack = zstandard.ZstdCompressor(level=1)
    return [pack.compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of ``to_planes``; the number of planes tells bytes from bits."""
    unpack = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(unpack.decompress(p), np.uint8) for p in planes]) if n_ids else np.zeros((4, 0), np.uint8)
    if len(planes) == 32 and n_ids:
        rows = np.packbits(np.unpackbits(rows, axis=1)[:, :n_ids], axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def write_token_store(documents: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int | None = 1, block_ids: int = BLOCK_IDS,
                      bits: bool = False, whole_texts: bool = False) -> None:
    """Encode every text, append ``end_id`` to each, and write the store at ``path``.

    ``tokenizer`` is the JSON of a tokenizer of the tokenizers library.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer, whole_texts)
        shard = TaskContext.get().partitionId()
        pending, held, chunk, first_doc, ended = [], 0, 0, 0, []  # ended: (doc_id, end within the pending ids)

        def block(ids: np.ndarray, docs: list[tuple]) -> pa.RecordBatch:
            row = {"shard": shard, "chunk": chunk, "n_ids": len(ids), "first_doc": first_doc,
                   "doc_ids": [d for d, _ in docs], "doc_ends": [e for _, e in docs], "planes": to_planes(ids, bits)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int32()),
                            ("first_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("doc_ends", pa.list_(pa.int32())), ("planes", pa.list_(pa.binary()))])
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                pa.default_memory_pool().release_unused()
                counts, ids = encoder.encode(pc.fill_null(part.column(1), ""))
                if end_id is not None:
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    counts = counts + 1
                ended += zip(part.column(0).to_pylist(), (held + np.cumsum(counts)).tolist())
                pending.append(ids)
                held += len(ids)
                if held < block_ids:
                    continue
                stream, at = np.concatenate(pending), 0
                while len(stream) - at >= block_ids:
                    n = next((k for k, (_, end) in enumerate(ended) if end > at + block_ids), len(ended))
                    yield block(stream[at:at + block_ids], [(d, e - at) for d, e in ended[:n]])
                    ended, first_doc, chunk, at = ended[n:], first_doc + n, chunk + 1, at + block_ids
                pending, held = [stream[at:]], len(stream) - at
                ended = [(d, e - at) for d, e in ended]
        if held or ended:
            yield block(np.concatenate(pending), ended)

    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(blocks, BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    chunks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").select("shard", "chunk", "n_ids")
    # One row per write task.
    before, bases = 0, []
    for shard, n_ids in sorted(chunks.groupBy("shard").agg(F.sum("n_ids")).collect()):
        bases.append((shard, before))
        before += n_ids
    bases = spark.createDataFrame(bases, "shard int, base long")
    (chunks.join(F.broadcast(bases), "shard")
     .select("shard", "chunk", "n_ids", (F.col("base") + F.col("chunk").cast("long") * block_ids).alias("first_id"))
     .write.parquet(f"{path}/index"))


def _pieces(spark: SparkSession, path: str, with_ids: bool) -> DataFrame:
    """What each block holds of each document, with the corpus-wide position."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["n_ids"])
                ends = row["doc_ends"] + [row["n_ids"]] * (not row["doc_ends"] or row["doc_ends"][-1] < row["n_ids"])
                doc_ids = row["doc_ids"] + [None] * (len(ends) - len(row["doc_ids"]))
                starts = [0, *ends[:-1]]
                own = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                k = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * k, pa.int32()),
                     pa.array(range(row["first_doc"], row["first_doc"] + k), pa.int64()),
                     pa.array(doc_ids, pa.int64()), pa.array([row["chunk"]] * k, pa.int32()),
                     pa.array(starts, pa.int32()), pa.array(np.subtract(ends, starts), pa.int32()),
                     pa.array([zlib.crc32(x) for x in own], pa.int64()),
                     pa.array(own if with_ids else [None] * k, pa.binary())],
                    names=["shard", "doc_no", "doc_id", "chunk", "at", "n_ids", "crc", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").mapInArrow(pieces, PIECES)
    index = spark.read.schema("shard int, chunk int, n_ids int, first_id long").parquet(f"{path}/index")
    return (blocks.join(index.drop("n_ids"), ["shard", "chunk"])
            .withColumn("start", F.col("first_id") + F.col("at")))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the store: doc_id, start, n_tokens, ids (little-endian 32-bit integers)."""
    parts = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return (_pieces(spark, path, True).groupBy("shard", "doc_no")
            .agg(F.max("doc_id").alias("doc_id"), F.min("start").alias("start"),
                 F.sum("n_ids").alias("n_tokens"), parts.alias("parts"))
            .select("doc_id", "start", "n_tokens",
                    F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["ids"])).alias("ids")))


def crc32_joined(parts: list[tuple[int, int]]) -> int:
    """CRC-32 of joined byte strings from their (CRC-32, length) alone.

    Appending n zero bytes acts on a checksum as a matrix over GF(2); its powers
    of two are squared up, so the strings themselves are not needed.
    """
    def apply(matrix: list[int], vector: int) -> int:
        out = 0
        for k in range(vector.bit_length()):
            if vector >> k & 1:
                out ^= matrix[k]
        return out

    total = 0
    for crc, length in parts:
        matrix = [0xEDB88320] + [1 << k for k in range(31)]  # one zero bit
        bits = length * 8
        while bits:
            if bits & 1:
                total = apply(matrix, total)
            matrix = [apply(matrix, row) for row in matrix]
            bits >>= 1
        total ^= crc
    return total


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the store: doc_id, start, n_tokens, ids_crc32.

    A document that spans blocks gets its checksum from those of its pieces, so
    no document is put together in one place.
    """
    @F.pandas_udf("long")
    def joined(pieces):
        return pieces.map(lambda ps: ps[0]["crc"] if len(ps) == 1
                          else crc32_joined([(int(p["crc"]), 4 * int(p["n_ids"])) for p in ps]))

    return (_pieces(spark, path, False).groupBy("shard", "doc_no")
            .agg(F.max("doc_id").alias("doc_id"), F.min("start").alias("start"),
                 F.sum("n_ids").alias("n_tokens"),
                 F.sort_array(F.collect_list(F.struct("chunk", "n_ids", "crc"))).alias("pieces"))
            .select("doc_id", "start", "n_tokens", joined("pieces").alias("ids_crc32")))
