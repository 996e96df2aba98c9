"""Token ids of a corpus in files, with document boundaries in Elias-Fano code.

A folder of token files is a Parquet table with one row per block:

====================  ==========================================================
``part``, ``block``   place of the block: blocks in this order hold the documents in
                      ascending order of their ids
``docs``              ids of the block's documents
``ids``               all token ids one after the other, little-endian, ``id_bytes`` each
``low_bits``          bits of a boundary that are kept as they are
``low``, ``high``     the boundaries in Elias-Fano code (see ``Boundaries``)
====================  ==========================================================

Boundaries take about ``2 + log2(tokens / documents)`` bits per document instead of 64.
Spark writes and reads the files, so they can lie in any store that Spark reaches.

Defined results for odd input: a null or empty text has the end id alone; rows that
share an id are kept one after the other, ordered by text; a null id comes first; a
table without rows gives files without blocks.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.session import cut_lineage

BLOCK_IDS = 1 << 20
CACHED_PIECES = 600_000
CACHED_IDS = 20_000_000
PIECES_IN_ROW = 50
BROADCAST_BLOCKS = 1_000_000
TEXTS_AT_ONCE = 512

# A byte-level tokenizer cuts before a space that a word or sign follows.
SPACE_CUTS = re.compile(r"(?= \S)")
# A space before another blank or the end of the text, or the sign that marks cuts.
ODD_SPACE = (r" (?:[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)"
             r"|\x00")
SPACE_BYTE = "\u0120"  # how byte-level vocabularies write a space


class Boundaries:
    """Non-decreasing numbers (ends of documents) in Elias-Fano code.

    The lowest ``low_bits`` bits of each number stand side by side in ``low``.  In
    ``high`` the rest is unary: number ``i`` sets bit ``(value >> low_bits) + i``.
    ``select`` finds the set bit of a number from counts kept for every 64 bytes.
    """

    STEP = 64

    def __init__(self, low_bits: int, low: bytes, high: bytes):
        self.low_bits, self.low = low_bits, np.frombuffer(low, np.uint8)
        self.high = np.frombuffer(high, np.uint8)
        ones = np.bitwise_count(self.high).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), self.STEP)))]) \
            if len(ones) else np.zeros(1, np.int64)

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        values = np.asarray(values, np.int64)
        n = len(values)
        if not n:
            return cls(0, b"", b"")
        low_bits = max(0, int(values[-1] // n).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros(int(values[-1] >> low_bits) + n, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(low_bits, pack(bits), pack(high))

    def __len__(self) -> int:
        return int(self.before[-1])

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i[:, None] * self.low_bits + np.arange(self.low_bits)
        return (((self.low[at >> 3] >> (at & 7)) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, i: int) -> int:
        """The ``i``-th number, from a few bytes."""
        run = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.high[run * self.STEP:(run + 1) * self.STEP], bitorder="little")
        bit = run * self.STEP * 8 + int(np.flatnonzero(bits)[i - self.before[run]])
        return (bit - i) << self.low_bits | int(self._low(np.array([i]))[0])

    def all(self) -> np.ndarray:
        i = np.arange(len(self))
        return (np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - i) << self.low_bits | self._low(i)


class Encoder:
    """Encodes texts with a tokenizer, each distinct piece of text once.

    A byte-level tokenizer never joins characters across certain places, so a text can be
    cut there and its pieces' ids kept.  New pieces are encoded many in a row: as each holds
    one space, its first character, a token that starts with a space starts a piece.
    """

    def __init__(self, definition: str, id_bytes: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer, self.dtype = Tokenizer.from_str(definition), "<u2" if id_bytes == 2 else "<u4"
        d = json.loads(definition)
        pre, added = d.get("pre_tokenizer") or {}, d.get("added_tokens", [])
        self.cuts = (pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True)
                     and not d.get("normalizer") and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in added))
        vocabulary = d["model"]["vocab"] if self.cuts else {}
        self.leads = np.zeros(max([0, *vocabulary.values(), *(t["id"] for t in added)]) + 1, bool)
        self.leads[[i for token, i in vocabulary.items() if token.startswith(SPACE_BYTE)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # place of each piece in ``ends``
        self.pool, self.ends = np.zeros(0, self.dtype), np.zeros(1, np.int64)

    def _pieces(self, texts: pa.Array) -> pa.Array:
        """The pieces of each text, as lists."""
        if not self.cuts:
            return pa.array([[t] for t in texts.to_pylist()], pa.list_(pa.string()))
        if pc.any(pc.match_substring_regex(texts, ODD_SPACE)).as_py():
            return pa.array([SPACE_CUTS.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        return pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")  # the same cuts, faster

    def _encode_all(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        in_row = [p for p in pieces if p.rfind(" ") == 0] if self.cuts else []
        rows = self._encode_all(["".join(in_row[k:k + PIECES_IN_ROW]) for k in range(0, len(in_row), PIECES_IN_ROW)])
        ids = np.concatenate([self.pool[:0], *rows])
        starts = np.flatnonzero(self.leads[ids]) if in_row else np.zeros(0, np.int64)
        if len(starts) != len(in_row):
            raise ValueError("the tokenizer joins text across spaces")
        alone = [p for p in pieces if p.rfind(" ") != 0] if self.cuts else pieces
        single = self._encode_all(alone)
        sizes = np.concatenate([np.diff(np.append(starts, len(ids))), np.fromiter(map(len, single), np.int64, len(single))])
        self.known.update(zip(in_row + alone, range(len(self.ends) - 1, len(self.ends) - 1 + len(pieces))))
        self.pool = np.concatenate([self.pool, ids, *single])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text.  Each different piece is looked up once, and its ids are copied to its places."""
        if len(self.known) > CACHED_PIECES or len(self.pool) > CACHED_IDS:
            self._forget()
        pieces = self._pieces(texts)
        coded = pieces.flatten().dictionary_encode()
        names = coded.dictionary.to_pylist()
        place = np.fromiter(map(self.known.get, names, itertools.repeat(-1)), np.int64, len(names))
        new = np.flatnonzero(place < 0)
        if len(new):
            unknown = [names[i] for i in new.tolist()]
            self._learn(unknown)
            place[new] = list(map(self.known.__getitem__, unknown))
        places = place[coded.indices.to_numpy()]
        first, sizes = self.ends[places], self.ends[places + 1] - self.ends[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)]
        bounds = ends[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, id_bytes: int) -> Encoder:
    """One encoder per Python worker, so that later tasks find its pieces."""
    return Encoder(definition, id_bytes)


def _block(part: int, block: int, docs: list, ids: list[bytes], id_bytes: int, doc_type: pa.DataType) -> pa.RecordBatch:
    ends = np.cumsum([len(x) // id_bytes for x in ids])
    code = Boundaries.encode(ends)
    columns = {"part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
               "n_ids": pa.array([int(ends[-1])], pa.int64()), "docs": pa.array([docs], pa.list_(doc_type)),
               "ids": pa.array([b"".join(ids)], pa.binary()), "id_bytes": pa.array([id_bytes], pa.int32()),
               "low_bits": pa.array([code.low_bits], pa.int32()), "low": pa.array([code.low.tobytes()], pa.binary()),
               "high": pa.array([code.high.tobytes()], pa.binary())}
    return pa.RecordBatch.from_pydict(columns)


def _encode(definition: str, end_id: int, id_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition, id_bytes), end_id.to_bytes(id_bytes, "little")
        part, block, docs, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for k in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(k, TEXTS_AT_ONCE)
                texts = encoder.encode(some.column("_text").fill_null(""))
                for doc, text in zip(some.column("_doc").to_pylist(), texts):
                    docs.append(doc)
                    ids.append(text + end)
                    size += len(ids[-1]) // id_bytes
                    if size >= BLOCK_IDS:
                        yield _block(part, block, docs, ids, id_bytes, batch.column("_doc").type)
                        block, docs, ids, size = block + 1, [], [], 0
        if docs:
            yield _block(part, block, docs, ids, id_bytes, batch.column("_doc").type)
    return run


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc: str = "doc_id", text: str = "text") -> None:
    """Encode every text with the tokenizer file, append ``end_id``, and write the token files to ``folder``."""
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    d = json.loads(definition)
    largest = max([end_id, *d["model"]["vocab"].values(), *(t["id"] for t in d.get("added_tokens", []))])
    doc_type = docs.schema[doc].dataType.simpleString()
    ordered = (docs.select(F.col(doc).alias("_doc"), F.col(text).alias("_text")).repartitionByRange("_doc")
               .sortWithinPartitions("_doc", "_text"))
    ordered.mapInArrow(_encode(definition, end_id, 2 if largest < 1 << 16 else 4),
                       f"part int, block int, n_ids long, docs array<{doc_type}>, ids binary, id_bytes int, "
                       "low_bits int, low binary, high binary").write.parquet(folder)


def read(spark: SparkSession, folder: str, doc: str = "doc_id") -> DataFrame:
    """``doc``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` (little-endian, 4 bytes each)."""
    blocks = spark.read.parquet(folder)
    return _decode(blocks, doc, "ids binary", lambda ids: ids)


def index(spark: SparkSession, folder: str, doc: str = "doc_id") -> DataFrame:
    """As ``read``, with ``ids_crc32``, the checksum of the ids, in place of the ids."""
    return _decode(spark.read.parquet(folder), doc, "ids_crc32 long", zlib.crc32)


def _decode(blocks: DataFrame, doc: str, field: str, of) -> DataFrame:
    # Starts are summed up within parts and over parts, so that no task sees all blocks.
    sums = blocks.groupBy("part").agg(F.sum("n_ids").alias("_sum"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = sums.select("part", F.coalesce(F.sum("_sum").over(before(Window.orderBy("part"))), F.lit(0)).alias("_first"))
    starts = (blocks.select("part", "block", "n_ids")
              .withColumn("_in", F.coalesce(F.sum("n_ids").over(before(Window.partitionBy("part").orderBy("block"))),
                                            F.lit(0)))
              .join(parts, "part").select("part", "block", (F.col("_first") + F.col("_in")).alias("start")))
    starts = cut_lineage(starts)
    if starts.count() <= BROADCAST_BLOCKS:  # else the ids would be shuffled for it
        starts = F.broadcast(starts)
    name, kind = field.split()
    value_type = pa.binary() if kind == "binary" else pa.int64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                ends = Boundaries(*(row[c].as_py() for c in ("low_bits", "low", "high"))).all()
                ids = np.frombuffer(row["ids"].as_buffer(), f"<u{row['id_bytes'].as_py()}").astype("<u4")
                cuts = np.concatenate([[0], ends])
                values = [of(ids[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [row["docs"].values, pa.array(cuts[:-1] + row["start"].as_py()), pa.array(np.diff(cuts)),
                     pa.array(values, value_type)], names=["doc", "start", "n_tokens", name])

    doc_type = blocks.schema["docs"].dataType.elementType.simpleString()
    return (blocks.join(starts, ["part", "block"]).drop("part", "block", "n_ids")
            .mapInArrow(run, f"doc {doc_type}, start long, n_tokens long, {field}").withColumnRenamed("doc", doc))
