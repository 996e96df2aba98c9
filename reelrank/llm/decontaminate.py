"""Benchmark texts inside documents, by greedy string tiling.

A tile is a run of words that a document and a benchmark item share; tiles do not
overlap in either.  The longest shared run becomes a tile first, then the longest among
what is left, down to ``SHORTEST_TILE`` words.  An item is leaked if tiles cover enough of
its words.  As tiles may lie in any order, reordered passages are caught too.

Shared runs are seeded by rolling (Karp-Rabin) hashes of ``SHORTEST_TILE`` words: an item's
hashes are joined with those of every document, and seeds in a row grow into runs.

The benchmark goes to the tasks in blocks of bounded size, and each block is matched with
all documents in one pass over them.  No document moves between machines.

Defined results for odd input: words are compared without case and punctuation; null or
empty texts on either side match nothing; an item of fewer words than a tile needs is
found only as a whole, and one of fewer than ``SHORTEST_ITEM`` words never; repeated
documents and items are each reported; a table without rows on either side gives a result
without rows.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import row_key
from reelrank.llm.hashing import mix64

SHORTEST_TILE = 5
SHORTEST_ITEM = 4
COVERAGE = 0.6
BLOCK_CHARS = 16 << 20
_WORD = re.compile(r"\w+")


def _runs(ids: np.ndarray, size: int) -> np.ndarray:
    """Rolling hashes of all runs of ``size`` words."""
    n = len(ids) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        out = out * np.uint64(0x100000001B3) + ids[k:k + n]
    return mix64(out)


def tiles(seeds: list[tuple[int, int]], size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(document word, item word, length)`` from seeds ``(document word, item word)``."""
    # Seeds in a row on one diagonal make a run.
    runs: list[list[int]] = []
    for d, i in sorted(seeds, key=lambda s: (s[0] - s[1], s[0])):
        if runs and runs[-1][0] - runs[-1][1] == d - i and runs[-1][0] + runs[-1][2] - size + 1 == d:
            runs[-1][2] += 1
        else:
            runs.append([d, i, size])
    heap = [(-n, i, d) for d, i, n in runs]
    heapq.heapify(heap)
    used_d: set[int] = set()
    used_i: set[int] = set()
    found = []
    while heap:
        n, i, d = heapq.heappop(heap)
        free = [k for k in range(-n) if d + k not in used_d and i + k not in used_i]
        if len(free) == -n:
            found.append((d, i, -n))
            used_d.update(range(d, d - n))
            used_i.update(range(i, i - n))
            continue
        # Parts still free go back among the shorter runs.
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= size:
                    heapq.heappush(heap, (start - k, i + free[start], d + free[start]))
                start = k
    return found


class Items:
    """Benchmark items with an index of their runs of words."""

    def __init__(self, items: list[tuple[object, str]]):
        self.vocabulary: dict[str, int] = {}
        self.items = []
        for name, text in items:
            words = _WORD.findall((text or "").lower())
            if len(words) >= SHORTEST_ITEM:
                ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
                self.items.append((name, np.array(ids, np.uint64)))
        self.sizes = sorted({min(SHORTEST_TILE, len(ids)) for _, ids in self.items})
        self.index = {}
        for size in self.sizes:
            own = [(k, _runs(ids, size)) for k, (_, ids) in enumerate(self.items) if min(SHORTEST_TILE, len(ids)) == size]
            hashes = np.concatenate([h for _, h in own])
            order = np.argsort(hashes, kind="stable")
            item = np.concatenate([np.full(len(h), k) for k, h in own])[order]
            word = np.concatenate([np.arange(len(h)) for _, h in own])[order]
            self.index[size] = (hashes[order], item, word)

    def leaks(self, text: str, coverage: float) -> list[tuple[object, float, int]]:
        """``(item, covered share of its words, tiles)`` of the items that the text holds."""
        get = self.vocabulary.get
        ids = np.array([get(w, 0) for w in _WORD.findall(text.lower())], np.uint64)
        found = []
        for size, (hashes, item, word) in self.index.items():
            runs = _runs(ids, size)
            first = np.searchsorted(hashes, runs)
            hit = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == runs)
            seeds: dict[int, list[tuple[int, int]]] = {}
            for d in hit.tolist():
                k = int(first[d])
                while k < len(hashes) and hashes[k] == runs[d]:
                    seeds.setdefault(int(item[k]), []).append((d, int(word[k])))
                    k += 1
            for k, pairs in seeds.items():
                name, own = self.items[k]
                if len({i + j for _, i in pairs for j in range(size)}) < coverage * len(own):
                    continue  # even all runs together cover too little
                laid = tiles(pairs, size)
                share = sum(n for *_, n in laid) / len(own)
                if share >= coverage:
                    found.append((name, share, len(laid)))
        return found


def leaks(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text", item: str = "item_id",
          item_text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """``doc``, ``item``, ``coverage`` and ``n_tiles`` for every document and each item that it leaks."""
    own = docs.select(F.col(doc).alias("_doc"), F.col(text).alias("_text")).where(F.col("_text").isNotNull())
    tests = benchmark.select(F.col(item).alias("_item"), F.col(item_text).alias("_text"))
    chars = tests.agg(F.sum(F.length("_text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    doc_type, item_type = (f.schema[c].dataType.simpleString() for f, c in ((own, "_doc"), (tests, "_item")))
    schema = f"doc {doc_type}, item {item_type}, coverage double, n_tiles int"
    out = docs.sparkSession.createDataFrame([], schema)
    for k in range(blocks):
        some = tests.where(F.pmod(F.xxhash64("_item", "_text"), F.lit(blocks)) == k)
        found = own.mapInArrow(_matcher(Items([tuple(r) for r in some.collect()]), coverage), schema)
        out = found if k == 0 else out.union(found)
    return out.withColumnsRenamed({"doc": doc, "item": item})


def _matcher(items: Items, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, *leak) for k, t in enumerate(batch.column("_text")) for leak in items.leaks(t.as_py(), coverage)]
            if rows:
                at, names, shares, n = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_doc").take(pa.array(at)), pa.array(names), pa.array(shares, pa.float64()),
                     pa.array(n, pa.int32())], names=["doc", "item", "coverage", "n_tiles"])
    return run


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item."""
    keyed = docs.withColumn("_key", row_key(doc, text))
    found = leaks(keyed.select("_key", text), benchmark, "_key", text).select(F.col("_key").alias("_leak")).distinct()
    return keyed.join(found, F.col("_key") == F.col("_leak"), "left_anti").drop("_key")
