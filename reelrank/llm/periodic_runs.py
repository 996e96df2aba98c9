"""Stretches of a text in which the same words come again and again.

A run is a stretch of words that equals itself moved by its smallest period, holds the
period ``times`` times or more, has ``least`` words or more, and can't be made longer to
either side.  Looping model output and copied page furniture look like this.

The runs of a text come from its suffixes, sorted by their words.  Neighbours are united in
the order of the length that they share, longest first, by union-find over classes that keep
their positions in order.  When two classes become one, each pair of positions that now
stand side by side shares exactly that length.  Where it covers their distance often enough,
the pair lies in a run with that distance as its smallest period, and the run starts there
unless the words before the two positions agree as well.  So each run is found once.

A text in which no stretch of words of the needed length occurs twice is left after a few
array operations; only the others are sorted in full.

Defined results for odd input: a null text, or one without words, has no runs and collapses
to an empty text; repeated rows and null ids are each returned; a table without rows gives a
result without rows.  Memory and time follow the longest single text, nearly in proportion.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _double(rank: np.ndarray, width: int) -> np.ndarray:
    """Ranks of the stretches of ``2 * width`` words, from those of ``width`` words."""
    beyond = np.zeros(len(rank), np.int64)
    beyond[:-width] = rank[width:] + 1
    return np.unique(rank * (len(rank) + 1) + beyond, return_inverse=True)[1]


def suffix_order(ids: np.ndarray, shared: int) -> np.ndarray | None:
    """Positions sorted by the words from there on; None if no ``shared`` words in a row occur twice."""
    rank, width = ids, 1
    while width < len(ids):
        if rank.max() + 1 == len(ids):
            return None if width <= shared else np.argsort(rank)
        rank, width = _double(rank, width), 2 * width
    return np.argsort(rank)


def shared_lengths(ids: list[int], order: np.ndarray) -> np.ndarray:
    """For each place in ``order`` but the first, how many words it shares with the place before."""
    before = np.full(len(ids), -1)
    before[order[1:]] = order[:-1]
    by_position, same, n = [0] * len(ids), 0, len(ids)
    for i, j in enumerate(before.tolist()):
        if j < 0:
            same = 0
            continue
        end = n - max(i, j)
        while same < end and ids[i + same] == ids[j + same]:
            same += 1
        by_position[i] = same
        same -= same > 0
    return np.array(by_position)[order[1:]]


def find_runs(words: list, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period."""
    n = len(words)
    shared = -(-least * (times - 1) // times)  # what a run's start shares with the place a period later
    if n < least:
        return []
    known: dict = {}
    ids = [known.setdefault(w, len(known)) for w in words]
    order = suffix_order(np.array(ids), shared)
    if order is None:
        return []
    lengths = shared_lengths(ids, order)
    joins = np.flatnonzero(lengths >= shared)
    joins = joins[np.argsort(-lengths[joins], kind="stable")]
    parent, members, runs = list(range(n)), {}, []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def meet(i: int, j: int, same: int) -> None:
        period = j - i
        if (same >= period * (times - 1) and same + period >= least
                and (i == 0 or ids[i - 1] != ids[j - 1])):
            runs.append((i, same + period, period))

    for a, b, same in zip(order[joins].tolist(), order[joins + 1].tolist(), lengths[joins].tolist()):
        a, b = root(a), root(b)
        many, few = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(many) < len(few):
            a, b, many, few = b, a, few, many
        last = -1
        for k, i in enumerate(few):
            at = bisect_left(many, i)
            if at and many[at - 1] != last:
                meet(many[at - 1], i, same)
            if at < len(many) and (k + 1 == len(few) or many[at] < few[k + 1]):
                meet(i, many[at], same)
            many.insert(at, i)
            last = i
        parent[b], members[a] = a, many
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run holds after its first period, joined by spaces."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist())


def find(docs: DataFrame, least: int = 24, times: int = 3, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc``, ``runs`` (start, length and period in words, by start and period) and ``collapsed``.

    ``collapsed`` is the text with one period left of each run, words joined by single spaces.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, left = [], []
            for value in batch.column("_text").cast(pa.large_binary()):
                words = (value.as_py() or b"").split()  # cuts at the six ASCII blanks
                runs = find_runs(words, least, times)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                left.append(collapse(words, runs))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_doc"), pa.array(found, pa.list_(RUN)), pa.array(left, pa.binary()).cast(pa.string())],
                names=["_doc", "runs", "collapsed"])

    doc_type = docs.schema[doc].dataType.simpleString()
    return (docs.selectExpr(f"`{doc}` AS _doc", f"`{text}` AS _text")
            .mapInArrow(scan, f"_doc {doc_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
            .withColumnRenamed("_doc", doc))
