"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Vectors are rounded down to whole multiples of ``1 / scale``, and a score is their integer
inner product.  It is not multiplied out but looked up.  For every eight components of an
anchor, a table holds the sum over each of the 256 subsets.  A candidate's components are
cut into bit planes, and eight components of a plane make one byte, which names a subset.
Adding up a plane's entries and shifting the planes into place gives the exact score.

Anchors are a stated part of the rows and meet all of them.  Both lie in blocks of bounded
size, and a task scores one block of candidates with one block of anchors at a time.  Only the
best few of each pair of blocks go on, so no anchor, label or table passes through one task.

Defined results for odd input: rows without an id or label, without a vector, or with a null,
NaN or infinite component take no part; rows that share an id count as one, the smallest by
label and vector; a shorter vector counts as zero beyond its end; equal scores are ordered by
id; an anchor alone in its label has no positives and gives no rows, as does an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import cut_lineage

BLOCK_ROWS = 2048
BLOCK_ANCHORS = 512


def lookup_tables(anchors: np.ndarray) -> np.ndarray:
    """Sums over every subset of each eight components: (groups, 256, anchors)."""
    n, width = anchors.shape
    groups = np.zeros((-(-width // 8) * 8, n), np.int64)
    groups[:width] = anchors.T
    groups = groups.reshape(-1, 8, n)
    tables = np.zeros((len(groups), 256, n), np.int64)
    for bit in range(8):
        tables[:, 1 << bit:2 << bit] = tables[:, :1 << bit] + groups[:, bit, None]
    return tables


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Two's complement of the components, one byte for eight of them: (planes, groups, rows), sign plane last."""
    planes = int(np.abs(rows).max(initial=0)).bit_length() + 1
    bits = (rows[None] >> np.arange(planes)[:, None, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1)


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products (rows, anchors)."""
    bound = int(np.abs(tables).max(initial=0)) * len(tables) << len(planes)
    tables = tables.astype(np.int32) if bound < 1 << 31 else tables
    total = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
    for place in reversed(range(len(planes))):
        part = np.zeros_like(total)
        for table, subset in zip(tables, planes[place]):
            part += table[subset]
        total = -part if place == len(planes) - 1 else (total << 1) + part
    return total


def _matrix(vectors: pa.Array, scale: int, width: int = 0) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _best(score: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, ties to the earlier place."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        least = np.partition(score[at], len(at) - k)[len(at) - k]
        at = at[score[at] >= least]
    return at[np.argsort(-score[at], kind="stable")][:k]


def _items(rows: DataFrame, item: str, vector: str, label: str) -> DataFrame:
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    used = rows.select(F.col(item).alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    used = used.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(F.forall("vector", real))
    return used.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def _blocks(items: DataFrame, size: int, name: str, *more: str) -> tuple[DataFrame, int]:
    """Rows gathered by hash into about ``size`` each, by id, and the number of blocks."""
    count = max(1, -(-items.count() // size))
    block = F.pmod(F.xxhash64("id"), F.lit(count)).alias("block")
    rows = F.array_sort(F.collect_list(F.struct("id", "label", "vector", *more))).alias(name)
    return items.groupBy(block).agg(rows), count


def _meet(candidates: DataFrame, n_blocks: int, anchors: DataFrame, select: Callable, out: str) -> DataFrame:
    """Every block of candidates with every block of anchors, reduced by ``select`` in its task."""
    sent = anchors.select("anchors", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"))
    pairs = candidates.repartition(n_blocks, "block").join(sent.repartition(n_blocks, "block").hint("merge"), "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, some in zip(batch.column("rows"), batch.column("anchors")):
                yield pa.RecordBatch.from_pydict(select(rows.values, some.values))

    return pairs.select("rows", "anchors").mapInArrow(run, out)


def _columns(found: list[tuple], *names: str) -> dict:
    return {c: pa.array([f[i] for f in found], pa.int64()) for i, c in enumerate(names)}


def _nearest(scale: int, k: int) -> Callable:
    """The ``k`` best other rows of the same label for each anchor."""
    def select(rows: pa.Array, some: pa.Array) -> dict:
        ids, labels = (rows.field(c).to_numpy() for c in ("id", "label"))
        names, kinds = (some.field(c).to_numpy() for c in ("id", "label"))
        wanted = _matrix(some.field("vector"), scale)
        held = _matrix(rows.field("vector"), scale, wanted.shape[1])
        wanted = np.pad(wanted, ((0, 0), (0, held.shape[1] - wanted.shape[1])))
        found = []
        for kind in np.intersect1d(labels, kinds):
            here, who = np.flatnonzero(labels == kind), np.flatnonzero(kinds == kind)
            score = scores(lookup_tables(wanted[who]), bit_planes(held[here]))
            for a, column in zip(who, np.ascontiguousarray(score.T)):
                best = _best(column, ids[here] != names[a], k)
                found += [(names[a], ids[here[i]], column[i]) for i in best]
        return _columns(found, "anchor_id", "positive_id", "positive_score")
    return select


def _in_range(scale: int, k: int, low: int, high: int) -> Callable:
    """For each anchor and positive the ``k`` best rows of other labels with a score in the range."""
    def select(rows: pa.Array, some: pa.Array) -> dict:
        ids, labels = (rows.field(c).to_numpy() for c in ("id", "label"))
        wanted = _matrix(some.field("vector"), scale)
        held = _matrix(rows.field("vector"), scale, wanted.shape[1])
        wanted = np.pad(wanted, ((0, 0), (0, held.shape[1] - wanted.shape[1])))
        score = np.ascontiguousarray(scores(lookup_tables(wanted), bit_planes(held)).T)
        found = []
        for anchor, kind, positives, column in zip(some.field("id").to_pylist(), some.field("label").to_pylist(),
                                                   some.field("positives").to_pylist(), score):
            column = column.astype(np.int64) * 100
            for p in positives:
                own = p["positive_score"]
                best = _best(column, (labels != kind) & (column >= low * own) & (column <= high * own), k)
                found += [(anchor, p["positive_id"], own, ids[i], column[i] // 100) for i in best]
        return _columns(found, "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    return select


def _first(rows: DataFrame, keys: list[str], score: str, item: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), item)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         scale: int = 256, item: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of every anchor and each of its ``positives`` nearest rows of the same label.

    ``is_anchor`` is a condition on ``id``.  Negatives score ``low`` to ``high`` percent of the
    positive.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    items = cut_lineage(_items(rows, item, vector, label))
    candidates, n_blocks = _blocks(items, BLOCK_ROWS, "rows")
    candidates = cut_lineage(candidates)
    anchors = items.where(is_anchor)
    near = _meet(candidates, n_blocks, _blocks(anchors, BLOCK_ANCHORS, "anchors")[0], _nearest(scale, positives),
                 "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    own = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known = cut_lineage(anchors.join(own, anchors["id"] == own["anchor_id"]).drop("anchor_id"))
    hard = _meet(candidates, n_blocks, _blocks(known, BLOCK_ANCHORS, "anchors", "positives")[0],
                 _in_range(scale, negatives, low, high),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
