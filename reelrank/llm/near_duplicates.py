"""Near-duplicate documents by MinHash signatures, confirmed on full shingle sets.

1. Every text becomes a set of word shingles and a signature.  A coordinate of the
   signature joins several MinHash values, so two sets agree on it with probability
   ``similarity ** WIDTH``.  Texts with equal sets form one class, and one document
   stands for the class from there on.
2. Each class is posted under its coordinate-value pairs.  Postings of one pair are
   merged: in a short list every two classes count a collision, and two classes
   with ``MATCHES`` collisions are candidates.  Two classes with so many collisions
   have one among the first ``COORDINATES - MATCHES + 1`` coordinates, so lists are
   opened for those only and the rest is counted for pairs found there.  A long
   list would give a pair for each two members; its classes are candidates as a whole.
3. Candidates that hang together form a group.  The shingle sets of a group meet in
   blocks of bounded size, block against block, where every pair is compared
   exactly.  A block returns a link per document at most, not a row per pair.
4. Links that hang together form a component.

With the default settings a pair at a similarity of 0.85 fails to become a candidate
with a probability of about one in a million, at 0.8 of one in fifty thousand.

Defined results for odd input: a null or empty text has an empty set, is linked with
nothing and is kept; repeated rows and rows that share an id are texts of their own and
each returned; a null id counts as larger than all others; a table without rows gives a
result without rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import row_key
from reelrank.llm.graphs import components
from reelrank.llm.hashing import mix64, shingle_sets
from reelrank.session import cut_lineage

COORDINATES = 24
WIDTH = 4
MATCHES = 2
SHORT_LIST = 48
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1 << 19
BROADCAST_ROWS = 1_000_000
_SEEDS = mix64(np.arange(COORDINATES * WIDTH, dtype=np.uint64) + np.uint64(1 << 42)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """``COORDINATES`` values, each of ``WIDTH`` minima over the set."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 4096):
        values = shingles[None, k:k + 4096] * _SEEDS[:, None]
        # the high half of a product depends on all bits of both factors
        np.minimum(least, (values ^ (values << np.uint64(32))).min(axis=1), out=least)
    return mix64((mix64(least) * _SEEDS).reshape(COORDINATES, WIDTH).sum(axis=1))


def _key(shingles: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    return int(mix64(shingles + np.uint64(len(shingles))).sum().view(np.int64)) if len(shingles) else 0


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures = [], [], []
            for s in shingle_sets(batch.column("_text"), size):
                counts.append(len(s))
                keys.append(_key(s))
                signatures.append(signature(s) if len(s) else np.zeros(0, np.uint64))
            lengths = np.cumsum([0, *map(len, signatures)])
            flat = np.concatenate([*signatures, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_doc"), pa.array(counts, pa.int64()),
                 pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat))],
                names=["doc", "n_shingles", "node", "signature"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("_text"), size))
            packed = pa.array([s.tobytes() for s in sets], pa.binary())
            # Another text may have the same id: only the one of this class counts.
            own = pa.array([_key(s) == n for s, n in zip(sets, batch.column("node").to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("node", "group", "block", "blocks")] + [packed],
                                             names=["node", "group", "block", "blocks", "shingles"]).filter(own)
    return run


def _candidates(classes: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` between classes that may be similar, or lead to such."""
    prefix = COORDINATES - MATCHES + 1
    postings = classes.select("node", F.posexplode("signature").alias("place", "value")).select(
        "node", "place", F.xxhash64("place", "value").alias("list"))
    lists = cut_lineage(postings.where(F.col("place") < prefix).groupBy("list")
                        .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least")).where("n > 1"))
    shared = cut_lineage(postings.join(lists, "list"))
    long = shared.where(F.col("n") > SHORT_LIST).select(F.col("least").alias("a"), F.col("node").alias("b"))
    short = shared.where(F.col("n") <= SHORT_LIST)
    left = short.select("list", F.col("node").alias("a"))
    right = short.select("list", F.col("node").alias("b"))
    pairs = left.join(right, "list").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    # The last coordinates have no lists of their own: one collision in the prefix may have its second there.
    sure = pairs.where(F.col("n") >= MATCHES).select("a", "b")
    open_pairs = pairs.where(F.col("n") < MATCHES)
    tail = classes.select("node", F.slice("signature", prefix + 1, COORDINATES - prefix).alias("tail"))
    more = (open_pairs.join(tail.withColumnsRenamed({"node": "a", "tail": "x"}), "a")
            .join(tail.withColumnsRenamed({"node": "b", "tail": "y"}), "b")
            .where(F.col("n") + F.size(F.filter(F.arrays_zip("x", "y"), lambda z: z["x"] == z["y"])) >= MATCHES)
            .select("a", "b"))
    return long.union(sure).union(more)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets on the left with all on the right, but for sets with themselves."""
    out = np.zeros((len(left), len(right)), np.float32)
    rows_l, rows_r = (np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right))
    flat_l, flat_r = np.concatenate(left), np.concatenate(right)
    if left is right:
        values, times = np.unique(flat_l, return_counts=True)
        shared = values[times > 1]
    else:
        shared = np.intersect1d(flat_l, flat_r)
    for k in range(0, len(shared), 2048):
        some = shared[k:k + 2048]
        planes = []
        for flat, rows, n in ((flat_l, rows_l, len(left)), (flat_r, rows_r, len(right))):
            at = np.minimum(np.searchsorted(some, flat), len(some) - 1)
            hit = some[at] == flat
            plane = np.zeros((n, len(some)), np.float32)
            plane[rows[hit], at[hit]] = 1
            planes.append(plane)
        out += planes[0] @ planes[1].T
    return out


def _forest(linked: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a symmetric matrix of links: each node and the smallest one that it reaches, where they differ."""
    root = np.arange(len(nodes))
    while True:
        least = np.where(linked, root[None, :], len(nodes)).min(axis=1)
        new = np.minimum(root, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _links(percent: int):
    """Compares the sets of two blocks, which arrive one after the other."""
    def compare(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        first, second = rows[0][1], rows[0][2]
        left = [r for r in rows if r[3] == first]
        right = left if first == second else [r for r in rows if r[3] == second]
        if not left or not right or len(rows) < 2:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        a = [np.frombuffer(r[5], np.uint64) for r in left]
        b = a if left is right else [np.frombuffer(r[5], np.uint64) for r in right]
        both = _overlaps(a, b)
        union = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b])[None, :] - both
        near = 100 * both.astype(np.int64) >= percent * union.astype(np.int64)
        nodes = np.array([r[4] for r in left], np.int64)
        if left is not right:
            nodes = np.append(nodes, np.array([r[4] for r in right], np.int64))
            square = np.zeros((len(nodes), len(nodes)), bool)
            square[:len(a), len(a):], square[len(a):, :len(a)] = near, near.T
            near = square
        return _forest(near, nodes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(found):
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("group", "i", "j", "block", "node", "shingles"))):
                if rows and rows[0][:3] != row[:3]:
                    yield out(compare(rows))
                    rows = []
                rows.append(row)
        if rows:
            yield out(compare(rows))
    return run


def linked_components(docs: DataFrame, doc: str = "doc_id", text: str = "text", shingle: int = 5,
                      percent: int = 80) -> DataFrame:
    """``doc``, ``n_shingles`` and ``component_id`` of every row.

    Two texts are linked if their sets of ``shingle``-word runs share ``percent`` of
    their union or more.  ``component_id`` is the smallest id that links lead to.
    """
    own = docs.select(F.col(doc).alias("_doc"), F.col(text).alias("_text"))
    doc_type = own.schema["_doc"].dataType.simpleString()
    signed = cut_lineage(own.mapInArrow(
        _sign(shingle), f"doc {doc_type}, n_shingles long, node long, signature array<long>"))
    some = signed.where("n_shingles > 0")
    first = some.groupBy("node").agg(F.min("doc").alias("first_doc"))
    classes = (some.join(first.withColumnRenamed("node", "_n"), (F.col("node") == F.col("_n"))
                         & F.col("doc").eqNullSafe(F.col("first_doc")))
               .select("node", "signature", "n_shingles", "doc").dropDuplicates(["node"]))
    classes = cut_lineage(classes)
    groups = components(_candidates(classes))
    sizes = (groups.join(classes.select("node", "n_shingles"), "node").groupBy("root")
             .agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
                  .cast("int").alias("blocks")))
    members = (groups.join(sizes, "root").join(classes.select("node", "doc"), "node")
               .select("node", "doc", F.col("root").alias("group"), "blocks",
                       F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")))
    members = cut_lineage(members)
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    texts = own.join(members, F.col("_doc").eqNullSafe(F.col("doc"))).drop("doc", "_doc")
    sets = texts.mapInArrow(_sets(shingle), "node long, group long, block int, blocks int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tasks = (sets.select("*", other)
             .select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "block", "node", "shingles")
             .repartition("group", "i", "j").sortWithinPartitions("group", "i", "j", "block", "node"))
    links = tasks.mapInArrow(_links(percent), "a long, b long")
    roots = components(links)
    least = (first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    ids = least.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    by_node = least.where(F.col("root").isNotNull()).join(ids, "root").select("node", "component_id")
    return (signed.select("doc", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
            .join(by_node, "node", "left")
            .select(F.col("doc").alias(doc), "n_shingles", F.coalesce("component_id", "doc").alias("component_id")))


def keep_one(docs: DataFrame, doc: str = "doc_id", text: str = "text", shingle: int = 5,
             percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each component, the one with the smallest id.

    Rows are told apart by id and text together; only rows that agree in both are repeated rows.
    """
    keyed = docs.withColumn("_key", row_key(doc, text))
    found = linked_components(keyed.select("_key", text), "_key", text, shingle, percent)
    copies = found.where(F.col("_key") != F.col("component_id")).select(F.col("_key").alias("_copy")).distinct()
    kept = keyed.join(copies, F.col("_key") == F.col("_copy"), "left_anti")
    if not keyed.groupBy("_key").count().where("count > 1").isEmpty():  # repeated rows
        kept = kept.dropDuplicates(["_key"])
    return kept.drop("_key")
