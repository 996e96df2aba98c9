"""Alternating least squares for several models at once, scored after every iteration.

A fit of 29 iterations passes through the models of 10 to 28 iterations on its way.  So
a grid of ranks, iteration counts and penalties takes one fit per rank and penalty, and
``errors_by_iteration`` carries all of them through the ratings together: an id has one
packed row with its vectors of all models.

Each half-step solves one side against the other.  The ratings lie in blocks by the id
that is solved, and a block gets each vector that it needs once, not once per rating.  An
id with more than ``HOT_ID_ROWS`` ratings is cut over several blocks, which send sums of
its normal equations instead of solving them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import cut_lineage, work_folder

HOT_ID_ROWS = 100_000
ROWS_PER_BLOCK = 100_000
BLOCKS_PER_TASK = 4
ROWS_AT_ONCE = 1 << 11
IDS_AT_ONCE = 1 << 8
# Ids with up to this many ratings are summed together, a rating of each at a time.
FEW_RATINGS = 24

# Each half-step shuffles all vectors of the other side; its files are of no use afterwards.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

VECTORS = "id long, vectors binary"
SOLVED = pa.schema({"id": pa.int64(), "vectors": pa.binary(), "sums": pa.binary(), "n": pa.int64(),
                    "errors": pa.list_(pa.float64())})


class Model(NamedTuple):
    rank: int
    reg_param: float


def _slices(models: list[Model]) -> list[slice]:
    """Where each model's numbers lie in a packed row."""
    ends = np.cumsum([m.rank for m in models]).tolist()
    return [slice(end - m.rank, end) for end, m in zip(ends, models)]


def _pack(vectors: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in vectors], pa.binary())


def _unpack(column: pa.Array | pa.ChunkedArray, dtype: type = np.float32) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _start(models: list[Model], seed: int):
    """Random vectors of unit length that depend on the seed and the id alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = sum(m.rank for m in models)
        for batch in batches:
            ids = batch.column("id")
            drawn = np.zeros((len(ids), width))
            for row, i in zip(drawn, ids.to_pylist()):
                row[:] = np.random.default_rng([seed, i & (1 << 64) - 1]).standard_normal(width)
            for s in _slices(models):
                drawn[:, s] /= np.linalg.norm(drawn[:, s], axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([ids, _pack(drawn.astype(np.float32))], names=["id", "vectors"])
    return run


class _Group(NamedTuple):
    """Models of one rank that lie side by side in a packed row."""
    rank: int
    reg_params: np.ndarray
    columns: slice


def _groups(models: list[Model]) -> list[_Group]:
    out, at = [], 0
    for rank, same in groupby(models, key=lambda m: m.rank):
        reg_params = np.array([m.reg_param for m in same])
        out.append(_Group(rank, reg_params, slice(at, at + rank * len(reg_params))))
        at += rank * len(reg_params)
    return out


def _eliminate(sums: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Solves symmetric systems, given by their lower half and the right side as a last column, in place.

    ``penalties`` are added to the diagonals, which makes the systems positive definite, so plain
    elimination is stable.  Each step handles the systems of all ids and models at once.
    """
    k = len(sums)
    gram, right = sums[:, :k], sums[:, k]
    gram[np.arange(k), np.arange(k)] += penalties
    for j in range(k):
        for i in range(j + 1, k):
            factor = gram[i, j] / gram[j, j]
            gram[i, j + 1:i + 1] -= factor * gram[j + 1:i + 1, j]
            right[i] -= factor * right[j]
    for j in reversed(range(k)):
        right[j] -= (gram[j + 1:, j] * right[j + 1:]).sum(axis=0)
        right[j] /= gram[j, j]
    return right


def _by_id(answers: np.ndarray) -> np.ndarray:
    """Packed rows, one per id, of answers that lie by component, model and id."""
    return answers.transpose(2, 1, 0).reshape(answers.shape[2], -1).astype(np.float32)


def _solve(sums: np.ndarray, counts: np.ndarray, group: _Group) -> np.ndarray:
    """Vectors of a group's models, one row per id, from the sums that ``_sums`` returns, which it overwrites."""
    return _by_id(_eliminate(sums, group.reg_params[:, None] * counts))


def _aligned(vectors: np.ndarray, at: np.ndarray, rows: np.ndarray, group: _Group) -> np.ndarray:
    """The vectors of ids with equally many ratings: ratings x rank x models x ids."""
    y = vectors[at[rows]].reshape(*rows.shape, len(group.reg_params), group.rank)
    return y.transpose(1, 3, 2, 0).astype(np.float64, order="C")


def _solve_short(vectors: np.ndarray, at: np.ndarray, ratings: np.ndarray, starts: np.ndarray, count: int,
                 group: _Group) -> np.ndarray:
    """Vectors of ids with ``count`` ratings each, fewer than the rank.

    The answer is a sum of the ratings' vectors, so a system with a row per rating gives their weights.
    """
    rows = starts[:, None] + np.arange(count)
    y = _aligned(vectors, at, rows, group)
    sums = np.empty((count, count + 1, *y.shape[2:]))
    for i in range(count):
        sums[i, :i + 1] = (y[i] * y[:i + 1]).sum(axis=1)
    sums[:, count] = ratings[rows].T[:, None]
    weights = _eliminate(sums, group.reg_params[:, None] * count)
    return _by_id((weights[:, None] * y).sum(axis=0))


def _sums(vectors: np.ndarray, at: np.ndarray, ratings: np.ndarray, starts: np.ndarray, counts: np.ndarray,
          group: _Group) -> np.ndarray:
    """Sums of ``y y'`` (lower half) and, as a last column, ``r y``: rank x (rank + 1) x models x ids.

    ``vectors[at]`` and ``ratings`` are the ratings' rows, of which each id has ``counts`` from
    ``starts`` on.  Ids with few ratings must all have the same number.
    """
    k, n_models = group.rank, len(group.reg_params)
    sums = np.zeros((k, k + 1, n_models, len(starts)))
    if counts[0] <= FEW_RATINGS:
        rows = starts[:, None] + np.arange(counts[0])
        for y, stars in zip(_aligned(vectors, at, rows, group), ratings[rows].T):
            for i in range(k):
                sums[i, :i + 1] += y[i] * y[:i + 1]
            sums[:, k] += y * stars
        return sums
    for n, (start, count) in enumerate(zip(starts, counts)):
        for first in range(start, start + count, ROWS_AT_ONCE):
            rows = slice(first, min(first + ROWS_AT_ONCE, start + count))
            y = vectors[at[rows]].astype(np.float64)
            by_model = y.reshape(len(y), n_models, k).transpose(1, 0, 2)
            sums[:, :k, :, n] += (by_model.transpose(0, 2, 1) @ by_model).transpose(1, 2, 0)
            sums[:, k, :, n] += (ratings[rows] @ y).reshape(n_models, k).T
    return sums


def _alike(counts: np.ndarray) -> Iterator[np.ndarray]:
    """The ids in pieces of up to IDS_AT_ONCE; those with few ratings lie with others that have as many."""
    order = np.argsort(counts, kind="stable")
    kinds = np.minimum(counts[order], FEW_RATINGS + 1)
    for same in np.split(order, np.flatnonzero(np.diff(kinds)) + 1):
        for first in range(0, len(same), IDS_AT_ONCE):
            yield same[first:first + IDS_AT_ONCE]


def _squared(u: np.ndarray, v: np.ndarray, ratings: np.ndarray, models: list[Model]) -> np.ndarray:
    """For each model the sum of squares of what it is off by, from packed rows of users and movies."""
    products = u.astype(np.float64) * v
    wrong = np.add.reduceat(products, [s.start for s in _slices(models)], axis=1) - ratings[:, None]
    return (wrong ** 2).sum(axis=0)


def _places(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each value stands in a sorted array; -1 if it does not."""
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


def _solve_block(models: list[Model]):
    """Solves the ids of a block; for ids in several blocks it returns their sums and row counts.

    One more row has the squared errors on the block's held-out ratings, and their number.
    """
    groups = _groups(models)

    def run(ratings: pa.Table, vectors: pa.Table) -> pa.Table:
        held_out, ratings = ratings.filter(pc.field("held_out")), ratings.filter(~pc.field("held_out"))
        if not len(ratings):
            return SOLVED.empty_table()
        ratings = ratings.sort_by([("id", "ascending"), ("other", "ascending"), ("rating", "ascending")])
        vectors = vectors.sort_by("needed")
        needed = vectors["needed"].to_numpy()
        at = np.searchsorted(needed, ratings["other"].to_numpy())
        packed, stars = _unpack(vectors["vectors"]), ratings["rating"].to_numpy()
        ids, starts, counts = np.unique(ratings["id"].to_numpy(), return_index=True, return_counts=True)
        cut = ratings["cut"].to_numpy()[starts]
        answers = np.empty((len(ids), packed.shape[1]), np.float32)
        parts: list[bytes | None] = [None] * len(ids)
        for group in groups:
            own = np.ascontiguousarray(packed[:, group.columns])
            for some in _alike(counts):
                count = int(counts[some[0]])
                if count < min(group.rank, FEW_RATINGS) and not cut[some].any():
                    answers[some, group.columns] = _solve_short(own, at, stars, starts[some], count, group)
                    continue
                sums = _sums(own, at, stars, starts[some], counts[some], group)
                for n in np.flatnonzero(cut[some]):
                    parts[some[n]] = (parts[some[n]] or b"") + sums[..., n].tobytes()
                answers[some, group.columns] = _solve(sums, counts[some], group)
        solved = [None if in_parts else answer.tobytes() for answer, in_parts in zip(answers, cut)]
        out = pa.table([ids, solved, parts, counts, [None] * len(ids)], schema=SOLVED)
        if not len(held_out):
            return out
        own, other = _places(held_out["id"].to_numpy(), ids), _places(held_out["other"].to_numpy(), needed)
        known = np.flatnonzero((own >= 0) & (other >= 0) & ~cut[own])
        stars, errors = held_out["rating"].to_numpy(), np.zeros(len(models))
        for first in range(0, len(known), ROWS_AT_ONCE):
            rows = known[first:first + ROWS_AT_ONCE]
            errors += _squared(answers[own[rows]], packed[other[rows]], stars[rows], models)
        return pa.concat_tables([out, pa.table([[None], [None], [None], [len(known)], [errors]], schema=SOLVED)])
    return run


def _solve_parts(models: list[Model]):
    """Adds up the sums of one id and solves it."""
    def run(parts: pa.Table) -> pa.Table:
        total = _unpack(parts["sums"], np.float64).sum(axis=0)
        count = np.array([parts["n"].to_numpy().sum()])
        answers, first = [], 0
        for group in _groups(models):
            shape = group.rank, group.rank + 1, len(group.reg_params), 1
            last = first + math.prod(shape)
            answers.append(_solve(total[first:last].reshape(shape), count, group))
            first = last
        return pa.table({"id": parts["id"][:1], "vectors": _pack(np.concatenate(answers, axis=1))})
    return run


class _Side:
    """The ratings in blocks by one of their ids, ready to solve that id again and again.

    Held-out ratings lie in the same blocks, where the vectors that predict them are at hand.
    """

    def __init__(self, rows: DataFrame, key: str, other: str, n_rows: int, models: list[Model], folder: str,
                 held_out: DataFrame | None = None):
        spark = rows.sparkSession
        self.models, self.folder = models, f"{folder}/{key}"
        tasks = max(spark.sparkContext.defaultParallelism, -(-n_rows // (BLOCKS_PER_TASK * ROWS_PER_BLOCK)))
        columns = [F.col(key).cast("long").alias("id"), F.col(other).cast("long").alias("other"),
                   F.col("rating").cast("double").alias("rating")]
        named = rows.select(*columns, F.lit(False).alias("held_out"))
        hot = (named.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > HOT_ID_ROWS)
               .select("id", F.ceil(F.col("n") / HOT_ID_ROWS).alias("parts")))
        part = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("other"), "parts"))
        if held_out is not None:
            named = named.union(held_out.select(*columns, F.lit(True)))
        blocks = (named.join(hot, "id", "left")
                  .select(F.pmod(F.xxhash64("id", part), F.lit(tasks * BLOCKS_PER_TASK)).alias("block"),
                          "id", "other", "rating", "held_out", F.col("parts").isNotNull().alias("cut")))
        self.tasks = tasks
        self.rows = blocks.repartition(tasks, "block").persist()
        self.needs = (self.rows.select(F.col("block").alias("for_block"), F.col("other").alias("needed")).distinct()
                      .persist())
        self.any_cut = not self.rows.where("cut").isEmpty()

    def solve(self, others: DataFrame, iteration: int) -> DataFrame:
        """``id`` and ``vectors`` of this side against those of the other one, written and read again.

        The files of an iteration are replaced by those of the next but one.
        """
        spark = others.sparkSession
        needed = (self.needs.join(others.withColumnRenamed("id", "needed"), "needed")
                  .repartition(self.tasks, "for_block"))
        schema = f"{VECTORS}, sums binary, n long, errors array<double>"
        path = f"{self.folder}-{iteration % 2}"
        (self.rows.groupBy("block").cogroup(needed.groupBy("for_block"))
         .applyInArrow(_solve_block(self.models), schema).write.mode("overwrite").parquet(path))
        found = spark.read.schema(schema).parquet(path)
        self.errors = found.where("errors IS NOT NULL").select("n", "errors")
        solved = found.where("vectors IS NOT NULL").select("id", "vectors")
        if not self.any_cut:
            return solved
        (found.where("sums IS NOT NULL").groupBy("id").applyInArrow(_solve_parts(self.models), VECTORS)
         .write.mode("overwrite").parquet(f"{path}-cut"))
        self.cut = spark.read.schema(VECTORS).parquet(f"{path}-cut")
        return solved.union(self.cut)

    def release(self) -> None:
        self.needs.unpersist()
        self.rows.unpersist()


def _squared_errors(models: list[Model]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                squared = _squared(_unpack(batch.column("u")), _unpack(batch.column("v")),
                                   batch.column("rating").to_numpy(), models)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(models)), pa.int32()), pa.array(squared),
                     pa.array([len(batch)] * len(models), pa.int64())], names=["model", "squared", "scored"])
    return run


def errors_by_iteration(train: DataFrame, validation: DataFrame, models: list[Model], iterations: list[int],
                        seed: int) -> DataFrame:
    """``iteration``, ``model`` (index), ``rmse`` and ``scored`` for each model after each of ``iterations``.

    Both tables have ``user_id``, ``movie_id`` and ``rating``.  Validation rows whose user
    or movie is not in ``train`` don't count; if none is left, the result is empty.
    """
    spark = train.sparkSession
    folder = work_folder(spark, "side-by-side")
    clean_up = spark.conf.get(FREE_SHUFFLES)
    n_rows = train.count()
    held_out = validation.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating"))
    movie_side = _Side(train, "movie_id", "user_id", n_rows, models, folder)
    user_side = _Side(train, "user_id", "movie_id", n_rows, models, folder, held_out)
    scores = []
    try:
        users = (train.select(F.col("user_id").cast("long").alias("id")).distinct()
                 .mapInArrow(_start(models, seed), VECTORS))
        spark.conf.set(FREE_SHUFFLES, "true")
        for iteration in range(1, max(iterations) + 1):
            movies = movie_side.solve(users, iteration)
            users = user_side.solve(movies, iteration)
            if iteration in iterations:
                errors = user_side.errors.select(F.posexplode("errors").alias("model", "squared"),
                                                 F.col("n").alias("scored"))
                if user_side.any_cut:  # their vectors come together only after the blocks are done
                    pairs = (held_out.join(user_side.cut.select(F.col("id").alias("user_id"), F.col("vectors").alias("u")),
                                           "user_id")
                             .join(movies.select(F.col("id").alias("movie_id"), F.col("vectors").alias("v")), "movie_id"))
                    errors = errors.union(pairs.select("rating", "u", "v").mapInArrow(
                        _squared_errors(models), "model int, squared double, scored long"))
                total = errors.groupBy("model").agg(F.sum("squared").alias("squared"), F.sum("scored").alias("scored"))
                scores.append(cut_lineage(total.coalesce(1)).select(F.lit(iteration).alias("iteration"), "*"))
    finally:
        spark.conf.set(FREE_SHUFFLES, clean_up)
        movie_side.release()
        user_side.release()
    return (reduce(DataFrame.union, scores).where("scored > 0")
            .select("iteration", "model", F.sqrt(F.col("squared") / F.col("scored")).alias("rmse"), "scored"))
