"""Matrix-factorisation model: training with Spark ML ALS and explicit least-squares steps.

``train_als`` fits explicit-feedback ALS (weighted-lambda regularisation: the
penalty of each user or movie is ``reg_param`` times its number of ratings)
on every usable base and submitted rating.

``solve_side`` is one half-step of the same algorithm written as a Spark job:
for every id it sums, over that id's rating rows, the outer product ``y y'``
and ``r y`` of the other side's vectors (partial sums per Arrow batch first,
so a movie in a tenth of all ratings is reduced before the shuffle), then solves the small ``rank x rank`` systems
``(Y'Y + lambda n I) x = Y'r`` batch-wise with NumPy.  ``solve_user_factors``
and ``warm_start_als`` are built from it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.ratings import in_rating_range
from reelrank.session import cut_lineage, require_checkpoint_dir
from reelrank.sources.tables import Tables

DEFAULT_RANK = 8
DEFAULT_MAX_ITER = 30
DEFAULT_REG_PARAM = 0.1
DEFAULT_SEED = 5

# Ratings per ALS block; blocks are the unit of parallelism of each ALS iteration.
RATINGS_PER_BLOCK = 250_000
# Small tables get smaller blocks, up to this many, so that they keep several cores busy.
RATINGS_PER_SMALL_BLOCK = 50_000
SMALL_BLOCKS = 16
# Movies lie in fewer, larger blocks: a user's vector is sent once to each movie block that
# holds one of their movies, and there are many more users than movies.
RATINGS_PER_MOVIE_BLOCK = 10_000_000
MOVIE_BLOCKS = 8
# Vectors sent between blocks stay on disk until the next checkpoint, so each iteration has one.
CHECKPOINT_INTERVAL = 1

SOLVED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])


def usable_ratings(t: Tables, base_only: bool = False) -> DataFrame:
    """Rows with a non-null, non-NaN rating in [0, 5]; repeats and twice-stored pairs count each time."""
    rows = t.ratings.select("user_id", "movie_id", "rating")
    if not base_only:
        rows = rows.unionByName(t.new_ratings.select("user_id", "movie_id", "rating"))
    return rows.where(in_rating_range(F.col("rating")))


def als_blocks(n_ratings: int) -> int:
    """Blocks of users: one per RATINGS_PER_BLOCK ratings, more of them for small tables, 2 at least.

    The count changes the fitted vectors, so it follows from the data alone and not
    from the cluster.
    """
    small = min(-(-n_ratings // RATINGS_PER_SMALL_BLOCK), SMALL_BLOCKS)
    return max(-(-n_ratings // RATINGS_PER_BLOCK), small, 2)


def als_movie_blocks(n_ratings: int) -> int:
    """Blocks of movies: MOVIE_BLOCKS, more only where one would hold over RATINGS_PER_MOVIE_BLOCK ratings."""
    return min(als_blocks(n_ratings), max(-(-n_ratings // RATINGS_PER_MOVIE_BLOCK), MOVIE_BLOCKS))


def make_als(spark, n_ratings: int, rank: int = DEFAULT_RANK, max_iter: int = DEFAULT_MAX_ITER,
             reg_param: float = DEFAULT_REG_PARAM, seed: int = DEFAULT_SEED, blocks: int | None = None) -> ALS:
    """Explicit ALS with pinned block counts (so a fit is reproducible) and periodic checkpoints.

    Without checkpoints the lineage of a 30-iteration fit overflows the JVM
    stack, so a checkpoint directory is required.
    """
    require_checkpoint_dir(spark)
    return ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed, implicitPrefs=False,
               nonnegative=False, userCol="user_id", itemCol="movie_id", ratingCol="rating",
               numUserBlocks=blocks or als_blocks(n_ratings),
               numItemBlocks=blocks or als_movie_blocks(n_ratings), coldStartStrategy="drop",
               checkpointInterval=CHECKPOINT_INTERVAL)


def als_input(rows: DataFrame) -> DataFrame:
    """ALS takes 32-bit ids; user and movie ids are below 2^31."""
    return rows.select(F.col("user_id").cast("int"), F.col("movie_id").cast("int"),
                       F.col("rating").cast("float"))


def fit_als(rows: DataFrame, rank: int = DEFAULT_RANK, max_iter: int = DEFAULT_MAX_ITER,
            reg_param: float = DEFAULT_REG_PARAM, seed: int = DEFAULT_SEED, blocks: int | None = None) -> ALSModel:
    data = als_input(rows).persist()
    try:
        n = data.count()
        return make_als(rows.sparkSession, n, rank, max_iter, reg_param, seed, blocks).fit(data)
    finally:
        data.unpersist()


def model_factor_rows(model: ALSModel) -> DataFrame:
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("bigint"), "features")
    movies = model.itemFactors.select(F.lit("movie").alias("kind"), F.col("id").cast("bigint"), "features")
    return users.unionByName(movies)


def train_als(t: Tables, rank: int = DEFAULT_RANK, max_iter: int = DEFAULT_MAX_ITER,
              reg_param: float = DEFAULT_REG_PARAM, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit on all usable ratings; one row per user and movie vector (``kind, id, features``)."""
    return model_factor_rows(fit_als(usable_ratings(t), rank, max_iter, reg_param, seed))


# --------------------------------------------------------------------------- least-squares steps


PARTIAL_SUMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sums", T.ArrayType(T.DoubleType())),
])


def _group_sum(ids: np.ndarray, terms: np.ndarray):
    """Sum the rows of ``terms`` per id: (distinct ids, summed rows)."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    return ids[starts], np.add.reduceat(terms[order], starts, axis=0)


def _batch_sums(pdf: pd.DataFrame):
    """For each id of one batch of rows: the sums of y y' (flattened), r y and 1."""
    ids = pdf["id"].to_numpy(np.int64)
    y = pdf[[c for c in pdf.columns if c.startswith("y")]].to_numpy(np.float64)
    r = pdf["rating"].to_numpy(np.float64)
    n, k = y.shape
    terms = np.empty((n, k * k + k + 1))
    terms[:, : k * k] = np.einsum("ni,nj->nij", y, y).reshape(n, k * k)
    terms[:, k * k: k * k + k] = y * r[:, None]
    terms[:, -1] = 1.0
    return _group_sum(ids, terms)


def _partial_normal_sums(batches):
    """Per Arrow batch: one partial sum row per id."""
    for pdf in batches:
        if len(pdf):
            out_ids, sums = _batch_sums(pdf)
            yield pd.DataFrame({"id": out_ids, "sums": list(sums)})


def _solve_sums(ids: np.ndarray, sums: np.ndarray, reg_param: float) -> pd.DataFrame:
    width = sums.shape[1]
    rank = int(round((-1 + np.sqrt(1 + 4 * (width - 1))) / 2))
    gram = sums[:, : rank * rank].reshape(-1, rank, rank)
    rhs = sums[:, rank * rank: rank * rank + rank]
    n = sums[:, -1]
    gram = gram + (reg_param * n)[:, None, None] * np.eye(rank)[None, :, :]
    x = np.linalg.solve(gram, rhs[:, :, None])[:, :, 0]
    return pd.DataFrame({"id": ids, "features": list(x)})


def _make_solver(reg_param: float, from_rows: bool):
    """Solve each id of a partition sorted by id; only the sums of the last id wait for the next batch."""
    def solve(batches):
        ids, sums = None, None
        for pdf in batches:
            if not len(pdf):
                continue
            if from_rows:
                new_ids, new = _batch_sums(pdf)
            else:
                new_ids, new = pdf["id"].to_numpy(np.int64), np.stack(pdf["sums"].to_numpy())
            if ids is not None:
                new_ids, new = np.concatenate([ids, new_ids]), np.concatenate([sums, new])
            new_ids, new = _group_sum(new_ids, new)
            if len(new_ids) > 1:
                yield _solve_sums(new_ids[:-1], new[:-1], reg_param)
            ids, sums = new_ids[-1:], new[-1:].copy()
        if ids is not None:
            yield _solve_sums(ids, sums, reg_param)
    return solve


# An id with more rows than this is summed in pieces on the map side first.
HOT_ID_ROWS = 100_000


def hot_ids(rows: DataFrame, key: str) -> DataFrame:
    """Ids of ``key`` with more than ``HOT_ID_ROWS`` rows (a partially aggregated count)."""
    return (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > HOT_ID_ROWS)
            .select(F.col(key).alias("id"), F.lit(True).alias("_hot")))


def solve_side(rows: DataFrame, key: str, other: str, other_vectors: DataFrame,
               reg_param: float = DEFAULT_REG_PARAM, rank: int | None = None,
               hot: DataFrame | None = None) -> DataFrame:
    """Least-squares vectors for every ``key`` id against fixed ``other`` vectors.

    ``rows``: ``key, other, rating``; ``other_vectors``: ``id, features``.
    Rows whose ``other`` id has no vector do not count.  Returns ``id, features``
    (double precision).

    Ordinary ids: their thin rating rows are hash-partitioned and sorted by id, and
    each partition sums and solves its ids in one pass, a batch at a time.  Hot ids (more than
    ``HOT_ID_ROWS`` rows, found by a partially aggregated count) are first
    reduced to one partial sum per Arrow batch where the rows are, so no task
    receives a hot id's rows; only their partials are shuffled.
    """
    spark = rows.sparkSession
    if rank is None:
        rank = other_vectors.select(F.size("features")).first()[0]
    if hot is None:
        hot = cut_lineage(hot_ids(rows, key))
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    # One column per vector component: Arrow hands NumPy a plain 2-D block.
    vecs = other_vectors.select(F.col("id").alias(other),
                                *[F.col("features")[i].cast("double").alias(f"y{i}") for i in range(rank)])

    def terms(some: DataFrame) -> DataFrame:
        return some.join(vecs, other).select(F.col(key).alias("id"), *[f"y{i}" for i in range(rank)],
                                             F.col("rating").cast("double").alias("rating"))

    def solved(parted: DataFrame, from_rows: bool) -> DataFrame:
        return (parted.repartition(parts, "id").sortWithinPartitions("id")
                .mapInPandas(_make_solver(reg_param, from_rows), SOLVED))

    if hot.isEmpty():
        return solved(terms(rows), from_rows=True)
    # Rows are told apart before the join with the vectors, so that it handles each row once.
    told = rows.join(F.broadcast(hot.withColumnRenamed("id", key)), key, "left")
    plain = solved(terms(told.where(F.col("_hot").isNull())), from_rows=True)
    hot_partials = terms(told.where(F.col("_hot"))).mapInPandas(_partial_normal_sums, PARTIAL_SUMS)
    hot_solved = solved(hot_partials, from_rows=False)
    return plain.unionByName(hot_solved)


def solve_user_factors(t: Tables, reg_param: float = DEFAULT_REG_PARAM) -> DataFrame:
    """Each rater's least-squares vector against the saved movie factors."""
    rows = usable_ratings(t)
    out = solve_side(rows, "user_id", "movie_id", t.movie_factors, reg_param)
    return out.select(F.col("id").alias("user_id"), "features")


def warm_start_als(t: Tables, sweeps: int = 10, reg_param: float = DEFAULT_REG_PARAM) -> DataFrame:
    """Refit from the saved movie factors by ``sweeps`` alternating least-squares sweeps.

    Each sweep solves every user against the current movie vectors, then every
    movie against the new user vectors.  Each half-step is written to the
    checkpoint folder, so the plan stays short and a lost executor only
    recomputes the current step.  Hot ids are found once for the whole fit.
    """
    rows = usable_ratings(t).persist()
    movies = t.movie_factors.join(rows.select(F.col("movie_id").alias("id")).distinct(), "id", "left_semi") \
        .select("id", F.col("features").cast("array<double>").alias("features"))
    rank = movies.select(F.size("features")).first()
    users = None
    try:
        if rank is None:
            return t.spark.createDataFrame([], "kind string, id bigint, features array<double>")
        rank = rank[0]
        hot_users = cut_lineage(hot_ids(rows, "user_id"))
        hot_movies = cut_lineage(hot_ids(rows, "movie_id"))
        for _ in range(sweeps):
            users = cut_lineage(solve_side(rows, "user_id", "movie_id", movies, reg_param, rank, hot_users))
            movies = cut_lineage(solve_side(rows, "movie_id", "user_id", users, reg_param, rank, hot_movies))
    finally:
        rows.unpersist()
    return (users.select(F.lit("user").alias("kind"), "id", "features")
            .unionByName(movies.select(F.lit("movie").alias("kind"), "id", "features")))


def factor_tables(factors: DataFrame):
    """Split ``kind, id, features`` rows into (user factors, movie factors) tables of ``id, features``."""
    users = factors.where(F.col("kind") == "user").select("id", "features")
    movies = factors.where(F.col("kind") == "movie").select("id", "features")
    return users, movies
