"""Scoring and top-k recommendation over factor tables.

Exact top-k for every user needs every (user, candidate movie) score, but it
never needs those pairs as rows.  The plan here:

1. The candidate movies (catalog movies with factors) form a matrix bounded by
   the catalog size, not by the number of users.  Its size is checked
   against ``MAX_BROADCAST_BYTES`` before it is broadcast once to the
   executors.  Larger catalogs are processed in hash chunks of movies, each
   chunk checked and broadcast in turn, and the per-chunk winners merged.
2. Each user's already-rated movies are collected as a set.  The set is
   built with ``collect_set`` after a map-side partial aggregation and is
   bounded by the number of different movies, so even a user holding a third
   of all ratings costs at most that many ids.
3. Users with their vectors and rated sets stream through ``mapInArrow`` in
   batches.  Movies are looked at in blocks, longest vectors first, and
   rated movies are masked.  As no score exceeds the product of both vectors'
   lengths, a user is done once no movie that is left can enter their k best.
   Ties are broken exactly by the lower movie id.  Only k rows per user leave
   the task.

Scores are dot products of single-precision factors accumulated in double
precision; they are not clamped to the rating scale.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.functions.vectors import dot
from reelrank.operators import lookups
from reelrank.session import cut_lineage
from reelrank.sources.models import Model
from reelrank.sources.tables import Tables

PAIR = ["user_id", "movie_id"]

# Largest candidate matrix broadcast in one piece.
MAX_BROADCAST_BYTES = 256 << 20
# Movies scored at a time, from the longest vectors on.
MOVIE_BLOCK = 2048
# The approximate lists leave out movies that could only get in with a cosine above this one.
NEAR_COSINE = 0.95
# Least and greatest number of users whose best movies are found together inside a task, and from
# how many listed and rated movies on it shrinks.
USER_BLOCKS = 256, 1024
USER_BLOCK_IDS = 1 << 18
# Score cells computed at a time (user rows x candidate movies), few enough to stay in a core's cache.
BLOCK_CELLS = 1 << 16
# The same for similar movies, which are compared with the whole catalog at once.
SIMILAR_CELLS = 2_000_000
# Up to this many scores of a block, besides k, are sorted as they are; of more, the best are picked first.
FEW_SCORES = 32
# Parts of a user's first scores; the maxima of these parts show which scores cannot be among the k best.
PARTS = 64
# Catalog ids handled as one list when users' unrated movies are listed.
IDS_PER_LIST = 10_000


# --------------------------------------------------------------------------- candidate matrix


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Factor vectors as the rows of a float64 matrix."""
    if pc.count_distinct(pc.list_value_length(vectors), mode="all").as_py() > 1:
        raise ValueError("factor vectors differ in length")
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def _collect_candidates(movies: DataFrame):
    """(sorted movie ids, float64 matrix) of a size-checked candidate table."""
    table = movies.select("movie_id", "features").toArrow()
    ids = table.column("movie_id").to_numpy(zero_copy_only=False).astype(np.int64)
    mat = _matrix(table.column("features").combine_chunks())
    order = np.argsort(ids, kind="stable")
    return ids[order], mat[order]


def _movie_chunks(movies: DataFrame, max_rows: int | None = None) -> list[DataFrame]:
    n, rank = movies.agg(F.count(F.lit(1)), F.max(F.size("features"))).first()
    max_rows = max_rows or MAX_BROADCAST_BYTES // (8 * (1 + (rank or 0)))
    if n <= max_rows:
        return [movies]
    pieces = math.ceil(n / max_rows) * 2
    bucket = F.pmod(F.xxhash64("movie_id"), F.lit(pieces))
    return [movies.where(bucket == i) for i in range(pieces)]


# --------------------------------------------------------------------------- NumPy kernel


def _top_columns(scores: np.ndarray, kk: int):
    """Column indices and values of the kk best scores per row, ordered by
    (score desc, column asc); exact on ties at the cut."""
    rows, m = scores.shape
    if kk >= m:
        idx = np.tile(np.arange(m), (rows, 1))
    else:
        idx = np.argpartition(scores, m - kk, axis=1)[:, m - kk:]
        vals = np.take_along_axis(scores, idx, 1)
        cut = vals.min(axis=1)
        chosen_at_cut = (vals == cut[:, None]).sum(axis=1)
        all_at_cut = (scores == cut[:, None]).sum(axis=1)
        for i in np.flatnonzero(all_at_cut > chosen_at_cut):
            row = scores[i]
            above = idx[i][row[idx[i]] > cut[i]]
            ties = np.flatnonzero(row == cut[i])[: kk - len(above)]
            idx[i] = np.concatenate([above, ties])
    vals = np.take_along_axis(scores, idx, 1)
    order = np.lexsort((idx, -vals), axis=1)
    return np.take_along_axis(idx, order, 1), np.take_along_axis(vals, order, 1)


def _rated_mask_positions(rated: pa.ListArray, ids: np.ndarray):
    """(row, column) positions of rated candidates for a block of users."""
    flat = rated.flatten().to_numpy(zero_copy_only=False)
    if len(flat) == 0 or len(ids) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    rows = np.repeat(np.arange(len(rated)), pc.list_value_length(rated).fill_null(0).to_numpy(zero_copy_only=False))
    pos = np.clip(np.searchsorted(ids, flat), 0, len(ids) - 1)
    hit = ids[pos] == flat
    return rows[hit], pos[hit]


def _longest_first(ids: np.ndarray, mat: np.ndarray, width: int):
    """The movies in blocks of falling vector length, by id within each, and the greatest length of each block."""
    lengths = np.sqrt(np.einsum("ij,ij->i", mat, mat))
    order = np.argsort(-lengths, kind="stable")
    starts = np.arange(0, len(ids), width)
    longest = lengths[order[starts]]
    order = np.concatenate([np.sort(order[s:s + width]) for s in starts])
    return order, starts, longest


def _best_of(ids: np.ndarray, vals: np.ndarray, kk: int):
    """The kk best (value, then lower id) of each row."""
    order = np.lexsort((ids, -vals), axis=1)[:, :kk]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(vals, order, 1)


def _merge_best(best_ids: np.ndarray, best: np.ndarray, rows: np.ndarray, ids: np.ndarray, vals: np.ndarray) -> None:
    """Lets new movies and their scores into the best ones of some rows."""
    best_ids[rows], best[rows] = _best_of(
        np.hstack([best_ids[rows], ids]), np.hstack([best[rows], vals]), best.shape[1])


def _merge_few(best_ids: np.ndarray, best: np.ndarray, rows: np.ndarray, ids: np.ndarray, vals: np.ndarray) -> None:
    """The same for single movies and their scores; ``rows`` ascends."""
    counts = np.bincount(rows, minlength=len(best))
    some = np.flatnonzero(counts)
    if not len(some):
        return
    at = np.repeat(np.arange(len(some)), counts[some]), np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
    shape = len(some), int(counts.max())
    new_ids, new = np.full(shape, np.iinfo(np.int64).max), np.full(shape, -np.inf)
    new_ids[at], new[at] = ids, vals
    _merge_best(best_ids, best, some, new_ids, new)


def _sure_floor(scores: np.ndarray, ks: np.ndarray) -> np.ndarray:
    """For each row a value that at least k scores reach: the k-th greatest of the maxima of its parts."""
    size = scores.shape[1] // PARTS
    if not size or ks.max() > PARTS:
        return np.full(len(scores), -np.inf)
    maxima = np.sort(scores[:, :size * PARTS].reshape(len(scores), size, PARTS).max(axis=1), axis=1)
    floor = maxima[np.arange(len(scores)), PARTS - ks].astype(np.float64)
    return np.where(np.isnan(maxima[:, -1]), -np.inf, floor)


def _leave_out(scores: np.ndarray, users: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> None:
    """Makes scores of some (user, column) positions -inf.  ``users`` has the user of each row; it and ``rows`` ascend."""
    first, last = np.searchsorted(rows, [users[0], users[-1] + 1])
    rows, cols = rows[first:last], cols[first:last]
    r = np.searchsorted(users, rows)
    known = users[r] == rows
    scores[r[known], cols[known]] = -np.inf


def _dots(vecs: np.ndarray, movies_t: np.ndarray) -> np.ndarray:
    """Dot products of pairs, summed component by component as a matrix product does, so equal movies tie."""
    out = vecs[:, 0] * movies_t[0]
    for i in range(1, len(movies_t)):
        out += vecs[:, i] * movies_t[i]
    return out


def _top_by_bound(vecs, ks, rated, ids, mat_t, place, starts, longest, share: float, rough_t=None,
                  block_cells: int = BLOCK_CELLS):
    """Best movies of a block of users, their scores, each user's number of results, and the scores computed.

    No score exceeds the product of both vectors' lengths.  A user is done once their k-th
    best score is above ``share`` of that product for the longest vector not looked at.
    ``rough_t`` holds the movies in single precision.  Scores from it tell, with a margin for
    their error, which movies can get in at all; only these are scored in double precision.
    It is left out for users whose vectors are not exact in single precision: there both ways
    to score could differ in the last bit, which would decide ties.
    ``rated`` holds (row, column) positions to leave out, with ascending rows.
    """
    m, width = len(ids), int(starts[1]) if len(starts) > 1 else len(ids)
    keff = np.minimum(ks, m)
    if rated is not None:
        rows, cols = rated
        keff = np.minimum(ks, m - np.bincount(rows, minlength=len(vecs)))
        by_block = np.argsort(place[cols] // width, kind="stable")
        rows, cols = rows[by_block], place[cols[by_block]]
        masked = np.searchsorted(cols // width, np.arange(len(starts) + 1))
    kk = max(int(keff.max(initial=0)), 0)
    best_ids = np.full((len(vecs), kk), np.iinfo(np.int64).max)
    best = np.full((len(vecs), kk), -np.inf)
    lengths = np.sqrt(np.einsum("ij,ij->i", vecs, vecs))
    reach = lengths * share * (1 + 1e-9)
    rough_vecs = vecs.astype(np.float32)
    # Single precision has to hold the scores, too.
    if (rough_vecs != vecs).any() or not lengths.max(initial=0) * longest.max(initial=0) < 1e38:
        rough_t = None
    error, least = (vecs.shape[1] + 4) * np.finfo(np.float32).eps, np.finfo(np.float32).tiny
    wanted, cells = np.flatnonzero(keff > 0), 0
    for i, start in enumerate(starts):
        wanted = wanted[best[wanted, keff[wanted] - 1] <= reach[wanted] * longest[i]]
        if not len(wanted):
            break
        block, entering = mat_t[:, start:start + width], []
        step = max(1, block_cells // block.shape[1])
        for users in (wanted[s:s + step] for s in range(0, len(wanted), step)):
            if rough_t is None:
                scores, margin = vecs[users] @ block, 0.0
            else:
                scores = rough_vecs[users] @ rough_t[:, start:start + width]
                margin = lengths[users] * longest[i] * error + least
            cells += scores.size
            if rated is not None:
                of_block = slice(masked[i], masked[i + 1])
                _leave_out(scores, users, rows[of_block], cols[of_block] - start)
            # Few scores of a block can be among a user's k best, so only those are sorted.
            floor = best[users, keff[users] - 1] if i else _sure_floor(scores, keff[users]) - margin
            floor = (floor - margin).astype(scores.dtype)
            some = ~(scores.max(axis=1) < floor)
            if not some.all():
                users, scores, floor = users[some], scores[some], floor[some]
            r, c = np.divmod(np.flatnonzero(scores >= floor[:, None]), scores.shape[1])
            many = np.bincount(r, minlength=len(users)) > FEW_SCORES + kk
            if many.any():
                exact = scores[many]
                if rough_t is not None:
                    exact = np.where(np.isneginf(exact), -np.inf, vecs[users[many]] @ block)
                found, vals = _top_columns(exact, min(kk, scores.shape[1]))
                _merge_best(best_ids, best, users[many], ids[start + found], vals)
                r, c = r[~many[r]], c[~many[r]]
            entering.append((users[r], c, scores[r, c]))
        r, c, vals = map(np.concatenate, zip(*entering))
        if rough_t is not None:
            vals = np.where(np.isneginf(vals), -np.inf, _dots(vecs[r], block[:, c]))
        _merge_few(best_ids, best, r, ids[start + c], vals)
    return best_ids, best, keff, cells


def _make_top_k_kernel(bc, has_rated: bool, block_cells: int, share: float):
    def kernel(batches):
        by_id, mat = bc.value
        m = len(by_id)
        if not m:
            return
        order, starts, longest = _longest_first(by_id, mat, MOVIE_BLOCK)
        ids, mat_t = by_id[order], np.ascontiguousarray(mat[order].T)
        rough_t = mat_t.astype(np.float32)
        if (rough_t != mat_t).any():
            rough_t = None
        place = np.empty(m, np.int64)
        place[order] = np.arange(m)
        for batch in batches:
            if len(batch) == 0:
                continue
            users, ks = batch["user_id"].to_numpy(), batch["k"].to_numpy().astype(np.int64)
            vecs = _matrix(batch["features"])
            ids_each = max(1, ks.max()) + (len(batch["rated"].flatten()) // len(batch) if has_rated else 0)
            block = int(np.clip(USER_BLOCK_IDS // ids_each, *USER_BLOCKS))
            for s in range(0, len(batch), block):
                e = min(s + block, len(batch))
                rated = _rated_mask_positions(batch["rated"][s:e], by_id) if has_rated else None
                found, vals, keff, _ = _top_by_bound(
                    vecs[s:e], ks[s:e], rated, ids, mat_t, place, starts, longest, share, rough_t, block_cells)
                r_i, pos = np.nonzero(np.arange(found.shape[1])[None, :] < keff[:, None])
                yield pa.RecordBatch.from_pydict({
                    "user_id": users[s:e][r_i],
                    "rank": (pos + 1).astype(np.int32),
                    "movie_id": found[r_i, pos],
                    "prediction": vals[r_i, pos],
                })
    return kernel


def scoring_partitions(spark: SparkSession) -> int:
    """Partitions for the scoring pass: at least one per core of the cluster.

    Scoring costs users x candidates, far more than the bytes of the user
    vectors, so the user side is spread explicitly instead of letting adaptive
    execution coalesce it by size into a handful of tasks.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def top_k_per_user(users: DataFrame, candidates: DataFrame, *, rated: bool = False,
                   max_broadcast_movies: int | None = None,
                   block_cells: int = BLOCK_CELLS, approximate: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """Best ``k`` candidates per user by dot product, ties to the lower movie id.

    ``users``: ``user_id``, ``features`` (array), ``k`` (int) and, when ``rated``,
    ``rated`` (array of movie ids to skip).  ``candidates``: ``movie_id``,
    ``features``; its size is checked before it is broadcast.
    Returns ``user_id, rank, movie_id, prediction``; ranks run 1..min(k, candidates).
    """
    spark: SparkSession = users.sparkSession
    cols = ["user_id", "features", "k"] + (["rated"] if rated else [])
    users = users.select(*cols).repartition(partitions or scoring_partitions(spark), "user_id")
    chunks = _movie_chunks(candidates, max_broadcast_movies)
    outputs = []
    for chunk in chunks:
        bc = spark.sparkContext.broadcast(_collect_candidates(chunk))
        kernel = _make_top_k_kernel(bc, rated, block_cells, NEAR_COSINE if approximate else 1.0)
        outputs.append(users.mapInArrow(kernel, schemas.RECOMMENDATIONS))
    if len(outputs) == 1:
        return outputs[0]
    merged = outputs[0]
    for o in outputs[1:]:
        merged = merged.unionByName(o)
    w = Window.partitionBy("user_id").orderBy(F.desc("prediction"), "movie_id")
    k_of = users.select("user_id", "k")
    return (merged.join(k_of, "user_id").withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.col("k")).drop("k"))


# --------------------------------------------------------------------------- inputs


def catalog_candidates(movie_factors: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog movies that have factors: ``movie_id, features``."""
    return movie_factors.join(movies.select(F.col("movie_id").alias("id")), "id", "left_semi") \
        .select(F.col("id").alias("movie_id"), "features")


def rated_candidate_sets(pairs: DataFrame) -> DataFrame:
    """Per rater: ``rated`` = distinct movies of their stored pairs, to leave out of the candidates.

    Movies that are no candidates stay in, as scoring passes over them; so the pairs
    need not be moved by movie first.  ``collect_set`` deduplicates map-side, so a user's
    set never exceeds the number of different movies, however many rows they hold.
    """
    return pairs.groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))


def _with_titles(recs: DataFrame, movies: DataFrame) -> DataFrame:
    return recs.join(movies.select("movie_id", "title"), "movie_id", "inner")


# --------------------------------------------------------------------------- queries


def score_pairs(t: Tables, user_factors: DataFrame | None = None,
                movie_factors: DataFrame | None = None) -> DataFrame:
    """Model score of every distinct stored pair whose user and movie both have factors."""
    uf = (user_factors if user_factors is not None else t.user_factors) \
        .select(F.col("id").alias("user_id"), F.col("features").alias("u"))
    mf = (movie_factors if movie_factors is not None else t.movie_factors) \
        .select(F.col("id").alias("movie_id"), F.col("features").alias("v"))
    pairs = lookups.rated_pairs(t).distinct()
    return (pairs.join(uf, "user_id").join(mf, "movie_id")
            .select("user_id", "movie_id", dot(F.col("u"), F.col("v")).alias("prediction")))


SCORE_PAIRS_SQL = """
WITH pairs AS (SELECT user_id, movie_id FROM ratings UNION SELECT user_id, movie_id FROM new_ratings)
SELECT p.user_id, p.movie_id, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS prediction
FROM pairs p JOIN user_factors u ON u.id = p.user_id JOIN movie_factors m ON m.id = p.movie_id
"""


def with_squared_error(ratings: DataFrame, model: Model, name: str) -> DataFrame:
    """``ratings`` with the square of what the model is off by; null where it has no vector for user or movie."""
    users = model.user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_u"))
    movies = model.movie_factors.select(F.col("id").alias("movie_id"), F.col("features").alias("_v"))
    return (ratings.join(users, "user_id", "left").join(movies, "movie_id", "left")
            .withColumn(name, F.pow(F.col("rating_value") - dot(F.col("_u"), F.col("_v")), 2)).drop("_u", "_v"))


def top_k(t: Tables, k: int = 10) -> DataFrame:
    """The k best-scoring factored movies for every user with factors (no catalog or rating filter)."""
    users = t.user_factors.select(F.col("id").alias("user_id"), "features", F.lit(k).alias("k"))
    cands = t.movie_factors.select(F.col("id").alias("movie_id"), "features")
    return top_k_per_user(users, cands)


TOP_K_SQL = """
WITH s AS (
  SELECT u.id AS user_id, m.id AS movie_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS prediction
  FROM user_factors u CROSS JOIN movie_factors m),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, prediction FROM r WHERE rank <= 10
"""


def recommend_for_raters(t: Tables, k: int = 10, user_factors: DataFrame | None = None,
                         movie_factors: DataFrame | None = None, approximate: bool = False) -> DataFrame:
    """Top-k unrated catalog movies, with titles, for every rater that has factors."""
    uf = user_factors if user_factors is not None else t.user_factors
    mf = movie_factors if movie_factors is not None else t.movie_factors
    cands = catalog_candidates(mf, t.movies)
    sets = rated_candidate_sets(lookups.rated_pairs(t))
    users = sets.join(uf.select(F.col("id").alias("user_id"), "features"), "user_id") \
        .withColumn("k", F.lit(k))
    recs = top_k_per_user(users, cands, rated=True, approximate=approximate)
    return _with_titles(recs, t.movies).select("user_id", "rank", "movie_id", "title", "prediction")


def recommend_all_users(t: Tables, k: int = 10) -> DataFrame:
    return recommend_for_raters(t, k)


def recommend_all_users_approx(t: Tables, k: int = 10) -> DataFrame:
    """Same rule as ``recommend_all_users`` with a closer bound on the scores left to compute.

    A movie is missed only if its vector points almost exactly the user's way, yet is too
    short to be looked at early.  Every returned score is exact.
    """
    return recommend_for_raters(t, k, approximate=True)


RECOMMEND_ALL_USERS_SQL = """
WITH cand AS (SELECT m.id AS movie_id, m.features FROM movie_factors m WHERE m.id IN (SELECT movie_id FROM movies)),
pairs AS (SELECT user_id, movie_id FROM ratings UNION SELECT user_id, movie_id FROM new_ratings),
raters AS (SELECT DISTINCT user_id FROM pairs),
s AS (
  SELECT r.user_id, c.movie_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(c.features AS DOUBLE[])) AS prediction
  FROM raters r JOIN user_factors u ON u.id = r.user_id CROSS JOIN cand c
  WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = r.user_id AND p.movie_id = c.movie_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS rank FROM s)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.movie_id, m.title, r.prediction
FROM r JOIN movies m USING (movie_id) WHERE r.rank <= 10
"""


def recommend_users(t: Tables, requests: DataFrame, user_factors: DataFrame | None = None,
                    movie_factors: DataFrame | None = None) -> DataFrame:
    """Top unrated catalog movies for requested users.

    ``requests``: ``user_id``, ``k`` (one row per user).  Rated sets are built
    only for the requested users.  Returns ``user_id, rank, movie_id, title,
    prediction`` for users with factors and candidates; others get no rows.
    """
    uf = user_factors if user_factors is not None else t.user_factors
    mf = movie_factors if movie_factors is not None else t.movie_factors
    cands = catalog_candidates(mf, t.movies)
    pairs = lookups.rated_pairs(t).join(requests.select("user_id"), "user_id", "left_semi")
    sets = rated_candidate_sets(pairs)
    users = (requests.join(uf.select(F.col("id").alias("user_id"), "features"), "user_id")
             .join(sets, "user_id", "left"))
    recs = top_k_per_user(users, cands, rated=True)
    return _with_titles(recs, t.movies).select("user_id", "rank", "movie_id", "title", "prediction")


def recommend(t: Tables, k: int = 10) -> DataFrame:
    """Top-k unrated catalog movies for each user who has submitted ratings.

    Users without factors or without any candidate get one ``no_prediction`` row.
    """
    users = t.new_ratings.select("user_id").distinct()
    # Bounded by users x k and used twice (answers, and users left without any).
    recs = cut_lineage(recommend_users(t, users.withColumn("k", F.lit(k))))
    ok = recs.select("user_id", F.lit("ok").alias("status"), "rank", "movie_id", "title", "prediction")
    missing = users.join(recs.select("user_id").distinct(), "user_id", "left_anti").select(
        "user_id", F.lit("no_prediction").alias("status"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("bigint").alias("movie_id"), F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("double").alias("prediction"))
    return ok.unionByName(missing)


RECOMMEND_SQL = """
WITH cand AS (SELECT m.id AS movie_id, m.features FROM movie_factors m WHERE m.id IN (SELECT movie_id FROM movies)),
pairs AS (SELECT user_id, movie_id FROM ratings UNION SELECT user_id, movie_id FROM new_ratings),
req AS (SELECT DISTINCT user_id FROM new_ratings),
s AS (
  SELECT r.user_id, c.movie_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(c.features AS DOUBLE[])) AS prediction
  FROM req r JOIN user_factors u ON u.id = r.user_id CROSS JOIN cand c
  WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = r.user_id AND p.movie_id = c.movie_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS rank FROM s),
ok AS (SELECT r.user_id, 'ok' AS status, CAST(r.rank AS INTEGER) AS rank, r.movie_id, m.title, r.prediction
       FROM r JOIN movies m USING (movie_id) WHERE r.rank <= 10)
SELECT * FROM ok
UNION ALL
SELECT user_id, 'no_prediction', NULL, NULL, NULL, NULL FROM req WHERE user_id NOT IN (SELECT user_id FROM ok)
"""


def unrated_candidates(t: Tables) -> DataFrame:
    """Every (user, catalog movie) pair the user has not rated, for users who asked for top-N.

    The pairs are the answer itself, so their number is users x catalog.  The catalog is cut
    into lists of ids; each user takes what they have rated out of each list.  Users are handled
    list by list, so that a file repeats few movie ids, in order, and stays small.
    """
    reqs = t.api_requests.where(F.col("route") == "top").select("user_name")
    users = lookups.resolve_names(reqs, t).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    catalog = t.movies.count()
    count = 1 + catalog // IDS_PER_LIST
    part = F.pmod(F.xxhash64("movie_id"), F.lit(count)).alias("part")
    lists = t.movies.groupBy(part).agg(F.array_sort(F.collect_set("movie_id")).alias("movies"))
    if 8 * catalog <= MAX_BROADCAST_BYTES:
        lists = F.broadcast(lists)
    rated = (lookups.rated_pairs(t).join(users, "user_id", "left_semi")
             .groupBy("user_id", part).agg(F.collect_set("movie_id").alias("rated")))
    wanted = users.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))
    by_list = (wanted.join(rated, ["user_id", "part"], "left")
               .repartitionByRange(scoring_partitions(t.spark), "part", "user_id").sortWithinPartitions("part", "user_id"))
    left = F.when(F.col("rated").isNull(), F.col("movies")).otherwise(F.array_except("movies", "rated"))
    return by_list.join(lists, "part").select("user_id", F.explode(left).alias("movie_id"))


UNRATED_CANDIDATES_SQL = """
WITH names AS (SELECT user_name, min(user_id) AS user_id FROM registry GROUP BY user_name),
u AS (SELECT DISTINCT n.user_id FROM api_requests a JOIN names n USING (user_name) WHERE a.route = 'top'),
pairs AS (SELECT user_id, movie_id FROM ratings UNION SELECT user_id, movie_id FROM new_ratings)
SELECT u.user_id, m.movie_id FROM u CROSS JOIN movies m
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = u.user_id AND p.movie_id = m.movie_id)
"""


def _make_similar_kernel(bc, k: int, block_cells: int):
    def kernel(batches):
        ids, mat = bc.value
        squares = np.einsum("ij,ij->i", mat, mat)
        block = max(1, block_cells // max(len(ids), 1))
        for pdf in batches:
            for s in range(0, len(pdf), block):
                movies = pdf["movie_id"].to_numpy(np.int64)[s:s + block]
                vecs = np.stack(pdf["features"].to_numpy()[s:s + block]).astype(np.float64)
                dots = vecs @ mat.T
                # In the order of the cosines, and equal vectors up to length give equal values.
                order = dots * np.abs(dots) / squares
                order[movies[:, None] == ids] = -np.inf
                cols, vals = _top_columns(order, min(k, len(ids)))
                r_i, pos = np.nonzero(~np.isneginf(vals))
                col = cols[r_i, pos]
                lengths = np.sqrt(np.einsum("ij,ij->i", vecs, vecs)[r_i] * squares[col])
                yield pd.DataFrame({"movie_id": movies[r_i], "rank": (pos + 1).astype(np.int32),
                                    "similar_movie_id": ids[col], "similarity": dots[r_i, col] / lengths,
                                    "_order": vals[r_i, pos]})
    return kernel


def similar_movies(movies: DataFrame, movie_factors: DataFrame, k: int = 10, *,
                   max_broadcast_movies: int | None = None, block_cells: int = SIMILAR_CELLS) -> DataFrame:
    """The ``k`` other movies nearest to every catalog movie by cosine of the factors, ties to the lower id.

    Movies without factors, or with factors that are all zero, take no part.
    """
    spark = movies.sparkSession
    known = catalog_candidates(movie_factors, movies).where(F.exists("features", lambda x: x != 0))
    asked = known.repartition(scoring_partitions(spark), "movie_id")
    schema = "movie_id long, rank int, similar_movie_id long, similarity double, _order double"
    chunks = _movie_chunks(known, max_broadcast_movies)
    found = None
    for chunk in chunks:
        kernel = _make_similar_kernel(spark.sparkContext.broadcast(_collect_candidates(chunk)), k, block_cells)
        part = asked.mapInPandas(kernel, schema)
        found = part if found is None else found.unionByName(part)
    if len(chunks) > 1:
        best = Window.partitionBy("movie_id").orderBy(F.desc("_order"), "similar_movie_id")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    titles = movies.select(F.col("movie_id").alias("similar_movie_id"), "title")
    return found.join(titles, "similar_movie_id").select("movie_id", "rank", "similar_movie_id", "title", "similarity")


def recommend_similar_movies(t: Tables, k: int = 10) -> DataFrame:
    return similar_movies(t.movies, t.movie_factors, k)
