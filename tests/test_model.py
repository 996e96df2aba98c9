"""Training, least-squares steps, tuning and the model store."""

import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from reelrank.operators import als, side_by_side
from reelrank.plans import engine
from reelrank.sources.tables import Tables


def _usable(t):
    return als.usable_ratings(t).toPandas()


def _vectors(df):
    return {int(r["id"]): np.asarray(r["features"], dtype=np.float64) for _, r in df.toPandas().iterrows()}


def _check_user_equation(rows, users, movies, reg, tol):
    worst = 0.0
    for uid, grp in rows.groupby("user_id"):
        y = np.stack([movies[m] for m in grp["movie_id"]])
        r = grp["rating"].to_numpy()
        x = np.linalg.solve(y.T @ y + reg * len(grp) * np.eye(y.shape[1]), y.T @ r)
        got = users[int(uid)]
        worst = max(worst, np.abs(got - x).max() / max(np.abs(x).max(), 1e-12))
    assert worst < tol, worst


def test_train_als_acceptance(spark, small_dir):
    t = Tables(spark, small_dir)
    factors = als.train_als(t)
    users, movies = (_vectors(d) for d in als.factor_tables(factors))
    rows = _usable(t)
    assert set(users) == set(rows["user_id"].astype(int))
    assert set(movies) == set(rows["movie_id"].astype(int))
    assert all(len(v) == 8 and np.isfinite(v).all() for v in list(users.values()) + list(movies.values()))
    _check_user_equation(rows, users, movies, 0.1, 1e-3)
    pred = np.array([users[u] @ movies[m] for u, m in zip(rows["user_id"], rows["movie_id"])])
    rmse_model = np.sqrt(np.mean((rows["rating"] - pred) ** 2))
    rmse_mean = np.sqrt(np.mean((rows["rating"] - rows["rating"].mean()) ** 2))
    assert rmse_model < rmse_mean


def test_fit_sends_few_vectors_and_drops_them_early(spark):
    fits = [als.make_als(spark, n) for n in (100_000, 8_800_000, 100_000_000)]
    assert [(f.getNumUserBlocks(), f.getNumItemBlocks()) for f in fits] == [(2, 2), (36, 8), (400, 10)]
    assert {f.getCheckpointInterval() for f in fits} == {1}


@pytest.mark.parametrize("hot_rows", [100_000, 5])
def test_solve_user_factors_matches_numpy(spark, small_dir, monkeypatch, hot_rows):
    # A low threshold sends the heavier users through the map-side partial sums.
    monkeypatch.setattr(als, "HOT_ID_ROWS", hot_rows)
    t = Tables(spark, small_dir)
    movies = _vectors(t.movie_factors)
    rows = _usable(t)
    rows = rows[rows["movie_id"].astype(int).isin(list(movies))]
    got = als.solve_user_factors(t).toPandas()
    users = {int(r["user_id"]): np.asarray(r["features"]) for _, r in got.iterrows()}
    assert set(users) == set(rows["user_id"].astype(int))
    _check_user_equation(rows, users, movies, 0.1, 1e-9)


def test_ratings_are_passed_over_once_if_no_user_has_very_many(spark, capsys):
    rows = spark.createDataFrame([(1, 2, 3.0), (1, 3, 4.0)], "user_id long, movie_id long, rating double")
    vectors = spark.createDataFrame([(2, [1.0, 0.5]), (3, [0.5, 2.0])], "id long, features array<double>")
    als.solve_side(rows, "user_id", "movie_id", vectors).explain()
    assert capsys.readouterr().out.count("MapInPandas") == 1


def test_solver_gives_vectors_before_it_has_read_all_rows():
    read = []

    def batches():
        # Made-up ratings of six users in order; the third one's lie in two batches.
        for ids in ([1, 2, 3], [3, 4, 5], [6, 6, 6]):
            read.append(ids)
            yield pd.DataFrame({"id": ids, "y0": [1.0, 2.0, 3.0], "y1": [0.5, 1.0, -1.0], "rating": [3.0, 4.0, 5.0]})

    solved = als._make_solver(0.1, from_rows=True)(batches())
    assert next(solved)["id"].tolist() == [1, 2] and len(read) == 1
    rest = pd.concat(solved)
    assert rest["id"].tolist() == [3, 4, 5, 6]
    y, r = np.array([[3.0, -1.0], [1.0, 0.5]]), np.array([5.0, 3.0])
    np.testing.assert_allclose(rest["features"].iloc[0], np.linalg.solve(y.T @ y + 0.2 * np.eye(2), y.T @ r))


def test_warm_start_matches_numpy_sweeps(spark, small_dir):
    t = Tables(spark, small_dir)
    got = als.warm_start_als(t, sweeps=3).toPandas()
    rows = _usable(t)
    movies = {k: v for k, v in _vectors(t.movie_factors).items() if k in set(rows["movie_id"].astype(int))}
    users = {}
    for _ in range(3):
        have = rows[rows["movie_id"].astype(int).isin(list(movies))]
        users = {}
        for uid, g in have.groupby("user_id"):
            y = np.stack([movies[m] for m in g["movie_id"]])
            users[int(uid)] = np.linalg.solve(y.T @ y + 0.1 * len(g) * np.eye(8), y.T @ g["rating"].to_numpy())
        have = rows[rows["user_id"].astype(int).isin(list(users))]
        movies = {}
        for mid, g in have.groupby("movie_id"):
            x = np.stack([users[u] for u in g["user_id"]])
            movies[int(mid)] = np.linalg.solve(x.T @ x + 0.1 * len(g) * np.eye(8), x.T @ g["rating"].to_numpy())
    want = {("user", k): v for k, v in users.items()} | {("movie", k): v for k, v in movies.items()}
    assert len(got) == len(want)
    for _, r in got.iterrows():
        v = want[(r["kind"], int(r["id"]))]
        assert np.abs(np.asarray(r["features"]) - v).max() <= 1e-6 * max(np.abs(v).max(), 1e-12)


@pytest.mark.parametrize("hot_rows", [100_000, 7])
def test_models_side_by_side_match_a_plain_fit(spark, monkeypatch, hot_rows):
    # Low limits cut popular ids over several blocks and into several pieces of work.
    monkeypatch.setattr(side_by_side, "HOT_ID_ROWS", hot_rows)
    monkeypatch.setattr(side_by_side, "ROWS_AT_ONCE", 1 << 14 if hot_rows > 7 else 5)
    draw = np.random.default_rng(3)
    rows = [(int(u), int(m), float(r)) for u, m, r in
            zip(draw.integers(0, 12, 90), draw.integers(0, 9, 90) ** 2 // 9, draw.integers(1, 11, 90) / 2)]
    train, held_out = rows[:70], [r for r in rows[70:] if {r[0]} <= {t[0] for t in rows[:70]}
                                  and {r[1]} <= {t[1] for t in rows[:70]}]
    columns = "user_id long, movie_id long, rating double"
    models = [side_by_side.Model(2, 0.05), side_by_side.Model(3, 0.2)]
    got = {(r.iteration, r.model): (r.rmse, r.scored) for r in side_by_side.errors_by_iteration(
        spark.createDataFrame(train, columns), spark.createDataFrame(held_out + [(99, 1, 3.0)], columns),
        models, [1, 3], seed=5).collect()}

    def half_step(key, other, vectors, reg):
        out = {}
        for i in {r[key] for r in train}:
            own = [r for r in train if r[key] == i]
            y = np.stack([vectors[r[other]] for r in own])
            out[i] = np.linalg.solve(y.T @ y + reg * len(own) * np.eye(y.shape[1]), y.T @ [r[2] for r in own])
        return out

    for index, (rank, reg) in enumerate(models):
        begin = 0 if index == 0 else models[0].rank
        users = {}
        for u in {r[0] for r in train}:
            v = np.random.default_rng([5, u]).standard_normal(5)[begin:begin + rank]
            users[u] = v / np.linalg.norm(v)
        for iteration in (1, 2, 3):
            movies = half_step(1, 0, users, reg)
            users = half_step(0, 1, movies, reg)
            if iteration != 2:
                want = np.sqrt(np.mean([(users[u] @ movies[m] - r) ** 2 for u, m, r in held_out]))
                assert got[iteration, index] == (pytest.approx(want, rel=1e-3), len(held_out))


def test_systems_of_a_block_are_solved_together(monkeypatch):
    rng = np.random.default_rng(3)
    models = [side_by_side.Model(2, 0.05), side_by_side.Model(5, 0.1), side_by_side.Model(5, 0.3)]
    counts = [1, 1, 3, 4, 5, 9, side_by_side.FEW_RATINGS + 1, side_by_side.ROWS_AT_ONCE + 7]
    ids, n = np.repeat(np.arange(len(counts)), counts), sum(counts)
    other, stars = rng.integers(0, 50, n), rng.integers(1, 11, n) / 2
    vectors = rng.standard_normal((50, 12)).astype(np.float32)
    block = (pa.table({"id": ids, "other": other, "rating": stars, "cut": np.zeros(n, bool),
                       "held_out": np.zeros(n, bool)}),
             pa.table({"needed": np.arange(50), "vectors": [v.tobytes() for v in vectors]}))
    want = np.empty((len(counts), 12))
    for i in range(len(counts)):
        for (rank, reg), first in zip(models, (0, 2, 7)):
            y = vectors[other[ids == i], first:first + rank].astype(float)
            want[i, first:first + rank] = np.linalg.solve(
                y.T @ y + reg * len(y) * np.eye(rank), y.T @ stars[ids == i])

    def one_by_one(*args):
        raise AssertionError("a call for each system takes most of the time")
    monkeypatch.setattr(np.linalg, "solve", one_by_one)
    solved = side_by_side._solve_block(models)(*block)
    got = np.stack([np.frombuffer(v, np.float32) for v in solved["vectors"].to_pylist()])
    np.testing.assert_allclose(got, want, rtol=1e-4, atol=1e-5)


def test_held_out_ratings_are_scored_where_the_vectors_are():
    models = [side_by_side.Model(1, 0.5), side_by_side.Model(1, 1.0)]
    # User 1 has one rating of 3 for movie 7; movies 8 and 9 and user 2 are only held out, 9 without a vector.
    ratings = pa.table({"id": [1, 1, 1, 2], "other": [7, 8, 9, 7], "rating": [3.0, 2.0, 1.0, 1.0],
                        "cut": [False] * 4, "held_out": [False, True, True, True]})
    vectors = pa.table({"needed": [7, 8], "vectors": [np.float32([1, 1]).tobytes(), np.float32([2, 4]).tobytes()]})
    last = side_by_side._solve_block(models)(ratings, vectors).to_pylist()[-1]
    assert last["n"] == 1 and last["errors"] == pytest.approx([(2 * 3 / 1.5 - 2) ** 2, (4 * 3 / 2 - 2) ** 2])


def test_load_or_train_prefers_saved_model(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="load-or-train-")
    engine.seed_model(t, root)
    loaded = engine.load_or_train(t, root).toPandas()
    assert set(loaded["action"]) == {"loaded"}
    assert len(loaded) == t.user_factors.count() + t.movie_factors.count()
