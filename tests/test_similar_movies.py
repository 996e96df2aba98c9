"""Nearest movies against a plain version with exact fractions."""

from fractions import Fraction

import numpy as np
import pytest

from reelrank.operators import scoring


def nearest(vectors, k):
    """Per movie, the others by exact order of the cosine, then by id."""
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = {}
    for i, u in vectors.items():
        key = lambda j: (-Fraction(dot(u, vectors[j]) * abs(dot(u, vectors[j])), dot(vectors[j], vectors[j])), j)
        out[i] = sorted(vectors.keys() - {i}, key=key)[:k]
    return out


@pytest.mark.parametrize("most", [1000, 20])
def test_nearest_movies(spark, most):
    draw = np.random.default_rng(3)
    vectors = {i * 3: [int(x) for x in draw.integers(-4, 5, 3)] for i in range(1, 60)}
    vectors = {i: v for i, v in vectors.items() if any(v)} | {500: [1, 2, 3], 501: [3, 6, 9], 502: [-1, -2, -3]}
    factors = [(i, [x / 512 for x in v]) for i, v in vectors.items()] + [(900, [0.0] * 3), (901, [0.1] * 3)]
    movies = spark.createDataFrame([(i, f"Movie {i}") for i in [*vectors, 900, 902]], "movie_id long, title string")
    found = scoring.similar_movies(movies, spark.createDataFrame(factors, "id long, features array<float>"), 10,
                                   max_broadcast_movies=most).orderBy("movie_id", "rank").collect()
    got = {}
    for r in found:
        got.setdefault(r.movie_id, []).append(r.similar_movie_id)
        assert r.rank == len(got[r.movie_id]) and r.title == f"Movie {r.similar_movie_id}"
        u, v = np.array(vectors[r.movie_id]), np.array(vectors[r.similar_movie_id])
        assert r.similarity == pytest.approx(u @ v / np.linalg.norm(u) / np.linalg.norm(v))
    assert got == nearest(vectors, 10)


def test_fewer_movies_than_asked_for(spark):
    movies = spark.createDataFrame([(1, "A"), (2, "B")], "movie_id long, title string")
    factors = spark.createDataFrame([(1, [1.0]), (2, [-1.0])], "id long, features array<float>")
    rows = scoring.similar_movies(movies, factors).collect()
    assert {(r.movie_id, r.rank, r.similar_movie_id, r.similarity) for r in rows} == {(1, 1, 2, -1.0), (2, 1, 1, -1.0)}
    assert scoring.similar_movies(movies.limit(0), factors).count() == 0
