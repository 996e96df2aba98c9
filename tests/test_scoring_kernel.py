"""The top-k kernel against brute force on small hand-built factors, ties and odd rows included."""

import itertools
import json
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.operators import lookups, scoring
from reelrank.plans import serving
from reelrank.sources.tables import Tables


def _brute(users, movies, k, rated):
    out = []
    for uid, u, kk in users:
        scored = sorted(((-float(np.dot(u, v)), mid) for mid, v in movies if mid not in rated.get(uid, set())))
        for rank, (neg, mid) in enumerate(scored[:kk], start=1):
            out.append((uid, rank, mid, -neg))
    return sorted(out)


@pytest.mark.parametrize("max_movies", [1000, 3])
def test_kernel_matches_brute_force(spark, max_movies):
    rng = np.random.default_rng(7)
    # Made-up factors on a coarse grid so that many scores tie exactly.
    movies = [(int(m), rng.integers(-2, 3, size=3).astype(float) / 2) for m in rng.permutation(40)[:25]]
    movies.append((999, movies[0][1].copy()))
    users = [(int(u), rng.integers(-2, 3, size=3).astype(float) / 2, int(k))
             for u, k in zip(range(12), [0, 1, 3, 10, 10, 30, 5, 10, 2, 10, 26, 10])]
    rated = {1: {movies[0][0], movies[1][0]}, 3: {m for m, _ in movies[:20]}, 5: {m for m, _ in movies},
             7: {123456}}
    udf = spark.createDataFrame(
        [(u, [float(x) for x in v], k, sorted(rated.get(u, set()))) for u, v, k in users],
        "user_id bigint, features array<float>, k int, rated array<bigint>")
    mdf = spark.createDataFrame([(m, [float(x) for x in v]) for m, v in movies],
                                "movie_id bigint, features array<float>")
    got = scoring.top_k_per_user(udf, mdf, rated=True, max_broadcast_movies=max_movies).collect()
    got = sorted((r.user_id, r.rank, r.movie_id, r.prediction) for r in got)
    assert got == _brute(users, movies, None, rated)


def test_short_vectors_are_left_out_without_changing_the_lists():
    # Made-up factors whose lengths differ as those of popular and rare movies do; many are equal.
    rng = np.random.default_rng(3)
    movies = np.round(rng.normal(size=(6000, 4)) * rng.gamma(1.0, size=(6000, 1)) * 8) / 8
    users, ids = np.round(rng.normal(size=(50, 4)) * 8) / 8, np.arange(6000) * 3
    users[7] = 0
    order, starts, longest = scoring._longest_first(ids, movies, 256)
    place = np.argsort(order)
    found, vals, _, cells = scoring._top_by_bound(
        users, np.full(50, 10), None, ids[order], movies[order].T, place, starts, longest, 1.0)
    for u, f, v in zip(users, found, vals):
        scores = movies @ u
        best = np.lexsort((ids, -scores))[:10]
        assert f.tolist() == ids[best].tolist() and v.tolist() == scores[best].tolist()
    assert cells < 0.2 * 50 * 6000


def test_approximate_lists_keep_exact_scores(spark, small_dir):
    t = Tables(spark, small_dir)
    exact = {(r.user_id, r.rank): (r.movie_id, r.prediction) for r in scoring.recommend_all_users(t).collect()}
    approx = {(r.user_id, r.rank): (r.movie_id, r.prediction)
              for r in scoring.recommend_all_users_approx(t).collect()}
    assert set(approx) == set(exact)
    users = {u for u, _ in exact}
    recall = np.mean([
        len({exact[(u, r)][0] for r in range(1, 11) if (u, r) in exact}
            & {approx[(u, r)][0] for r in range(1, 11) if (u, r) in approx})
        / max(1, sum((u, r) in exact for r in range(1, 11))) for u in users])
    assert recall >= 0.95


def test_no_recommendation_is_already_rated(spark, odd_dir):
    t = Tables(spark, odd_dir)
    recs = scoring.recommend_all_users(t)
    rated = lookups.rated_pairs(t).distinct()
    assert recs.join(rated, ["user_id", "movie_id"], "left_semi").count() == 0
    assert recs.groupBy("user_id").count().where("count > 10").count() == 0


def test_distinct_raters_estimate_within_five_percent(spark, odd_dir):
    t = Tables(spark, odd_dir)
    exact = lookups.distinct_raters(t).count()
    est = lookups.distinct_raters_approx(t).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_answer_bodies_match_route_results(spark, small_dir):
    t = Tables(spark, small_dir)
    answers = {r.request_id: r for r in serving.answer_requests(t).collect()}
    assert len(answers) == t.api_requests.count()
    top = serving.recommend_by_name(t).where("status = 'ok'").collect()
    by_req = {}
    for r in top:
        by_req.setdefault(r.request_id, []).append(r)
    for rid, rows in by_req.items():
        body = json.loads(answers[rid].body)
        assert [b["movie_id"] for b in body] == [r.movie_id for r in sorted(rows, key=lambda r: r.rank)]
    for r in answers.values():
        if r.status != "ok":
            assert r.body == "[]"
        if r.route == "search":
            assert r.status in ("ok", "no_results")


def test_search_bodies_keep_null_dates(spark, odd_dir):
    t = Tables(spark, odd_dir)
    hits = {(r.request_id, r.rank): r for r in serving.search.search_titles(t).collect()}
    answers = {r.request_id: r for r in serving.answer_requests(t).where("route = 'search'").collect()}
    for rid, ans in answers.items():
        body = json.loads(ans.body)
        for item in body:
            assert set(item) == {"rank", "tmdb_id", "original_title", "release_date"}
            hit = hits[(rid, item["rank"])]
            want = None if hit.release_date is None else hit.release_date.isoformat()
            assert item["release_date"] == want


def test_published_answers_equal_the_plan_and_rerun_identically(spark, small_dir):
    import tempfile
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="answers-")
    first = serving.publish_answers(t, root).collect()
    second = serving.publish_answers(t, root).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert sorted(map(tuple, first)) == sorted(map(tuple, serving.answer_requests(t).collect()))


@pytest.mark.parametrize("share_equal", [0.0, 0.9])
def test_most_scores_are_compared_and_not_sorted(monkeypatch, share_equal):
    # Made-up vectors of whole numbers, many of them equal, so that scores tie across blocks.
    draw = np.random.default_rng(8)
    mat = draw.integers(-40, 41, (6000, 6)).astype(float)
    mat[draw.random(6000) < share_equal] = [20, -21, 22, 9, 8, 7]
    ids, vecs = np.arange(6000) * 3, draw.integers(-9, 10, (40, 6)).astype(float)
    order, starts, longest = scoring._longest_first(ids, mat, 200)
    place = np.empty(6000, np.int64)
    place[order] = np.arange(6000)
    sorted_cells = []
    plain = scoring._top_columns
    monkeypatch.setattr(scoring, "_top_columns", lambda s, kk: (sorted_cells.append(s.size), plain(s, kk))[1])
    rated = np.arange(40), draw.integers(0, 6000, 40)
    found, vals, keff, cells = scoring._top_by_bound(
        vecs, np.full(40, 7), rated, ids[order], np.ascontiguousarray(mat[order].T), place, starts, longest, 1.0)
    scores = vecs @ mat.T
    scores[rated] = -np.inf
    columns, want = plain(scores, 7)
    assert (found == ids[columns]).all() and (vals == want).all() and (keff == 7).all()
    assert sum(sorted_cells) < cells / 2


def test_lists_are_exact_where_single_precision_cannot_tell_scores_apart():
    # Made-up movies whose scores differ by less than single precision shows, and some that are equal.
    draw = np.random.default_rng(4)
    mat = 1 + draw.integers(0, 9, (3000, 4)) * 2.0 ** -23
    ids, vecs = np.arange(3000), draw.integers(1, 9, (30, 4)).astype(float)
    order, starts, longest = scoring._longest_first(ids, mat, 100)
    place = np.empty(3000, np.int64)
    place[order] = ids
    mat_t = np.ascontiguousarray(mat[order].T)
    rated = np.arange(30), draw.integers(0, 3000, 30)
    found, vals, _, _ = scoring._top_by_bound(
        vecs, np.full(30, 5), rated, order, mat_t, place, starts, longest, 1.0, mat_t.astype(np.float32))
    scores = vecs @ mat.T
    scores[rated] = -np.inf
    columns, want = scoring._top_columns(scores, 5)
    assert (found == columns).all() and (vals == want).all()


def test_lists_need_no_sorting_of_whole_blocks(monkeypatch):
    # Made-up vectors of users and movies, some users without ratings, with all movies rated, or with a zero vector.
    draw = np.random.default_rng(5)
    ids, mat = np.arange(5000) * 2, draw.normal(size=(5000, 6)).astype(np.float32).astype(float)
    vecs = draw.normal(size=(70, 6)).astype(np.float32)
    rated = [ids[draw.integers(0, 5000, size)] for size in draw.integers(0, 900, 70)]
    rated = [np.unique(r) for r in rated]
    rated[3], rated[4], rated[5] = None, ids, ids[:-4]
    vecs[6] = 0
    sorted_rows = []
    plain = scoring._top_columns
    monkeypatch.setattr(scoring, "_top_columns", lambda s, kk: (sorted_rows.append(len(s)), plain(s, kk))[1])
    kernel = scoring._make_top_k_kernel(SimpleNamespace(value=(ids, mat)), True, 1 << 14, 1.0)
    users = pd.DataFrame({"user_id": np.arange(70), "features": list(vecs), "k": np.arange(70) % 12, "rated": rated})
    got = pa.Table.from_batches(kernel([pa.RecordBatch.from_pandas(users)])).to_pandas()
    scores = vecs.astype(float) @ mat.T
    for u, r in enumerate(rated):
        scores[u, [] if r is None else r // 2] = -np.inf
        best = [c for c in np.lexsort((ids, -scores[u]))[:u % 12] if scores[u, c] > -np.inf]
        mine = got[got["user_id"] == u]
        assert mine["movie_id"].tolist() == ids[best].tolist()
        assert mine["prediction"].tolist() == pytest.approx(scores[u, best].tolist(), rel=1e-14)
    # Only users whose scores are all equal or left out.
    assert sum(sorted_rows) < 10


def test_ratings_are_moved_by_user_only(spark, small_dir):
    # Made-up ratings: repeated, without a movie, and of movies that are no candidates.
    t = Tables(spark, small_dir)
    user, other = [r.id for r in t.user_factors.orderBy("id").limit(2).collect()]
    best = [r.movie_id for r in scoring.top_k(t).where(F.col("user_id") == user).orderBy("rank").collect()]
    rows = [(user, best[0]), (user, best[0]), (user, None), (user, -5), (user, best[2]), (other, -5), (-1, best[0])]
    made = spark.createDataFrame(
        [(u, m, 3.0, 0) for u, m in rows], "user_id long, movie_id long, rating double, rated_epoch long")
    t = t.with_tables(ratings=made, new_ratings=made.limit(0), movies=t.movie_factors.select(
        F.col("id").alias("movie_id"), F.lit("A title").alias("title")))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        lists = scoring.recommend_all_users(t)
        plan = lists._jdf.queryExecution().executedPlan().toString()
        found = lists.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r.user_id for r in found} == {user, other}
    mine = [r.movie_id for r in sorted(found, key=lambda r: r.rank) if r.user_id == user]
    assert mine[:8] == [best[1], *best[3:]] and len(mine) == 10
    # Only the lists and the titles they get.
    assert plan.count("hashpartitioning(movie_id") == 2


def test_unrated_pairs_lie_together_by_movie(spark, small_dir, monkeypatch):
    monkeypatch.setattr(scoring, "IDS_PER_LIST", 5)
    t = Tables(spark, small_dir)
    rows = scoring.unrated_candidates(t).withColumn("file", F.spark_partition_id()).toPandas()
    movies_of_a_file = rows.groupby("file")["movie_id"].nunique()
    assert len(movies_of_a_file) > 2
    assert movies_of_a_file.mean() < t.movies.count() / 2
