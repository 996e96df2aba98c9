"""One state for sign-ups, submissions, histories and training."""

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from reelrank import jobs, schemas
from reelrank.operators import updates
from reelrank.plans import serving, writes
from reelrank.sources.state import SharedState
from reelrank.sources.tables import Tables
from tests.oracle import rows_of


def test_changes_become_visible_together(spark):
    state = SharedState(spark, tempfile.mkdtemp(prefix="state-"))
    rows = lambda *r: spark.createDataFrame(r, "id int, bucket long")
    assert state.snapshot() == 0 and state.read("a", "id int").count() == 0
    state.publish({"a": rows((1, 0), (2, 1)), "b": spark.range(3)}, "first", {"a": 2})
    spark.range(9).write.parquet(f"{state.root}/data/b/left-by-a-stopped-job")
    state.publish({"a": rows((3, 1))}, "second")
    assert state.bucket_count("a") == 2 and state.changes("a") == 2 and state.changes("b") == 1
    ids = lambda **at: sorted(r.id for r in state.read("a", "id int", **at).collect())
    assert ids() == [1, 3] and ids(at=1) == [1, 2] and ids(buckets=[1]) == [3]
    assert state.read("b", "id long").count() == 3
    state.publish({}, "nothing changed")
    assert state.has_note("nothing changed") and state.changes("a") == 2


def test_a_batch_rewrites_only_the_buckets_of_its_users(spark, small_dir, monkeypatch):
    monkeypatch.setattr(writes, "ROWS_PER_BUCKET", 10)
    monkeypatch.setattr(writes, "SEQ_RANGE", 50)
    t, root = Tables(spark, small_dir), tempfile.mkdtemp(prefix="buckets-")
    half = F.col("seq") % 2 == 0
    writes.submit_ratings(t, root, t.rating_requests.where(half), settle=True)
    accepted = writes.submit_ratings(t, root, t.rating_requests.where(~half), settle=True).where("status = 'added'").first()
    state = SharedState(spark, root)
    assert rows_of(writes.submitted_ratings(t, root).collect()) == rows_of(updates.upsert_ratings(t).collect())
    assert rows_of(state.read(writes.SUBMISSIONS, writes.SUBMISSION_ROWS).collect()) == \
        rows_of(updates.submit_ratings_outcomes(t).collect())
    again = t.rating_requests.where(F.col("seq") == accepted.seq).withColumn("seq", F.lit(10**6).cast("long"))
    writes.submit_ratings(t, root, again)
    last = state.log().where((F.col("table") == writes.RATINGS) & (F.col("snapshot") == state.snapshot()))
    assert last.count() == 1 < state.bucket_count(writes.RATINGS)


def test_sign_ups_delivered_again_keep_their_outcome(spark, small_dir):
    t, root = Tables(spark, small_dir), tempfile.mkdtemp(prefix="sign-ups-")
    first = rows_of(writes.register_users(t, root).collect())
    assert first == rows_of(updates.register_users(t).collect())
    assert rows_of(writes.register_users(t, root).collect()) == first
    new = spark.createDataFrame([(10**9, "someone quite new", None)], schemas.SIGNUPS)
    added = writes.register_users(t, root, new).first()
    ids = [r.user_id for r in writes.registry(t, root).collect()]
    assert added.status == "added" and added.user_id == max(ids) and ids.count(added.user_id) == 1


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.INPUT_TABLES[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_new_users_rate_at_once_and_see_it(spark):
    folder, root = tempfile.mkdtemp(prefix="replay-"), tempfile.mkdtemp(prefix="replay-state-")
    # Made-up traffic: "new" signs up, rates a movie and asks for history, recommendations and a prediction.
    rows = {"registry": [("old", 1)], "ratings": [(1, 10, 4.0, 1)], "new_ratings": [(1, 11, 3.0, 1.0)],
            "movies": [(10, "A (2001)", ""), (11, "B (2002)", "")], "links": [(10, "01", 100)], "extra_links": [],
            "title_catalog": [], "user_factors": [(1, [1.0])], "movie_factors": [(10, [1.0]), (11, [0.5])],
            "signups": [(1, "new", None), (1, "new", None), (2, "old", None)],
            "rating_requests": [(1, "new", 100, "4.5", None), (2, "other", 100, "4", None)],
            "api_requests": [(1, "history", "new", None, None, None, None), (2, "top", "new", None, 5, None, None),
                             (3, "history", "old", None, None, None, None), (4, "predict", "new", 100, None, None, None)]}
    for name, some in rows.items():
        _write(spark, folder, name, some)
    t = Tables(spark, folder)
    first = {(r.log, r.id): (r.status, r.body) for r in serving.replay_requests(t, root).collect()}
    assert first == {
        ("signup", 1): ("added", None), ("signup", 2): ("name_taken", None),
        ("rating", 1): ("added", None), ("rating", 2): ("unknown_user", None),
        ("read", 1): ("ok", '[{"movie_id":10,"title":"A (2001)","rating":4.5}]'), ("read", 2): ("no_ratings", "[]"),
        ("read", 3): ("ok", '[{"movie_id":11,"title":"B (2002)","rating":3.0}]'), ("read", 4): ("no_ratings", "[]")}
    assert {(r.log, r.id): (r.status, r.body) for r in serving.replay_requests(t, root).collect()} == first


def test_jobs_continue_on_one_named_state(spark, small_dir):
    spark.conf.set("spark.reelrank.state", tempfile.mkdtemp(prefix="named-state-"))
    try:
        assert {r.action for r in jobs.land_dataset(spark, small_dir).collect()} == {"landed"}
        assert {r.action for r in jobs.land_dataset(spark, small_dir).collect()} == {"kept"}
        added = jobs.register_users(spark, small_dir).where("status = 'added'").first()
        t, root = Tables(spark, small_dir), spark.conf.get("spark.reelrank.state")
        one = t.rating_requests.where("rating = '4'").join(
            t.links.join(t.movies, "movie_id").select("tmdb_id"), "tmdb_id", "left_semi").select(*schemas.RATING_REQUESTS.names)
        sent = one.limit(1).withColumn("user_name", F.lit(added.user_name)).withColumn("seq", F.lit(10**9).cast("long"))
        assert writes.submit_ratings(t, root, sent).first().status == "added"
        model = jobs.refresh_model(spark, small_dir)
        assert not model.where((F.col("kind") == "user") & (F.col("id") == added.user_id)).isEmpty()
    finally:
        spark.conf.unset("spark.reelrank.state")
