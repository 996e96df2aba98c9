"""Start-up, retrain-and-recommend, hold-out validation and outcome messages."""

import tempfile

import numpy as np

from reelrank.operators import  updates
from reelrank.plans import engine
from reelrank.sources.tables import Tables


def test_status_messages_name_the_movie(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = updates.status_message(t).collect()
    outcomes = {r.seq: r.status for r in updates.submit_ratings_outcomes(t).collect()}
    assert {r.seq: r.status for r in rows} == outcomes
    wording = {}
    for r in rows:
        assert r.message
        if r.status in ("added", "updated"):
            assert r.title and r.title in r.message
        else:
            assert r.title is None
            wording.setdefault(r.status, set()).add(r.message)
    assert all(len(v) == 1 for v in wording.values())
    assert len({next(iter(v)) for v in wording.values()}) == len(wording)


def test_scheduled_refresh_publishes_one_version_per_run(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="schedule-")
    engine.seed_model(t, root)
    waits = []
    runs = engine.scheduled_refresh(t, root, runs=2, delay_seconds=600, sleep=waits.append).collect()
    assert [r.model_version for r in runs] == [2, 3]
    assert waits == [600]
    assert all(r.user_vectors > 0 and r.movie_vectors > 0 for r in runs)
