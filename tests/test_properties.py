"""Order- and repetition-independence of the write jobs."""

import random

from pyspark.sql import functions as F

from reelrank.operators import updates
from reelrank.sources.tables import Tables
from tests.oracle import rows_of


def test_batches_in_any_order_equal_one_upsert(spark, odd_dir):
    t = Tables(spark, odd_dir)
    stored = updates.stored_ratings(t.new_ratings)
    outcomes = updates.submission_outcomes(t, stored=stored).persist()
    want = rows_of(updates.upsert_ratings(t, outcomes, stored).collect())
    seqs = sorted(r.seq for r in outcomes.select("seq").collect())
    for seed in (1, 2):
        rng = random.Random(seed)
        cuts = sorted(rng.sample(seqs, 3))
        bounds = [None] + cuts + [None]
        batches = []
        for lo, hi in zip(bounds, bounds[1:]):
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("seq") >= lo)
            if hi is not None:
                cond = cond & (F.col("seq") < hi)
            batches.append(outcomes.where(cond))
        rng.shuffle(batches)
        table = stored
        for batch in batches:
            table = updates.merge_latest(table, batch)
        assert rows_of(table.collect()) == want
    outcomes.unpersist()


def test_reapplying_submissions_changes_nothing(spark, odd_dir):
    t = Tables(spark, odd_dir)
    stored = updates.stored_ratings(t.new_ratings)
    outcomes = updates.submission_outcomes(t, stored=stored)
    once = updates.upsert_ratings(t, outcomes, stored)
    twice = updates.merge_latest(once, outcomes)
    assert rows_of(once.collect()) == rows_of(twice.collect())


def test_sign_up_ids_are_unique_and_fresh(spark, odd_dir):
    t = Tables(spark, odd_dir)
    added = updates.register_users(t).where("status = 'added'")
    ids = [r.user_id for r in added.collect()]
    assert len(ids) == len(set(ids))
    used = {r.user_id for r in t.registry.select("user_id").union(t.ratings.select("user_id"))
            .union(t.new_ratings.select("user_id")).distinct().collect()}
    assert not used & set(ids)
    assert sorted(ids) == list(range(max(used) + 1, max(used) + 1 + len(ids)))
    names = [r.user_name for r in added.collect()]
    assert len(names) == len(set(names))
