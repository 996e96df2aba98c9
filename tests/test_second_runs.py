"""Jobs that run again, read directories of part files, or run on another cluster."""

import inspect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelrank.operators import als
from reelrank.plans import writes
from reelrank.sources.tables import Tables


def test_block_count_follows_from_the_ratings_alone():
    assert list(inspect.signature(als.als_blocks).parameters) == ["n_ratings"]
    assert [als.als_blocks(n) for n in (0, 500_000, 500_001, 100_000_000)] == [2, 10, 11, 400]


def test_second_batch_keeps_higher_seq_and_first_outcomes(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="second-batch-")
    first = writes.submit_ratings(t, root)
    chosen = first.where("status = 'added'").orderBy(F.desc("seq")).first()
    sent = t.rating_requests.where(F.col("seq") == chosen.seq).limit(1)
    # The same pair with a lower seq that arrives late, and the first submission once more.
    late = sent.withColumn("seq", F.lit(-5).cast("bigint")).withColumn("rating", F.lit("0.5"))
    second = {r.seq: r.status for r in writes.submit_ratings(t, root, late.unionByName(sent)).collect()}
    assert second == {-5: "updated", chosen.seq: "added"}
    held = writes.submitted_ratings(t, root).where(
        (F.col("user_id") == chosen.user_id) & (F.col("movie_id") == chosen.movie_id)).collect()
    assert [(r.rating, r.seq) for r in held] == [(chosen.rating_value, chosen.seq)]
