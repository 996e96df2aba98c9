"""Whole write jobs: apply a batch of submissions or sign-ups to the shared state.

Each job computes its outcomes and publishes them together with the table that they
change, so readers switch from the old state to the new one at once.  A request that was
applied before is not applied again: its first outcome is returned.

What a batch costs follows the batch.  Submitted ratings are cut into buckets by user and
outcomes into ranges of ``seq``; a batch reads and writes only those that it touches.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators import missing_links, scoring, updates
from reelrank.session import cut_lineage
from reelrank.sources.models import Model
from reelrank.sources.state import BUCKET, SharedState
from reelrank.sources.tables import Tables
from reelrank.sources.versioned import VersionedTable

RATINGS, SUBMISSIONS, REGISTRY, SIGNUPS = "submitted_ratings", "submissions", "registry", "signups"
ADDED_LINKS, JUDGED, DAYS = "added_links", "judged_submissions", "accuracy_by_day"

# Submitted ratings with the submission each comes from (-1: there before the first) and the
# first accepted submission of its pair (NO_FIRST: the pair was there before).
RATING_ROWS = "user_id long, movie_id long, rating double, rated_at timestamp_ntz, seq long, first_seq long"
SUBMISSION_ROWS = "seq long, status string, user_id long, movie_id long, rating_value double"
SIGNUP_ROWS = "seq long, user_name string, status string, user_id long"
REGISTRY_ROWS = "user_name string, user_id long"
JUDGED_ROWS = "seq long"
DAY_ROWS = "day date, submissions long, scored long, squares double"
NO_FIRST = -(1 << 63)

ROWS_PER_BUCKET = 200_000
SEQ_RANGE = 1_000_000


def _user_bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(count))


def _seq_bucket() -> Column:
    return F.floor(F.col("seq") / SEQ_RANGE)


def _buckets_of(rows: DataFrame, bucket: Column) -> list[int]:
    return [r[0] for r in rows.select(bucket.alias(BUCKET)).distinct().collect()]


def submitted_ratings(t: Tables, root: str, at: int | None = None) -> DataFrame:
    """``user_id, movie_id, rating, rated_at, seq`` of the submitted ratings as they stand.

    Before the first accepted submission these are the given ones.
    """
    state = SharedState(t.spark, root)
    if not state.snapshot(RATINGS):
        return updates.stored_ratings(t.new_ratings)
    return state.read(RATINGS, RATING_ROWS, at).drop("first_seq")


def users_with_new_ratings(t: Tables, root: str, after: int = 0) -> DataFrame:
    """``user_id`` of the users whose submitted ratings changed after a snapshot, from the buckets that changed."""
    state = SharedState(t.spark, root)
    changed = state.log().where((F.col("table") == RATINGS) & (F.col("snapshot") > after))
    buckets = _buckets_of(changed, F.col(BUCKET))
    now = state.read(RATINGS, RATING_ROWS, buckets=buckets).where("seq >= 0").select(*updates.PAIR, "seq")
    if after:
        then = state.read(RATINGS, RATING_ROWS, at=after, buckets=buckets)
        now = now.join(then.select(*updates.PAIR, "seq"), [*updates.PAIR, "seq"], "left_anti")
    return now.select("user_id").distinct()


def registry(t: Tables, root: str) -> DataFrame:
    """``user_name, user_id`` of all users as they stand."""
    state = SharedState(t.spark, root)
    return state.read(REGISTRY, REGISTRY_ROWS) if state.snapshot(REGISTRY) else t.registry


def added_links(t: Tables, root: str) -> DataFrame:
    """``movie_id, imdb_id, tmdb_id`` of the links that were added to the base links."""
    state = SharedState(t.spark, root)
    return state.read(ADDED_LINKS, t.extra_links.schema) if state.snapshot(ADDED_LINKS) else t.extra_links


def link_missing_movies(t: Tables, root: str) -> DataFrame:
    """Link catalog movies that have no external id, so that requests find them; returns what became of each.

    New links have no IMDb id.  A second run on the same tables adds nothing.
    """
    found = cut_lineage(missing_links.find_missing_links(t))
    now, ids = added_links(t, root), ["movie_id", "tmdb_id"]
    new = found.where("status = 'linked'").select(*ids).join(now, ids, "left_anti")
    if not new.isEmpty():
        rows = now.unionByName(new.withColumn("imdb_id", F.lit(None).cast("string")))
        SharedState(t.spark, root).publish({ADDED_LINKS: rows}, "link_missing_movies")
    return found


def record_accuracy(t: Tables, root: str, model: Model, requests: DataFrame, note: str) -> None:
    """Add a batch of submissions to the daily accuracy of a model, each submission once."""
    state = SharedState(t.spark, root)
    log, _, fresh = _split_known(state, JUDGED, JUDGED_ROWS, requests)
    judged = cut_lineage(scoring.with_squared_error(updates.accepted_submissions(t, fresh), model, "square"))
    if judged.isEmpty():
        state.publish({}, note)
        return
    new = judged.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("submissions"), F.count("square").alias("scored"), F.sum("square").alias("squares"))
    days = accuracy_by_day(t, root).unionByName(new)
    state.publish({
        JUDGED: log.unionByName(judged.select("seq")).withColumn(BUCKET, _seq_bucket()),
        DAYS: days.groupBy("day").agg(*(F.sum(c).alias(c) for c in ("submissions", "scored", "squares"))),
    }, note)


def accuracy_by_day(t: Tables, root: str) -> DataFrame:
    """``day, submissions, scored, squares`` (sum of the squared errors) so far."""
    return SharedState(t.spark, root).read(DAYS, DAY_ROWS)


def _split_known(state: SharedState, table: str, rows: str, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Logged outcomes in the ranges of the requests, those of the requests, and the requests without one."""
    requests = updates.distinct_requests(requests.where("seq IS NOT NULL"))
    log = state.read(table, rows, buckets=_buckets_of(requests, _seq_bucket()))
    known = cut_lineage(log.join(requests.select("seq"), "seq", "left_semi"))
    return log, known, requests.join(known.select("seq"), "seq", "left_anti")


def submit_ratings(t: Tables, root: str, requests: DataFrame | None = None, settle: bool = False,
                   note: str = "submit_ratings") -> DataFrame:
    """Validate, resolve and upsert a batch of rating submissions; publish ratings and outcomes.

    Returns one outcome per distinct submission:
    ``seq, status, user_id, movie_id, rating_value``.  Only accepted submissions (catalog
    movies, known users, valid ratings) reach the table.  Users are looked up among all that
    have signed up by now.

    Over several batches, a pair keeps the rating with the highest ``seq``.  An outcome says
    what was true when the batch was applied.  With ``settle``, outcomes are instead those of
    applying all submissions in the order of ``seq``: where one arrives late, it becomes the
    ``added`` one of its pair, and the outcome recorded before is put right.
    """
    state = SharedState(t.spark, root)
    _, known, fresh = _split_known(state, SUBMISSIONS, SUBMISSION_ROWS, t.rating_requests if requests is None else requests)
    users = t.with_tables(registry=registry(t, root), extra_links=added_links(t, root))
    nothing = t.new_ratings.limit(0)
    outcomes = cut_lineage(updates.submission_outcomes(users, fresh, nothing))
    accepted = outcomes.where(F.col("status").isin(*updates.ACCEPTED))

    count = state.bucket_count(RATINGS)
    if count is None:
        given = updates.stored_ratings(t.new_ratings).withColumn("first_seq", F.lit(NO_FIRST))
        count, start = 1 + given.count() // ROWS_PER_BUCKET, True
    else:
        given = state.read(RATINGS, RATING_ROWS, buckets=_buckets_of(accepted, _user_bucket(count)))
        start = False
    pairs = given.groupBy(*updates.PAIR).agg(F.min("first_seq").alias("held_first"))
    firsts = accepted.groupBy(*updates.PAIR).agg(F.min("seq").alias("new_first")).join(pairs, updates.PAIR, "left")
    firsts = cut_lineage(firsts)
    held = F.col("held_first")
    is_first = (F.col("seq") == F.col("new_first")) & (held.isNull() | (F.lit(settle) & (F.col("seq") < held)))
    judged = accepted.join(firsts, updates.PAIR).withColumn("status", F.when(is_first, "added").otherwise("updated"))
    columns = ["seq", "status", *updates.PAIR, "rating_value"]
    new = judged.select(*columns).unionByName(
        outcomes.where(~F.col("status").isin(*updates.ACCEPTED)).select(*columns))

    tables = {}
    if not accepted.isEmpty():
        merged = updates.merge_latest(given.drop("first_seq"), outcomes).join(firsts, updates.PAIR, "left").join(
            pairs.withColumnRenamed("held_first", "kept_first"), updates.PAIR, "left")
        tables[RATINGS] = merged.select(*updates.PAIR, "rating", "rated_at", "seq", F.least("kept_first", "new_first")
                                        .alias("first_seq"), _user_bucket(count).alias(BUCKET))
    late = firsts.where(F.lit(settle) & (F.col("new_first") < held) & (held != NO_FIRST)).select(held.alias("seq"))
    ranges = _buckets_of(late, _seq_bucket())
    log = state.read(SUBMISSIONS, SUBMISSION_ROWS, buckets=_buckets_of(outcomes, _seq_bucket()) + ranges)
    put_right = log.join(late.withColumn("late", F.lit(True)), "seq", "left").withColumn(
        "status", F.when(F.col("late"), "updated").otherwise(F.col("status"))).select(*columns)
    if not outcomes.isEmpty():
        tables[SUBMISSIONS] = put_right.unionByName(new).withColumn(BUCKET, _seq_bucket())
    state.publish(tables, note, {RATINGS: count} if start else None)
    return known.select(*columns).unionByName(new)


def register_users(t: Tables, root: str, requests: DataFrame | None = None, note: str = "register_users") -> DataFrame:
    """Register a batch of sign-ups; publish the grown registry and the outcomes.

    Returns ``seq, user_name, status, user_id`` per distinct request.
    """
    state = SharedState(t.spark, root)
    log, known, fresh = _split_known(state, SIGNUPS, SIGNUP_ROWS, t.signups if requests is None else requests)
    users = registry(t, root)
    # The first user added here has an id above all others, so later batches look at the registry alone.
    rated = [] if state.snapshot(REGISTRY) else [t.ratings, t.new_ratings]
    outcomes = cut_lineage(updates.signup_outcomes(t, fresh, users, _first_free_id(users, *rated)))
    tables = {}
    if not outcomes.isEmpty():
        tables[SIGNUPS] = log.unionByName(outcomes).withColumn(BUCKET, _seq_bucket())
    if not outcomes.where("status = 'added'").isEmpty():
        tables[REGISTRY] = updates.registry_with(users, outcomes)
    state.publish(tables, note)
    return known.unionByName(outcomes)


def _first_free_id(*tables: DataFrame) -> int:
    ids = functools.reduce(DataFrame.unionByName, [x.select("user_id") for x in tables])
    return ids.agg(F.coalesce(F.max("user_id"), F.lit(0)) + 1).first()[0]


def overwrite_csv(t: Tables, root: str) -> DataFrame:
    """Publish the submitted ratings as a header-led CSV version and read it back.

    The header is ``userId,movieId,rating,timestamp``; fields with commas or
    quotes are quoted with doubled inner quotes.  The new version becomes
    current only after all part files are written.
    """
    csv = VersionedTable(t.spark, f"{root.rstrip('/')}/new_ratings_csv", fmt="csv",
                         write_options={"header": "true", "quote": '"', "escape": '"'},
                         read_options={"header": "true", "quote": '"', "escape": '"'},
                         schema=_CSV_SCHEMA)
    out = t.new_ratings.select(F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"),
                               "rating", F.col("rated_epoch").alias("timestamp"))
    version = csv.write(out, note="overwrite_csv")
    back = csv.read(version)
    return back.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"),
                       "rating", F.col("timestamp").alias("rated_epoch"))


_CSV_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.DoubleType()),
])
