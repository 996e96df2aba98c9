"""Write jobs: rating submissions, the submitted-ratings upsert and user sign-ups.

A batch of requests gives the result of applying them one by one in ``seq``
order, computed set-wise:

* redelivered requests (same ``seq``) collapse to one;
* the first failing check names the status, as an ordered ``when`` chain;
* "was this pair accepted earlier?" is the pair's minimum accepted ``seq``
  (a grouped aggregate, pre-aggregated map-side, so one hot pair never lands
  in one task as a whole group);
* the upsert keeps, per pair, the submission with the highest ``seq``
  (``max_by``), which also makes re-applying the same submissions a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import epoch_seconds_to_timestamp, in_rating_range, parse_rating_text
from reelrank.functions.text import outcome_message
from reelrank.operators import lookups
from reelrank.sources.tables import Tables

PAIR = ["user_id", "movie_id"]
ACCEPTED = ("added", "updated")

# Rows per seq range when numbering requests in seq order.
ORDINAL_BUCKET_ROWS = 1_000_000
ORDINAL_MAX_BUCKETS = 100_000


# --------------------------------------------------------------------------- parsing


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered rows are identical copies."""
    return requests.dropDuplicates(["seq"])


def typed_fields(t: Tables) -> DataFrame:
    """Raw rating text of each submission and the number it writes (NULL when unparseable)."""
    reqs = distinct_requests(t.rating_requests)
    return reqs.select("seq", F.col("rating").alias("rating_text"),
                       parse_rating_text(F.col("rating")).alias("rating_value"))


TYPED_FIELDS_SQL = r"""
SELECT DISTINCT seq, rating AS rating_text,
  CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating_value
FROM rating_requests
"""


def valid_rating(t: Tables) -> DataFrame:
    """Is each submission's rating text a number from 0 to 5 (both included)?"""
    reqs = distinct_requests(t.rating_requests)
    return reqs.select("seq", "rating", in_rating_range(parse_rating_text(F.col("rating"))).alias("is_valid"))


VALID_RATING_SQL = f"""
SELECT seq, rating_text AS rating, coalesce(rating_value BETWEEN 0 AND 5, false) AS is_valid
FROM ({TYPED_FIELDS_SQL})
"""


# --------------------------------------------------------------------------- submissions


def submission_outcomes(t: Tables, requests: DataFrame | None = None,
                        stored: DataFrame | None = None) -> DataFrame:
    """Outcome of every distinct submission.

    ``requests`` defaults to the submission log, ``stored`` to the submitted
    ratings the batch applies to.  Returns ``seq, status, user_id, movie_id,
    rating_value, requested_at``.
    """
    reqs = distinct_requests(requests if requests is not None else t.rating_requests)
    stored = stored if stored is not None else t.new_ratings
    value = parse_rating_text(F.col("rating"))
    reqs = reqs.select("seq", "user_name", "tmdb_id", "requested_at", value.alias("value"))
    reqs = lookups.resolve_tmdb(lookups.resolve_names(reqs, t), t)
    catalog = t.movies.select("movie_id", F.lit(True).alias("in_catalog"))
    reqs = reqs.join(catalog, "movie_id", "left")
    pre = (F.when(~in_rating_range(F.col("value")), "invalid_rating")
           .when(F.col("user_id").isNull(), "unknown_user")
           .when(F.col("movie_id").isNull(), "unknown_tmdb_id")
           .when(F.col("in_catalog").isNull(), "unknown_movie"))
    reqs = reqs.withColumn("pre", pre)
    accepted = reqs.where(F.col("pre").isNull())
    first_seq = accepted.groupBy(*PAIR).agg(F.min("seq").alias("first_seq"))
    stored_pairs = stored.select(*PAIR).distinct().withColumn("was_stored", F.lit(True))
    accepted = (accepted.join(first_seq, PAIR).join(stored_pairs, PAIR, "left")
                .withColumn("pre", F.when((F.col("seq") == F.col("first_seq")) & F.col("was_stored").isNull(),
                                          "added").otherwise("updated")))
    cols = ["seq", F.col("pre").alias("status"), "user_id", "movie_id",
            F.when(in_rating_range(F.col("value")), F.col("value")).alias("rating_value"), "requested_at"]
    return accepted.select(*cols).unionByName(reqs.where(F.col("pre").isNotNull()).select(*cols))


def accepted_submissions(t: Tables, requests: DataFrame) -> DataFrame:
    """The distinct submissions that are accepted: ``seq, user_id, movie_id, rating_value, requested_at``."""
    outcomes = submission_outcomes(t, requests.where("seq IS NOT NULL"), t.new_ratings.limit(0))
    return outcomes.where(F.col("status").isin(*ACCEPTED)).drop("status")


def submit_ratings_outcomes(t: Tables) -> DataFrame:
    return submission_outcomes(t).drop("requested_at")


_OUTCOMES_SQL = r"""
names AS (SELECT user_name, min(user_id) AS user_id FROM registry GROUP BY user_name),
lk AS (SELECT tmdb_id, min(movie_id) AS m, 0 AS p FROM links WHERE tmdb_id IS NOT NULL GROUP BY tmdb_id
       UNION ALL SELECT tmdb_id, min(movie_id), 1 FROM extra_links WHERE tmdb_id IS NOT NULL GROUP BY tmdb_id),
res AS (SELECT tmdb_id, arg_min(m, p) AS movie_id FROM lk GROUP BY tmdb_id),
rq AS (SELECT DISTINCT seq, user_name, tmdb_id, rating, requested_at FROM rating_requests),
parsed AS (SELECT rq.*, CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                         THEN CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM rq),
chk AS (SELECT p.seq, n.user_id, r.movie_id, p.requested_at,
               CASE WHEN p.v BETWEEN 0 AND 5 THEN p.v END AS rating_value,
               CASE WHEN NOT coalesce(p.v BETWEEN 0 AND 5, false) THEN 'invalid_rating'
                    WHEN n.user_id IS NULL THEN 'unknown_user'
                    WHEN r.movie_id IS NULL THEN 'unknown_tmdb_id'
                    WHEN r.movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS pre
        FROM parsed p LEFT JOIN names n USING (user_name) LEFT JOIN res r ON r.tmdb_id = p.tmdb_id),
firsts AS (SELECT user_id, movie_id, min(seq) AS first_seq FROM chk WHERE pre IS NULL GROUP BY user_id, movie_id),
outcomes AS (
  SELECT c.seq, CASE WHEN c.pre IS NOT NULL THEN c.pre
                     WHEN c.seq = f.first_seq AND NOT EXISTS (SELECT 1 FROM new_ratings s
                          WHERE s.user_id = c.user_id AND s.movie_id = c.movie_id) THEN 'added'
                     ELSE 'updated' END AS status,
         c.user_id, c.movie_id, c.rating_value, c.requested_at
  FROM chk c LEFT JOIN firsts f USING (user_id, movie_id))
"""

DAILY_ACCURACY_SQL = "WITH " + _OUTCOMES_SQL + """,
scored AS (SELECT CAST(o.requested_at AS DATE) AS day, o.rating_value - list_dot_product(
                  CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS off
           FROM outcomes o LEFT JOIN user_factors u ON u.id = o.user_id LEFT JOIN movie_factors m ON m.id = o.movie_id
           WHERE o.status IN ('added', 'updated'))
SELECT day, count(*) AS submissions, count(off) AS scored, sqrt(avg(off * off)) AS rmse FROM scored GROUP BY day
"""

SUBMIT_RATINGS_SQL = ("WITH " + _OUTCOMES_SQL +
                      "SELECT seq, status, user_id, movie_id, rating_value FROM outcomes")


def upsert_ratings(t: Tables, outcomes: DataFrame | None = None, stored: DataFrame | None = None) -> DataFrame:
    """The submitted-ratings table after merging the accepted submissions.

    Per submitted pair, one row from the highest accepted ``seq``; pairs without
    a submission keep every stored row with ``seq`` -1.  Base ratings are never
    consulted.
    """
    stored = stored if stored is not None else stored_ratings(t.new_ratings)
    outcomes = outcomes if outcomes is not None else submission_outcomes(t, stored=stored)
    accepted = outcomes.where(F.col("status").isin(*ACCEPTED))
    latest = accepted.groupBy(*PAIR).agg(
        F.max_by(F.struct("rating_value", "requested_at", "seq"), "seq").alias("w"))
    written = latest.select(*PAIR, F.col("w.rating_value").alias("rating"),
                            F.col("w.requested_at").alias("rated_at"), F.col("w.seq").alias("seq"))
    kept = stored.join(latest.select(*PAIR), PAIR, "left_anti")
    return kept.select(*PAIR, "rating", "rated_at", "seq").unionByName(written)


def merge_latest(table: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Merge a batch's accepted submissions into an already merged table (with ``seq``).

    Per pair, the batch's highest ``seq`` wins unless the table already holds a
    higher one (a lower ``seq`` that arrived late loses).  Stored rows (``seq``
    -1) of a pair with a winning submission are replaced.  Applying batches in
    any order gives the same table as ``upsert_ratings`` over all of them.
    """
    accepted = outcomes.where(F.col("status").isin(*ACCEPTED))
    latest = accepted.groupBy(*PAIR).agg(
        F.max_by(F.struct("rating_value", "requested_at", "seq"), "seq").alias("w"))
    held = table.groupBy(*PAIR).agg(F.max("seq").alias("held_seq"))
    winners = (latest.join(held, PAIR, "left")
               .where(F.col("held_seq").isNull() | (F.col("w.seq") > F.col("held_seq")))
               .select(*PAIR, F.col("w.rating_value").alias("rating"),
                       F.col("w.requested_at").alias("rated_at"), F.col("w.seq").alias("seq")))
    kept = table.join(winners.select(*PAIR), PAIR, "left_anti")
    return kept.select(*PAIR, "rating", "rated_at", "seq").unionByName(winners)


def stored_ratings(new_ratings: DataFrame) -> DataFrame:
    """Submitted ratings as kept by the write jobs: epoch as timestamp, ``seq`` -1."""
    return new_ratings.select(*PAIR, "rating", epoch_seconds_to_timestamp(F.col("rated_epoch")).alias("rated_at"),
                              F.lit(-1).cast("bigint").alias("seq"))


UPSERT_RATINGS_SQL = "WITH " + _OUTCOMES_SQL + """,
latest AS (SELECT user_id, movie_id, max(seq) AS seq FROM outcomes WHERE status IN ('added', 'updated')
           GROUP BY user_id, movie_id)
SELECT s.user_id, s.movie_id, s.rating, make_timestamp(CAST(round(s.rated_epoch * 1000000) AS BIGINT)) AS rated_at,
       CAST(-1 AS BIGINT) AS seq
FROM new_ratings s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.user_id = s.user_id AND l.movie_id = s.movie_id)
UNION ALL
SELECT o.user_id, o.movie_id, o.rating_value, o.requested_at, o.seq FROM outcomes o JOIN latest l USING (seq)
"""


def status_message(t: Tables) -> DataFrame:
    """Each submission's status with a readable message naming the movie on success."""
    outcomes = submission_outcomes(t)
    titled = outcomes.join(lookups.movie_titles(t), "movie_id", "left")
    title = F.when(F.col("status").isin(*ACCEPTED), F.col("title"))
    return titled.select("seq", "status", title.alias("title"),
                         outcome_message(F.col("status"), title).alias("message"))


# --------------------------------------------------------------------------- sign-ups


def ordinal(df: DataFrame, order_col: str, name: str = "ordinal") -> DataFrame:
    """Adds the 0-based position of each row in ascending ``order_col`` (unique values).

    A global ``row_number`` would run in one task; instead rows are cut into
    value ranges, each range is numbered by its own window, and each range adds
    the number of rows in the ranges before it.  The driver only sees three
    numbers and the per-range counts stay a small broadcast table.
    """
    stats = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    lo, hi, n = stats[0], stats[1], stats[2]
    if not n:
        return df.withColumn(name, F.lit(None).cast("bigint"))
    buckets = max(1, min(n // ORDINAL_BUCKET_ROWS + 1, ORDINAL_MAX_BUCKETS))
    width = (hi - lo) // buckets + 1
    keyed = df.withColumn("_range", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("bigint"))
    counts = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(order_col)
    return (keyed.withColumn("_pos", F.row_number().over(within))
            .join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_pos") - 1).cast("bigint"))
            .drop("_range", "_pos", "_offset"))


def signup_outcomes(t: Tables, requests: DataFrame | None = None, registry: DataFrame | None = None,
                    first_id: int | None = None) -> DataFrame:
    """Outcome of every distinct sign-up: ``seq, user_name, status, user_id``.

    ``first_id`` is the id the first added name gets (by default one above
    every id in use in the registry and the stored ratings).
    """
    reqs = distinct_requests(requests if requests is not None else t.signups).select("seq", "user_name")
    registry = registry if registry is not None else t.registry
    taken = registry.select("user_name").distinct().withColumn("taken", F.lit(True))
    reqs = reqs.join(taken, "user_name", "left")
    invalid = F.col("user_name").isNull() | (F.col("user_name") == "")
    reqs = reqs.withColumn("pre", F.when(invalid, "invalid_name").when(F.col("taken").isNotNull(), "name_taken"))
    free = reqs.where(F.col("pre").isNull())
    firsts = free.groupBy("user_name").agg(F.min("seq").alias("seq"))
    if first_id is None:
        first_id = lookups.next_user_id(t).first()[0]
    added = ordinal(firsts, "seq").select("seq", (F.lit(first_id) + F.col("ordinal")).alias("user_id"))
    out = reqs.join(added, "seq", "left").select(
        "seq", "user_name",
        F.coalesce("pre", F.when(F.col("user_id").isNotNull(), "added"), F.lit("name_taken")).alias("status"),
        "user_id")
    return out


REGISTER_USERS_SQL = """
WITH s AS (SELECT DISTINCT seq, user_name FROM signups),
n AS (SELECT coalesce(max(user_id), 0) + 1 AS first_id FROM (
        SELECT user_id FROM registry UNION ALL SELECT user_id FROM ratings UNION ALL SELECT user_id FROM new_ratings)),
c AS (SELECT seq, user_name,
             CASE WHEN user_name IS NULL OR user_name = '' THEN 'invalid_name'
                  WHEN user_name IN (SELECT user_name FROM registry) THEN 'name_taken' END AS pre FROM s),
f AS (SELECT min(seq) AS seq FROM c WHERE pre IS NULL GROUP BY user_name),
a AS (SELECT seq, (SELECT first_id FROM n) + row_number() OVER (ORDER BY seq) - 1 AS user_id FROM f)
SELECT c.seq, c.user_name, coalesce(c.pre, CASE WHEN a.user_id IS NOT NULL THEN 'added' END, 'name_taken') AS status,
       CAST(a.user_id AS BIGINT) AS user_id
FROM c LEFT JOIN a USING (seq)
"""


def register_users(t: Tables) -> DataFrame:
    return signup_outcomes(t)


def registry_with(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The registry with every added sign-up appended."""
    added = outcomes.where(F.col("status") == "added").select("user_name", "user_id")
    return registry.select("user_name", "user_id").unionByName(added)
