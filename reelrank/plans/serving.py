"""Serving the read-request log: top-N, prediction, history and search.

Each route is one plan over the whole log.  Requests are resolved against the
registry and the links with equi-joins, checks become an ordered ``when``
chain (the first failing check names the status), and answers are joined back
per request.  A request that fails a check keeps one row with its status, so
no request is ever lost from the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot
from reelrank.operators import lookups, scoring, search
from reelrank.plans import writes
from reelrank.session import cut_lineage
from reelrank.sources.tables import Tables
from reelrank.sources.versioned import VersionedTable

PAIR = ["user_id", "movie_id"]


def _null(type_name: str):
    return F.lit(None).cast(type_name)


def _raters_among(t: Tables, users: DataFrame) -> DataFrame:
    """The given user ids that occur in the stored ratings, flagged ``is_rater``."""
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return (lookups.rated_pairs(t).select("user_id").join(ids, "user_id", "left_semi")
            .distinct().withColumn("is_rater", F.lit(True)))


# --------------------------------------------------------------------------- top-N


def recommend_by_name(t: Tables, user_factors: DataFrame | None = None,
                      movie_factors: DataFrame | None = None) -> DataFrame:
    """Answer every ``top`` request: status, then up to ``count_n`` ranked movies."""
    reqs = t.api_requests.where(F.col("route") == "top").select("request_id", "user_name", "count_n")
    reqs = lookups.resolve_names(reqs, t)
    reqs = reqs.join(_raters_among(t, reqs), "user_id", "left")
    status = (F.when(F.col("user_id").isNull(), "unknown_user")
              .when(F.col("is_rater").isNull(), "no_ratings")
              .when(F.col("count_n").isNull() | (F.col("count_n") < 0), "invalid_count")
              .when(F.col("count_n") == 0, "no_prediction"))
    # Requests and answers are bounded by the request log and each feeds two branches:
    # materialise them once so the ratings scans and the scoring pass run once.
    reqs = cut_lineage(reqs.withColumn("pre_status", status))
    wanted = (reqs.where(F.col("pre_status").isNull()).groupBy("user_id")
              .agg(F.max("count_n").alias("k")))
    recs = scoring.recommend_users(t, wanted, user_factors, movie_factors)
    pending = reqs.where(F.col("pre_status").isNull())
    answered = cut_lineage(pending.join(recs, "user_id").where(F.col("rank") <= F.col("count_n"))
                           .select("request_id", "user_id", F.lit("ok").alias("status"), "rank", "movie_id",
                                   "title", "prediction"))
    no_rows = pending.join(answered.select("request_id").distinct(), "request_id", "left_anti") \
        .withColumn("pre_status", F.lit("no_prediction"))
    failed = reqs.where(F.col("pre_status").isNotNull()).unionByName(no_rows).select(
        "request_id", "user_id", F.col("pre_status").alias("status"), _null("int").alias("rank"),
        _null("bigint").alias("movie_id"), _null("string").alias("title"),
        _null("double").alias("prediction"))
    return answered.unionByName(failed)


RECOMMEND_BY_NAME_SQL = """
WITH names AS (SELECT user_name, min(user_id) AS user_id FROM registry GROUP BY user_name),
pairs AS (SELECT user_id, movie_id FROM ratings UNION SELECT user_id, movie_id FROM new_ratings),
raters AS (SELECT DISTINCT user_id FROM pairs),
req AS (SELECT a.request_id, n.user_id, a.count_n,
               CASE WHEN n.user_id IS NULL THEN 'unknown_user'
                    WHEN n.user_id NOT IN (SELECT user_id FROM raters) THEN 'no_ratings'
                    WHEN a.count_n IS NULL OR a.count_n < 0 THEN 'invalid_count'
                    WHEN a.count_n = 0 THEN 'no_prediction' END AS pre
        FROM api_requests a LEFT JOIN names n USING (user_name) WHERE a.route = 'top'),
cand AS (SELECT m.id AS movie_id, m.features FROM movie_factors m WHERE m.id IN (SELECT movie_id FROM movies)),
s AS (SELECT r.request_id, r.user_id, r.count_n, c.movie_id,
             list_dot_product(CAST(u.features AS DOUBLE[]), CAST(c.features AS DOUBLE[])) AS prediction
      FROM req r JOIN user_factors u ON u.id = r.user_id CROSS JOIN cand c
      WHERE r.pre IS NULL
        AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = r.user_id AND p.movie_id = c.movie_id)),
rk AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY prediction DESC, movie_id) AS rank FROM s),
ok AS (SELECT rk.request_id, rk.user_id, 'ok' AS status, CAST(rk.rank AS INTEGER) AS rank, rk.movie_id, m.title,
              rk.prediction FROM rk JOIN movies m USING (movie_id) WHERE rk.rank <= rk.count_n)
SELECT * FROM ok
UNION ALL
SELECT request_id, user_id, coalesce(pre, 'no_prediction'), NULL, NULL, NULL, NULL FROM req
WHERE request_id NOT IN (SELECT request_id FROM ok)
"""


def results_json(t: Tables) -> DataFrame:
    """Each ``top`` request's answer as one JSON array, in rank order ([] unless ok)."""
    rows = recommend_by_name(t)
    return _bodies(rows, ["movie_id", "title", "prediction"]).select("request_id", "status", "body")


def _bodies(rows: DataFrame, fields: list[str], order: str | None = "rank") -> DataFrame:
    """Collapse answer rows to one JSON body per request (``[]`` unless status is ok).

    The group per request is bounded by what one request may return (its
    ``count_n``, at most the catalog; or one user's history).
    """
    item = F.struct(*[F.col(f) for f in fields])
    if order:
        keyed = F.struct(F.col(order).alias("_o"), item.alias("_v"))
        collected = F.transform(F.array_sort(F.collect_list(F.when(F.col("status") == "ok", keyed))),
                                lambda x: x["_v"])
    else:
        # Order is free here; sorting makes a rerun byte-identical.
        collected = F.array_sort(F.collect_list(F.when(F.col("status") == "ok", item)))
    return rows.groupBy("request_id").agg(F.first("status").alias("status"), collected.alias("items")) \
        .select("request_id", "status",
                F.when(F.col("status") == "ok", F.to_json("items", {"ignoreNullFields": "false"}))
                .otherwise(F.lit("[]")).alias("body"))


# --------------------------------------------------------------------------- predictions


def pair_answers(t: Tables, pairs: DataFrame, user_factors: DataFrame | None = None,
                 movie_factors: DataFrame | None = None) -> DataFrame:
    """Answer rows for resolved (user_id, movie_id) pairs.

    Checks in order: ``no_ratings`` (user has no stored rating), ``unknown_movie``
    (not in the catalog).  Then every stored row of the pair (source ``base`` or
    ``new``), else the model's unclamped score (source ``model``), else
    ``no_prediction``.  Stored rows are found by semi-joining the stored ratings
    to the requested pairs, so the large ratings table is only scanned.
    """
    uf = (user_factors if user_factors is not None else t.user_factors) \
        .select(F.col("id").alias("user_id"), F.col("features").alias("u"))
    mf = (movie_factors if movie_factors is not None else t.movie_factors) \
        .select(F.col("id").alias("movie_id"), F.col("features").alias("v"))
    pairs = pairs.select(*PAIR).distinct()
    titles = lookups.movie_titles(t)
    # The checked pairs and their stored rows are small (bounded by the request log)
    # and feed several branches: materialise them once instead of rescanning ratings.
    checked = cut_lineage(pairs.join(_raters_among(t, pairs), "user_id", "left")
                          .join(titles, "movie_id", "left")
                          .withColumn("pre", F.when(F.col("is_rater").isNull(), "no_ratings")
                                      .when(F.col("title").isNull(), "unknown_movie")))
    passing = checked.where(F.col("pre").isNull()).select(*PAIR, "title")
    stored_all = (t.ratings.select(*PAIR, "rating", F.lit("base").alias("source"))
                  .unionByName(t.new_ratings.select(*PAIR, "rating", F.lit("new").alias("source"))))
    stored = cut_lineage(stored_all.join(passing.select(*PAIR), PAIR, "left_semi").join(passing, PAIR))
    stored_rows = stored.select(*PAIR, F.lit("ok").alias("status"), "source", "title",
                                F.col("rating").alias("value"))
    unstored = passing.join(stored.select(*PAIR).distinct(), PAIR, "left_anti")
    modeled = (unstored.join(uf, "user_id", "left").join(mf, "movie_id", "left")
               .select(*PAIR, "title",
                       F.when(F.col("u").isNotNull() & F.col("v").isNotNull(), dot(F.col("u"), F.col("v")))
                       .alias("value")))
    model_rows = modeled.select(
        *PAIR, F.when(F.col("value").isNull(), "no_prediction").otherwise("ok").alias("status"),
        F.when(F.col("value").isNotNull(), F.lit("model")).alias("source"), "title", "value")
    failed = checked.where(F.col("pre").isNotNull()).select(
        *PAIR, F.col("pre").alias("status"), _null("string").alias("source"), "title",
        _null("double").alias("value"))
    return stored_rows.unionByName(model_rows).unionByName(failed)


def _predict_requests(t: Tables) -> DataFrame:
    reqs = t.api_requests.where(F.col("route") == "predict").select("request_id", "user_name", "tmdb_id")
    return lookups.resolve_tmdb(lookups.resolve_names(reqs, t), t)


def predict_rating(t: Tables) -> DataFrame:
    """Answers for the distinct resolved (user, movie) pairs of the prediction requests."""
    reqs = _predict_requests(t).where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return pair_answers(t, reqs).select("user_id", "movie_id", "status", "source", "title", "value")


PAIR_ANSWERS_SQL = """
pairs AS (SELECT user_id, movie_id FROM ratings UNION SELECT user_id, movie_id FROM new_ratings),
raters AS (SELECT DISTINCT user_id FROM pairs),
chk AS (SELECT p.user_id, p.movie_id, m.title,
               CASE WHEN p.user_id NOT IN (SELECT user_id FROM raters) THEN 'no_ratings'
                    WHEN m.title IS NULL THEN 'unknown_movie' END AS pre
        FROM asked p LEFT JOIN movies m USING (movie_id)),
stored AS (SELECT user_id, movie_id, rating, 'base' AS source FROM ratings
           UNION ALL SELECT user_id, movie_id, rating, 'new' FROM new_ratings),
st AS (SELECT c.user_id, c.movie_id, 'ok' AS status, s.source, c.title, s.rating AS value
       FROM chk c JOIN stored s USING (user_id, movie_id) WHERE c.pre IS NULL),
md AS (SELECT c.user_id, c.movie_id, c.title,
              list_dot_product(CAST(u.features AS DOUBLE[]), CAST(f.features AS DOUBLE[])) AS value
       FROM chk c LEFT JOIN user_factors u ON u.id = c.user_id LEFT JOIN movie_factors f ON f.id = c.movie_id
       WHERE c.pre IS NULL AND (c.user_id, c.movie_id) NOT IN (SELECT (user_id, movie_id) FROM st)),
answers AS (
  SELECT user_id, movie_id, status, source, title, value FROM st
  UNION ALL SELECT user_id, movie_id, CASE WHEN value IS NULL THEN 'no_prediction' ELSE 'ok' END,
                   CASE WHEN value IS NULL THEN NULL ELSE 'model' END, title, value FROM md
  UNION ALL SELECT user_id, movie_id, pre, NULL, title, NULL FROM chk WHERE pre IS NOT NULL)
"""

_PREDICT_REQUESTS_SQL = """
names AS (SELECT user_name, min(user_id) AS user_id FROM registry GROUP BY user_name),
lk AS (SELECT tmdb_id, min(movie_id) AS m, 0 AS p FROM links WHERE tmdb_id IS NOT NULL GROUP BY tmdb_id
       UNION ALL SELECT tmdb_id, min(movie_id), 1 FROM extra_links WHERE tmdb_id IS NOT NULL GROUP BY tmdb_id),
res AS (SELECT tmdb_id, arg_min(m, p) AS movie_id FROM lk GROUP BY tmdb_id),
preq AS (SELECT a.request_id, n.user_id, r.movie_id FROM api_requests a LEFT JOIN names n USING (user_name)
         LEFT JOIN res r ON r.tmdb_id = a.tmdb_id WHERE a.route = 'predict')
"""

PREDICT_RATING_SQL = (
    "WITH " + _PREDICT_REQUESTS_SQL + ",\n"
    "asked AS (SELECT DISTINCT user_id, movie_id FROM preq WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),\n"
    + PAIR_ANSWERS_SQL + "\nSELECT * FROM answers")


def predict_by_name(t: Tables, user_factors: DataFrame | None = None,
                    movie_factors: DataFrame | None = None) -> DataFrame:
    """Answer every ``predict`` request by user name and external movie id."""
    reqs = cut_lineage(_predict_requests(t))
    resolved = reqs.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    answers = pair_answers(t, resolved, user_factors, movie_factors)
    ok = resolved.select("request_id", *PAIR).join(answers, PAIR)
    titles = lookups.movie_titles(t)
    failed = (reqs.where(F.col("user_id").isNull() | F.col("movie_id").isNull())
              .join(titles, "movie_id", "left")
              .select("request_id", *PAIR,
                      F.when(F.col("user_id").isNull(), "unknown_user").otherwise("unknown_tmdb_id")
                      .alias("status"), _null("string").alias("source"), "title",
                      _null("double").alias("value")))
    return ok.select("request_id", *PAIR, "status", "source", "title", "value").unionByName(failed)


PREDICT_BY_NAME_SQL = (
    "WITH " + _PREDICT_REQUESTS_SQL + ",\n"
    "asked AS (SELECT DISTINCT user_id, movie_id FROM preq WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),\n"
    + PAIR_ANSWERS_SQL + """
SELECT q.request_id, q.user_id, q.movie_id, a.status, a.source, a.title, a.value
FROM preq q JOIN answers a USING (user_id, movie_id)
UNION ALL
SELECT q.request_id, q.user_id, q.movie_id, CASE WHEN q.user_id IS NULL THEN 'unknown_user' ELSE 'unknown_tmdb_id' END,
       NULL, m.title, NULL
FROM preq q LEFT JOIN movies m USING (movie_id) WHERE q.user_id IS NULL OR q.movie_id IS NULL
""")


# --------------------------------------------------------------------------- history


def user_history(t: Tables) -> DataFrame:
    """Answer every ``history`` request: the user's submitted ratings with titles."""
    reqs = t.api_requests.where(F.col("route") == "history").select("request_id", "user_name")
    reqs = lookups.resolve_names(reqs, t)
    known = reqs.where(F.col("user_id").isNotNull())
    mine = (t.new_ratings.join(known.select("user_id").distinct(), "user_id", "left_semi")
            .join(lookups.movie_titles(t), "movie_id"))
    rows = known.join(mine, "user_id").select(
        "request_id", "user_id", F.lit("ok").alias("status"), "movie_id", "title", "rating")
    empty = known.join(rows.select("request_id").distinct(), "request_id", "left_anti").select(
        "request_id", "user_id", F.lit("no_history").alias("status"), _null("bigint").alias("movie_id"),
        _null("string").alias("title"), _null("double").alias("rating"))
    unknown = reqs.where(F.col("user_id").isNull()).select(
        "request_id", "user_id", F.lit("unknown_user").alias("status"), _null("bigint").alias("movie_id"),
        _null("string").alias("title"), _null("double").alias("rating"))
    return rows.unionByName(empty).unionByName(unknown)


USER_HISTORY_SQL = """
WITH names AS (SELECT user_name, min(user_id) AS user_id FROM registry GROUP BY user_name),
req AS (SELECT a.request_id, n.user_id FROM api_requests a LEFT JOIN names n USING (user_name) WHERE a.route = 'history'),
ok AS (SELECT q.request_id, q.user_id, 'ok' AS status, r.movie_id, m.title, r.rating
       FROM req q JOIN new_ratings r USING (user_id) JOIN movies m USING (movie_id))
SELECT * FROM ok
UNION ALL
SELECT request_id, user_id, CASE WHEN user_id IS NULL THEN 'unknown_user' ELSE 'no_history' END, NULL, NULL, NULL
FROM req WHERE request_id NOT IN (SELECT request_id FROM ok)
"""


# --------------------------------------------------------------------------- whole log


def answer_requests(t: Tables, user_factors: DataFrame | None = None,
                    movie_factors: DataFrame | None = None) -> DataFrame:
    """One answer per logged read request: route, status and a JSON body."""
    return answer_request_table(t, t.api_requests, user_factors, movie_factors)


def publish_answers(t: Tables, root: str, user_factors: DataFrame | None = None,
                    movie_factors: DataFrame | None = None) -> DataFrame:
    """Answer the whole request log and publish the answers as one table version.

    Returns the committed version read back, so a caller never recomputes the
    answers, and readers of ``root`` see either all of them or none.
    """
    table = VersionedTable(t.spark, f"{root.rstrip('/')}/answers")
    version = table.write(answer_requests(t, user_factors, movie_factors), note="answer_requests")
    return table.read(version)


def replay_requests(t: Tables, root: str) -> DataFrame:
    """Apply all sign-ups, then all rating submissions, then answer all read requests, on one state.

    Each log sees what the earlier ones wrote: who has just signed up can rate, and histories
    show the new ratings.  Recommendations and predictions follow the given ratings and the
    saved model until the next refresh.  Returns ``log`` (signup, rating or read), ``id``,
    ``status`` and, for reads, the JSON ``body``.
    """
    signups = writes.register_users(t, root)
    submissions = writes.submit_ratings(t, root)
    now = t.with_tables(registry=writes.registry(t, root), extra_links=writes.added_links(t, root))
    answers = answer_request_table(now, t.api_requests, submitted=writes.submitted_ratings(t, root))
    applied = [rows.select(F.lit(log).alias("log"), F.col("seq").alias("id"), "status", _null("string").alias("body"))
               for log, rows in (("signup", signups), ("rating", submissions))]
    reads = answers.select(F.lit("read").alias("log"), F.col("request_id").alias("id"), "status", "body")
    return applied[0].unionByName(applied[1]).unionByName(reads)


def answer_request_table(t: Tables, requests: DataFrame, user_factors: DataFrame | None = None,
                         movie_factors: DataFrame | None = None, submitted: DataFrame | None = None) -> DataFrame:
    """Answers for an arbitrary table of read requests (used by the batch and streaming jobs).

    Histories show the ``submitted`` ratings if given, else those of the tables.  All other
    answers follow the tables, which the model was trained on.
    """
    view = t.with_tables(api_requests=requests)
    top = _bodies(recommend_by_name(view, user_factors, movie_factors),
                  ["rank", "movie_id", "title", "prediction"])
    predict = _bodies(predict_by_name(view, user_factors, movie_factors),
                      ["movie_id", "source", "title", "value"], order=None)
    current = view if submitted is None else view.with_tables(new_ratings=submitted)
    history = _bodies(user_history(current), ["movie_id", "title", "rating"], order=None)
    hits = search.search_titles(view).withColumn("status", F.lit("ok")) \
        .withColumn("release_date", F.date_format("release_date", "yyyy-MM-dd"))
    search_bodies = _bodies(hits, ["rank", "tmdb_id", "original_title", "release_date"])
    searches = requests.where(F.col("route") == "search").select("request_id")
    search_all = searches.join(search_bodies, "request_id", "left").select(
        "request_id", F.coalesce("status", F.lit("no_results")).alias("status"),
        F.coalesce("body", F.lit("[]")).alias("body"))
    answered = top.unionByName(predict).unionByName(history).unionByName(search_all)
    routes = requests.select("request_id", "route")
    return routes.join(answered, "request_id", "left").select(
        "request_id", "route", F.coalesce("status", F.lit("unknown_route")).alias("status"),
        F.coalesce("body", F.lit("[]")).alias("body"))

