"""Lookups over ratings, links, the catalog and the registry.

Everything here is a union, a semi/anti/outer equi-join or a grouped
aggregate.  Aggregates run with map-side partial aggregation, so a hot key (a
movie in a tenth of all ratings, a user with thousands of rows) is reduced
before the shuffle.  Joins are left to Catalyst and AQE, which broadcast a side
only when its measured size is under the broadcast threshold and split skewed
partitions otherwise.

Each ``*_SQL`` constant states the same result over the raw tables for DuckDB;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import epoch_seconds_to_timestamp
from reelrank.sources.tables import Tables

PAIR = ["user_id", "movie_id"]

# Ratings that one task sorts when they are joined by pair.
RATINGS_PER_TASK = 1_000_000


# --------------------------------------------------------------------------- ratings


def all_ratings(t: Tables) -> DataFrame:
    """Bag union of base and submitted ratings, tagged by source; nothing removed."""
    base = t.ratings.select(*PAIR, "rating", epoch_seconds_to_timestamp(F.col("rated_epoch")).alias("rated_at"),
                            F.lit("base").alias("source"))
    new = t.new_ratings.select(*PAIR, "rating", epoch_seconds_to_timestamp(F.col("rated_epoch")).alias("rated_at"),
                               F.lit("new").alias("source"))
    return base.unionByName(new)


ALL_RATINGS_SQL = """
SELECT user_id, movie_id, rating, make_timestamp(CAST(round(rated_epoch * 1000000) AS BIGINT)) AS rated_at,
       'base' AS source FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, make_timestamp(CAST(round(rated_epoch * 1000000) AS BIGINT)) AS rated_at,
       'new' AS source FROM new_ratings
"""


def rated_pairs(t: Tables) -> DataFrame:
    """(user_id, movie_id) of every stored row of either table, repeats kept."""
    return t.ratings.select(*PAIR).unionByName(t.new_ratings.select(*PAIR))


def rated_by_user(t: Tables) -> DataFrame:
    """One row per stored pair, telling which of the two tables holds it."""
    tagged = (t.ratings.select(*PAIR, F.lit(True).alias("b"), F.lit(False).alias("n"))
              .unionByName(t.new_ratings.select(*PAIR, F.lit(False).alias("b"), F.lit(True).alias("n"))))
    return tagged.groupBy(*PAIR).agg(F.bool_or("b").alias("in_base"), F.bool_or("n").alias("in_new"))


RATED_BY_USER_SQL = """
SELECT user_id, movie_id, bool_or(b) AS in_base, bool_or(n) AS in_new FROM (
  SELECT user_id, movie_id, true AS b, false AS n FROM ratings
  UNION ALL SELECT user_id, movie_id, false, true FROM new_ratings) GROUP BY user_id, movie_id
"""


def rating_of_pair(t: Tables) -> DataFrame:
    """Every stored row of the pairs rated in both base and submitted ratings.

    The submitted pairs are cut into as many parts as the base ratings need.  A join that
    shuffles both follows that number, and one that broadcasts the pairs leaves the ratings in place.
    """
    new_pairs = t.new_ratings.select(*PAIR)
    parts = -(-t.ratings.count() // RATINGS_PER_TASK)
    if parts > int(t.spark.conf.get("spark.sql.shuffle.partitions", "200")):
        new_pairs = new_pairs.repartition(parts, *PAIR)
    new_pairs = new_pairs.distinct()
    base_rows = t.ratings.join(new_pairs, PAIR, "left_semi")
    both = base_rows.select(*PAIR).distinct()
    new_rows = t.new_ratings.join(both, PAIR, "left_semi")
    out = []
    for rows, source in ((base_rows, "base"), (new_rows, "new")):
        out.append(rows.select(*PAIR, F.lit(source).alias("source"), "rating",
                               epoch_seconds_to_timestamp(F.col("rated_epoch")).alias("rated_at")))
    return out[0].unionByName(out[1])


RATING_OF_PAIR_SQL = """
WITH both_pairs AS (SELECT user_id, movie_id FROM ratings INTERSECT SELECT user_id, movie_id FROM new_ratings)
SELECT user_id, movie_id, 'base' AS source, rating,
       make_timestamp(CAST(round(rated_epoch * 1000000) AS BIGINT)) AS rated_at
FROM ratings WHERE (user_id, movie_id) IN (SELECT (user_id, movie_id) FROM both_pairs)
UNION ALL
SELECT user_id, movie_id, 'new', rating, make_timestamp(CAST(round(rated_epoch * 1000000) AS BIGINT))
FROM new_ratings WHERE (user_id, movie_id) IN (SELECT (user_id, movie_id) FROM both_pairs)
"""


def rater_ids(t: Tables) -> DataFrame:
    """Distinct user ids with at least one stored rating (any value)."""
    return t.ratings.select("user_id").unionByName(t.new_ratings.select("user_id")).distinct()


distinct_raters = rater_ids

DISTINCT_RATERS_SQL = "SELECT user_id FROM ratings UNION SELECT user_id FROM new_ratings"


def distinct_raters_approx(t: Tables, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of raters; one aggregate, no shuffle of ids."""
    ids = t.ratings.select("user_id").unionByName(t.new_ratings.select("user_id"))
    return ids.agg(F.approx_count_distinct("user_id", rsd=relative_sd).cast("double").alias("estimated_raters"))


def user_has_ratings(t: Tables) -> DataFrame:
    """For each registered user id: does it occur in the stored ratings?"""
    users = t.registry.select("user_id").distinct()
    raters = rater_ids(t).withColumn("has", F.lit(True))
    return users.join(raters, "user_id", "left").select(
        "user_id", F.coalesce(F.col("has"), F.lit(False)).alias("has_ratings"))


USER_HAS_RATINGS_SQL = """
SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM ratings UNION SELECT user_id FROM new_ratings)
       AS has_ratings FROM registry
"""


def next_user_id(t: Tables) -> DataFrame:
    """One above every user id in use in the registry or the stored ratings (1 when none)."""
    ids = (t.registry.select("user_id").unionByName(t.ratings.select("user_id"))
           .unionByName(t.new_ratings.select("user_id")))
    return ids.agg((F.coalesce(F.max("user_id"), F.lit(0)) + 1).cast("bigint").alias("next_id"))


NEXT_USER_ID_SQL = """
SELECT CAST(coalesce(max(user_id), 0) + 1 AS BIGINT) AS next_id FROM (
  SELECT user_id FROM registry UNION ALL SELECT user_id FROM ratings UNION ALL SELECT user_id FROM new_ratings)
"""


# --------------------------------------------------------------------------- catalog


def movie_titles(t: Tables) -> DataFrame:
    return t.movies.select("movie_id", "title")


MOVIE_TITLES_SQL = "SELECT movie_id, title FROM movies"


def attach_titles(t: Tables) -> DataFrame:
    """Submitted ratings with catalog titles; rows of movies outside the catalog drop out."""
    return t.new_ratings.join(movie_titles(t), "movie_id", "inner").select(
        "user_id", "movie_id", "title", "rating")


ATTACH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, m.title, r.rating FROM new_ratings r JOIN movies m USING (movie_id)
"""


def movie_exists(t: Tables) -> DataFrame:
    """For each movie id referenced by ratings or links: is it in the catalog?"""
    ids = (t.ratings.select("movie_id").unionByName(t.new_ratings.select("movie_id"))
           .unionByName(t.links.select("movie_id")).unionByName(t.extra_links.select("movie_id"))
           .distinct())
    catalog = t.movies.select("movie_id", F.lit(True).alias("known"))
    return ids.join(catalog, "movie_id", "left").select(
        "movie_id", F.coalesce(F.col("known"), F.lit(False)).alias("in_catalog"))


MOVIE_EXISTS_SQL = """
SELECT movie_id, movie_id IN (SELECT movie_id FROM movies) AS in_catalog FROM (
  SELECT movie_id FROM ratings UNION SELECT movie_id FROM new_ratings
  UNION SELECT movie_id FROM links UNION SELECT movie_id FROM extra_links)
"""


# --------------------------------------------------------------------------- links


def all_links(t: Tables) -> DataFrame:
    """Distinct (tmdb_id, movie_id, priority): base links 0, extra links 1; NULL tmdb ids dropped."""
    base = t.links.select("tmdb_id", "movie_id", F.lit(0).alias("priority"))
    extra = t.extra_links.select("tmdb_id", "movie_id", F.lit(1).alias("priority"))
    return base.unionByName(extra).where(F.col("tmdb_id").isNotNull()).distinct()


ALL_LINKS_SQL = """
SELECT DISTINCT tmdb_id, movie_id, priority FROM (
  SELECT tmdb_id, movie_id, 0 AS priority FROM links UNION ALL
  SELECT tmdb_id, movie_id, 1 FROM extra_links) WHERE tmdb_id IS NOT NULL
"""


# (priority, movie_id) packed in one BIGINT so the minimum is a plain hash aggregate;
# movie ids are below 2^31 and not negative.
_PRIORITY_SHIFT = 1 << 32


def link_resolution(t: Tables) -> DataFrame:
    """One row per linked tmdb id: base links win, then the lowest movie id."""
    packed = F.col("priority").cast("bigint") * F.lit(_PRIORITY_SHIFT) + F.col("movie_id")
    best = all_links(t).groupBy("tmdb_id").agg(F.min(packed).alias("b"))
    return best.select("tmdb_id", F.pmod(F.col("b"), F.lit(_PRIORITY_SHIFT)).alias("movie_id"),
                       F.when(F.col("b") < _PRIORITY_SHIFT, "base").otherwise("extra").alias("link_source"))


def resolve_tmdb(requests: DataFrame, t: Tables, tmdb_col: str = "tmdb_id") -> DataFrame:
    """Adds ``movie_id`` (NULL when the tmdb id is NULL or unlinked) to a request table."""
    links = link_resolution(t).select(F.col("tmdb_id").alias("_tmdb"), "movie_id")
    return requests.join(links, requests[tmdb_col] == links["_tmdb"], "left").drop("_tmdb")


def resolve_movie(t: Tables) -> DataFrame:
    """Movie id for each tmdb id used in rating submissions or read requests."""
    ids = (t.rating_requests.select("tmdb_id").unionByName(t.api_requests.select("tmdb_id"))
           .where(F.col("tmdb_id").isNotNull()).distinct())
    return ids.join(link_resolution(t), "tmdb_id", "left").select(
        "tmdb_id", "movie_id", F.col("link_source").alias("source"))


RESOLVE_MOVIE_SQL = """
WITH ids AS (SELECT tmdb_id FROM rating_requests WHERE tmdb_id IS NOT NULL
             UNION SELECT tmdb_id FROM api_requests WHERE tmdb_id IS NOT NULL),
b AS (SELECT tmdb_id, min(movie_id) AS m FROM links WHERE tmdb_id IS NOT NULL GROUP BY tmdb_id),
e AS (SELECT tmdb_id, min(movie_id) AS m FROM extra_links WHERE tmdb_id IS NOT NULL GROUP BY tmdb_id)
SELECT ids.tmdb_id, coalesce(b.m, e.m) AS movie_id,
       CASE WHEN b.m IS NOT NULL THEN 'base' WHEN e.m IS NOT NULL THEN 'extra' END AS source
FROM ids LEFT JOIN b USING (tmdb_id) LEFT JOIN e USING (tmdb_id)
"""


# --------------------------------------------------------------------------- users


def name_resolution(t: Tables) -> DataFrame:
    """One row per registered name with its lowest user id (exact, case-sensitive names)."""
    return t.registry.groupBy("user_name").agg(F.min("user_id").alias("user_id"))


def resolve_names(requests: DataFrame, t: Tables, name_col: str = "user_name") -> DataFrame:
    """Adds ``user_id`` (NULL when the name is NULL or unregistered) to a request table."""
    names = name_resolution(t).withColumnRenamed("user_name", "_name")
    return requests.join(names, requests[name_col] == names["_name"], "left").drop("_name")


def resolve_user(t: Tables) -> DataFrame:
    """Registry id for each user name used in rating submissions or read requests."""
    names = (t.rating_requests.select("user_name").unionByName(t.api_requests.select("user_name"))
             .where(F.col("user_name").isNotNull()).distinct())
    return names.join(name_resolution(t), "user_name", "left")


RESOLVE_USER_SQL = """
WITH names AS (SELECT user_name FROM rating_requests WHERE user_name IS NOT NULL
               UNION SELECT user_name FROM api_requests WHERE user_name IS NOT NULL)
SELECT n.user_name, min(r.user_id) AS user_id FROM names n LEFT JOIN registry r USING (user_name)
GROUP BY n.user_name
"""


def name_available(t: Tables) -> DataFrame:
    """For each requested sign-up name: is it still free in the registry, exactly as given?"""
    names = t.signups.select("user_name").where(F.col("user_name").isNotNull()).distinct()
    taken = t.registry.select("user_name").distinct().withColumn("taken", F.lit(True))
    return names.join(taken, "user_name", "left").select(
        "user_name", F.coalesce(~F.col("taken"), F.lit(True)).alias("available"))


NAME_AVAILABLE_SQL = """
SELECT DISTINCT user_name, user_name NOT IN (SELECT user_name FROM registry) AS available
FROM signups WHERE user_name IS NOT NULL
"""


# --------------------------------------------------------------------------- monitoring

COUNTED_TABLES = ("ratings", "movies", "links", "extra_links", "title_catalog", "registry", "new_ratings",
                  "rating_requests", "signups", "api_requests", "user_factors", "movie_factors")


def row_counts(t: Tables, names=COUNTED_TABLES) -> DataFrame:
    """Row count of every table; each is a metadata-only Parquet count."""
    parts = [t.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in COUNTED_TABLES)


# --------------------------------------------------------------------------- timestamps


def rating_timestamp(t: Tables) -> DataFrame:
    """Submitted ratings' fractional epochs as timestamps and back as whole microseconds."""
    from reelrank.functions.ratings import epoch_micros, micros_to_timestamp, timestamp_to_micros
    r = t.new_ratings
    ts = micros_to_timestamp(epoch_micros(F.col("rated_epoch")))
    return r.select(*PAIR, "rated_epoch", ts.alias("rated_at")).withColumn(
        "epoch_micros", timestamp_to_micros(F.col("rated_at")))


RATING_TIMESTAMP_SQL = """
SELECT user_id, movie_id, rated_epoch, make_timestamp(CAST(round(rated_epoch * 1000000) AS BIGINT)) AS rated_at,
       CAST(round(rated_epoch * 1000000) AS BIGINT) AS epoch_micros FROM new_ratings
"""

READ_RATINGS_SQL = """
SELECT user_id, movie_id, rating, make_timestamp(CAST(round(rated_epoch * 1000000) AS BIGINT)) AS rated_at FROM ratings
"""

READ_MOVIES_SQL = "SELECT movie_id, title, genres FROM movies"

READ_LINKS_SQL = """
SELECT movie_id, imdb_id, tmdb_id, 'base' AS source FROM links
UNION ALL SELECT movie_id, imdb_id, tmdb_id, 'extra' FROM extra_links
"""

READ_NEW_RATINGS_SQL = """
SELECT user_id, movie_id, rating, make_timestamp(CAST(round(rated_epoch * 1000000) AS BIGINT)) AS rated_at
FROM new_ratings
"""

READ_USERS_SQL = "SELECT user_name, user_id FROM registry"
