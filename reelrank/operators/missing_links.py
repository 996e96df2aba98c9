"""External ids for catalog movies that have none, found by name and year."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators import lookups
from reelrank.sources.tables import Tables

NAME_AND_YEAR = r"(?s)^(.*)\(([0-9]{4})\)\s*$"


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Unicode form NFC, for which Spark has no function."""
    return text.str.normalize("NFC")


def _bare_name(name: Column) -> Column:
    """A name in lower case with single spaces and without its article, which may stand last (``Piano, The``)."""
    name = F.btrim(F.regexp_replace(_composed(F.lower(name)), r"\s+", " "))
    last = r", (the|an|a)$"
    return F.when(name.rlike(last), F.regexp_replace(name, last, "")).otherwise(
        F.regexp_replace(name, r"^(the|an|a)( |$)", ""))


def find_missing_links(t: Tables) -> DataFrame:
    """``movie_id, title, status, tmdb_id`` of every catalog movie without an external id.

    A movie is ``linked`` if one title that no movie has yet bears its name and year, and
    no other movie without an id does.  With several of either it is ``ambiguous``.
    Movies and titles are counted by name and year, so namesakes are never paired.
    """
    linked = lookups.all_links(t)
    same = ["name", "year"]
    movies = t.movies.join(linked, "movie_id", "left_anti").dropDuplicates(["movie_id"]).select(
        "movie_id", "title", _bare_name(F.regexp_extract("title", NAME_AND_YEAR, 1)).alias("name"),
        F.regexp_extract("title", NAME_AND_YEAR, 2).try_cast("int").alias("year"))
    free = t.title_catalog.join(linked, "tmdb_id", "left_anti").select(
        "tmdb_id", _bare_name(F.col("original_title")).alias("name"), F.year("release_date").alias("year")).distinct()
    titles = free.groupBy(*same).agg(F.count(F.lit(1)).alias("n_titles"), F.min("tmdb_id").alias("match"))
    rivals = movies.groupBy(*same).agg(F.count(F.lit(1)).alias("n_movies"))
    status = (F.when(F.col("n_titles").isNull(), "not_found")
              .when((F.col("n_titles") == 1) & (F.col("n_movies") == 1), "linked").otherwise("ambiguous"))
    return (movies.join(titles.join(rivals, same), same, "left").withColumn("status", status)
            .select("movie_id", "title", "status", F.when(F.col("status") == "linked", F.col("match")).alias("tmdb_id")))


def _bare_name_sql(name: str) -> str:
    plain = f"trim(regexp_replace(nfc_normalize(lower({name})), '\\s+', ' ', 'g'))"
    return (f"CASE WHEN regexp_matches({plain}, ', (the|an|a)$') THEN regexp_replace({plain}, ', (the|an|a)$', '') "
            f"ELSE regexp_replace({plain}, '^(the|an|a)( |$)', '') END")


MISSING_LINKS_SQL = f"""
WITH used AS (SELECT movie_id, tmdb_id FROM links WHERE tmdb_id IS NOT NULL
              UNION SELECT movie_id, tmdb_id FROM extra_links WHERE tmdb_id IS NOT NULL),
cut AS (SELECT DISTINCT movie_id, title, regexp_extract(title, '(?s)^(.*)\\(([0-9]{{4}})\\)\\s*$', ['name', 'year']) AS p
        FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM used)),
m AS (SELECT movie_id, title, {_bare_name_sql("p.name")} AS name, TRY_CAST(p.year AS INTEGER) AS year FROM cut),
f AS (SELECT DISTINCT tmdb_id, {_bare_name_sql("original_title")} AS name, year(release_date) AS year FROM title_catalog
      WHERE tmdb_id NOT IN (SELECT tmdb_id FROM used)),
pairs AS (SELECT movie_id, tmdb_id FROM m JOIN f USING (name, year)),
found AS (SELECT movie_id, count(*) AS n, min(tmdb_id) AS tmdb_id FROM pairs GROUP BY movie_id),
taken AS (SELECT tmdb_id, count(*) AS n FROM pairs GROUP BY tmdb_id),
judged AS (SELECT m.movie_id, m.title, found.tmdb_id, CASE WHEN found.n IS NULL THEN 'not_found'
                  WHEN found.n = 1 AND taken.n = 1 THEN 'linked' ELSE 'ambiguous' END AS status
           FROM m LEFT JOIN found USING (movie_id) LEFT JOIN taken ON taken.tmdb_id = found.tmdb_id)
SELECT movie_id, title, status, CASE WHEN status = 'linked' THEN tmdb_id END AS tmdb_id FROM judged
"""
