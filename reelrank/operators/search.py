"""Title search over the external title catalog.

A term matches a title when the lower-cased title contains the lower-cased,
trimmed term as a plain substring (no wildcards, no accent folding).  Matches
rank exact title matches first, then by tmdb id, and the first ``limit`` are kept.

Substring search is not an equi-join, so the plan uses an n-gram index:

* every title is indexed by its character n-grams of length 1 to ``GRAM``;
* each term is represented by its n-grams of length ``min(GRAM, len(term))``,
  and only the *rarest* of them is joined to the index;
* the candidates are verified with ``contains``.

Any title containing the term contains each of its n-grams, so the rarest
gram's posting list is a superset of the answer and the result is exact.  The
join touches one posting list per term instead of pairing every term with
every title, and the top-``limit`` of each term is cut with a window limit
that Spark applies before the shuffle.  ``plans.title_index`` keeps such an index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import EDGE_SPACE
from reelrank.functions.text import date_label, id_label, title_label
from reelrank.sources.tables import Tables

GRAM = 3
DEFAULT_LIMIT = 20


def _grams(text, size):
    """Array of the distinct substrings of ``text`` of length ``size`` (a Column)."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, size)))


def title_index(titles: DataFrame) -> DataFrame:
    """(gram, tmdb_id) for n-grams of length 1..GRAM of each lower-cased title."""
    low = titles.select("tmdb_id", F.lower("original_title").alias("low"))
    parts = [low.where(F.length("low") >= g)
             .select(F.explode(_grams(F.col("low"), g)).alias("gram"), "tmdb_id")
             for g in range(1, GRAM + 1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def search_terms(requests: DataFrame) -> DataFrame:
    """Search requests with their trimmed term; NULL or empty terms are dropped."""
    term = F.regexp_replace(F.col("query_text"), EDGE_SPACE, "")
    return (requests.where(F.col("route") == "search")
            .select("request_id", term.alias("term"))
            .where(F.col("term").isNotNull() & (F.length("term") > 0)))


def gram_counts(index: DataFrame) -> DataFrame:
    return index.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))


def rarest_grams(terms: DataFrame, counts: DataFrame) -> DataFrame:
    """``lt, gram``: each distinct lower-cased term with its rarest n-gram.

    A term with an n-gram that no title has matches nothing and is left out.
    """
    distinct_terms = terms.select(F.lower("term").alias("lt")).distinct()
    term_grams = distinct_terms.select(
        "lt", F.explode(_grams(F.col("lt"), F.least(F.length("lt"), F.lit(GRAM)))).alias("gram"))
    return (term_grams.join(counts, "gram", "left").fillna(0, ["df"])
            .groupBy("lt").agg(F.min(F.struct("df", "gram")).alias("rarest"))
            .where("rarest.df > 0").select("lt", "rarest.gram"))


def best_matches(terms: DataFrame, rarest: DataFrame, index: DataFrame, titles: DataFrame,
                 limit: int = DEFAULT_LIMIT) -> DataFrame:
    """``request_id, rank, tmdb_id, original_title, release_date`` for each term's best matches.

    Matches are cut to the best of each distinct term before they are joined to the requests.
    """
    candidates = rarest.join(index, "gram").select("lt", "tmdb_id").distinct()
    low_titles = titles.select("tmdb_id", "original_title", "release_date",
                               F.lower("original_title").alias("low_title"))
    w = Window.partitionBy("lt").orderBy(
        F.when(F.col("low_title") == F.col("lt"), 0).otherwise(1), "tmdb_id")
    best = (candidates.join(low_titles, "tmdb_id").where(F.col("low_title").contains(F.col("lt")))
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit))
    return (terms.select("request_id", F.lower("term").alias("lt")).join(best, "lt")
            .select("request_id", "rank", "tmdb_id", "original_title", "release_date"))


def match_titles(terms: DataFrame, titles: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """``best_matches`` from an index built for this search alone."""
    index = title_index(titles)
    return best_matches(terms, rarest_grams(terms, gram_counts(index)), index, titles, limit)


def search_titles(t: Tables, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Answer every title search of the request log from the title catalog."""
    return match_titles(search_terms(t.api_requests), t.title_catalog, limit)


SEARCH_TITLES_SQL = """
WITH q AS (SELECT request_id, lower(regexp_replace(query_text, '^\\s+|\\s+$', '', 'g')) AS lt
           FROM api_requests WHERE route = 'search'),
m AS (SELECT q.request_id, c.tmdb_id, c.original_title, c.release_date,
             row_number() OVER (PARTITION BY q.request_id
                                ORDER BY CASE WHEN lower(c.original_title) = q.lt THEN 0 ELSE 1 END, c.tmdb_id) AS rank
      FROM q JOIN title_catalog c ON contains(lower(c.original_title), q.lt)
      WHERE q.lt IS NOT NULL AND length(q.lt) > 0)
SELECT request_id, CAST(rank AS INTEGER) AS rank, tmdb_id, original_title, release_date FROM m WHERE rank <= 20
"""


def search_labels(t: Tables, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Each search hit as three labelled display strings."""
    return labelled(search_titles(t, limit))


def labelled(hits: DataFrame) -> DataFrame:
    return hits.select("request_id", "rank",
                       title_label(F.col("original_title")).alias("title_label"),
                       id_label(F.col("tmdb_id")).alias("id_label"),
                       date_label(F.col("release_date")).alias("date_label"))


SEARCH_LABELS_SQL = f"""
WITH h AS ({SEARCH_TITLES_SQL})
SELECT request_id, rank, 'Title: ' || original_title AS title_label, 'TMDB id: ' || CAST(tmdb_id AS VARCHAR) AS id_label,
       'Release date: ' || strftime(release_date, '%Y-%m-%d') AS date_label FROM h
"""
