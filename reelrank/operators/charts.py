"""Charts of the most-rated movies, for users whom the model can't serve yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.als import usable_ratings
from reelrank.sources.tables import Tables

NO_GENRES = "(no genres listed)"


def genre_charts(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` catalog movies of each genre that most users have rated: ``genre, rank, movie_id, title, raters``.

    A movie stands in the chart of each of its genres.  Ties go to the lower movie id.
    """
    # Pairs are made distinct before they are counted, so a movie with many ratings is spread over its users.
    raters = (usable_ratings(t).select("user_id", "movie_id").distinct()
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters")))
    genres = F.array_distinct(F.split("genres", r"\|"))
    movies = t.movies.select("movie_id", "title", F.explode(genres).alias("genre")).where(~F.col("genre").isin("", NO_GENRES))
    order = Window.partitionBy("genre").orderBy(F.desc("raters"), "movie_id")
    return (movies.join(raters, "movie_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("genre", "rank", "movie_id", "title", "raters"))


GENRE_CHARTS_SQL = """
WITH pairs AS (SELECT user_id, movie_id, rating FROM ratings UNION ALL SELECT user_id, movie_id, rating FROM new_ratings),
counted AS (SELECT movie_id, count(DISTINCT user_id) AS raters FROM pairs
            WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0 AND 5 GROUP BY movie_id),
parts AS (SELECT DISTINCT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies),
ranked AS (SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY raters DESC, movie_id) AS rank, movie_id, title,
                  raters FROM parts JOIN counted USING (movie_id) WHERE genre NOT IN ('', '(no genres listed)'))
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, raters FROM ranked WHERE rank <= 10
"""
