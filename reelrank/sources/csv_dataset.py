"""Loading a downloaded dataset of CSV files into typed tables.

A download is a folder of ``ratings.csv`` (userId, movieId, rating, timestamp), ``movies.csv``
(movieId, title, genres), ``links.csv`` (movieId, imdbId, tmdbId) and, for links added later,
``newLinks`` with files like ``links.csv``.  Each can be one file or a folder of files.

Some files start with a header and some don't, so Spark is told of none, and lines that repeat
the header are left out.  Fields may be quoted and then hold commas, line breaks and doubled
quotes.  An empty number is null; an empty text is empty, never null.  What is no number, and
fields that a short line lacks, are read as an empty field; surplus fields are left out.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas

HEADERS = {
    "ratings": {"userId": "user_id", "movieId": "movie_id", "rating": "rating", "timestamp": "rated_epoch"},
    "movies": {"movieId": "movie_id", "title": "title", "genres": "genres"},
    "links": {"movieId": "movie_id", "imdbId": "imdb_id", "tmdbId": "tmdb_id"},
}
# Table, its file in the download, and the columns of that file.
FILES = [("ratings", "ratings.csv", "ratings"), ("movies", "movies.csv", "movies"), ("links", "links.csv", "links"),
         ("extra_links", "newLinks", "links")]


def read_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One file, or a folder of them, with the columns and types of the table of that kind."""
    header, types = HEADERS[kind], schemas.INPUT_TABLES[kind]
    # Ratings hold numbers only: without line breaks in fields, Spark reads a file in many tasks.
    rows = (spark.read.schema(", ".join(f"`{c}` string" for c in header))
            .options(header=False, multiLine=kind != "ratings", quote='"', escape='"', encoding="UTF-8",
                     mode="PERMISSIVE").csv(path))
    is_header = F.lit(True)
    for name in header:
        is_header = is_header & F.col(name).eqNullSafe(F.lit(name))

    def typed(name: str, column: str):
        text = types[column].dataType.simpleString() == "string"
        value = F.coalesce(name, F.lit("")) if text else F.col(name).try_cast(types[column].dataType)
        return value.alias(column)

    return rows.where(~is_header).select(*(typed(*c) for c in header.items()))


def import_dataset(spark: SparkSession, download: str, folder: str) -> None:
    """Write the download's tables to ``folder``, in the form in which ``sources.tables.Tables`` reads them.

    A download without ``newLinks`` gives an empty table of added links.
    """
    for table, file, kind in FILES:
        try:
            rows = read_csv(spark, f"{download.rstrip('/')}/{file}", kind)
        except AnalysisException:
            if table != "extra_links":
                raise
            rows = spark.createDataFrame([], schemas.LINKS)
        rows.write.parquet(f"{folder.rstrip('/')}/{table}.parquet")
