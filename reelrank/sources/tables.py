"""Typed readers for the engine's input tables.

The tables live in one folder as ``<name>.parquet``.  Every reader declares its
schema, so a column that changes type upstream fails loudly at the scan instead
of deep inside a join, and Catalyst can push filters and projections into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.functions.ratings import epoch_seconds_to_timestamp


class Tables:
    """Lazy access to the input tables of one folder (one DataFrame per table)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.INPUT_TABLES[name]).parquet(self.path(name))

    def with_tables(self, **tables: DataFrame) -> Tables:
        """The same tables, with the given ones in place of those of that name."""
        return _Replaced(self, tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUT_TABLES:
            return self.read(name)
        raise AttributeError(name)


class _Replaced(Tables):
    def __init__(self, base: Tables, tables: dict[str, DataFrame]):
        super().__init__(base.spark, base.folder)
        self._base, self._tables = base, tables

    def read(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else self._base.read(name)


def read_ratings(t: Tables) -> DataFrame:
    """Base ratings, every stored row, with the epoch turned into a wall-clock timestamp."""
    r = t.ratings
    return r.select("user_id", "movie_id", "rating",
                    epoch_seconds_to_timestamp(r.rated_epoch).alias("rated_at"))


def read_movies(t: Tables) -> DataFrame:
    """The catalog; titles and genres exactly as stored."""
    return t.movies.select("movie_id", "title", "genres")


def read_links(t: Tables) -> DataFrame:
    """Base and later-added links, every row, tagged ``base`` or ``extra``."""
    base = t.links.withColumn("source", F.lit("base"))
    extra = t.extra_links.withColumn("source", F.lit("extra"))
    return base.unionByName(extra).select("movie_id", "imdb_id", "tmdb_id", "source")


def read_new_ratings(t: Tables) -> DataFrame:
    """Submitted ratings, every stored row, fractional epoch rounded to the microsecond."""
    r = t.new_ratings
    return r.select("user_id", "movie_id", "rating",
                    epoch_seconds_to_timestamp(r.rated_epoch).alias("rated_at"))


def read_users(t: Tables) -> DataFrame:
    """The user registry as stored: no trimming, case folding or normalisation."""
    return t.registry.select("user_name", "user_id")
