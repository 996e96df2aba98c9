"""Staging the base data and creating the mutable tables.

``land_dataset`` writes typed copies of the base ratings, the catalog and the
links.  Unusable ratings go to a quarantine part with a reason instead of
failing the job.  Each table is its own versioned table: it counts as landed
once its commit row exists, so a rerun skips it, and a run stopped midway
lands only the missing tables when restarted.

``seed_tables`` creates the mutable tables (submitted ratings, registry,
extra links) where they are absent and never touches an existing one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import schemas
from reelrank.functions.ratings import epoch_seconds_to_timestamp
from reelrank.sources.tables import Tables
from reelrank.sources.versioned import VersionedTable

LANDED = ("ratings", "movies", "links")

COUNTS = T.StructType([
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_quarantined", T.LongType()),
])

LAND_RESULT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_quarantined", T.LongType()),
])

SEED_RESULT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

# Name of the registry's seed user; its id is fixed at 100000.
SEED_USER_NAME = "admin"
SEED_USER_ID = 100000


def landed_table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/landed/{name}")


def _ratings_parts(t: Tables) -> dict:
    r = t.ratings
    reason = (F.when(r.rating.isNull() | F.isnan(r.rating), "null_rating")
              .when((r.rating < 0) | (r.rating > 5), "out_of_range"))
    tagged = r.withColumn("rated_at", epoch_seconds_to_timestamp(r.rated_epoch)).withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason").sortWithinPartitions("user_id")
    bad = tagged.where(F.col("reason").isNotNull())
    return {"data": good, "quarantine": bad}


def _parts(t: Tables, name: str) -> dict:
    if name == "ratings":
        return _ratings_parts(t)
    if name == "movies":
        return {"data": t.movies.select("movie_id", "title", "genres")}
    links = (t.links.withColumn("source", F.lit("base"))
             .unionByName(t.extra_links.withColumn("source", F.lit("extra"))))
    return {"data": links.select("movie_id", "imdb_id", "tmdb_id", "source")}


def _input_rows(t: Tables, name: str) -> int:
    if name == "links":
        return t.links.count() + t.extra_links.count()
    return t.read(name).count()


def land_dataset(t: Tables, root: str, tables=LANDED) -> DataFrame:
    """Land ratings, movies and links (or the named subset) unless already landed; one row per table."""
    results = []
    for name in tables:
        table = landed_table(t.spark, root, name)
        if table.exists():
            counts = table.read(part="counts").first()
            results.append((name, "kept", counts[0], counts[1], counts[2]))
            continue
        parts = _parts(t, name)
        rows_read = _input_rows(t, name)
        # Counts of what was written are taken from the written files before the commit.
        version = table.next_version()
        for part, df in parts.items():
            df.write.mode("overwrite").parquet(table.version_path(version, part))
        written = t.spark.read.parquet(table.version_path(version, "data")).count()
        quarantined = (t.spark.read.parquet(table.version_path(version, "quarantine")).count()
                       if "quarantine" in parts else 0)
        counts = t.spark.createDataFrame([(rows_read, written, quarantined)], COUNTS)
        counts.coalesce(1).write.mode("overwrite").parquet(table.version_path(version, "counts"))
        table.commit(version, "land_dataset")
        results.append((name, "landed", rows_read, written, quarantined))
    return t.spark.createDataFrame(results, LAND_RESULT)


def read_landed(spark: SparkSession, root: str, name: str, part: str = "data") -> DataFrame:
    return landed_table(spark, root, name).read(part=part)


# --------------------------------------------------------------------------- mutable tables

MUTABLE = {
    "new_ratings": schemas.NEW_RATINGS,
    "registry": schemas.REGISTRY,
    "extra_links": schemas.LINKS,
}


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def seed_tables(spark: SparkSession, folder: str, seed_user_name: str = SEED_USER_NAME) -> DataFrame:
    """Create each absent mutable table in ``folder``; keep existing ones untouched."""
    t = Tables(spark, folder)
    results = []
    for name, schema in MUTABLE.items():
        path = t.path(name)
        current = _existing(spark, path, schema)
        if current is not None:
            results.append((name, "kept", current.count()))
            continue
        rows = [(seed_user_name, SEED_USER_ID)] if name == "registry" else []
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)
        results.append((name, "created", len(rows)))
    return spark.createDataFrame(results, SEED_RESULT)
