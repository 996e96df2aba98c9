"""Declared schemas of the input tables and of the tables this library writes."""

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_epoch", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

LINKS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("tmdb_id", T.LongType()),
])

TITLE_CATALOG = T.StructType([
    T.StructField("tmdb_id", T.LongType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("release_date", T.DateType()),
])

REGISTRY = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("user_id", T.LongType()),
])

NEW_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_epoch", T.DoubleType()),
])

RATING_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("tmdb_id", T.LongType()),
    T.StructField("rating", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

SIGNUPS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("tmdb_id", T.LongType()),
    T.StructField("count_n", T.IntegerType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

FACTORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

# Input tables by name, as stored in a folder of ``<name>.parquet`` files.
INPUT_TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "links": LINKS,
    "extra_links": LINKS,
    "title_catalog": TITLE_CATALOG,
    "registry": REGISTRY,
    "new_ratings": NEW_RATINGS,
    "rating_requests": RATING_REQUESTS,
    "signups": SIGNUPS,
    "api_requests": API_REQUESTS,
    "user_factors": FACTORS,
    "movie_factors": FACTORS,
}

RECOMMENDATIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
])
