"""Ratings looked up by pair: all stored rows, in parts that grow with the ratings."""

from reelrank.operators import lookups
from reelrank.sources.tables import Tables

COLUMNS = "user_id long, movie_id long, rating double, rated_epoch double"


def test_join_by_pair_has_parts_for_all_ratings(spark, monkeypatch, capsys):
    monkeypatch.setattr(lookups, "RATINGS_PER_TASK", 3)
    base = [(user, 1, 3.0, 0.0) for user in range(60)] + [(7, 1, 4.0, 1.0), (None, 1, 2.0, 0.0)]
    new = [(7, 1, 5.0, 2.0), (7, 1, 5.0, 2.0), (8, 2, 1.0, 0.0), (None, 1, 1.0, 0.0)]
    t = Tables(spark, "unused").with_tables(ratings=spark.createDataFrame(base, COLUMNS),
                                            new_ratings=spark.createDataFrame(new, COLUMNS))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookups.rating_of_pair(t)
        found.explain()
        rows = sorted((r.user_id, r.movie_id, r.source, r.rating) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows == [(7, 1, "base", 3.0), (7, 1, "base", 4.0), (7, 1, "new", 5.0), (7, 1, "new", 5.0)]
    plan = capsys.readouterr().out
    assert ", 21)" in plan and ", 8)" not in plan
