"""Landing, seeding, versioned tables, CSV export and request numbering."""

import os
import tempfile

from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import updates
from reelrank.plans import writes
from reelrank.sources import landing
from reelrank.sources.tables import Tables
from reelrank.sources.versioned import VersionedTable
from tests.oracle import rows_of


def test_land_dataset_then_rerun_keeps(spark, odd_dir):
    t = Tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="land-")
    first = {r.table_name: r for r in landing.land_dataset(t, root).collect()}
    assert {r.action for r in first.values()} == {"landed"}
    for r in first.values():
        assert r.rows_written + r.rows_quarantined == r.rows_read
    assert first["ratings"].rows_read == t.ratings.count()
    assert first["links"].rows_read == t.links.count() + t.extra_links.count()
    bad = landing.read_landed(spark, root, "ratings", "quarantine")
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"null_rating", "out_of_range"}
    good = landing.read_landed(spark, root, "ratings")
    assert good.where("rating IS NULL OR isnan(rating) OR rating < 0 OR rating > 5").count() == 0
    again = {r.table_name: r for r in landing.land_dataset(t, root).collect()}
    assert {r.action for r in again.values()} == {"kept"}
    for name in first:
        assert tuple(first[name])[2:] == tuple(again[name])[2:]


def test_land_dataset_resumes_only_missing_tables(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="land-resume-")
    table = landing.landed_table(spark, root, "movies")
    # A previous run landed movies completely, then stopped while writing ratings.
    landing.land_dataset(t, root, tables=("movies",))
    spark.range(3).write.parquet(landing.landed_table(spark, root, "ratings").version_path(1, "data"))
    result = {r.table_name: r.action for r in landing.land_dataset(t, root).collect()}
    assert result == {"ratings": "landed", "movies": "kept", "links": "landed"}
    assert table.current_version() == 1
    assert landing.read_landed(spark, root, "ratings").count() == t.ratings.where(
        "rating BETWEEN 0 AND 5 AND NOT isnan(rating)").count()


def test_seed_tables_creates_only_absent(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="seed-")
    Tables(spark, small_dir).registry.write.parquet(os.path.join(folder, "registry.parquet"))
    first = {r.table_name: (r.action, r.row_count) for r in landing.seed_tables(spark, folder).collect()}
    assert first["registry"] == ("kept", Tables(spark, small_dir).registry.count())
    assert first["new_ratings"] == ("created", 0)
    assert first["extra_links"] == ("created", 0)
    second = {r.table_name: (r.action, r.row_count) for r in landing.seed_tables(spark, folder).collect()}
    assert all(a == "kept" for a, _ in second.values())
    empty = tempfile.mkdtemp(prefix="seed-empty-")
    landing.seed_tables(spark, empty, seed_user_name="first")
    rows = spark.read.parquet(os.path.join(empty, "registry.parquet")).collect()
    assert [(r.user_name, r.user_id) for r in rows] == [("first", 100000)]


def test_versioned_table_switches_after_commit(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    table = VersionedTable(spark, root)
    assert not table.exists()
    table.write(spark.range(3), note="a")
    # A writer that died before committing leaves readers on version 1.
    spark.range(10).write.parquet(table.version_path(2))
    assert table.current_version() == 1 and table.read().count() == 3
    assert table.write(spark.range(5), note="b") == 2
    assert table.read().count() == 5 and table.read(1).count() == 3
    assert table.notes() == ["a", "b"] or sorted(table.notes()) == ["a", "b"]


def test_overwrite_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up submitted ratings, including a fractional epoch and a zero rating.
    rows = [(1, 10, 4.5, 1512000000.25), (1, 10, 4.5, 1512000000.25), (2, 11, 0.0, 1700000000.0),
            (3, 12, 3.7, 1798672421.5)]
    spark.createDataFrame(rows, schemas.NEW_RATINGS).write.parquet(os.path.join(folder, "new_ratings.parquet"))
    t = Tables(spark, folder)
    root = tempfile.mkdtemp(prefix="csv-out-")
    back = writes.overwrite_csv(t, root)
    assert rows_of(back.collect()) == rows_of(rows)
    text = spark.read.text(os.path.join(root, "new_ratings_csv", "data", "v=000001")).collect()
    assert text[0].value == "userId,movieId,rating,timestamp"


def test_csv_keeps_quoted_titles(spark):
    # Made-up catalog titles with commas, doubled quotes and accents.
    rows = [(2, 'Quiet Harbor, The (1995)', 'Drama|Romance'), (3, 'Say "Hi", Sam (2001)', 'Comedy'),
            (4, 'Été à Nîmes (2004)', 'Drama')]
    df = spark.createDataFrame(rows, schemas.MOVIES)
    root = tempfile.mkdtemp(prefix="csv-titles-")
    table = VersionedTable(spark, root, fmt="csv", write_options={"header": "true", "escape": '"'},
                           read_options={"header": "true", "escape": '"'}, schema=schemas.MOVIES)
    table.write(df)
    assert rows_of(table.read().collect()) == rows_of(rows)


def test_ordinal_numbers_rows_in_order(spark, monkeypatch):
    monkeypatch.setattr(updates, "ORDINAL_BUCKET_ROWS", 7)
    df = spark.createDataFrame([(s,) for s in [5, 3, 100, 42, 8, 1000, 7, 9, 11, 2, 64, 65]], "seq bigint")
    got = {r.seq: r.ordinal for r in updates.ordinal(df, "seq").collect()}
    want = {s: i for i, s in enumerate(sorted(got))}
    assert got == want


def test_register_users_batch_rules(spark):
    folder = tempfile.mkdtemp(prefix="signups-")
    # Made-up registry and sign-ups: repeated, case-variant, padded, empty and redelivered names.
    spark.createDataFrame([("zed", 100000), ("amy", 100001)], schemas.REGISTRY) \
        .write.parquet(os.path.join(folder, "registry.parquet"))
    spark.createDataFrame([], schemas.RATINGS).write.parquet(os.path.join(folder, "ratings.parquet"))
    spark.createDataFrame([(5, 7, 3.0, 1.0)], schemas.NEW_RATINGS) \
        .write.parquet(os.path.join(folder, "new_ratings.parquet"))
    signups = [(1, "bob", None), (2, "zed", None), (3, "Zed", None), (3, "Zed", None), (4, "bob", None),
               (5, "", None), (6, None, None), (7, "zed ", None)]
    spark.createDataFrame(signups, schemas.SIGNUPS).write.parquet(os.path.join(folder, "signups.parquet"))
    got = {r.seq: (r.status, r.user_id) for r in updates.register_users(Tables(spark, folder)).collect()}
    assert got == {1: ("added", 100002), 2: ("name_taken", None), 3: ("added", 100003),
                   4: ("name_taken", None), 5: ("invalid_name", None), 6: ("invalid_name", None),
                   7: ("added", 100004)}
