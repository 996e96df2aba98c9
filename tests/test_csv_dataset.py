"""Loading downloads of CSV files."""

import os
import tempfile

from reelrank.sources.csv_dataset import import_dataset
from reelrank.sources.tables import Tables
from tests.oracle import rows_of

# Made-up files: quotes, commas, line breaks, outer spaces, empty and missing fields, no final line end.
RATINGS = "userId,movieId,rating,timestamp\n1,10,4.5,1512000000\n1,10,4.5,1512000000\n2,11,,\n3,12,NaN,9999999999999\n4,x,abc,1.5"
MOVIES = ('movieId,title,genres\n10,"Quiet Harbor, The (1995)",Drama|Romance\n11,"Say ""Hi"",\nSam\r\n (2001)",Comedy\n'
          '12,  Été à Nîmes ,\n13,"",""\n14,"""",(no genres listed)\n15,a\\,b\n')
LINKS = "movieId,imdbId,tmdbId\n10,0012345,862\n11,0000001,\n"


def download(**files):
    folder = tempfile.mkdtemp(prefix="download-")
    for name, text in {"ratings.csv": RATINGS, "movies.csv": MOVIES, "links.csv": LINKS, **files}.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def imported(spark, folder):
    out = tempfile.mkdtemp(prefix="imported-")
    import_dataset(spark, folder, out)
    return Tables(spark, out)


def test_every_field_comes_back(spark):
    t = imported(spark, download(**{"newLinks/with.csv": LINKS, "newLinks/without.csv": "12,007,7\n13,008,\n"}))
    assert rows_of(t.ratings.collect()) == rows_of([
        (1, 10, 4.5, 1512000000), (1, 10, 4.5, 1512000000), (2, 11, None, None), (3, 12, float("nan"), 9999999999999),
        (4, None, None, None)])
    assert {r.movie_id: (r.title, r.genres) for r in t.movies.collect()} == {
        10: ("Quiet Harbor, The (1995)", "Drama|Romance"), 11: ('Say "Hi",\nSam\r\n (2001)', "Comedy"),
        12: ("  Été à Nîmes ", ""), 13: ("", ""), 14: ('"', "(no genres listed)"), 15: ("a\\", "b")}
    assert rows_of(t.links.collect()) == rows_of([(10, "0012345", 862), (11, "0000001", None)])
    assert rows_of(t.extra_links.collect()) == rows_of(
        [(10, "0012345", 862), (11, "0000001", None), (12, "007", 7), (13, "008", None)])


def test_files_without_a_header_lose_no_line(spark):
    files = {name: text.split("\n", 1)[1] for name, text in
             (("ratings.csv", RATINGS), ("movies.csv", MOVIES), ("links.csv", LINKS))}
    with_header, without = imported(spark, download()), imported(spark, download(**files))
    for name in ("ratings", "movies", "links", "extra_links"):
        assert rows_of(without.read(name).collect()) == rows_of(with_header.read(name).collect())
    assert without.extra_links.count() == 0
