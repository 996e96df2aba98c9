"""Links for movies without one, daily accuracy, cautious refreshes and the lasting title index."""

import datetime
import tempfile

import pytest

from reelrank.operators import missing_links, search
from reelrank.plans import title_index, writes
from reelrank.sources.state import SharedState
from reelrank.sources.tables import Tables
from tests.oracle import assert_same, duck, rows_of


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_missing_links_match_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same(missing_links.find_missing_links(Tables(spark, folder)), duck(folder), missing_links.MISSING_LINKS_SQL)


def test_names_match_without_article_case_and_unicode_form(spark, small_dir):
    # Made-up titles.
    t, day = Tables(spark, small_dir), datetime.date
    movies = spark.createDataFrame([(1, "Piano,  The (1993) ", "x"), (2, "Amélie (2001)", "x"), (3, "Twin (1990)", "x"),
                                    (4, "A Twin (1990)", "x"), (5, "No Year", "x"), (6, "Has Link (2000)", "x"),
                                    (7, "Two (1999)", "x")], t.movies.schema)
    titles = spark.createDataFrame([(10, "the piano", day(1993, 5, 1)), (11, "Amélie", day(2001, 1, 1)),
                                    (12, "Twin", day(1990, 1, 1)), (13, "No Year", None), (14, "Has Link", day(2000, 1, 1)),
                                    (15, "Two", day(1999, 1, 1)), (16, "TWO", day(1999, 2, 1))], t.title_catalog.schema)
    links = spark.createDataFrame([(6, "0000001", 99)], t.links.schema)
    given = t.with_tables(movies=movies, title_catalog=titles, links=links, extra_links=links.limit(0))
    root = tempfile.mkdtemp(prefix="links-")
    want = {1: ("linked", 10), 2: ("linked", 11), 3: ("ambiguous", None), 4: ("ambiguous", None),
            5: ("not_found", None), 7: ("ambiguous", None)}
    for _ in range(2):
        assert {r.movie_id: (r.status, r.tmdb_id) for r in writes.link_missing_movies(given, root).collect()} == want
        assert sorted((r.movie_id, r.tmdb_id) for r in writes.added_links(given, root).collect()) == [(1, 10), (2, 11)]


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_lasting_title_index_gives_the_same_hits(spark, request, name):
    t, root = Tables(spark, request.getfixturevalue(name)), tempfile.mkdtemp(prefix="titles-")
    some = t.with_tables(title_catalog=t.title_catalog.where("tmdb_id % 3 <> 0"))
    for given in (some, t, t, some):
        assert rows_of(title_index.search_titles(given, root).collect()) == rows_of(search.search_titles(given).collect())
    assert SharedState(spark, root).changes(title_index.POSTINGS) == 2
    one = spark.createDataFrame([("the",)], "gram string")
    assert len(title_index.postings(t, root, one).inputFiles()) <= 2
