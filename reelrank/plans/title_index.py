"""A lasting n-gram index of the title catalog, so that a search reads only what its terms need.

The shared state holds the postings (n-gram, title id) in parts by n-gram, how many titles
have each n-gram, and which titles are in the index.  ``index_titles`` takes in titles that
are new or have changed.  Each such update has parts of its own, so earlier ones stay as they
are.  A search reads the parts of the rarest n-gram of each term, then compares the
candidates with the catalog as it is now.  So the postings of changed or deleted titles
do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators import search
from reelrank.session import cut_lineage
from reelrank.sources.state import BUCKET, SharedState
from reelrank.sources.tables import Tables

POSTINGS, COUNTS, INDEXED = "title_postings", "title_grams", "indexed_titles"
_POSTING_ROWS, _COUNT_ROWS = "gram string, tmdb_id long", "gram string, df long"
_INDEXED_ROWS = "tmdb_id long, title long"
PARTS = 64


def _part() -> Column:
    return F.pmod(F.xxhash64("gram"), F.lit(PARTS))


def index_titles(t: Tables, root: str) -> None:
    """Add the titles of the catalog that the index does not hold as they are now."""
    state = SharedState(t.spark, root)
    titles = t.title_catalog.where(F.length("original_title") > 0).withColumn("title", F.xxhash64("original_title"))
    new = cut_lineage(titles.join(state.read(INDEXED, _INDEXED_ROWS), ["tmdb_id", "title"], "left_anti"))
    if new.isEmpty():
        return
    update, grams = state.changes(POSTINGS), search.title_index(new)
    counts = state.read(COUNTS, _COUNT_ROWS).unionByName(search.gram_counts(grams))
    state.publish({
        POSTINGS: grams.withColumn(BUCKET, _part() + update * PARTS),
        COUNTS: counts.groupBy("gram").agg(F.sum("df").alias("df")),
        INDEXED: new.select("tmdb_id", "title", F.lit(update).alias(BUCKET)),
    }, "titles indexed")


def postings(t: Tables, root: str, grams: DataFrame) -> DataFrame:
    """The parts of the postings that hold the given n-grams."""
    state = SharedState(t.spark, root)
    parts = [r[0] for r in grams.select(_part()).distinct().collect()]
    updates = range(state.changes(POSTINGS))
    return state.read(POSTINGS, _POSTING_ROWS, buckets=[u * PARTS + p for u in updates for p in parts])


def search_titles(t: Tables, root: str, limit: int = search.DEFAULT_LIMIT) -> DataFrame:
    """Answer every title search of the request log from the index, brought up to date first."""
    index_titles(t, root)
    terms = search.search_terms(t.api_requests)
    rarest = cut_lineage(search.rarest_grams(terms, SharedState(t.spark, root).read(COUNTS, _COUNT_ROWS)))
    return search.best_matches(terms, rarest, postings(t, root, rarest), t.title_catalog, limit)
