"""Display strings: submission outcome messages and search-hit labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One sentence per submission outcome.  Accepted outcomes name the movie.
OUTCOME_MESSAGES = {
    "invalid_rating": "The rating must be a number from 0 to 5.",
    "unknown_user": "No registered user has that name.",
    "unknown_tmdb_id": "No movie is linked to that TMDB id.",
    "unknown_movie": "The linked movie is not in the catalog.",
}


def outcome_message(status: Column, title: Column) -> Column:
    """Human-readable sentence for a rating submission's status."""
    expr = F.when(status == "added", F.concat(F.lit("Your rating of "), title, F.lit(" has been added.")))
    expr = expr.when(status == "updated", F.concat(F.lit("Your rating of "), title, F.lit(" has been updated.")))
    for name, sentence in OUTCOME_MESSAGES.items():
        expr = expr.when(status == name, F.lit(sentence))
    return expr.otherwise(F.lit("The submission could not be processed."))


def title_label(original_title: Column) -> Column:
    return F.concat(F.lit("Title: "), original_title)


def id_label(tmdb_id: Column) -> Column:
    return F.concat(F.lit("TMDB id: "), tmdb_id.cast("string"))


def date_label(release_date: Column) -> Column:
    return F.concat(F.lit("Release date: "), F.date_format(release_date, "yyyy-MM-dd"))
