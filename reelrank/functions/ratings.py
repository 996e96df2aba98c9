"""Column expressions for rating values, rating text and rating timestamps.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a leading
# point), optional exponent.  'NaN', 'Infinity', words and decimal commas fail.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Leading and trailing white space, as removed before parsing rating text.
EDGE_SPACE = r"^\s+|\s+$"

MIN_RATING = 0.0
MAX_RATING = 5.0

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_rating_text(text: Column) -> Column:
    """Number written by ``text`` (trimmed), or NULL when it is not a plain decimal."""
    trimmed = F.regexp_replace(text, EDGE_SPACE, "")
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))


def in_rating_range(value: Column) -> Column:
    """True for a non-null, non-NaN value in [0, 5]; never NULL."""
    return F.coalesce(value.between(MIN_RATING, MAX_RATING) & ~F.isnan(value), F.lit(False))


def is_valid_rating_text(text: Column) -> Column:
    """Rating text that parses as a plain decimal between 0 and 5, both included."""
    return in_rating_range(parse_rating_text(text))


def epoch_micros(epoch_seconds: Column) -> Column:
    """Whole microseconds of an epoch in seconds, rounded half away from zero."""
    return F.round(epoch_seconds.cast("double") * F.lit(1_000_000.0)).cast("bigint")


def micros_to_timestamp(micros: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ ``micros`` after 1970-01-01, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def epoch_seconds_to_timestamp(epoch_seconds: Column) -> Column:
    """Epoch seconds (integral or fractional) as TIMESTAMP_NTZ at microsecond precision."""
    return micros_to_timestamp(epoch_micros(epoch_seconds))


def timestamp_to_micros(ts: Column) -> Column:
    """Inverse of ``micros_to_timestamp`` for TIMESTAMP_NTZ values."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts)
