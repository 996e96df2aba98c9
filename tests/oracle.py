"""Compare a Spark result with the same result stated in DuckDB SQL."""

import math

import duckdb
import pandas as pd

TABLES = ("ratings", "movies", "links", "extra_links", "title_catalog", "registry", "new_ratings",
          "rating_requests", "signups", "api_requests", "user_factors", "movie_factors")


def duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def rows_of(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(df, con, sql: str):
    got = rows_of([tuple(r) for r in df.collect()])
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
