"""Model life cycle: start-up, load-or-train, tuning, retraining and refresh.

Every job keeps its state under one root folder (landed tables, model
versions, submitted-ratings versions).  Training always reads the latest
published submitted ratings, writes the model as a new version together with
its parameters, and switches readers only once that version is committed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.ratings import in_rating_range
from reelrank.operators import als, scoring, tuning, updates
from reelrank.plans import writes
from reelrank.session import cut_lineage
from reelrank.sources import landing
from reelrank.sources.models import CANDIDATE, ModelStore
from reelrank.sources.state import SharedState
from reelrank.sources.tables import Tables

DEFAULT_PARAMS = {"rank": als.DEFAULT_RANK, "max_iter": als.DEFAULT_MAX_ITER,
                  "reg_param": als.DEFAULT_REG_PARAM}

# Seconds between the end of one refresh and the start of the next.
REFRESH_DELAY_SECONDS = 600

START_RESULT = T.StructType([
    T.StructField("resource", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def training_rows(t: Tables, root: str | None = None, at: int | None = None) -> DataFrame:
    """Usable base ratings plus the submitted ratings, as they stand or stood at a snapshot."""
    base = t.ratings.select("user_id", "movie_id", "rating")
    submitted = t.new_ratings if root is None else writes.submitted_ratings(t, root, at)
    rows = base.unionByName(submitted.select("user_id", "movie_id", "rating"))
    return rows.where(in_rating_range(F.col("rating")))


def train_and_save(t: Tables, root: str, params: dict | None = None) -> ModelStore:
    params = params or DEFAULT_PARAMS
    latest = SharedState(t.spark, root).snapshot(writes.RATINGS)
    model = als.fit_als(training_rows(t, root, latest), params["rank"], params["max_iter"], params["reg_param"])
    store = ModelStore(t.spark, root)
    store.save(model.userFactors, model.itemFactors, params["rank"], params["max_iter"], params["reg_param"], latest)
    return store


def seed_model(t: Tables, root: str) -> ModelStore:
    """A model store whose current version is the given factor tables."""
    store = ModelStore(t.spark, root)
    if not store.exists():
        store.save(t.user_factors, t.movie_factors, **DEFAULT_PARAMS)
    return store


def load_model(t: Tables, root: str) -> DataFrame:
    """Factor rows of the latest complete model version."""
    return ModelStore(t.spark, root).load().rows()


def save_model(t: Tables, root: str, user_factors: DataFrame | None = None,
               movie_factors: DataFrame | None = None, params: dict | None = None) -> DataFrame:
    """Save factor tables as a new model version and return the version read back."""
    store = ModelStore(t.spark, root)
    params = params or DEFAULT_PARAMS
    uf = user_factors if user_factors is not None else t.user_factors
    mf = movie_factors if movie_factors is not None else t.movie_factors
    version = store.save(uf, mf, params["rank"], params["max_iter"], params["reg_param"])
    return store.load(version).rows()


def load_or_train(t: Tables, root: str, force_train: bool = False, tune: bool = False) -> DataFrame:
    """Load the saved model unless training is forced or none exists; then train (and tune) and save."""
    store = ModelStore(t.spark, root)
    if store.exists() and not force_train:
        action = "loaded"
    else:
        params = best_params_row(t) if tune else None
        store = train_and_save(t, root, params)
        action = "trained"
    return store.load().rows().select(F.lit(action).alias("action"), "kind", "id", "features")


def start_engine(t: Tables, root: str) -> DataFrame:
    """Land base data, create missing mutable tables, then load (or train once) the model."""
    spark = t.spark
    landed = landing.land_dataset(t, root).collect()
    seeded = landing.seed_tables(spark, t.folder).collect()
    store = ModelStore(spark, root)
    if store.exists():
        action = "loaded"
    else:
        store = train_and_save(t, root)
        action = "trained"
    model = store.load()
    n_model = model.user_factors.count() + model.movie_factors.count()
    rows = [(r.table_name, r.action, r.rows_written) for r in landed]
    rows += [(r.table_name, r.action, r.row_count) for r in seeded]
    rows.append(("model", action, n_model))
    return spark.createDataFrame(rows, START_RESULT)


def refresh_model(t: Tables, root: str) -> DataFrame:
    """Retrain from scratch on all current ratings with the stored parameters; save and switch."""
    store = ModelStore(t.spark, root)
    params = store.stored_params() or DEFAULT_PARAMS
    params = {k: params[k] for k in ("rank", "max_iter", "reg_param")}
    store = train_and_save(t, root, params)
    return store.load().rows()


def refresh_if_better(t: Tables, root: str) -> DataFrame:
    """Train on the given tables; switch to the new model only if it predicts later submissions better.

    Both models are judged on the accepted submissions for which both have vectors.  The new
    model is saved in any case; until the switch, readers stay with the current one.  Returns
    ``action, scored, rmse_current, rmse_new``.
    """
    store = ModelStore(t.spark, root)
    current = store.load()
    model = als.fit_als(als.usable_ratings(t))
    version = store.save(model.userFactors, model.itemFactors, **DEFAULT_PARAMS, note=CANDIDATE,
                         ratings_snapshot=current.ratings_snapshot)
    new = store.load(version)
    later = updates.accepted_submissions(t, t.rating_requests)
    both = scoring.with_squared_error(scoring.with_squared_error(later, current, "current"), new, "new").where(
        "current IS NOT NULL AND new IS NOT NULL")
    scored, *errors = both.agg(F.count(F.lit(1)), F.sqrt(F.avg("current")), F.sqrt(F.avg("new"))).first()
    better = scored > 0 and errors[1] < errors[0]
    if better:
        store.switch_to(version)
    return t.spark.createDataFrame([("switched" if better else "kept", scored, *errors)],
                                   "action string, scored long, rmse_current double, rmse_new double")


def refresh_if_due(t: Tables, root: str, every: int = 1) -> bool:
    """Retrain once the submitted ratings have changed ``every`` times since the current model was trained.

    What a model was trained on is saved with it, so a stop between a change and the refresh
    neither loses the change nor counts it twice.
    """
    store = ModelStore(t.spark, root)
    seen = store.load().ratings_snapshot if store.exists() else 0
    due = SharedState(t.spark, root).changes(writes.RATINGS, after=seen) >= every
    if due:
        refresh_model(t, root)
    return due


def fold_in(t: Tables, root: str, k: int = 10) -> DataFrame:
    """Recommendations for everyone who has submitted ratings since the last refresh, without retraining.

    Only these users' vectors are solved anew, against the movie vectors of the current model.
    They are saved with it as a new version; movie vectors and all other users' stay as they are.
    The next refresh is due as before.  Returns ``user_id, rank, movie_id, title, prediction``.
    """
    store = ModelStore(t.spark, root)
    model = store.load()
    users = cut_lineage(writes.users_with_new_ratings(t, root, model.ratings_snapshot))
    now = t.with_tables(new_ratings=writes.submitted_ratings(t, root))
    theirs = als.usable_ratings(now).join(users, "user_id", "left_semi")
    solved = cut_lineage(als.solve_side(theirs, "user_id", "movie_id", model.movie_factors, model.params["reg_param"]))
    others = model.user_factors.join(solved.select("id"), "id", "left_anti")
    store.save(others.unionByName(solved), model.movie_factors, **model.params, ratings_snapshot=model.ratings_snapshot)
    return scoring.recommend_users(now, users.withColumn("k", F.lit(k)), solved, model.movie_factors)


def scheduled_refresh(t: Tables, root: str, runs: int = 1,
                      delay_seconds: float = REFRESH_DELAY_SECONDS, sleep=time.sleep) -> DataFrame:
    """Run ``refresh_model`` ``runs`` times, waiting ``delay_seconds`` after each run finishes.

    Returns one row per run with the model version it published and its size.
    """
    log = []
    for run in range(runs):
        if run:
            sleep(delay_seconds)
        started = time.time()
        refresh_model(t, root)
        model = ModelStore(t.spark, root).load()
        log.append((run, model.version, model.user_factors.count(), model.movie_factors.count(),
                    float(time.time() - started)))
    return t.spark.createDataFrame(
        log, "run int, model_version int, user_vectors bigint, movie_vectors bigint, seconds double")


def best_params_row(t: Tables, grid=None, results_root: str | None = None) -> dict:
    """Tune on the usable base ratings and return the chosen rank, iterations and lambda."""
    results = tuning.grid_search(t, grid, results_root=results_root)
    best = tuning.best_params(results).first()
    if best is None:
        return dict(DEFAULT_PARAMS)
    return {"rank": best["rank"], "max_iter": best["max_iter"], "reg_param": best["reg_param"]}


def tune_then_train(t: Tables, root: str, grid=None, results_root: str | None = None) -> DataFrame:
    """Tune on base ratings, train on all ratings with the chosen parameters, store them with the model."""
    params = best_params_row(t, grid, results_root)
    store = train_and_save(t, root, params)
    return store.load().rows().select(
        "kind", "id", "features", F.lit(params["rank"]).cast("int").alias("rank"),
        F.lit(params["max_iter"]).cast("int").alias("max_iter"),
        F.lit(params["reg_param"]).cast("double").alias("reg_param"))


def train_and_recommend(t: Tables, root: str, k: int = 10) -> DataFrame:
    """Retrain on all ratings, save the model, and recommend from the new vectors."""
    store = train_and_save(t, root)
    model = store.load()
    return scoring.recommend_for_raters(t, k, model.user_factors, model.movie_factors)
