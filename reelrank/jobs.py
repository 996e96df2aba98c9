"""Runnable jobs: each takes a SparkSession and the folder of input tables.

These are the batch entry points a scheduler or ``spark-submit`` wrapper
calls.  Each returns the job's result as a DataFrame.  Jobs that change ratings,
users or models find the state of their last run (see ``session.state_folder``);
jobs that only write results use a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import als, charts, lookups, ranking, scoring, search, tuning, updates
from reelrank.plans import engine, serving, title_index, writes
from reelrank.session import apply_recommended_conf, require_checkpoint_dir, state_folder, work_folder
from reelrank.sources import landing
from reelrank.sources import tables as readers
from reelrank.sources.tables import Tables
from reelrank.streaming import jobs as streaming


def _tables(spark: SparkSession, folder: str) -> Tables:
    apply_recommended_conf(spark)
    return Tables(spark, folder)


# --------------------------------------------------------------------------- readers

def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_ratings(_tables(spark, folder))


def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_movies(_tables(spark, folder))


def read_links(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_links(_tables(spark, folder))


def read_new_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_new_ratings(_tables(spark, folder))


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_users(_tables(spark, folder))


# --------------------------------------------------------------------------- lookups

def all_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.all_ratings(_tables(spark, folder))


def all_links(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.all_links(_tables(spark, folder))


def rated_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.rated_by_user(_tables(spark, folder))


def rating_of_pair(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.rating_of_pair(_tables(spark, folder))


def distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.distinct_raters(_tables(spark, folder))


def distinct_raters_approx(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.distinct_raters_approx(_tables(spark, folder))


def user_has_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.user_has_ratings(_tables(spark, folder))


def next_user_id(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.next_user_id(_tables(spark, folder))


def movie_titles(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.movie_titles(_tables(spark, folder))


def attach_titles(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.attach_titles(_tables(spark, folder))


def movie_exists(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.movie_exists(_tables(spark, folder))


def resolve_movie(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.resolve_movie(_tables(spark, folder))


def resolve_user(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.resolve_user(_tables(spark, folder))


def name_available(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.name_available(_tables(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.row_counts(_tables(spark, folder))


# --------------------------------------------------------------------------- scoring

def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score_pairs(_tables(spark, folder))


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.top_k(_tables(spark, folder))


def recommend(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.recommend(_tables(spark, folder))


def recommend_all_users(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.recommend_all_users(_tables(spark, folder))


def recommend_all_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.recommend_all_users_approx(_tables(spark, folder))


def recommend_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest other movies of every catalog movie, for a "more like this" list."""
    return scoring.recommend_similar_movies(_tables(spark, folder))


def genre_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most-rated movies of every genre, as a start page for new users."""
    return charts.genre_charts(_tables(spark, folder))


def unrated_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.unrated_candidates(_tables(spark, folder))


# --------------------------------------------------------------------------- serving

def recommend_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return serving.recommend_by_name(_tables(spark, folder))


def results_json(spark: SparkSession, folder: str) -> DataFrame:
    return serving.results_json(_tables(spark, folder))


def predict_rating(spark: SparkSession, folder: str) -> DataFrame:
    return serving.predict_rating(_tables(spark, folder))


def predict_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return serving.predict_by_name(_tables(spark, folder))


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    return serving.user_history(_tables(spark, folder))


def answer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged read request and publish the answers as one table."""
    return serving.publish_answers(_tables(spark, folder), work_folder(spark, "answers"))


def replay_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run all logged traffic on one state: sign-ups, then rating submissions, then read requests."""
    return serving.replay_requests(_tables(spark, folder), state_folder(spark, folder, "replay"))


def search_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Search from the lasting index of titles, which a first run builds."""
    return title_index.search_titles(_tables(spark, folder), state_folder(spark, folder, "titles"))


def search_labels(spark: SparkSession, folder: str) -> DataFrame:
    return search.labelled(search_titles(spark, folder))


# --------------------------------------------------------------------------- writes

def typed_fields(spark: SparkSession, folder: str) -> DataFrame:
    return updates.typed_fields(_tables(spark, folder))


def valid_rating(spark: SparkSession, folder: str) -> DataFrame:
    return updates.valid_rating(_tables(spark, folder))


def upsert_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return updates.upsert_ratings(_tables(spark, folder))


def status_message(spark: SparkSession, folder: str) -> DataFrame:
    return updates.status_message(_tables(spark, folder))


def rating_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.rating_timestamp(_tables(spark, folder))


def submit_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole submission log once and publish the new submitted-ratings table."""
    return writes.submit_ratings(_tables(spark, folder), state_folder(spark, folder, "ratings"))


def register_users(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole sign-up log once and publish the grown registry."""
    return writes.register_users(_tables(spark, folder), state_folder(spark, folder, "sign-ups"))


def link_missing_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Find external ids for catalog movies without one and add them to the links."""
    return writes.link_missing_movies(_tables(spark, folder), state_folder(spark, folder, "links"))


def overwrite_csv(spark: SparkSession, folder: str) -> DataFrame:
    return writes.overwrite_csv(_tables(spark, folder), work_folder(spark, "ratings-csv"))


# --------------------------------------------------------------------------- model

def split_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return tuning.split_ratings(_tables(spark, folder))


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    return tuning.actual_vs_predicted(_tables(spark, folder))


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    return tuning.rmse(_tables(spark, folder))


def tuning_results_root(spark: SparkSession) -> str:
    """Shared folder of stored grid-search results (reused for the same ratings and grid)."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/reelrank/tuning"


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    return tuning.grid_search(_tables(spark, folder), results_root=tuning_results_root(spark))


def best_params(spark: SparkSession, folder: str) -> DataFrame:
    results = tuning.grid_search(_tables(spark, folder), results_root=tuning_results_root(spark))
    return tuning.best_params(results)


def validate_model(spark: SparkSession, folder: str) -> DataFrame:
    return tuning.validate_model(_tables(spark, folder))


def validate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.validate_ranking(_tables(spark, folder))


def train_als(spark: SparkSession, folder: str) -> DataFrame:
    return als.train_als(_tables(spark, folder))


def solve_user_factors(spark: SparkSession, folder: str) -> DataFrame:
    return als.solve_user_factors(_tables(spark, folder))


def warm_start_als(spark: SparkSession, folder: str) -> DataFrame:
    return als.warm_start_als(_tables(spark, folder))


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    return engine.save_model(_tables(spark, folder), work_folder(spark, "model"))


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    """The given factor tables are the current saved version; read it back."""
    t = _tables(spark, folder)
    root = work_folder(spark, "model")
    engine.seed_model(t, root)
    return engine.load_model(t, root)


def load_or_train(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    root = work_folder(spark, "model")
    engine.seed_model(t, root)
    return engine.load_or_train(t, root, force_train=False, tune=False)


def land_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return landing.land_dataset(_tables(spark, folder), state_folder(spark, folder, "landed"))


def seed_tables(spark: SparkSession, folder: str) -> DataFrame:
    return landing.seed_tables(spark, folder)


def fold_in_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the submission log, then recommend to its users from vectors that reflect it."""
    t, root = _tables(spark, folder), state_folder(spark, folder, "fold-in")
    engine.seed_model(t, root)
    writes.submit_ratings(t, root)
    return engine.fold_in(t, root)


def start_engine(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    root = state_folder(spark, folder, "start-engine")
    engine.seed_model(t, root)
    return engine.start_engine(t, root)


def refresh_model(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    root = state_folder(spark, folder, "refresh-model")
    engine.seed_model(t, root)
    return engine.refresh_model(t, root)


def refresh_if_better(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain beside the given model and switch only if later ratings are predicted better."""
    t, root = _tables(spark, folder), work_folder(spark, "refresh-if-better")
    engine.seed_model(t, root)
    return engine.refresh_if_better(t, root)


def scheduled_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled refresh (the next would start 600 s after this one finishes)."""
    t = _tables(spark, folder)
    root = state_folder(spark, folder, "scheduled-refresh")
    engine.seed_model(t, root)
    return engine.scheduled_refresh(t, root, runs=1)


def tune_then_train(spark: SparkSession, folder: str) -> DataFrame:
    return engine.tune_then_train(_tables(spark, folder), work_folder(spark, "engine"),
                                  results_root=tuning_results_root(spark))


def train_and_recommend(spark: SparkSession, folder: str) -> DataFrame:
    return engine.train_and_recommend(_tables(spark, folder), work_folder(spark, "engine"))


# --------------------------------------------------------------------------- streaming

def stream_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return streaming.stream_ratings(_tables(spark, folder), state_folder(spark, folder, "rating-stream"))


def stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the submission stream and retrain after every change of the submitted ratings."""
    t, root = _tables(spark, folder), state_folder(spark, folder, "stream-refresh")
    engine.seed_model(t, root)
    return streaming.stream_refresh(t, root)


def monitor_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Daily accuracy of the given model over the submission stream."""
    t, root = _tables(spark, folder), state_folder(spark, folder, "accuracy")
    engine.seed_model(t, root)
    return streaming.monitor_accuracy(t, root)


def stream_signups(spark: SparkSession, folder: str) -> DataFrame:
    return streaming.stream_signups(_tables(spark, folder), state_folder(spark, folder, "signup-stream"))


def stream_answers(spark: SparkSession, folder: str) -> DataFrame:
    return streaming.stream_answers(_tables(spark, folder), work_folder(spark, "answer-stream"))
