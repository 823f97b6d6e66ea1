"""The staged evaluation chain: profiles -> neighbors -> predictions -> scores.

Each stage writes its output as a text folder and the next stage reads it back, so a
run can be inspected, resumed or fed from elsewhere at any stage boundary, and a lost
executor only costs the current stage (the written folder cuts the lineage). Output
folders are never overwritten: a stage refuses a folder that already exists.

Folder layout under ``out_dir``::

    profiles/         user,targets,history
    neighbors/        user,neighbor,similarity,movie:rating,...
    predictions/      user:movie,prediction
    error_summaries/  n,sum_error       (one line per partial)
    hit_summaries/    correct,wrong     (one line per partial)
    error_metric/     mean relative error
    hit_metric/       correct<TAB>wrong
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinrate.functions.blocks import BLOCK_COUNT, BLOCK_WIDTH
from kinrate.functions.scoring import mean_or_nan
from kinrate.operators import evaluate as ev
from kinrate.operators.predict import predict_ratings
from kinrate.operators.profiles import (
    build_profiles,
    held_out_ratings,
    latest_requests,
    profile_ratings,
    split_holdout,
    target_actuals,
)
from kinrate.operators.similarity import blocked_user_similarity, user_similarity
from kinrate.sources import text

# Number of mergeable partial summaries a run writes (one per hash bucket of the key).
SUMMARY_PARTS = 5


def neighbors_for(split: DataFrame, ratings: DataFrame, strategy: str = "exhaustive",
                  width: int = BLOCK_WIDTH, blocks: int = BLOCK_COUNT,
                  include_targets: bool = True) -> DataFrame:
    """Neighbor table of one search strategy: 'exhaustive', 'blocked', 'loose' or 'history_only'."""
    if strategy == "exhaustive":
        return user_similarity(split, ratings)
    if strategy == "blocked":
        return blocked_user_similarity(split, ratings, width, blocks)
    if strategy == "loose":
        return user_similarity(split, ratings, require_history=False)
    if strategy == "history_only":
        return user_similarity(split, ratings, include_targets=False)
    raise ValueError(f"unknown strategy {strategy!r}")


def run_profiles(spark: SparkSession, ratings: DataFrame, requests: DataFrame, out_dir: str,
                 order_by: str = "line_no") -> DataFrame:
    """Stage 1: write profiles and return them as read back from text.

    ``order_by`` names the requests' line-order column (``position`` for request text).
    """
    path = os.path.join(out_dir, "profiles")
    text.write_profiles(build_profiles(ratings, requests, order_by), path)
    return text.read_profiles(spark, path)


def run_neighbors(spark: SparkSession, profiles: DataFrame, ratings: DataFrame, out_dir: str,
                  **search) -> DataFrame:
    """Stage 2: write the neighbor table and return it as read back from text."""
    path = os.path.join(out_dir, "neighbors")
    text.write_neighbors(neighbors_for(profile_ratings(profiles), ratings, **search), path)
    return text.read_neighbors(spark, path)


def run_predictions(spark: SparkSession, neighbors: DataFrame, out_dir: str) -> DataFrame:
    """Stage 3: write predictions and return them as read back from text."""
    path = os.path.join(out_dir, "predictions")
    text.write_predictions(predict_ratings(neighbors), path)
    return text.read_predictions(spark, path)


def run_scores(spark: SparkSession, predictions: DataFrame, actuals: DataFrame, out_dir: str,
               parts: int = SUMMARY_PARTS) -> DataFrame:
    """Stage 4: write partial summaries and both metric lines; return the metrics row.

    Predictions and actuals are aligned with a full outer join (a missing side is 0),
    scored, summarised into ``parts`` mergeable partials, and the partials merged.
    """
    scored = ev.score(ev.align_predictions(ev.best_predictions(predictions), actuals))
    part = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(parts)).alias("part")
    # Both kinds of partial come from one aggregate; the few partial rows are kept in
    # memory so that writing the two folders does not score the keys twice.
    partials = ev.metrics_partials(scored.select("*", part), ["part"]).cache()
    err_path = os.path.join(out_dir, "error_summaries")
    hit_path = os.path.join(out_dir, "hit_summaries")
    text.write_summaries(partials, err_path, ["n", "sum_error"])
    text.write_summaries(partials, hit_path, ["correct", "wrong"])
    partials.unpersist()
    # Merge both kinds of partials as written, in one global aggregate (one row, no join).
    written = text.read_error_summaries(spark, err_path).unionByName(
        text.read_hit_summaries(spark, hit_path), allowMissingColumns=True)
    merged = (written
              .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                   F.coalesce(F.sum("sum_error"), F.lit(0.0)).alias("sum_error"),
                   F.coalesce(F.sum("correct"), F.lit(0)).alias("correct"),
                   F.coalesce(F.sum("wrong"), F.lit(0)).alias("wrong"))
              .select("n", mean_or_nan("sum_error", "n").alias("mean_relative_error"), "correct", "wrong")
              .cache())
    text.write_error_metric(merged, os.path.join(out_dir, "error_metric"))
    text.write_hit_metric(merged, os.path.join(out_dir, "hit_metric"))
    return merged


def predict_chain(spark: SparkSession, ratings: DataFrame, requests: DataFrame, out_dir: str,
                  order_by: str = "line_no", **search) -> tuple[DataFrame, DataFrame]:
    """Stages 1-3. Returns (profiles, predictions), both read back from their folders."""
    profiles = run_profiles(spark, ratings, requests, out_dir, order_by)
    neighbors = run_neighbors(spark, profiles, ratings, out_dir, **search)
    return profiles, run_predictions(spark, neighbors, out_dir)


def evaluation_chain(spark: SparkSession, ratings: DataFrame, requests: DataFrame, out_dir: str,
                     order_by: str = "line_no", **search) -> DataFrame:
    """All four stages; returns (n, mean_relative_error, correct, wrong)."""
    profiles, predictions = predict_chain(spark, ratings, requests, out_dir, order_by, **search)
    return run_scores(spark, predictions, held_out_ratings(profiles), out_dir)


def evaluate_recommender(ratings: DataFrame, requests: DataFrame, strategy: str = "exhaustive",
                         order_by: str = "line_no", **search) -> DataFrame:
    """The whole chain as one lazy plan (no text stages): (n, mean_relative_error, correct, wrong).

    Every target key is scored; a key without votes is predicted as 0.
    """
    split = split_holdout(ratings, latest_requests(requests, order_by))
    predictions = predict_ratings(neighbors_for(split, ratings, strategy, **search))
    return ev.metrics(ev.score(ev.align_predictions(predictions, target_actuals(split), missing="targets")))


def user_similarity_from_profiles(profiles: DataFrame, ratings: DataFrame, strategy: str = "exhaustive",
                                  **search) -> DataFrame:
    """Neighbor search that starts from a profile table (as written by the first stage)."""
    return neighbors_for(profile_ratings(profiles), ratings, strategy, **search)
