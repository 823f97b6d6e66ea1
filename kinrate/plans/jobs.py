"""One function per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the dataset's Parquet tables (``movie_ratings``,
``rating_requests``, ``rating_lines``, ``prediction_lines``, ``neighbor_lines``,
``eval_partials``, ``movie_titles``). Most jobs return a lazy plan; the staged jobs
(those that hand text folders between stages, load raw lines into tables, or commit
batches) first write under a fresh folder of the session's checkpoint root and return
their result as read back from what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinrate.functions.blocks import BLOCK_COUNT, BLOCK_WIDTH, shifted_block, user_block
from kinrate.functions.scoring import TENTH_GUARD, is_hit, mean_or_nan
from kinrate.operators import approx, factorization, graph, recommend, what_if
from kinrate.operators import evaluate as ev
from kinrate.operators import profiles as pf
from kinrate.operators import stats
from kinrate.operators.predict import predict_ratings as predict_from_neighbors
from kinrate.operators.predict import vote_statistics, weighted_votes
from kinrate.operators.similarity import blocked_sweep, candidate_pairs
from kinrate.operators.similarity import (
    user_similarity as exhaustive_search,
)
from kinrate.plans import chain, resumable
from kinrate.plans import inputs as I
from kinrate.session import materialize, new_run_dir, stored
from kinrate.sources import lines as L
from kinrate.sources import text
from kinrate.sources.tables import read_table
from kinrate.streaming.store import UpsertTable

# Widths compared by the block-width sweep: a quarter, half, one and two times the default.
SWEEP_WIDTHS = (66236, 132472, 264943, 529886)
# Tolerances (in stars) of the tolerance sweep.
SWEEP_TOLERANCES = (0.0, 0.5, 1.0, 2.0)


# ------------------------------------------------------------------ holdout and search

def build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested users' ratings split into held-out targets and history.

    Writes one text line per profile (``user,targets,history``) into a fresh folder --
    never over an existing one -- and returns the profiles as read back from it.
    """
    out = new_run_dir(spark, "build_profiles")
    return chain.run_profiles(spark, I.ratings(spark, data_dir), I.requests(spark, data_dir), out)


def _exhaustive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy exhaustive neighbors, for jobs that build on them."""
    return exhaustive_search(I.holdout_split(spark, data_dir), I.ratings(spark, data_dir))


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exhaustive neighbors: users sharing a target and a history movie with a requested user.

    Staged: profiles are written and read back, the search reads them with the whole
    log, and one text line per pair is written; returns the pairs as read back.
    """
    out = new_run_dir(spark, "user_similarity")
    ratings = I.ratings(spark, data_dir)
    profiles = chain.run_profiles(spark, ratings, I.requests(spark, data_dir), out)
    return chain.run_neighbors(spark, profiles, ratings, out)


def blocked_user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbors from the next user-id block only, sharing a target movie (staged like user_similarity)."""
    out = new_run_dir(spark, "blocked_user_similarity")
    ratings = I.ratings(spark, data_dir)
    profiles = chain.run_profiles(spark, ratings, I.requests(spark, data_dir), out)
    return chain.run_neighbors(spark, profiles, ratings, out, strategy="blocked")


def loose_user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user sharing a target movie, over all users, shared history not required."""
    return exhaustive_search(I.holdout_split(spark, data_dir), I.ratings(spark, data_dir),
                             require_history=False)


def history_only_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exhaustive neighbors with distance over the requested user's history only (no leakage)."""
    return exhaustive_search(I.holdout_split(spark, data_dir), I.ratings(spark, data_dir),
                             include_targets=False)


def user_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's sparse rating vector."""
    return pf.user_rating_vectors(I.ratings(spark, data_dir))


def profile_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested user: target and history rating rows and distinct movies."""
    t = F.col("is_target")
    return (I.holdout_split(spark, data_dir).groupBy("user_id")
            .agg(F.count_if(t).alias("n_targets"), F.count_if(~t).alias("n_history"),
                 F.count_distinct(F.when(t, F.col("movie_id"))).alias("target_movies"),
                 F.count_distinct(F.when(~t, F.col("movie_id"))).alias("history_movies")))


# ------------------------------------------------------------------ predictions

def _requested_predictions(spark: SparkSession, data_dir: str, strategy: str, **search) -> DataFrame:
    """Lazy predictions for held-out targets from one neighbor search."""
    split = I.holdout_split(spark, data_dir)
    neighbors = chain.neighbors_for(split, I.ratings(spark, data_dir), strategy, **search)
    return predict_from_neighbors(neighbors)


def predict_requested_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged run: profiles and neighbors as text folders, then one prediction line per target key."""
    out = new_run_dir(spark, "predict_requested_ratings")
    _, predictions = chain.predict_chain(spark, I.ratings(spark, data_dir), I.requests(spark, data_dir), out)
    return predictions


def predict_requested_ratings_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged run of the blocked search ending in one prediction line per predicted target key."""
    out = new_run_dir(spark, "predict_requested_ratings_blocked")
    _, predictions = chain.predict_chain(spark, I.ratings(spark, data_dir), I.requests(spark, data_dir), out,
                                         strategy="blocked")
    return predictions


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions from stored neighbor lines.

    Malformed lines go to a quarantine table; one ``user:movie,prediction`` line per
    prediction is written (``NaN`` where the weights sum to 0). Returns the predictions
    as computed once (checkpointed), keeping null predictions that text cannot carry.
    """
    out = new_run_dir(spark, "predict_ratings")
    neighbors, bad = L.parse_neighbor_lines(read_table(spark, data_dir, "neighbor_lines"))
    bad.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    predictions = materialize(predict_from_neighbors(neighbors))
    text.write_predictions(predictions, os.path.join(out, "predictions"))
    return predictions


def prediction_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes, distinct voters, vote range and weight behind each exhaustive prediction."""
    neighbors = exhaustive_search(I.holdout_split(spark, data_dir), I.ratings(spark, data_dir))
    return vote_statistics(neighbors).select("user_id", "movie_id", "votes", "voters", "min_vote",
                                             "max_vote", "weight", "prediction")


def predictions_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exhaustive predictions with the catalog title and release year (null when not catalogued)."""
    preds = _requested_predictions(spark, data_dir, "exhaustive")
    return preds.join(I.titles(spark, data_dir).select("movie_id", "title", "release_year"),
                      "movie_id", "left").select("user_id", "movie_id", "prediction", "title", "release_year")


# ------------------------------------------------------------------ chain evaluation

def _target_scores(spark: SparkSession, data_dir: str, strategy: str = "exhaustive", **search) -> DataFrame:
    """Per target key: prediction (0 without votes), actual, has_prediction, relative_error, is_hit."""
    split = I.holdout_split(spark, data_dir)
    neighbors = chain.neighbors_for(split, I.ratings(spark, data_dir), strategy, **search)
    preds = predict_from_neighbors(neighbors)
    return ev.score(ev.align_predictions(preds, pf.target_actuals(split), missing="targets"))


def _both_searches(spark: SparkSession, data_dir: str, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exhaustive and blocked neighbors, both lazy.

    The blocked search joins a tenth of the ratings, which costs less than storing every pair for both.
    """
    ratings = I.ratings(spark, data_dir)
    return chain.neighbors_for(split, ratings, "exhaustive"), chain.neighbors_for(split, ratings, "blocked")


def evaluate_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged exhaustive chain: profiles, neighbors, predictions, partial summaries, metrics."""
    out = new_run_dir(spark, "evaluate_recommender")
    return chain.evaluation_chain(spark, I.ratings(spark, data_dir), I.requests(spark, data_dir), out)


def evaluate_recommender_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged chain with the blocked neighbor search."""
    out = new_run_dir(spark, "evaluate_recommender_blocked")
    return chain.evaluation_chain(spark, I.ratings(spark, data_dir), I.requests(spark, data_dir), out,
                                  strategy="blocked")


def evaluate_recommender_history_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exhaustive chain with leakage-free (history-only) similarity: n, error, correct, wrong."""
    return ev.metrics(_target_scores(spark, data_dir, "history_only"))


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exhaustive and blocked predictions of every target key beside its actual (null = no votes)."""
    split = materialize(I.holdout_split(spark, data_dir))
    ex_nb, bl_nb = _both_searches(spark, data_dir, split)
    ex = predict_from_neighbors(ex_nb).withColumnRenamed("prediction", "exhaustive")
    bl = predict_from_neighbors(bl_nb).withColumnRenamed("prediction", "blocked")
    return (pf.target_actuals(split)
            .join(ex, ev.KEYS, "left")
            .join(bl, ev.KEYS, "left")
            .select("user_id", "movie_id", "actual", "exhaustive", "blocked"))


def per_movie_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exhaustive-chain accuracy per held-out movie."""
    return (_target_scores(spark, data_dir).groupBy("movie_id")
            .agg(F.count("*").alias("n"),
                 F.avg("relative_error").alias("mean_relative_error"),
                 F.count_if("is_hit").alias("correct"),
                 F.count_if(~F.col("is_hit")).alias("wrong"),
                 F.count_if("has_prediction").alias("predicted")))


def relative_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target keys and hits per tenth of relative error (10: error >= 1, 11: infinite, -1: NaN).

    An error that sits exactly on a tenth (0.2) belongs to the upper bucket; the tie guard
    keeps it there when summation order leaves the computed value an ulp below.
    """
    e = F.col("relative_error")
    bucket = (F.when(F.isnan(e), F.lit(-1))
              .when(e == F.lit(float("inf")), F.lit(11))
              .otherwise(F.least(F.lit(10), F.floor(e * 10 + F.lit(TENTH_GUARD)).cast("int")))).cast("int")
    return (_target_scores(spark, data_dir).groupBy(bucket.alias("bucket"))
            .agg(F.count("*").alias("keys"), F.count_if("is_hit").alias("hits")))


def worst_predictions(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` target keys with the largest relative error (NaN left out).

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small merge,
    so only ``top`` rows per partition leave their task.
    """
    best = (_target_scores(spark, data_dir)
            .where(~F.isnan("relative_error"))
            .orderBy(F.col("relative_error").desc(), "user_id", "movie_id")
            .limit(top))
    w = Window.orderBy(F.col("relative_error").desc(), "user_id", "movie_id")
    return best.select(F.row_number().over(w).alias("rank"), "user_id", "movie_id", "actual",
                       "prediction", "relative_error").orderBy("rank")


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exhaustive-chain hit counts at several tolerances, from one aggregate."""
    scored = _target_scores(spark, data_dir)
    counts = scored.agg(F.count("*").alias("n"), *[
        F.count_if(is_hit("prediction", "actual", t)).alias(f"c{i}") for i, t in enumerate(SWEEP_TOLERANCES)])
    rows = F.array(*[F.struct(F.lit(t).alias("tolerance"), F.col(f"c{i}").alias("correct"))
                     for i, t in enumerate(SWEEP_TOLERANCES)])
    return (counts.select("n", F.inline(rows))
            .select("tolerance", "correct", (F.col("n") - F.col("correct")).alias("wrong")))


def block_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked-chain accuracy and coverage for several block widths, from one pair table."""
    split = materialize(I.holdout_split(spark, data_dir))
    neighbors = blocked_sweep(candidate_pairs(split, I.ratings(spark, data_dir)), SWEEP_WIDTHS)
    votes = neighbors.select("width", "user_id", "similarity", F.inline("evidence"))
    preds = (votes.groupBy("width", "user_id", "movie_id")
             .agg(F.sum(F.col("similarity") * F.col("rating")).alias("_num"), F.sum("similarity").alias("_den"))
             .select("width", "user_id", "movie_id", (F.col("_num") / F.col("_den")).alias("prediction"),
                     F.lit(True).alias("has_prediction")))
    widths = F.explode(F.array(*[F.lit(x).cast("bigint") for x in SWEEP_WIDTHS])).alias("width")
    keys = pf.target_actuals(split).select("*", widths)
    scored = ev.score(keys.join(preds, ["width", *ev.KEYS], "left")
                      .select("width", *ev.KEYS, "actual",
                              F.coalesce("prediction", F.lit(0.0)).alias("prediction"),
                              F.coalesce("has_prediction", F.lit(False)).alias("has_prediction")))
    return (scored.groupBy("width")
            .agg(F.count("*").alias("n"),
                 F.coalesce(F.sum("relative_error"), F.lit(0.0)).alias("_sum"),
                 F.count_if("is_hit").alias("correct"),
                 F.count_if("has_prediction").alias("predicted"))
            .select("width", "n", mean_or_nan("_sum", "n").alias("mean_relative_error"), "correct",
                    (F.col("n") - F.col("correct")).alias("wrong"), "predicted"))


def _movie_means(split: DataFrame, ratings: DataFrame) -> DataFrame:
    targets = pf.target_actuals(split)
    own = (split.where("is_target")
           .groupBy(*ev.KEYS).agg(F.sum("rating").alias("own_sum"), F.count("*").alias("own_n")))
    movie_totals = (ratings
                    .join(targets.select("movie_id").distinct(), "movie_id", "left_semi")
                    .groupBy("movie_id").agg(F.sum("rating").alias("all_sum"), F.count("*").alias("all_n")))
    raters = F.col("all_n") - F.col("own_n")
    return (targets.join(own, ev.KEYS).join(movie_totals, "movie_id")
            .select("user_id", "movie_id", "actual",
                    F.when(raters > 0, (F.col("all_sum") - F.col("own_sum")) / raters).alias("prediction"),
                    raters.alias("raters")))


def movie_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target key predicted by the movie's mean rating over all other users' rows.

    The movie totals are one partial aggregate over the log (restricted to target
    movies); the target user's own rows of the movie (all of them targets) are
    subtracted, so no per-target scan of the movie's raters is made.
    """
    return _movie_means(I.holdout_split(spark, data_dir), I.ratings(spark, data_dir))


def baseline_vs_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-mean baseline against both neighbor strategies on the same target keys."""
    split = materialize(I.holdout_split(spark, data_dir))
    actuals = pf.target_actuals(split)
    ex_nb, bl_nb = _both_searches(spark, data_dir, split)
    methods = {
        "movie_mean": _movie_means(split, I.ratings(spark, data_dir)).select(*ev.KEYS, "prediction")
        .where(F.col("prediction").isNotNull()),
        "exhaustive": predict_from_neighbors(ex_nb),
        "blocked": predict_from_neighbors(bl_nb),
    }
    out = None
    for name, preds in methods.items():
        m = ev.metrics(ev.score(ev.align_predictions(preds, actuals, missing="targets")))
        m = m.select(F.lit(name).alias("method"), "n", "mean_relative_error", "correct", "wrong")
        out = m if out is None else out.unionByName(m)
    return out


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of target keys each neighbor search can predict."""
    split = materialize(I.holdout_split(spark, data_dir))
    targets = pf.target_actuals(split).select(*ev.KEYS)
    out = None
    for name, neighbors in zip(("exhaustive", "blocked"), _both_searches(spark, data_dir, split)):
        voted = predict_from_neighbors(neighbors).select(*ev.KEYS, F.lit(True).alias("voted"))
        m = (targets.join(voted, ev.KEYS, "left")
             .agg(F.count("*").alias("targets"), F.count_if(F.col("voted").isNotNull()).alias("predicted"))
             .select(F.lit(name).alias("strategy"), "targets", "predicted",
                     mean_or_nan("predicted", "targets").alias("coverage")))
        out = m if out is None else out.unionByName(m)
    return out


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested user with ratings: exhaustive and blocked neighbor counts (0 when none)."""
    split = materialize(I.holdout_split(spark, data_dir))
    users = split.select("user_id").distinct()
    ex_nb, bl_nb = _both_searches(spark, data_dir, split)
    ex = ex_nb.groupBy("user_id").agg(F.count("*").alias("exhaustive"))
    bl = bl_nb.groupBy("user_id").agg(F.count("*").alias("blocked"))
    return (users.join(ex, "user_id", "left").join(bl, "user_id", "left")
            .select("user_id", F.coalesce("exhaustive", F.lit(0)).alias("exhaustive"),
                    F.coalesce("blocked", F.lit(0)).alias("blocked")))


def similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exhaustive neighbor pairs per tenth of similarity, all ten buckets present."""
    pairs = (_exhaustive(spark, data_dir)
             .groupBy(F.least(F.lit(9), F.floor(F.col("similarity") * 10)).cast("int").alias("bucket"))
             .agg(F.count("*").alias("pairs")))
    buckets = pairs.sparkSession.range(10).select(F.col("id").cast("int").alias("bucket"))
    return (buckets.join(pairs, "bucket", "left")
            .select("bucket", F.coalesce("pairs", F.lit(0)).alias("pairs")))


def mutual_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested-user pairs that are each other's exhaustive neighbors, written user_a < user_b."""
    split = materialize(I.holdout_split(spark, data_dir))
    # Both users of a pair are requested ones, so only their ratings can matter.
    sim = materialize(exhaustive_search(split, split.select("user_id", "movie_id", "rating"))
                      .select("user_id", "neighbor_id", "similarity"))
    back = sim.select(F.col("user_id").alias("neighbor_id"), F.col("neighbor_id").alias("user_id"))
    return (sim.where(F.col("user_id") < F.col("neighbor_id"))
            .join(back, ["user_id", "neighbor_id"], "left_semi")
            .select(F.col("user_id").alias("user_a"), F.col("neighbor_id").alias("user_b"), "similarity"))


# ------------------------------------------------------------------ stored predictions

def _stored_scores(spark: SparkSession, data_dir: str, missing: str = "zero") -> DataFrame:
    preds, _ = I.parsed_prediction_lines(spark, data_dir)
    actuals = pf.target_actuals(I.holdout_split(spark, data_dir))
    return ev.score(ev.align_predictions(ev.best_predictions(preds), actuals, missing=missing))


def estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions against held-out ratings: (n, sum_error), missing sides as 0.

    Writes the partial as one text line ``n,sum_error`` and returns it as read back.
    """
    out = os.path.join(new_run_dir(spark, "estimate_error"), "error_summaries")
    text.write_summaries(ev.error_summaries(_stored_scores(spark, data_dir)), out, ["n", "sum_error"])
    return text.read_error_summaries(spark, out)


def estimate_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions against held-out ratings: (correct, wrong), missing sides as 0.

    Writes the partial as one text line ``correct,wrong`` and returns it as read back.
    """
    out = os.path.join(new_run_dir(spark, "estimate_hits"), "hit_summaries")
    text.write_summaries(ev.hit_summaries(_stored_scores(spark, data_dir)), out, ["correct", "wrong"])
    return text.read_hit_summaries(spark, out)


def estimate_error_scored_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n, sum_error) over keys with both a prediction and an actual."""
    return ev.error_summaries(_stored_scores(spark, data_dir, missing="drop"))


def estimate_hits_scored_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """(correct, wrong) over keys with both a prediction and an actual."""
    return ev.hit_summaries(_stored_scores(spark, data_dir, missing="drop"))


def error_summaries_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user mergeable error partials of stored predictions."""
    return (ev.error_summaries(_stored_scores(spark, data_dir), ["user_id"])
            .withColumn("mean_relative_error", mean_or_nan("sum_error", "n")))


def hit_summaries_by_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct and wrong counts of stored predictions per actual rating value (0 = no actual)."""
    return ev.hit_summaries(_stored_scores(spark, data_dir), ["actual"])


def error_summaries_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable error and hit partials per prediction input path.

    A key belongs to the shard of the line holding its largest prediction (the
    smallest such shard on ties); unpredicted targets have shard null.
    """
    preds, _ = I.parsed_prediction_lines(spark, data_dir)
    best = (preds.groupBy(*ev.KEYS)
            .agg(F.max(F.struct(F.col("prediction"), (-F.col("shard")).alias("neg_shard"))).alias("b"))
            .select(*ev.KEYS, F.col("b.prediction").alias("prediction"),
                    (-F.col("b.neg_shard")).alias("shard")))
    actuals = pf.target_actuals(I.holdout_split(spark, data_dir))
    aligned = ev.align_predictions(best, actuals)
    shards = best.select(*ev.KEYS, "shard")
    scored = ev.score(aligned).join(shards, ev.KEYS, "left")
    return (scored.groupBy("shard")
            .agg(F.count("*").alias("n"),
                 F.coalesce(F.sum("relative_error"), F.lit(0.0)).alias("sum_error"),
                 F.count_if("is_hit").alias("correct"),
                 F.count_if(~F.col("is_hit")).alias("wrong")))


def score_prediction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged: quarantine bad prediction lines, write partial summaries and both metric lines."""
    out = new_run_dir(spark, "score_prediction_lines")
    preds, bad = I.parsed_prediction_lines(spark, data_dir)
    bad.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    actuals = pf.target_actuals(I.holdout_split(spark, data_dir))
    return chain.run_scores(spark, preds.select(*ev.KEYS, "prediction"), actuals, out)


# ------------------------------------------------------------------ partials of past runs

def mean_relative_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluation run: merged error partials and their mean relative error.

    Writes one text line per run, ``run_id<TAB>mean``, and returns the merged rows.
    """
    partials, _ = L.parse_error_partials(read_table(spark, data_dir, "eval_partials"))
    merged = materialize(ev.mean_relative_error(partials, ["run_id"]))
    text.write_run_metrics(merged, os.path.join(new_run_dir(spark, "mean_relative_error"), "metrics"),
                           "mean_relative_error")
    return merged


def hit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluation run: total correct and wrong from its hit partials.

    Writes one text line per run, ``run_id<TAB>correct<TAB>wrong``, and returns the totals.
    """
    partials, _ = L.parse_hit_partials(read_table(spark, data_dir, "eval_partials"))
    totals = materialize(ev.hit_totals(partials, ["run_id"]))
    text.write_run_metrics(totals, os.path.join(new_run_dir(spark, "hit_totals"), "metrics"), "hits")
    return totals


# ------------------------------------------------------------------ loading raw lines

def _load(spark: SparkSession, job: str, valid: DataFrame, rejects: DataFrame) -> DataFrame:
    """Write the typed rows and the quarantine of a load; return the typed table as written."""
    out = new_run_dir(spark, job)
    rejects.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    valid.write.mode("append").parquet(os.path.join(out, "table"))
    return spark.read.parquet(os.path.join(out, "table"))


def load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating lines -> typed ratings; malformed lines to a quarantine table."""
    valid, bad = I.parsed_rating_lines(spark, data_dir)
    return _load(spark, "load_rating_lines", valid, bad)


def load_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw request lines -> typed requests; malformed lines to a quarantine table."""
    valid, bad = L.parse_request_lines(read_table(spark, data_dir, "request_lines"))
    return _load(spark, "load_request_lines", valid, bad)


def load_prediction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prediction lines -> typed rows; malformed lines to a quarantine table."""
    valid, bad = I.parsed_prediction_lines(spark, data_dir)
    return _load(spark, "load_prediction_lines", valid, bad)


def load_neighbor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored neighbor lines -> typed edges with evidence; malformed lines to a quarantine table."""
    valid, bad = L.parse_neighbor_lines(read_table(spark, data_dir, "neighbor_lines"))
    return _load(spark, "load_neighbor_lines", valid, bad)


def load_error_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error partials -> typed (n, sum_error) rows; malformed rows to a quarantine table."""
    valid, bad = L.parse_error_partials(read_table(spark, data_dir, "eval_partials"))
    return _load(spark, "load_error_partials", valid, bad)


def load_hit_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit partials -> typed (correct, wrong) rows; malformed rows to a quarantine table."""
    valid, bad = L.parse_hit_partials(read_table(spark, data_dir, "eval_partials"))
    return _load(spark, "load_hit_partials", valid, bad)


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: raw rating lines read, rejected, and blank."""
    c = L.classify_rating_lines(read_table(spark, data_dir, "rating_lines"))
    blank = F.length(F.regexp_replace("value", r"\s", "")) == 0
    return (c.groupBy("shard")
            .agg(F.count("*").alias("lines"), F.count_if(~F.col("is_valid")).alias("rejected"),
                 F.count_if(blank).alias("blank")))


def _combined(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    log = (I.rating_log(spark, data_dir).where(F.col("rating").isNotNull())
           .select("user_id", "movie_id", "rating", "shard", F.lit("log").alias("origin")))
    valid, bad = I.parsed_rating_lines(spark, data_dir)
    lines = valid.select("user_id", "movie_id", "rating", "shard", F.lit("lines").alias("origin"))
    return log.unionByName(lines), bad


def combined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged: the rating log plus the parsed raw batch, written as one table."""
    combined, bad = _combined(spark, data_dir)
    return _load(spark, "combined_ratings", combined, bad)


def refresh_profiles_with_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles rebuilt over the rating log plus the parsed raw rating batch.

    The stored profile table starts as the profiles of the log alone. Malformed batch
    lines are quarantined; profiles are rebuilt over log and batch, and only the users
    whose profile changed are upserted -- the other stored rows are left untouched.
    Returns the stored table after the upsert.
    """
    out = new_run_dir(spark, "refresh_profiles_with_batch")
    store = UpsertTable(os.path.join(out, "profiles"), ["user_id"])
    requests = I.requests(spark, data_dir)
    store.write(pf.build_profiles(I.ratings(spark, data_dir), requests), 0)
    combined, bad = _combined(spark, data_dir)
    bad.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    stored = store.read(spark)
    fresh = pf.build_profiles(combined.select("user_id", "movie_id", "rating"), requests)
    changed = fresh.join(stored, ["user_id", "targets", "history"], "left_anti")
    store.write(changed, 1)
    return store.read(spark).select("user_id", "targets", "history")


# ------------------------------------------------------------------ blocks

def user_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating user's id block and the block it is compared with."""
    users = I.rating_log(spark, data_dir).select("user_id").distinct()
    b = user_block("user_id", BLOCK_WIDTH, BLOCK_COUNT)
    return users.select("user_id", b.alias("block"), shifted_block(b, 1, BLOCK_COUNT).alias("next_block"))


def block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, ratings and requested users per id block; all ten blocks present."""
    per_user = (I.ratings(spark, data_dir).groupBy("user_id").agg(F.count("*").alias("n")))
    requested = I.requests(spark, data_dir).select("user_id").distinct().withColumn("req", F.lit(1))
    counts = (per_user.join(requested, "user_id", "left")
              .groupBy(user_block("user_id").alias("block"))
              .agg(F.count("*").alias("users"), F.sum("n").alias("ratings"),
                   F.count("req").alias("requested_users")))
    blocks = spark.range(BLOCK_COUNT).select(F.col("id").cast("int").alias("block"))
    return (blocks.join(counts, "block", "left")
            .select("block", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                               for c in ("users", "ratings", "requested_users")]))


# ------------------------------------------------------------------ the rating log

def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.movie_rating_stats(I.ratings(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_rating_stats(I.rating_log(spark, data_dir))


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_value_counts(I.rating_log(spark, data_dir))


def conflicting_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.conflicting_ratings(I.rating_log(spark, data_dir))


def repeated_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.repeated_rows(I.rating_log(spark, data_dir))


def late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.late_ratings(I.rating_log(spark, data_dir))


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.monthly_activity(I.rating_log(spark, data_dir))


def top_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_raters(I.ratings(spark, data_dir))


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.popular_movies(I.ratings(spark, data_dir), I.titles(spark, data_dir))


def unrated_catalog_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with no non-null rating."""
    return (I.titles(spark, data_dir)
            .join(I.ratings(spark, data_dir).select("movie_id").distinct(), "movie_id", "left_anti")
            .select("movie_id", "title", "release_year"))


def orphan_rating_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies missing from the catalog, with their activity."""
    return stats.orphan_movies(I.rating_log(spark, data_dir), I.titles(spark, data_dir))


def request_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.request_diagnostics(I.requests(spark, data_dir), I.ratings(spark, data_dir))


# ------------------------------------------------------------------ beyond the holdout

def predict_unseen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for requested movies the user never rated (which the holdout drops)."""
    return recommend.predict_unseen_requests(I.ratings(spark, data_dir), I.latest(spark, data_dir))


def top_movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested user, the ten unrated movies with the highest neighbor-weighted prediction."""
    return recommend.top_movie_recommendations(I.ratings(spark, data_dir), I.latest(spark, data_dir))


def similar_user_groups(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Connected clusters of strong exhaustive-neighbor links (similarity >= 0.5), undirected."""
    edges = _exhaustive(spark, data_dir).where(F.col("similarity") >= min_similarity)
    labels = graph.component_sizes(graph.connected_components(edges, "user_id", "neighbor_id"))
    return labels.select(F.col("vertex").alias("user_id"), F.col("component").alias("group_id"), "size")


# ------------------------------------------------------------------ restartable searches

def multi_pass_blocked_similarity(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Blocked search over shifts 1..9, each pass committed before the next."""
    out = run_dir or new_run_dir(spark, "multi_pass_blocked_similarity")
    return resumable.multi_pass_blocked_similarity(spark, I.ratings(spark, data_dir),
                                                   I.requests(spark, data_dir), out)


def batched_user_similarity(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Exhaustive search committed in groups of requested users; equals user_similarity."""
    out = run_dir or new_run_dir(spark, "batched_user_similarity")
    return resumable.batched_user_similarity(spark, I.ratings(spark, data_dir), I.requests(spark, data_dir), out)


# ------------------------------------------------------------------ approximate and sampled

def approx_movie_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct raters per movie (sketch), with the exact row count."""
    return approx.movie_rater_counts(I.ratings(spark, data_dir))


def approx_movie_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating per movie with bounded rank error."""
    return approx.movie_rating_median(I.ratings(spark, data_dir))


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most-rated movies with their rating counts."""
    return approx.top_movies(I.ratings(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely similar users per requested user by MinHash over rated-movie sets."""
    return approx.approx_similar_users(I.latest(spark, data_dir), I.ratings(spark, data_dir))


def sampled_evaluation(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 17) -> DataFrame:
    """Exhaustive-chain metrics estimated from a hash sample of requested users.

    The sample is a fixed share of users chosen by a seeded hash of the user id (so
    reruns agree); neighbors are still searched over the whole log.
    """
    split = I.holdout_split(spark, data_dir)
    picked = F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(1_000_000)) < F.lit(int(fraction * 1_000_000))
    sample = split.where(picked)
    preds = predict_from_neighbors(exhaustive_search(sample, I.ratings(spark, data_dir)))
    scored = ev.score(ev.align_predictions(preds, pf.target_actuals(sample), missing="targets"))
    users = split.groupBy().agg(F.count_distinct("user_id").alias("requested_users"),
                                F.count_distinct(F.when(picked, F.col("user_id"))).alias("sampled_users"))
    m = ev.metrics(scored)
    return (users.unionByName(m, allowMissingColumns=True)
            .agg(*[F.max(c).alias(c) for c in ("requested_users", "sampled_users", "n", "mean_relative_error",
                                               "correct", "wrong")])
            .select(F.lit(fraction).alias("fraction"), "requested_users", "sampled_users", "n",
                    "mean_relative_error", "correct", "wrong",
                    mean_or_nan("correct", "n").alias("hit_rate")))


def matrix_factorization_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS predictions of held-out targets, scored like the neighbor chain (no prediction = 0)."""
    split = I.holdout_split(spark, data_dir)
    ratings = I.ratings(spark, data_dir)
    targets = pf.target_actuals(split)
    held = split.where("is_target").select("user_id", "movie_id").distinct()
    train = ratings.join(held, ["user_id", "movie_id"], "left_anti")
    preds = factorization.als_predictions(train, targets.select(*ev.KEYS))
    scored = ev.score(ev.align_predictions(preds.where(F.col("prediction").isNotNull()), targets,
                                           missing="targets"))
    return scored.select("user_id", "movie_id", "actual", "prediction", "has_prediction", "relative_error",
                         "is_hit")


# ------------------------------------------------------------------ further evaluation

def evaluate_recommender_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exhaustive chain with the loose search (a shared target movie suffices, no shared
    history needed): n, mean relative error, correct, wrong -- to measure what the
    shared-history requirement of the exhaustive search costs or gains."""
    return ev.metrics(_target_scores(spark, data_dir, "loose"))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per (user, movie): the row loaded last (then the latest rated_at,
    null lowest, then the larger rating), with how many rows the key had.

    Re-rated movies and reloaded rows collapse to the value a user holds now; this is
    the deduplicated log a production recommender would train on.
    """
    order = F.struct("loaded_at", "rated_at", "rating")
    return (I.rating_log(spark, data_dir).where(F.col("rating").isNotNull())
            .groupBy("user_id", "movie_id")
            .agg(F.max_by("rating", order).alias("rating"), F.max("loaded_at").alias("loaded_at"),
                 F.count("*").alias("n_rows")))


def evaluate_recommender_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exhaustive chain over the deduplicated log (one current rating per user and
    movie, as in latest_ratings): n, mean relative error, correct, wrong -- to show how
    much repeated rows and re-ratings move the metrics."""
    current = latest_ratings(spark, data_dir).select("user_id", "movie_id", "rating")
    return chain.evaluate_recommender(current, I.requests(spark, data_dir))


def neighbor_lines_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored neighbor lines against the exhaustive neighbors recomputed from the log.

    One row per (user, neighbor) on either side: stored_lines (valid stored lines for the
    pair), stored_similarity (their largest similarity), recomputed_similarity, and status
    'both', 'stored_only' or 'recomputed_only'. Only users that have stored lines are
    compared, so the recomputation is limited to them.
    """
    stored_edges, _ = L.parse_neighbor_lines(read_table(spark, data_dir, "neighbor_lines"))
    stored = (stored_edges.groupBy("user_id", "neighbor_id")
              .agg(F.count("*").alias("stored_lines"), F.max("similarity").alias("stored_similarity")))
    audited = I.holdout_split(spark, data_dir).join(stored.select("user_id"), "user_id", "left_semi")
    recomputed = (exhaustive_search(audited, I.ratings(spark, data_dir))
                  .select("user_id", "neighbor_id", F.col("similarity").alias("recomputed_similarity")))
    status = (F.when(F.col("stored_lines").isNull(), F.lit("recomputed_only"))
              .when(F.col("recomputed_similarity").isNull(), F.lit("stored_only"))
              .otherwise(F.lit("both")))
    return (stored.join(recomputed, ["user_id", "neighbor_id"], "full")
            .select("user_id", "neighbor_id", F.coalesce("stored_lines", F.lit(0)).alias("stored_lines"),
                    "stored_similarity", "recomputed_similarity", status.alias("status")))


def user_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """History size, neighbor count and mean relative error per requested user, to see whom the method fails.

    Users without ratings have no row; a user without targets has n = 0 and a NaN error.
    """
    split = materialize(I.holdout_split(spark, data_dir))
    neighbors = materialize(exhaustive_search(split, I.ratings(spark, data_dir)))
    scored = ev.score(ev.align_predictions(predict_from_neighbors(neighbors), pf.target_actuals(split), missing="targets"))
    per_user = scored.groupBy("user_id").agg(F.count("*").alias("n"), F.count_if("has_prediction").alias("predicted"),
                                             F.sum("relative_error").alias("error"))
    return (split.groupBy("user_id").agg(F.count_if(~F.col("is_target")).alias("n_history"))
            .join(neighbors.groupBy("user_id").agg(F.count("*").alias("neighbors")), "user_id", "left")
            .join(per_user, "user_id", "left").na.fill(0, ["neighbors", "n", "predicted"])
            .select("user_id", "n_history", "neighbors", "n", "predicted",
                    mean_or_nan("error", "n").alias("mean_relative_error")))


# ------------------------------------------------------------------ raw text in, other states of the log

def evaluate_text_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from raw text lines: per held-out rating its votes, prediction, actual and hit.

    The rating lines of all shards are one input, and each user's last valid request line counts.
    Malformed lines of both kinds are quarantined. Profiles, neighbors, predictions and both metric
    lines are written as text.
    """
    out = new_run_dir(spark, "evaluate_text_inputs")
    ratings, bad_ratings = I.parsed_rating_lines(spark, data_dir)
    requests, bad_requests = L.parse_request_lines(read_table(spark, data_dir, "request_lines"))
    bad_ratings.write.parquet(os.path.join(out, "quarantine", "ratings"))
    bad_requests.write.parquet(os.path.join(out, "quarantine", "requests"))
    ratings = stored(ratings.select("user_id", "movie_id", "rating"), "parsed-ratings")
    profiles = chain.run_profiles(spark, ratings, requests, out, order_by="line_id")
    neighbors = chain.run_neighbors(spark, profiles, ratings, out)
    predictions = chain.run_predictions(spark, neighbors, out)
    actuals = pf.held_out_ratings(profiles)
    chain.run_scores(spark, predictions, actuals, out)
    votes = weighted_votes(neighbors).groupBy(*ev.KEYS).agg(F.count("*").alias("votes"))
    return (ev.score(ev.align_predictions(predictions, actuals, missing="targets")).join(votes, ev.KEYS, "left")
            .select(*ev.KEYS, F.coalesce("votes", F.lit(0)).alias("votes"), "prediction", "actual", "is_hit"))


def batch_prediction_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the raw rating batch would change each held-out prediction, before the batch is accepted.

    Malformed lines are quarantined; the rating log stays as it is.
    """
    batch, bad = I.parsed_rating_lines(spark, data_dir)
    bad.write.parquet(os.path.join(new_run_dir(spark, "batch_prediction_shift"), "quarantine"))
    batch = stored(batch.select("user_id", "movie_id", "rating"), "parsed-ratings")
    return what_if.prediction_shift(I.ratings(spark, data_dir), batch, I.latest(spark, data_dir))


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past request answered with only the ratings given by then, beside what the user rated later."""
    requests, _ = L.parse_request_lines(read_table(spark, data_dir, "request_lines"))
    return what_if.replay(requests, I.rating_log(spark, data_dir))
