"""Offline evaluation: align predictions with held-out ratings and score them.

Two scores are kept. The *relative error* of a key is ``|p - a| / a``; the run's mean
relative error is a ratio of sums over all keys, not a mean of per-part means. A key
is a *hit* when its prediction, rounded half up, is within one star of the actual.
Keys are aligned by a full outer join, and a missing side counts as 0: a target with
no prediction is scored as a prediction of 0.

Summaries (n, sum_error) and (correct, wrong) are mergeable partials: they can be
computed per user, per shard or per anything, and summed later to the same totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.functions.scoring import is_hit, mean_or_nan, relative_error, round_half_up
from kinrate.operators.profiles import held_out_ratings

KEYS = ["user_id", "movie_id"]


def best_predictions(predictions: DataFrame) -> DataFrame:
    """One prediction per key: the largest, so repeated keys resolve the same way every run."""
    return predictions.groupBy(*KEYS).agg(F.max("prediction").alias("prediction"))


def align_predictions(predictions: DataFrame, actuals: DataFrame, missing: str = "zero") -> DataFrame:
    """(user_id, movie_id, prediction, actual, has_prediction, has_actual), one row per key.

    ``missing='zero'`` keeps keys of either side and fills a missing side with 0;
    ``missing='drop'`` keeps only keys present on both sides. Each side must already
    hold one row per key.
    """
    p = predictions.select(*KEYS, "prediction", F.lit(True).alias("has_prediction"))
    a = actuals.select(*KEYS, "actual", F.lit(True).alias("has_actual"))
    how = {"zero": "full", "drop": "inner", "targets": "right"}[missing]
    return (p.join(a, KEYS, how)
            .select(*KEYS,
                    F.coalesce("prediction", F.lit(0.0)).alias("prediction"),
                    F.coalesce("actual", F.lit(0.0)).alias("actual"),
                    F.coalesce("has_prediction", F.lit(False)).alias("has_prediction"),
                    F.coalesce("has_actual", F.lit(False)).alias("has_actual")))


def relative_errors(aligned: DataFrame) -> DataFrame:
    """Add ``relative_error = |p - a| / a`` (+Infinity for a = 0 < |p|, NaN for 0/0)."""
    return aligned.withColumn("relative_error", relative_error("prediction", "actual"))


def tolerance_hits(aligned: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Add the half-up ``rounded`` prediction and ``is_hit`` (within ``tolerance`` of the actual)."""
    return (aligned.withColumn("rounded", round_half_up("prediction"))
            .withColumn("is_hit", is_hit("prediction", "actual", tolerance)))


def score(aligned: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Add ``relative_error`` and ``is_hit`` to aligned rows."""
    return (aligned
            .withColumn("relative_error", relative_error("prediction", "actual"))
            .withColumn("is_hit", is_hit("prediction", "actual", tolerance)))


def error_summaries(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mergeable (by..., n, sum_error)."""
    return (scored.groupBy(*by)
            .agg(F.count("*").alias("n"),
                 F.coalesce(F.sum("relative_error"), F.lit(0.0)).alias("sum_error")))


def hit_summaries(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mergeable (by..., correct, wrong)."""
    return (scored.groupBy(*by)
            .agg(F.count_if("is_hit").alias("correct"),
                 F.count_if(~F.col("is_hit")).alias("wrong")))


def metrics_partials(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mergeable (by..., n, sum_error, correct, wrong) in one aggregate."""
    return (scored.groupBy(*by)
            .agg(F.count("*").alias("n"),
                 F.coalesce(F.sum("relative_error"), F.lit(0.0)).alias("sum_error"),
                 F.count_if("is_hit").alias("correct"),
                 F.count_if(~F.col("is_hit")).alias("wrong")))


def metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., n, mean_relative_error, correct, wrong) in one aggregate."""
    return (scored.groupBy(*by)
            .agg(F.count("*").alias("n"),
                 F.coalesce(F.sum("relative_error"), F.lit(0.0)).alias("_sum"),
                 F.count_if("is_hit").alias("correct"))
            .select(*by, "n", mean_or_nan("_sum", "n").alias("mean_relative_error"),
                    "correct", (F.col("n") - F.col("correct")).alias("wrong")))


def mean_relative_error(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge error partials: (by..., n, sum_error, mean_relative_error); NaN when n is 0."""
    return (summaries.groupBy(*by)
            .agg(F.sum("n").alias("n"), F.sum("sum_error").alias("sum_error"))
            .withColumn("mean_relative_error", mean_or_nan("sum_error", "n")))


def hit_totals(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge hit partials: (by..., correct, wrong); no ratio is taken."""
    return (summaries.groupBy(*by)
            .agg(F.coalesce(F.sum("correct"), F.lit(0)).alias("correct"),
                 F.coalesce(F.sum("wrong"), F.lit(0)).alias("wrong")))


def estimate_error(predictions: DataFrame, profiles: DataFrame, by: Sequence[str] = (),
                   missing: str = "zero") -> DataFrame:
    """Score predictions against the targets of profiles: (by..., n, sum_error)."""
    aligned = align_predictions(best_predictions(predictions), held_out_ratings(profiles), missing)
    return error_summaries(relative_errors(aligned), by)


def estimate_hits(predictions: DataFrame, profiles: DataFrame, by: Sequence[str] = (),
                  tolerance: float = 1.0, missing: str = "zero") -> DataFrame:
    """Score predictions against the targets of profiles: (by..., correct, wrong)."""
    aligned = align_predictions(best_predictions(predictions), held_out_ratings(profiles), missing)
    return hit_summaries(tolerance_hits(aligned, tolerance), by)
