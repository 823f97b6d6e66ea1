"""Replays of past requests and the effect of a new batch, on hand-worked rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

RATINGS = "user_id bigint, movie_id string, rating double"


def day(n: int) -> datetime:
    return datetime(2024, 1, n)


def test_batch_keeps_the_predictions_of_the_log(spark, mid_dir):
    from kinrate.plans import jobs
    before = jobs.predict_requested_ratings(spark, mid_dir).withColumn("prediction", F.round("prediction", 9))
    shifted = jobs.batch_prediction_shift(spark, mid_dir).where("votes_before > 0")
    kept = shifted.select("user_id", "movie_id", F.round("before", 9).alias("prediction"))
    assert before.exceptAll(kept).count() == 0 and kept.exceptAll(before).count() == 0
