"""Inputs shared by the jobs: the rating log, requests and the holdout split.

Every job reads the tables it needs from one dataset folder; the helpers here build
the common sub-plans so that each job reads only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrate.operators.profiles import latest_requests, split_holdout
from kinrate.sources.lines import parse_prediction_lines, parse_rating_lines
from kinrate.sources.tables import rated, read_table


def rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole rating log, null ratings and all columns included."""
    return read_table(spark, data_dir, "movie_ratings")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a rating, repeats kept: (user_id, movie_id, rating)."""
    return rated(rating_log(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_requests")


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested user's effective request (the line with the largest line_no)."""
    return latest_requests(requests(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested users' ratings flagged as targets or history."""
    return split_holdout(ratings(spark, data_dir), latest(spark, data_dir))


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_titles")


def parsed_rating_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_rating_lines(read_table(spark, data_dir, "rating_lines"))


def parsed_prediction_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_prediction_lines(read_table(spark, data_dir, "prediction_lines"))
