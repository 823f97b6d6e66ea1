"""Holdout preparation: which ratings of each requested user are targets and which history.

A request names, per user, the movies whose ratings are held out. A user may have
several request lines; the latest replaces the earlier ones. The requested user's
ratings of requested movies are the *targets*, the rest the *history*. Requested movies
the user never rated, and requested users without ratings, drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_requests(requests: DataFrame, order_by: str = "line_no") -> DataFrame:
    """(user_id, movie_ids): each user's request line with the largest ``order_by``.

    One aggregate with a partial step per task, so many lines of one user combine
    before the shuffle.
    """
    return (requests.groupBy("user_id")
            .agg(F.max_by("movie_ids", order_by).alias("movie_ids")))


def requested_ratings(ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """Ratings of requested users (a semi join)."""
    return ratings.join(latest.select("user_id"), "user_id", "left_semi")


def split_holdout(ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """Requested users' ratings flagged ``is_target`` when the movie is requested.

    An inner join on user id keeps only requested users and brings along their request
    list; membership is then a per-row array test, so no second join on movie is needed
    and a movie requested twice still matches once. Movie ids match as exact text.
    """
    return (ratings.join(latest.select("user_id", "movie_ids"), "user_id")
            .withColumn("is_target",
                        F.coalesce(F.array_contains("movie_ids", F.col("movie_id")), F.lit(False)))
            .drop("movie_ids"))


def _pairs_where(cond) -> F.Column:
    return F.array_sort(F.collect_list(F.when(cond, F.struct("movie_id", "rating"))))


def user_profiles(split: DataFrame) -> DataFrame:
    """(user_id, targets, history): each user's flagged ratings collected into two arrays.

    One entry per rating row, sorted by movie then rating; either array may be empty.
    """
    return (split.groupBy("user_id")
            .agg(_pairs_where(F.col("is_target")).alias("targets"),
                 _pairs_where(~F.col("is_target")).alias("history")))


def build_profiles(ratings: DataFrame, requests: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Profiles of requested users from ratings and (possibly repeated) request lines."""
    return user_profiles(split_holdout(ratings, latest_requests(requests, order_by)))


def profile_ratings(profiles: DataFrame) -> DataFrame:
    """Back from profiles to flagged rating rows: (user_id, movie_id, rating, is_target)."""
    t = profiles.select("user_id", F.inline("targets")).withColumn("is_target", F.lit(True))
    h = profiles.select("user_id", F.inline("history")).withColumn("is_target", F.lit(False))
    return t.unionByName(h)


def target_actuals(split: DataFrame) -> DataFrame:
    """(user_id, movie_id, actual): one row per target key, the largest target rating."""
    return (split.where("is_target")
            .groupBy("user_id", "movie_id")
            .agg(F.max("rating").alias("actual")))


def held_out_ratings(profiles: DataFrame) -> DataFrame:
    """Ground truth from profiles: one row per target key with its largest rating."""
    return (profiles.select("user_id", F.inline("targets"))
            .groupBy("user_id", "movie_id")
            .agg(F.max("rating").alias("actual")))


def user_rating_vectors(ratings: DataFrame) -> DataFrame:
    """(user_id, ratings, n_ratings): every user's sparse rating vector, sorted by movie, rating."""
    return (ratings.groupBy("user_id")
            .agg(F.array_sort(F.collect_list(F.struct("movie_id", "rating"))).alias("ratings"),
                 F.count("*").alias("n_ratings")))
