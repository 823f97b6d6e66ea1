"""Prediction: the similarity-weighted mean of the neighbors' ratings.

Each evidence entry of a neighbor pair (u, v) is one vote for (u, movie): v's rating,
weighted by the pair's similarity. No top-k, mean-centering or clamping is applied.
The vote table is generated per row and aggregated with a partial sum per task, so
only one small row per (user, movie) and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.functions.scoring import ratio_or_null


def weighted_votes(neighbors: DataFrame) -> DataFrame:
    """(user_id, neighbor_id, movie_id, similarity, rating): one row per evidence entry."""
    return neighbors.select("user_id", "neighbor_id", "similarity", F.inline("evidence"))


def weighted_mean_ratings(votes: DataFrame) -> DataFrame:
    """(user_id, movie_id, prediction) = sum(similarity * rating) / sum(similarity).

    The prediction is null when the weights sum to 0.
    """
    return (votes.groupBy("user_id", "movie_id")
            .agg(F.sum(F.col("similarity") * F.col("rating")).alias("_num"),
                 F.sum("similarity").alias("_den"))
            .select("user_id", "movie_id", ratio_or_null("_num", "_den").alias("prediction")))


def predict_ratings(neighbors: DataFrame) -> DataFrame:
    """Predictions from a neighbor table (either search strategy, or parsed neighbor lines)."""
    return weighted_mean_ratings(weighted_votes(neighbors))


def vote_statistics(neighbors: DataFrame) -> DataFrame:
    """Per (user_id, movie_id): votes, distinct voters, vote range, total weight and prediction."""
    return (weighted_votes(neighbors).groupBy("user_id", "movie_id")
            .agg(F.count("*").alias("votes"),
                 F.count_distinct("neighbor_id").alias("voters"),
                 F.min("rating").alias("min_vote"),
                 F.max("rating").alias("max_vote"),
                 F.sum("similarity").alias("weight"),
                 F.sum(F.col("similarity") * F.col("rating")).alias("_num"))
            .withColumn("prediction", ratio_or_null("_num", "weight"))
            .drop("_num"))
