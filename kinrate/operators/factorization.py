"""A low-rank factor model (alternating least squares) as an alternative predictor.

The model is trained on every rating except the held-out targets and predicts the
target keys, which are then scored exactly like the neighbor chain. Spark's ALS needs
integer ids, so users and movies are first given dense indexes computed on the
executors from partition positions (no id list passes through the driver).
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinrate.session import checkpoint_root, materialize


def dense_index(values: DataFrame, column: str, index: str) -> DataFrame:
    """(column, index): a dense 0-based int index over the distinct values of ``column``.

    Each distinct value gets (partition, position in partition); the per-partition row
    counts -- one row per partition -- give each partition's offset. The distinct values
    are checkpointed first so that counting and numbering see the same rows.
    """
    distinct = materialize(values.select(column).distinct())
    numbered = distinct.select(column, F.spark_partition_id().alias("_part"),
                               F.monotonically_increasing_id().alias("_mid"))
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    numbered = numbered.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    counts = numbered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (numbered.join(offsets, "_part")
            .select(column, (F.col("_offset") + F.col("_pos")).cast("int").alias(index)))


def als_predictions(train: DataFrame, keys: DataFrame, rank: int = 10, max_iter: int = 10,
                    reg_param: float = 0.1, seed: int = 42) -> DataFrame:
    """(user_id, movie_id, prediction) for ``keys``; null where a user or movie is unseen in training."""
    checkpoint_root(train.sparkSession)
    users = dense_index(train.select("user_id").unionByName(keys.select("user_id")), "user_id", "u")
    movies = dense_index(train.select("movie_id").unionByName(keys.select("movie_id")), "movie_id", "m")
    t = train.join(users, "user_id").join(movies, "movie_id")
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, userCol="u", itemCol="m",
                ratingCol="rating", coldStartStrategy="nan", seed=seed, checkpointInterval=5).fit(t)
    k = keys.join(users, "user_id").join(movies, "movie_id")
    pred = model.transform(k)
    return pred.select("user_id", "movie_id",
                       F.when(~F.isnan("prediction"), F.col("prediction").cast("double")).alias("prediction"))
