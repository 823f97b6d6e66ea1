"""Parquet tables of a dataset folder, and the rating input derived from them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def rated(movie_ratings: DataFrame) -> DataFrame:
    """The rating input: rows with a rating, repeats kept, as (user_id, movie_id, rating).

    The filter and the three-column projection reach the Parquet scan, so only those
    columns are read and row groups without ratings can be skipped.
    """
    return (movie_ratings
            .where(F.col("rating").isNotNull())
            .select("user_id", "movie_id", "rating"))


def union_shards(*tables: DataFrame) -> DataFrame:
    """Bag union of same-shaped inputs, matched by column name."""
    if not tables:
        raise ValueError("union_shards needs at least one table")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out
