"""Descriptive statistics of the rating log: activity, data quality and skew.

All are single grouped aggregates (partial aggregation before the shuffle); top-k
reports use ``orderBy().limit()``, which Spark plans as a per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
LATE_AFTER_SECONDS = 48 * 3600


def utc_date(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / SECONDS_PER_DAY).cast("int"))


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: rating rows, distinct raters, mean, min and max rating."""
    return (ratings.groupBy("movie_id")
            .agg(F.count("*").alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
                 F.avg("rating").alias("mean_rating"), F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating")))


def user_rating_stats(log: DataFrame) -> DataFrame:
    """Per user with a rating: rows, distinct movies, mean rating, first and last rated_at."""
    return (log.where(F.col("rating").isNotNull()).groupBy("user_id")
            .agg(F.count("*").alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies"),
                 F.avg("rating").alias("mean_rating"), F.min("rated_at").alias("first_rated_at"),
                 F.max("rated_at").alias("last_rated_at")))


def rating_value_counts(log: DataFrame) -> DataFrame:
    """Rows and distinct users per (shard, rating value), null ratings as their own group."""
    r = F.col("rating")
    return (log.groupBy("shard", "rating")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("users"))
            .withColumn("out_of_range", F.coalesce((r < 0.5) | (r > 5), F.lit(False))))


def conflicting_ratings(log: DataFrame) -> DataFrame:
    """(user, movie) keys rated more than once: counts, value range and the latest value.

    The latest row is the one with the largest loaded_at, then rated_at (null lowest),
    then rating -- the order of the struct compared by ``max_by``.
    """
    order = F.struct("loaded_at", "rated_at", "rating")
    return (log.where(F.col("rating").isNotNull())
            .groupBy("user_id", "movie_id")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("rating").alias("n_values"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                 F.max_by("rating", order).alias("latest_rating"))
            .where(F.col("n_rows") >= 2))


def repeated_rows(log: DataFrame) -> DataFrame:
    """Rows loaded more than once, identical in every column (null equals null)."""
    cols = ["user_id", "movie_id", "rating", "rated_at", "loaded_at", "shard"]
    return log.groupBy(*cols).agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)


def late_ratings(log: DataFrame) -> DataFrame:
    """Per shard: rows, rows loaded more than 48 hours after rated_at, rows without rated_at,
    and the largest delay in days."""
    delay = F.unix_micros("loaded_at") - F.unix_micros("rated_at")
    return (log.groupBy("shard")
            .agg(F.count("*").alias("n_rows"),
                 F.count_if(delay > F.lit(LATE_AFTER_SECONDS * 1_000_000)).alias("late"),
                 F.count_if(F.col("rated_at").isNull()).alias("no_rated_at"),
                 (F.max(delay) / F.lit(SECONDS_PER_DAY * 1e6)).alias("max_delay_days")))


def monthly_activity(log: DataFrame) -> DataFrame:
    """Per UTC month of rated_at: rating rows, distinct users and movies, mean rating."""
    rows = log.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    return (rows.groupBy(F.trunc(utc_date("rated_at"), "month").alias("month"))
            .agg(F.count("*").alias("ratings"), F.count_distinct("user_id").alias("users"),
                 F.count_distinct("movie_id").alias("movies"), F.avg("rating").alias("mean_rating")))


def _ranked(top: DataFrame, *order) -> DataFrame:
    # ``top`` already holds at most k rows; numbering them needs no large shuffle.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_raters(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most rating rows and their share of all rows."""
    per_user = ratings.groupBy("user_id").agg(F.count("*").alias("ratings"))
    order = (F.col("ratings").desc(), F.col("user_id").asc())
    top = per_user.orderBy(*order).limit(k)
    total = ratings.agg(F.count("*").alias("total"))
    ranked = _ranked(top, *order)
    return (ranked.select("rank", "user_id", "ratings",
                          (F.col("ratings") / total.scalar()).alias("share"))
            .orderBy("rank"))


def popular_movies(ratings: DataFrame, titles: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` movies with the most distinct raters, with their catalog title."""
    per_movie = ratings.groupBy("movie_id").agg(F.count_distinct("user_id").alias("users"))
    order = (F.col("users").desc(), F.col("movie_id").asc())
    top = _ranked(per_movie.orderBy(*order).limit(k), *order)
    return (top.join(titles.select("movie_id", "title"), "movie_id", "left")
            .select("rank", "movie_id", "users", "title")
            .orderBy("rank"))


def orphan_movies(log: DataFrame, titles: DataFrame) -> DataFrame:
    """Movies of the log (null ratings included) absent from the catalog, with their activity."""
    return (log.join(titles.select("movie_id"), "movie_id", "left_anti")
            .groupBy("movie_id")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
                 F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")))


def request_diagnostics(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per request line: whether it is the user's effective line and how many movies it targets.

    The log is first cut down to the requested users' distinct (user, movie) keys, so that a
    popular movie or a busy user does not gather in one task of the joins that follow.
    """
    last = requests.groupBy("user_id").agg(F.max("line_no").alias("last_line"))
    rated = (ratings.select("user_id", "movie_id").join(requests.select("user_id").distinct(), "user_id")
             .distinct())
    raters = rated.select("user_id").distinct().withColumn("has", F.lit(True))
    items = (requests.select("line_no", "user_id", F.explode(F.array_distinct("movie_ids")).alias("movie_id"))
             .join(rated, ["user_id", "movie_id"])
             .groupBy("line_no").agg(F.count("*").cast("int").alias("n_rated")))
    is_latest = F.col("line_no") == F.col("last_line")
    return (requests.join(last, "user_id").join(items, "line_no", "left").join(raters, "user_id", "left")
            .select("line_no", "user_id", is_latest.alias("is_latest"),
                    F.when(~is_latest, F.col("last_line")).alias("replaced_by"),
                    F.size("movie_ids").alias("n_items"),
                    F.size(F.array_distinct("movie_ids")).alias("n_distinct"),
                    F.coalesce("n_rated", F.lit(0)).alias("n_rated"),
                    F.coalesce("has", F.lit(False)).alias("user_has_ratings")))
