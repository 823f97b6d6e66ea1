"""Record shapes of kinrate's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# A (movie, rating) entry of a profile, a rating vector or a neighbor's evidence.
PAIR = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])
PAIRS = T.ArrayType(PAIR, containsNull=False)

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])

PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("targets", PAIRS),
    T.StructField("history", PAIRS),
])

NEIGHBORS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("neighbor_id", T.LongType()),
    T.StructField("similarity", T.DoubleType()),
    T.StructField("evidence", PAIRS),
])

PREDICTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
])

ERROR_SUMMARIES = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("sum_error", T.DoubleType()),
])

HIT_SUMMARIES = T.StructType([
    T.StructField("correct", T.LongType()),
    T.StructField("wrong", T.LongType()),
])

# Source tables as stored in Parquet.
MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("shard", T.IntegerType()),
])

RATING_REQUESTS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_ids", T.ArrayType(T.StringType())),
])

RATING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

PREDICTION_LINES = RATING_LINES

NEIGHBOR_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

EVAL_PARTIALS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

MOVIE_TITLES = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "movie_ratings": MOVIE_RATINGS,
    "rating_requests": RATING_REQUESTS,
    "rating_lines": RATING_LINES,
    "prediction_lines": PREDICTION_LINES,
    "neighbor_lines": NEIGHBOR_LINES,
    "eval_partials": EVAL_PARTIALS,
    "movie_titles": MOVIE_TITLES,
}
