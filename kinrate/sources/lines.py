"""Parsers for the raw text lines that earlier runs and batch loads leave behind.

Each ``classify_*`` function adds the parsed columns and a boolean ``is_valid`` to a
table of lines; :func:`valid_rows` and :func:`rejected_rows` then split it into typed
rows and a quarantine of malformed lines. The parsing is plain column expressions
(split, regular expressions, casts), evaluated per row inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinrate.functions.parsing import (
    UNSIGNED_INTEGER,
    is_finite,
    parse_double,
    parse_long,
    parse_pairs,
    split_fields,
    strip_ws,
    unescape_id,
)
from kinrate.functions.scoring import round_half_up


def classify_rating_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse ``user,movie,rating[,more...]`` lines.

    Fields are split on commas with empty trailing fields dropped, then trimmed. A line
    is valid with at least three fields, an ASCII integer user (optional minus, leading
    zeros allowed), a non-empty movie and a finite decimal rating; later fields are
    ignored.
    """
    f = F.col("_fields")
    out = (lines
           .withColumn("_fields", split_fields(value))
           .withColumn("user_id", parse_long(F.get(f, 0)))
           .withColumn("movie_id", F.get(f, 1))
           .withColumn("rating", parse_double(F.get(f, 2))))
    ok = ((F.size(f) >= 3) & F.col("user_id").isNotNull()
          & (F.length("movie_id") > 0) & is_finite("rating"))
    return out.withColumn("is_valid", F.coalesce(ok, F.lit(False))).drop("_fields")


def classify_request_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse ``user,movie,movie,...`` lines.

    Split on commas, fields trimmed. The first field must be an ASCII integer user; an empty one
    makes the line malformed. ``movie_ids`` keeps the later non-empty fields in line order.
    """
    f = F.col("_fields")
    return (lines
            .withColumn("_fields", F.transform(F.split(value, ","), strip_ws))
            .withColumn("user_id", parse_long(F.get(f, 0)))
            .withColumn("movie_ids", F.filter(F.slice(f, F.lit(2), F.size(f)), lambda s: F.length(s) > 0))
            .withColumn("is_valid", F.col("user_id").isNotNull()).drop("_fields"))


def classify_prediction_lines(lines: DataFrame, value: str = "value", special: bool = False,
                              escaped: bool = False) -> DataFrame:
    """Parse ``user:movie,prediction`` lines; ``escaped`` ones hold movie ids as this library writes them.

    Surrounding white space is ignored. The key must hold exactly one colon, an ASCII
    integer user and a non-empty movie; the prediction must be a decimal number. Fields
    after a second comma are ignored.
    """
    f, k = F.col("_fields"), F.col("_key")
    out = (lines
           .withColumn("_fields", F.split(strip_ws(value), ","))
           .withColumn("_key", F.split(F.get(f, 0), ":"))
           .withColumn("user_id", parse_long(F.get(k, 0)))
           .withColumn("movie_id", F.get(k, 1))
           .withColumn("prediction", parse_double(F.get(f, 1), special)))
    ok = ((F.size(f) >= 2) & (F.size(k) == 2) & F.col("user_id").isNotNull()
          & (F.length("movie_id") > 0) & F.col("prediction").isNotNull())
    out = out.withColumn("is_valid", F.coalesce(ok, F.lit(False))).drop("_fields", "_key")
    if escaped:
        out = out.withColumn("movie_id", unescape_id("movie_id"))
    if special:
        # A NaN prediction is how a weightless (null) prediction was written.
        out = out.withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction")))
    return out


def classify_neighbor_lines(lines: DataFrame, value: str = "value", escaped: bool = False) -> DataFrame:
    """Parse ``user,neighbor,similarity,movie:rating,...`` lines; ``escaped`` as for prediction lines.

    Split on commas with empty trailing fields dropped, fields trimmed. Valid with at
    least three fields, ASCII integer user and neighbor, a finite decimal similarity and
    every later field a ``movie:rating`` item (exactly one colon, non-empty movie,
    decimal rating). ``evidence`` keeps the items in line order, repeats included.
    """
    f = F.col("_fields")
    rest = F.slice(f, F.lit(4), F.greatest(F.size(f) - 3, F.lit(0)))
    pairs, pairs_ok = parse_pairs(rest, escaped)
    # Exploded, the fields are a column that filters read; otherwise each use in a filter splits the line again.
    out = (lines
           .withColumn("_fields", F.explode(F.array(split_fields(value))))
           .withColumn("user_id", parse_long(F.get(f, 0)))
           .withColumn("neighbor_id", parse_long(F.get(f, 1)))
           .withColumn("similarity", parse_double(F.get(f, 2)))
           .withColumn("evidence", pairs)
           .withColumn("_pairs_ok", pairs_ok))
    ok = ((F.size(f) >= 3) & F.col("user_id").isNotNull() & F.col("neighbor_id").isNotNull()
          & is_finite("similarity") & F.col("_pairs_ok"))
    return out.withColumn("is_valid", F.coalesce(ok, F.lit(False))).drop("_fields", "_pairs_ok")


def _two_fields(value: str) -> tuple:
    parts = F.split(strip_ws(value), ",")
    return parts, F.get(parts, 0), F.get(parts, 1)


def classify_error_partials(partials: DataFrame, value: str = "value", special: bool = False) -> DataFrame:
    """Parse ``count,sum_error`` partials: exactly two fields, an ASCII count and a decimal sum.

    ``special`` also accepts a NaN or infinite sum, as a run with zero actual ratings writes it.
    """
    parts, a, b = _two_fields(value)
    out = (partials
           .withColumn("n", parse_long(a, UNSIGNED_INTEGER))
           .withColumn("sum_error", parse_double(b, special)))
    ok = (F.size(parts) == 2) & F.col("n").isNotNull() & F.col("sum_error").isNotNull()
    return out.withColumn("is_valid", F.coalesce(ok, F.lit(False)))


def classify_hit_partials(partials: DataFrame, value: str = "value") -> DataFrame:
    """Parse ``correct,wrong`` partials; a decimal ``wrong`` is rounded half up (12.0 -> 12)."""
    parts, a, b = _two_fields(value)
    wrong = parse_double(b)
    out = (partials
           .withColumn("correct", parse_long(a, UNSIGNED_INTEGER))
           .withColumn("wrong", F.when(is_finite(wrong), round_half_up(wrong, guard=0.0)).cast("bigint")))
    ok = (F.size(parts) == 2) & F.col("correct").isNotNull() & F.col("wrong").isNotNull()
    return out.withColumn("is_valid", F.coalesce(ok, F.lit(False)))


def valid_rows(classified: DataFrame, columns: list[str]) -> DataFrame:
    """The typed rows of valid lines."""
    return classified.where("is_valid").select(*columns)


def rejected_rows(classified: DataFrame, columns: list[str]) -> DataFrame:
    """The quarantine: malformed lines as they arrived, with their ids."""
    return classified.where(~F.col("is_valid")).select(*columns)


REQUEST_LINE_COLUMNS = ["line_id", "received_at", "user_id", "movie_ids"]
RATING_LINE_COLUMNS = ["line_id", "shard", "user_id", "movie_id", "rating"]
PREDICTION_LINE_COLUMNS = ["line_id", "shard", "user_id", "movie_id", "prediction"]
NEIGHBOR_LINE_COLUMNS = ["line_id", "user_id", "neighbor_id", "similarity", "evidence"]
ERROR_PARTIAL_COLUMNS = ["line_id", "run_id", "shard", "n", "sum_error"]
HIT_PARTIAL_COLUMNS = ["line_id", "run_id", "shard", "correct", "wrong"]


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed ratings, quarantine) of a rating-lines table."""
    c = classify_rating_lines(lines)
    return valid_rows(c, RATING_LINE_COLUMNS), rejected_rows(c, ["line_id", "shard", "value"])


def parse_request_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed requests, quarantine) of a request-lines table."""
    c = classify_request_lines(lines)
    return valid_rows(c, REQUEST_LINE_COLUMNS), rejected_rows(c, ["line_id", "received_at", "value"])


def parse_prediction_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed predictions, quarantine) of a prediction-lines table."""
    c = classify_prediction_lines(lines)
    return valid_rows(c, PREDICTION_LINE_COLUMNS), rejected_rows(c, ["line_id", "shard", "value"])


def parse_neighbor_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed edges, quarantine) of a neighbor-lines table."""
    c = classify_neighbor_lines(lines)
    return valid_rows(c, NEIGHBOR_LINE_COLUMNS), rejected_rows(c, ["line_id", "value"])


def parse_error_partials(partials: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid error partials, quarantine) among the rows of kind ``error``."""
    c = classify_error_partials(partials.where(F.col("kind") == "error"))
    return valid_rows(c, ERROR_PARTIAL_COLUMNS), rejected_rows(c, ["line_id", "run_id", "shard", "value"])


def parse_hit_partials(partials: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid hit partials, quarantine) among the rows of kind ``hit``."""
    c = classify_hit_partials(partials.where(F.col("kind") == "hit"))
    return valid_rows(c, HIT_PARTIAL_COLUMNS), rejected_rows(c, ["line_id", "run_id", "shard", "value"])
