"""Structured Streaming versions of kinrate's loading, counting and scoring jobs.

Each job has two layers:

* ``start_*(source, out_dir, ...)`` wires a streaming DataFrame to its sinks and
  returns the running :class:`~pyspark.sql.streaming.StreamingQuery`. The checkpoint
  lives in ``out_dir/checkpoint``; starting again with the same ``out_dir`` resumes
  from it, without losing or repeating rows (outputs are per-batch and idempotent).
* ``stream_*(spark, data_dir)`` reads a dataset table as a file stream, runs it until
  everything available is processed (``availableNow``), and returns the final state
  read back from the stored tables -- the job's final result.

Stateful jobs use Spark's own streaming aggregation (state store, update mode) and
upsert the changed keys of every micro-batch into an :class:`UpsertTable`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kinrate import schemas
from kinrate.functions.scoring import mean_or_nan, ratio_or_null
from kinrate.operators import evaluate as ev
from kinrate.operators.profiles import latest_requests, target_actuals
from kinrate.operators.stats import utc_date
from kinrate.plans import inputs as I
from kinrate.session import new_run_dir
from kinrate.sources import lines as L
from kinrate.streaming.store import AppendTable, MergedTable, UpsertTable

LATE_AFTER_SECONDS = 48 * 3600


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A dataset table read as a file stream (new files of the table arrive as new data).

    The path is written as a pattern, which takes a single file and a folder of files alike.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(data_dir, f"{name}.parque[t]"))


def _start(stream: DataFrame, out_dir: str, handle, mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(handle)
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


# ------------------------------------------------------------------ stateless loading

def start_load_rating_lines(source: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Valid lines to ``table``, malformed lines to ``quarantine``, per micro-batch."""
    table, quarantine = AppendTable(os.path.join(out_dir, "table")), AppendTable(os.path.join(out_dir, "quarantine"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        c = L.classify_rating_lines(batch).cache()
        table.write(L.valid_rows(c, L.RATING_LINE_COLUMNS), batch_id)
        quarantine.write(L.rejected_rows(c, ["line_id", "shard", "value"]), batch_id)
        c.unpersist()

    return _start(source, out_dir, handle, **kw)


def stream_load_rating_lines(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Raw rating lines parsed as they arrive; final typed table."""
    out = run_dir or new_run_dir(spark, "stream_load_rating_lines")
    _run(start_load_rating_lines(table_stream(spark, data_dir, "rating_lines"), out))
    schema = T.StructType([T.StructField(c, t) for c, t in
                           [("line_id", T.LongType()), ("shard", T.IntegerType()), ("user_id", T.LongType()),
                            ("movie_id", T.StringType()), ("rating", T.DoubleType())]])
    return AppendTable(os.path.join(out, "table")).read(spark, schema).select(*L.RATING_LINE_COLUMNS)


# ------------------------------------------------------------------ stateful aggregates

def _upsert_handler(store: UpsertTable, finish=None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write(finish(batch) if finish else batch, batch_id)
    return handle


def start_movie_rating_counts(source: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    counts = (source.where(F.col("rating").isNotNull()).groupBy("movie_id")
              .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("sum_rating"),
                   F.max("loaded_at").alias("last_loaded_at")))
    store = UpsertTable(os.path.join(out_dir, "counts"), ["movie_id"])
    return _start(counts, out_dir, _upsert_handler(store), mode="update", **kw)


def stream_movie_rating_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per-movie rating count, sum, mean and last load time, kept current as ratings stream in."""
    out = run_dir or new_run_dir(spark, "stream_movie_rating_counts")
    _run(start_movie_rating_counts(table_stream(spark, data_dir, "movie_ratings"), out))
    rows = UpsertTable(os.path.join(out, "counts"), ["movie_id"]).read(spark)
    return rows.select("movie_id", "n_ratings", "sum_rating",
                       (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"), "last_loaded_at")


def start_latest_requests(source: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Each user's request line with the largest line_no; arrival order does not matter."""
    latest = (source.groupBy("user_id")
              .agg(F.max("line_no").alias("line_no"), F.max_by("movie_ids", "line_no").alias("movie_ids")))
    store = UpsertTable(os.path.join(out_dir, "requests"), ["user_id"])

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("user_id", "line_no", F.array_sort(F.array_distinct("movie_ids")).alias("movie_ids"))

    return _start(latest, out_dir, _upsert_handler(store, finish), mode="update", **kw)


def stream_latest_requests(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each user's effective request (distinct movies, sorted) as request lines stream in."""
    out = run_dir or new_run_dir(spark, "stream_latest_requests")
    _run(start_latest_requests(table_stream(spark, data_dir, "rating_requests"), out))
    return UpsertTable(os.path.join(out, "requests"), ["user_id"]).read(spark).select(
        "user_id", "line_no", "movie_ids")


def start_profiles(source: DataFrame, latest: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Profiles of requested users kept current: a stream-static join with the effective requests
    and a per-user aggregate whose changed users are upserted each micro-batch."""
    flagged = (source.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
               .join(latest.select("user_id", "movie_ids"), "user_id")
               .withColumn("is_target", F.coalesce(F.array_contains("movie_ids", F.col("movie_id")), F.lit(False))))
    pair = F.struct("movie_id", "rating")
    profiles = (flagged.groupBy("user_id")
                .agg(F.collect_list(F.when(F.col("is_target"), pair)).alias("targets"),
                     F.collect_list(F.when(~F.col("is_target"), pair)).alias("history")))
    store = UpsertTable(os.path.join(out_dir, "profiles"), ["user_id"])

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("user_id", F.array_sort("targets").alias("targets"),
                            F.array_sort("history").alias("history"))

    return _start(profiles, out_dir, _upsert_handler(store, finish), mode="update", **kw)


def stream_profiles(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Requested users' profiles kept current while ratings stream in."""
    out = run_dir or new_run_dir(spark, "stream_profiles")
    latest = latest_requests(I.requests(spark, data_dir))
    _run(start_profiles(table_stream(spark, data_dir, "movie_ratings"), latest, out))
    return UpsertTable(os.path.join(out, "profiles"), ["user_id"]).read(spark).select("user_id", "targets", "history")


def start_daily_rating_counts(source: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Per rating day: on-time counts as additive per-batch partials, late rows to a side table.

    A row is on time when loaded_at is at most 48 hours after the end of its UTC day,
    so the split depends on the row alone. Each micro-batch also records its progress
    mark (the largest loaded_at seen). Rows arrive in loaded_at order, so once the mark
    passes a day's limit no on-time row for that day can still arrive: the batch that
    moves the mark past the limit writes the day's final on-time count to ``final``.
    Partials are one small file per batch holding one row per day the batch touched;
    a batch reads them filtered to the days it closes.
    """
    day_end = (F.unix_date("day") + 1) * 86400
    rows = (source.where(F.col("rated_at").isNotNull())
            .withColumn("day", utc_date("rated_at"))
            .withColumn("limit", F.timestamp_seconds(day_end + LATE_AFTER_SECONDS)))
    on_time_path = os.path.join(out_dir, "on_time")
    late = AppendTable(os.path.join(out_dir, "late"))
    marks = AppendTable(os.path.join(out_dir, "marks"))
    final = AppendTable(os.path.join(out_dir, "final"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = batch.withColumn("is_late", F.col("loaded_at") > F.col("limit")).cache()
        (b.where(~F.col("is_late")).groupBy("day", "limit").agg(F.count("*").alias("on_time"))
         .coalesce(1).write.mode("overwrite").parquet(os.path.join(on_time_path, f"batch_id={batch_id}")))
        late.write(b.where("is_late").drop("is_late"), batch_id)
        marks.write(b.agg(F.max("loaded_at").alias("mark")), batch_id)
        b.unpersist()
        bounds = (spark.read.parquet(marks.path).where(F.col("batch_id") <= batch_id)
                  .agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("mark"))).alias("before"),
                       F.max("mark").alias("now"))
                  .collect()[0])
        if bounds["now"] is None or (bounds["before"] is not None and bounds["now"] <= bounds["before"]):
            final.write(spark.createDataFrame([], "day date, on_time bigint"), batch_id)
            return
        closing = F.col("limit") < F.lit(bounds["now"])
        if bounds["before"] is not None:
            closing = closing & (F.col("limit") >= F.lit(bounds["before"]))
        parts = spark.read.parquet(on_time_path).where(F.col("batch_id") <= batch_id)
        closed = parts.where(closing).groupBy("day").agg(F.sum("on_time").alias("on_time"))
        final.write(closed, batch_id)

    return _start(rows, out_dir, handle, **kw)


def stream_daily_rating_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily on-time and late rating counts from the streaming log."""
    out = run_dir or new_run_dir(spark, "stream_daily_rating_counts")
    _run(start_daily_rating_counts(table_stream(spark, data_dir, "movie_ratings"), out))
    on_time = (spark.read.parquet(os.path.join(out, "on_time")).groupBy("day")
               .agg(F.sum("on_time").alias("on_time")))
    # Days the stream has already finalized agree with these totals (tested); the final
    # state covers every day, closed or not.
    late = (AppendTable(os.path.join(out, "late")).read(spark).groupBy("day")
            .agg(F.count("*").alias("late")))
    return (on_time.join(late, "day", "full")
            .select("day", F.coalesce("on_time", F.lit(0)).alias("on_time"),
                    F.coalesce("late", F.lit(0)).alias("late")))


def start_predict_from_neighbor_lines(source: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    valid = L.valid_rows(L.classify_neighbor_lines(source), L.NEIGHBOR_LINE_COLUMNS)
    votes = valid.select("user_id", "similarity", F.inline("evidence"))
    sums = (votes.groupBy("user_id", "movie_id")
            .agg(F.sum("similarity").alias("weight"),
                 F.sum(F.col("similarity") * F.col("rating")).alias("weighted_sum")))
    store = UpsertTable(os.path.join(out_dir, "predictions"), ["user_id", "movie_id"])
    return _start(sums, out_dir, _upsert_handler(store), mode="update", **kw)


def stream_predict_from_neighbor_lines(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Predictions updated as neighbor lines stream in."""
    out = run_dir or new_run_dir(spark, "stream_predict_from_neighbor_lines")
    _run(start_predict_from_neighbor_lines(table_stream(spark, data_dir, "neighbor_lines"), out))
    rows = UpsertTable(os.path.join(out, "predictions"), ["user_id", "movie_id"]).read(spark)
    return rows.select("user_id", "movie_id", "weight", ratio_or_null("weighted_sum", "weight").alias("prediction"))


def _best_predictions(out_dir: str) -> MergedTable:
    return MergedTable(os.path.join(out_dir, "predictions"), ev.best_predictions)


def start_score_prediction_lines(source: DataFrame, actuals: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Quarantine malformed lines, keep each key's largest prediction so far, and write the
    running metrics (against the fixed actuals) after every micro-batch.

    Each batch stores its own per-key maxima; the current prediction of a key is the
    maximum over stored batches, so a replayed batch changes nothing.
    """
    best = _best_predictions(out_dir)
    quarantine = AppendTable(os.path.join(out_dir, "quarantine"))
    metrics = AppendTable(os.path.join(out_dir, "metrics"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        c = L.classify_prediction_lines(batch).cache()
        quarantine.write(L.rejected_rows(c, ["line_id", "shard", "value"]), batch_id)
        best.write(ev.best_predictions(L.valid_rows(c, L.PREDICTION_LINE_COLUMNS)), batch_id)
        c.unpersist()
        current = best.read(batch.sparkSession, upto=batch_id)
        metrics.write(ev.metrics(ev.score(ev.align_predictions(current, actuals))), batch_id)

    return _start(source, out_dir, handle, **kw)


def current_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each key's largest prediction over all stored micro-batches."""
    return _best_predictions(out_dir).read(spark, schemas.PREDICTIONS)


def stream_score_prediction_lines(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stored prediction lines scored as they stream in; final (n, mean error, correct, wrong)."""
    out = run_dir or new_run_dir(spark, "stream_score_prediction_lines")
    actuals = target_actuals(I.holdout_split(spark, data_dir))
    _run(start_score_prediction_lines(table_stream(spark, data_dir, "prediction_lines"), actuals, out))
    return ev.metrics(ev.score(ev.align_predictions(current_predictions(spark, out), actuals)))


def start_run_metrics(source: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    err = L.classify_error_partials(source.where(F.col("kind") == "error"))
    hit = L.classify_hit_partials(source.where(F.col("kind") == "hit"))
    parts = (err.where("is_valid").select("run_id", "n", "sum_error", F.lit(None).cast("bigint").alias("correct"),
                                          F.lit(None).cast("bigint").alias("wrong"))
             .unionByName(hit.where("is_valid").select("run_id", F.lit(None).cast("bigint").alias("n"),
                                                       F.lit(None).cast("double").alias("sum_error"),
                                                       "correct", "wrong")))
    totals = (parts.groupBy("run_id")
              .agg(F.sum("n").alias("n"), F.sum("sum_error").alias("sum_error"),
                   F.sum("correct").alias("correct"), F.sum("wrong").alias("wrong")))
    store = UpsertTable(os.path.join(out_dir, "runs"), ["run_id"])
    return _start(totals, out_dir, _upsert_handler(store), mode="update", **kw)


def stream_run_metrics(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per evaluation run: merged error and hit partials as they arrive."""
    out = run_dir or new_run_dir(spark, "stream_run_metrics")
    _run(start_run_metrics(table_stream(spark, data_dir, "eval_partials"), out))
    rows = UpsertTable(os.path.join(out, "runs"), ["run_id"]).read(spark)
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    s = F.coalesce("sum_error", F.lit(0.0))
    return rows.select("run_id", n.alias("n"), s.alias("sum_error"), mean_or_nan(s, n).alias("mean_relative_error"),
                       F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
                       F.coalesce("wrong", F.lit(0)).cast("bigint").alias("wrong"))
