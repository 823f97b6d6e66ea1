"""Plain-SQL statements of the final results of the streaming jobs (DuckDB, tables as views).

A streaming job's final state must not depend on how its input was cut into
micro-batches, so each statement is simply the batch computation of that state.
"""

from __future__ import annotations

from kinrate.plans import jobs_sql as batch

STREAM_LOAD_RATING_LINES = batch.LOAD_RATING_LINES
STREAM_SCORE_PREDICTION_LINES = batch.SCORE_PREDICTION_LINES

STREAM_MOVIE_RATING_COUNTS = """
SELECT movie_id, count(*) AS n_ratings, sum(rating) AS sum_rating, sum(rating) / count(*) AS mean_rating,
       max(loaded_at) AS last_loaded_at
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id"""

STREAM_LATEST_REQUESTS = """
SELECT user_id, max(line_no) AS line_no, list_sort(list_distinct(arg_max(movie_ids, line_no))) AS movie_ids
FROM rating_requests GROUP BY user_id"""

STREAM_DAILY_RATING_COUNTS = """
WITH d AS (
  SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day,
         epoch_us(loaded_at) > (CAST(epoch(CAST(timezone('UTC', rated_at) AS DATE)) AS BIGINT) + 86400 + 172800)
                               * 1000000 AS is_late
  FROM movie_ratings WHERE rated_at IS NOT NULL)
SELECT day, count(*) FILTER (WHERE NOT is_late) AS on_time, count(*) FILTER (WHERE is_late) AS late
FROM d GROUP BY day"""

STREAM_PREDICT_FROM_NEIGHBOR_LINES = "WITH " + batch._NEIGHBOR_LINES + """,
v AS (SELECT user_id, similarity, unnest(evidence, recursive := true) FROM nlv)
SELECT user_id, movie_id, sum(similarity) AS weight,
       CASE WHEN sum(similarity) <> 0 THEN sum(similarity * rating) / sum(similarity) END AS prediction
FROM v GROUP BY user_id, movie_id"""

STREAM_RUN_METRICS = "WITH " + batch._PARTIALS + """,
e AS (SELECT run_id, sum(n) AS n, sum(sum_error) AS sum_error FROM epv GROUP BY run_id),
h AS (SELECT run_id, sum(correct) AS correct, sum(wrong) AS wrong FROM hpv GROUP BY run_id)
SELECT coalesce(e.run_id, h.run_id) AS run_id, CAST(coalesce(e.n, 0) AS BIGINT) AS n,
       coalesce(e.sum_error, 0.0) AS sum_error,
       CASE WHEN coalesce(e.n, 0) = 0 THEN 'NaN'::DOUBLE ELSE e.sum_error / e.n END AS mean_relative_error,
       CAST(coalesce(h.correct, 0) AS BIGINT) AS correct, CAST(coalesce(h.wrong, 0) AS BIGINT) AS wrong
FROM e FULL OUTER JOIN h ON e.run_id = h.run_id"""

STREAM_PROFILES = batch.BUILD_PROFILES

SCALAR = {
    "stream_load_rating_lines": STREAM_LOAD_RATING_LINES,
    "stream_movie_rating_counts": STREAM_MOVIE_RATING_COUNTS,
    "stream_daily_rating_counts": STREAM_DAILY_RATING_COUNTS,
    "stream_predict_from_neighbor_lines": STREAM_PREDICT_FROM_NEIGHBOR_LINES,
    "stream_score_prediction_lines": STREAM_SCORE_PREDICTION_LINES,
    "stream_run_metrics": STREAM_RUN_METRICS,
}
NESTED = {
    "stream_latest_requests": STREAM_LATEST_REQUESTS,
    "stream_profiles": STREAM_PROFILES,
}
