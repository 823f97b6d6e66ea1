"""Streaming jobs: final state equals the batch statement, across batch cuts and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kinrate.plans import jobs
from kinrate.streaming import jobs as sj
from kinrate.streaming.jobs_sql import NESTED, SCALAR
from tests.compare import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SCALAR) + sorted(NESTED))
def test_stream_final_state_matches_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(getattr(sj, name)(spark, data_dir), data_dir, SCALAR.get(name) or NESTED[name], name)


def _arrive(spark, data_dir, table, folder, key, first):
    """Write a table into ``folder`` as one Parquet file per value of ``key``: the first
    ``first`` values now, the rest when the returned function is called."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    values = sorted(r[0] for r in df.select(key).distinct().collect())

    def write(vs):
        for v in vs:
            df.where(F.col(key) == v).coalesce(1).write.parquet(os.path.join(folder, f"part-{v}"))

    write(values[:first])
    return lambda: write(values[first:])


def _stream(spark, folder, table_schema, files_per_batch=1):
    return (spark.readStream.schema(table_schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_load_resumes_without_loss_or_repeats(spark, mid_dir, tmp_path):
    from kinrate.schemas import RATING_LINES
    arrive = str(tmp_path / "arrive")
    out = str(tmp_path / "out")
    # The first run sees three shards; the restart sees the rest as newly arrived files.
    rest = _arrive(spark, mid_dir, "rating_lines", arrive, "shard", 3)
    sj.start_load_rating_lines(_stream(spark, arrive, RATING_LINES), out).awaitTermination()
    rest()
    sj.start_load_rating_lines(_stream(spark, arrive, RATING_LINES), out).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "table")).drop("batch_id")
    expected = jobs.load_rating_lines(spark, mid_dir)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_counts_across_many_batches_and_a_restart(spark, mid_dir, tmp_path):
    from kinrate.schemas import MOVIE_RATINGS
    from kinrate.streaming.store import UpsertTable
    arrive = str(tmp_path / "arrive")
    out = str(tmp_path / "out")
    rest = _arrive(spark, mid_dir, "movie_ratings", arrive, "shard", 4)
    sj.start_movie_rating_counts(_stream(spark, arrive, MOVIE_RATINGS), out).awaitTermination()
    rest()
    sj.start_movie_rating_counts(_stream(spark, arrive, MOVIE_RATINGS), out).awaitTermination()
    got = {r.movie_id: (r.n_ratings, r.sum_rating)
           for r in UpsertTable(os.path.join(out, "counts"), ["movie_id"]).read(spark).collect()}
    stats = {r.movie_id: r.n_ratings for r in jobs.movie_rating_stats(spark, mid_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == stats


def test_daily_counts_finalize_days_once_the_stream_passes_them(spark, mid_dir, tmp_path):
    from kinrate.schemas import MOVIE_RATINGS
    arrive = str(tmp_path / "arrive")
    out = str(tmp_path / "out")
    df = spark.read.parquet(os.path.join(mid_dir, "movie_ratings.parquet"))
    # Arrival units in load order: each file holds one calendar year of loaded_at.
    q = F.date_trunc("year", "loaded_at")
    quarters = sorted(r[0] for r in df.select(q).distinct().collect())
    for i, start in enumerate(quarters):
        df.where(q == F.lit(start)).coalesce(1).write.parquet(os.path.join(arrive, f"part-{i:03d}"))
    stream = (spark.readStream.schema(MOVIE_RATINGS).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(arrive))
    sj.start_daily_rating_counts(stream, out).awaitTermination()
    final = spark.read.parquet(os.path.join(out, "final")).drop("batch_id")
    assert final.groupBy("day").count().where("count > 1").count() == 0, "a day is finalized once"
    totals = {r.day: r.on_time for r in spark.read.parquet(os.path.join(out, "on_time"))
              .groupBy("day").agg(F.sum("on_time").alias("on_time")).collect()}
    closed = {r.day: r.on_time for r in final.collect()}
    assert closed and all(totals[d] == n for d, n in closed.items())
    last_mark = df.agg(F.max("loaded_at")).collect()[0][0]
    assert len(closed) >= 0.9 * len(totals) and last_mark is not None


def test_latest_requests_ignore_older_lines_arriving_later(spark, mid_dir, tmp_path):
    from kinrate.schemas import RATING_REQUESTS
    from kinrate.streaming.store import UpsertTable
    arrive = str(tmp_path / "arrive")
    out = str(tmp_path / "out")
    req = spark.read.parquet(os.path.join(mid_dir, "rating_requests.parquet"))
    # Newer lines arrive first, older lines in a later micro-batch.
    req.where("line_no > 6").coalesce(1).write.parquet(os.path.join(arrive, "part-0"))
    req.where("line_no <= 6").coalesce(1).write.parquet(os.path.join(arrive, "part-1"))
    stream = (spark.readStream.schema(RATING_REQUESTS).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(arrive))
    sj.start_latest_requests(stream, out).awaitTermination()
    got = {r.user_id: (r.line_no, r.movie_ids)
           for r in UpsertTable(os.path.join(out, "requests"), ["user_id"]).read(spark).collect()}
    latest = {}
    for r in req.collect():
        if r.user_id not in latest or r.line_no > latest[r.user_id][0]:
            latest[r.user_id] = (r.line_no, sorted(set(r.movie_ids)))
    assert got == latest


def test_scoring_across_batches_keeps_running_metrics(spark, mid_dir, tmp_path):
    from kinrate.operators.profiles import target_actuals
    from kinrate.plans import inputs as I
    from kinrate.schemas import PREDICTION_LINES
    arrive = str(tmp_path / "arrive")
    out = str(tmp_path / "out")
    rest = _arrive(spark, mid_dir, "prediction_lines", arrive, "shard", 5)
    rest()
    stream = (spark.readStream.schema(PREDICTION_LINES).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(arrive))
    actuals = target_actuals(I.holdout_split(spark, mid_dir))
    sj.start_score_prediction_lines(stream, actuals, out).awaitTermination()
    per_batch = spark.read.parquet(os.path.join(out, "metrics")).orderBy("batch_id").collect()
    assert len(per_batch) >= 2, "one running-metrics row per micro-batch"
    final = jobs.score_prediction_lines(spark, mid_dir).collect()[0]
    last = per_batch[-1]
    assert (last.n, last.correct, last.wrong) == (final.n, final.correct, final.wrong)


def test_streams_read_a_table_stored_as_a_folder(spark, small_dir, tmp_path):
    from kinrate import schemas

    for name in schemas.TABLE_SCHEMAS:
        source = os.path.join(small_dir, f"{name}.parquet")
        if os.path.exists(source):
            spark.read.parquet(source).repartition(3).write.parquet(str(tmp_path / "data" / f"{name}.parquet"))
    for job in (sj.stream_load_rating_lines, sj.stream_movie_rating_counts,
                sj.stream_score_prediction_lines, sj.stream_run_metrics):
        one, many = job(spark, small_dir), job(spark, str(tmp_path / "data"))
        assert one.count() == many.count() > 0, job.__name__
