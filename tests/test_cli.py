"""The command line lists every job and writes one job's result as Parquet."""

from __future__ import annotations

import pytest

from kinrate.__main__ import available, main


def test_every_job_is_listed():
    jobs = available()
    assert len(jobs) >= 80
    assert {"evaluate_recommender", "stream_profiles", "build_profiles"} <= set(jobs)


def test_run_writes_parquet_and_refuses_an_existing_folder(spark, small_dir, tmp_path):
    out = str(tmp_path / "stats")
    main(["run", "movie_rating_stats", small_dir, out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["run", "movie_rating_stats", small_dir, out])
