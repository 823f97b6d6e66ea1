"""Table-level operators used on their own, outside the jobs."""

from __future__ import annotations

import math
import os

from kinrate.operators import evaluate as ev
from kinrate.operators import profiles as pf
from kinrate.operators import similarity as sim
from kinrate.plans import chain, jobs
from kinrate.plans import inputs as I


def test_assign_user_blocks(spark):
    df = spark.createDataFrame([(1,), (264944,), (0,)], "user_id bigint")
    got = [r.block for r in sim.assign_user_blocks(df, shift=1).collect()]
    assert got == [1, 2, 0]


def test_lazy_chain_equals_staged_chain(spark, mid_dir, tmp_path):
    ratings, requests = I.ratings(spark, mid_dir), I.requests(spark, mid_dir)
    for strategy in ("exhaustive", "blocked"):
        lazy = chain.evaluate_recommender(ratings, requests, strategy).collect()[0]
        staged = chain.evaluation_chain(spark, ratings, requests, str(tmp_path / strategy),
                                        strategy=strategy).collect()[0]
        assert (lazy.n, lazy.correct, lazy.wrong) == (staged.n, staged.correct, staged.wrong)
        assert math.isclose(lazy.mean_relative_error, staged.mean_relative_error, rel_tol=1e-12)


def test_operator_level_estimates_match_jobs(spark, mid_dir):
    profiles = pf.build_profiles(I.ratings(spark, mid_dir), I.requests(spark, mid_dir))
    preds, _ = I.parsed_prediction_lines(spark, mid_dir)
    e = ev.estimate_error(preds, profiles).collect()[0]
    h = ev.estimate_hits(preds, profiles).collect()[0]
    je, jh = jobs.estimate_error(spark, mid_dir).collect()[0], jobs.estimate_hits(spark, mid_dir).collect()[0]
    assert e.n == je.n and math.isclose(e.sum_error, je.sum_error, rel_tol=1e-12)
    assert (h.correct, h.wrong) == (jh.correct, jh.wrong)
