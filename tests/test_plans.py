"""Plan shapes: no pair explosion, no Python evaluation, pruned and filtered scans."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from kinrate.operators import profiles as pf
from kinrate.operators import similarity as sim
from kinrate.plans import chain, jobs
from kinrate.plans import inputs as I

LAZY_JOBS = ["loose_user_similarity", "history_only_similarity", "estimate_error_scored_only",
             "estimate_hits_scored_only", "per_movie_error", "prediction_vote_counts", "movie_mean_baseline",
             "predict_unseen_requests", "top_movie_recommendations", "approx_similar_users",
             "conflicting_ratings", "top_raters", "mutual_neighbors", "block_width_sweep",
             "evaluate_recommender_history_only", "predictions_with_titles"]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").collect()[0][0]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_pair_explosion_or_python(spark, small_dir, name):
    plan = _plan(spark, getattr(jobs, name)(spark, small_dir))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def _split(spark, d):
    return pf.split_holdout(I.ratings(spark, d), pf.latest_requests(I.requests(spark, d)))


def test_operator_plans_have_no_pair_explosion_or_python(spark, small_dir):
    ratings, requests = I.ratings(spark, small_dir), I.requests(spark, small_dir)
    split = _split(spark, small_dir)
    for df in (pf.build_profiles(ratings, requests), sim.user_similarity(split, ratings),
               sim.blocked_user_similarity(split, ratings), chain.evaluate_recommender(ratings, requests),
               chain.evaluate_recommender(ratings, requests, "blocked")):
        plan = _plan(spark, df)
        assert not [node for node in FORBIDDEN if node in plan]


def test_log_scan_reads_three_columns_and_pushes_the_filter(spark, small_dir):
    plan = _plan(spark, sim.user_similarity(_split(spark, small_dir), I.ratings(spark, small_dir)))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "movie_ratings" in block]
    assert scans
    for block in scans:
        assert "ReadSchema: struct<user_id:bigint,movie_id:string,rating:double>" in block
        assert "IsNotNull(rating)" in block


def test_blocked_search_joins_on_the_block(spark, small_dir):
    plan = _plan(spark, sim.blocked_user_similarity(_split(spark, small_dir), I.ratings(spark, small_dir)))
    joins = [b for b in plan.split("\n\n") if "HashJoin" in b.split("\n")[0] or "SortMergeJoin" in b.split("\n")[0]]
    assert any("block" in b for b in joins)
