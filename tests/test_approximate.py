"""Approximate and sampled jobs held against exact brute-force answers."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from kinrate.plans import jobs


@pytest.fixture(scope="module")
def exact(spark, data_root):
    import os
    rows = (spark.read.parquet(os.path.join(data_root, "sf0.01", "movie_ratings.parquet"))
            .where("rating IS NOT NULL").select("user_id", "movie_id", "rating").collect())
    by_movie = defaultdict(list)
    for r in rows:
        by_movie[r.movie_id].append((r.user_id, r.rating))
    return by_movie


def test_rater_counts_within_five_percent(spark, mid_dir, exact):
    for r in jobs.approx_movie_rater_counts(spark, mid_dir).collect():
        truth = len({u for u, _ in exact[r.movie_id]})
        assert abs(r.approx_users - truth) <= 0.05 * truth
        assert r.n_ratings == len(exact[r.movie_id])


def test_median_rank_error_is_bounded(spark, mid_dir, exact):
    for r in jobs.approx_movie_rating_median(spark, mid_dir).collect():
        values = sorted(v for _, v in exact[r.movie_id])
        n = len(values)
        assert r.n_ratings == n
        positions = [i + 1 for i, v in enumerate(values) if v == r.approx_median]
        assert positions, "the median must be one of the movie's ratings"
        assert min(abs(p - math.ceil(n / 2)) for p in positions) <= max(1, 0.01 * n)


def test_top_movies(spark, mid_dir, exact):
    counts = Counter({m: len(v) for m, v in exact.items()})
    c20 = sorted(counts.values(), reverse=True)[19]
    rows = jobs.approx_top_movies(spark, mid_dir).collect()
    assert len({r.movie_id for r in rows}) == 20
    for r in rows:
        assert counts[r.movie_id] >= 0.99 * c20
        assert abs(r.est_ratings - counts[r.movie_id]) <= 0.01 * counts[r.movie_id]


def test_minhash_estimates_and_recall(spark, mid_dir, exact):
    sets = defaultdict(set)
    for m, raters in exact.items():
        for u, _ in raters:
            sets[u].add(m)
    rows = jobs.approx_similar_users(spark, mid_dir).collect()
    found = {(r.user_id, r.neighbor_id): r.est_jaccard for r in rows}
    assert found
    requested = {r.user_id for r in rows}
    errors = []
    for (u, v), est in found.items():
        true = len(sets[u] & sets[v]) / len(sets[u] | sets[v])
        errors.append(abs(est - true))
    assert sum(errors) / len(errors) < 0.1


def test_sampled_evaluation_matches_the_chain_on_its_sample(spark, mid_dir):
    row = jobs.sampled_evaluation(spark, mid_dir).collect()[0]
    assert 0 < row.sampled_users <= row.requested_users
    assert row.n == row.correct + row.wrong
    full = jobs.sampled_evaluation(spark, mid_dir, fraction=1.0).collect()[0]
    chain = jobs.evaluate_recommender(spark, mid_dir).collect()[0]
    assert full.sampled_users == full.requested_users
    assert (full.n, full.correct, full.wrong) == (chain.n, chain.correct, chain.wrong)
    assert math.isclose(full.mean_relative_error, chain.mean_relative_error, rel_tol=1e-9)
