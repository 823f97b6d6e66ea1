"""Laws of the operators on seeded random rating tables (made-up users and movies)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kinrate.operators import evaluate as ev
from kinrate.operators import profiles as pf
from kinrate.operators.predict import predict_ratings, weighted_votes
from kinrate.operators.similarity import blocked_co_ratings, blocked_user_similarity, co_ratings, user_similarity


def _tables(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(600):
        user = rnd.choice([0, 0, 0] + list(range(1, 40)) + [264944, 530000, 2400000])
        movie = str(rnd.randint(1, 25))
        rating = rnd.choice([1.0, 2.0, 3.0, 3.5, 4.0, 5.0])
        rows.append((user, movie, rating))
    rows += rows[:30]  # exact repeats
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id string, rating double")
    users = sorted({u for u, _, _ in rows})
    requests = []
    for i, u in enumerate(rnd.sample(users, 8)):
        requests.append((i, u, [str(rnd.randint(1, 25)) for _ in range(rnd.randint(0, 5))]))
    requests.append((100, requests[0][1], [str(rnd.randint(1, 25))]))  # a later line replaces the first
    req = spark.createDataFrame(requests, "line_no bigint, user_id bigint, movie_ids array<string>")
    return ratings, req


@pytest.fixture(params=[1, 2, 3])
def tables(spark, request):
    return _tables(spark, request.param)


def test_targets_and_history_partition_each_users_ratings(spark, tables):
    ratings, requests = tables
    profiles = pf.build_profiles(ratings, requests).collect()
    for p in profiles:
        own = sorted((r.movie_id, r.rating) for r in ratings.where(F.col("user_id") == p.user_id).collect())
        both = sorted([(e.movie_id, e.rating) for e in p.targets] + [(e.movie_id, e.rating) for e in p.history])
        assert both == own
        assert not {e.movie_id for e in p.targets} & {e.movie_id for e in p.history}


def test_similarity_range_and_prediction_bounds(spark, tables):
    ratings, requests = tables
    split = pf.split_holdout(ratings, pf.latest_requests(requests))
    for strategy in (user_similarity(split, ratings), blocked_user_similarity(split, ratings)):
        sims = [r.similarity for r in strategy.collect()]
        assert all(0 < s <= 1 for s in sims)
        votes = weighted_votes(strategy).groupBy("user_id", "movie_id").agg(
            F.min("rating").alias("lo"), F.max("rating").alias("hi"))
        for r in predict_ratings(strategy).join(votes, ["user_id", "movie_id"]).collect():
            assert r.lo - 1e-9 <= r.prediction <= r.hi + 1e-9


def test_blocked_co_ratings_are_a_subset_of_all_co_ratings(spark, tables):
    ratings, requests = tables
    split = pf.split_holdout(ratings, pf.latest_requests(requests))
    cols = ["user_id", "neighbor_id", "movie_id", "rating", "neighbor_rating", "is_target", "weight"]
    blocked = blocked_co_ratings(split, ratings, width=100).select(*cols)
    assert blocked.exceptAll(co_ratings(split, ratings).select(*cols)).count() == 0


def test_results_do_not_depend_on_partition_count(spark, tables):
    ratings, requests = tables
    split = pf.split_holdout(ratings, pf.latest_requests(requests))

    def run():
        return sorted((r.user_id, r.neighbor_id, round(r.similarity, 12), tuple(r.evidence))
                      for r in user_similarity(split, ratings).collect())
    base = run()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert run() == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_merged_summaries_do_not_depend_on_grouping(spark, tables):
    ratings, requests = tables
    split = pf.split_holdout(ratings, pf.latest_requests(requests))
    scored = ev.score(ev.align_predictions(predict_ratings(user_similarity(split, ratings)),
                                           pf.target_actuals(split), missing="zero"))
    whole = ev.mean_relative_error(ev.error_summaries(scored)).collect()[0]
    by_user = ev.mean_relative_error(ev.error_summaries(scored, ["user_id"])).collect()[0]
    assert whole.n == by_user.n
    assert abs(whole.sum_error - by_user.sum_error) < 1e-9
    hits = ev.hit_totals(ev.hit_summaries(scored)).collect()[0]
    hits_by = ev.hit_totals(ev.hit_summaries(scored, ["movie_id"])).collect()[0]
    assert (hits.correct, hits.wrong) == (hits_by.correct, hits_by.wrong)
