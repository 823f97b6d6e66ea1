"""A heavily skewed rating table (made up): one movie and user 0 each hold about a third
of all rows. The neighbor search and predictions must equal a brute-force computation."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from kinrate.operators import profiles as pf
from kinrate.operators import similarity
from kinrate.operators.predict import predict_ratings
from kinrate.operators.similarity import blocked_user_similarity, user_similarity


def _skewed_rows(seed=5):
    rnd = random.Random(seed)
    rows = []
    for _ in range(900):
        user = 0 if rnd.random() < 0.33 else rnd.randint(1, 60)
        movie = "hot" if rnd.random() < 0.33 else str(rnd.randint(1, 40))
        rows.append((user, movie, float(rnd.randint(1, 5))))
    return rows


def _brute_force(rows, requests, require_history=True, blocked=False, width=264943):
    latest = {}
    for line_no, user, movies in requests:
        if user not in latest or line_no > latest[user][0]:
            latest[user] = (line_no, movies)
    by_user = defaultdict(list)
    for u, m, r in rows:
        by_user[u].append((m, r))

    def block(x):
        return (x - 1) // width if 0 < x <= 9 * width else 9

    out = {}
    for u, (_, movies) in latest.items():
        wanted = set(movies)
        own = [(m, r, m in wanted) for m, r in by_user.get(u, [])]
        for v, theirs in by_user.items():
            if v == u or (blocked and block(v) != (block(u) + 1) % 10):
                continue
            d, nt, nh, ev = 0.0, 0, 0, []
            for m, r, is_target in own:
                for m2, r2 in theirs:
                    if m2 == m:
                        d += (r - r2) ** 2
                        if is_target:
                            nt += 1
                            ev.append((m2, r2))
                        else:
                            nh += 1
            if nt > 0 and (nh > 0 or not require_history):
                out[(u, v)] = (1 / (1 + d), sorted(ev))
    return out


@pytest.fixture(params=["broadcast", "shuffle"])
def join_mode(spark, request):
    """Run once as planned, once with broadcasting off (sort-merge joins, skew splitting)."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    if request.param == "shuffle":
        for k, v in zip(keys, ["-1", "-1", "1k", "1k"]):
            spark.conf.set(k, v)
    yield request.param
    for k in keys:
        spark.conf.unset(k)


@pytest.mark.parametrize("blocked", [False, True])
def test_skewed_search_and_predictions_equal_brute_force(spark, join_mode, blocked):
    rows = _skewed_rows()
    requests = [(1, 0, ["hot", "3"]), (2, 7, ["hot"]), (3, 9, ["5", "hot", "12"]), (4, 7, ["hot", "2"])]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id string, rating double")
    req = spark.createDataFrame(requests, "line_no bigint, user_id bigint, movie_ids array<string>")
    split = pf.split_holdout(ratings, pf.latest_requests(req))
    width = 20 if blocked else 264943
    nb = (blocked_user_similarity(split, ratings, width=width) if blocked
          else user_similarity(split, ratings))
    got = {(r.user_id, r.neighbor_id): (r.similarity, sorted((e.movie_id, e.rating) for e in r.evidence))
           for r in nb.collect()}
    expected = _brute_force(rows, requests, require_history=not blocked, blocked=blocked, width=width)
    assert set(got) == set(expected)
    for k, (sim, ev) in expected.items():
        assert math.isclose(got[k][0], sim, rel_tol=1e-12)
        assert got[k][1] == ev
    votes = defaultdict(lambda: [0.0, 0.0])
    for (u, _), (sim, ev) in expected.items():
        for m, r in ev:
            votes[(u, m)][0] += sim * r
            votes[(u, m)][1] += sim
    preds = {(r.user_id, r.movie_id): r.prediction for r in predict_ratings(nb).collect()}
    assert set(preds) == set(votes)
    for k, (num, den) in votes.items():
        assert math.isclose(preds[k], num / den, rel_tol=1e-9)


@pytest.mark.parametrize("most", [1_000_000, 400])
def test_lanes_keep_every_pair(spark, monkeypatch, most):
    """More requested users than a lane holds, with re-rated and repeated ratings, in one part and in several."""
    monkeypatch.setattr(similarity, "MAX_LANE_RATINGS", most)
    rows = _skewed_rows(11)
    requests = [(n, n, ["hot", str(n % 40)]) for n in range(45)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id string, rating double")
    req = spark.createDataFrame(requests, "line_no bigint, user_id bigint, movie_ids array<string>")
    nb = user_similarity(pf.split_holdout(ratings, pf.latest_requests(req)), ratings)
    got = {(r.user_id, r.neighbor_id): (r.similarity, [(e.movie_id, e.rating) for e in r.evidence]) for r in nb.collect()}
    assert got == _brute_force(rows, requests)


def test_sums_are_formed_for_many_users_at_once(spark):
    """A neighbor's rating meets the requested users' history ratings of a movie in few rows, not in one each."""
    ratings = spark.createDataFrame([(u, m, 3.0) for u in range(64) for m in "ab"], "user_id bigint, movie_id string, rating double")
    req = spark.createDataFrame([(u, u, ["a"]) for u in range(64)], "line_no bigint, user_id bigint, movie_ids array<string>")
    own = similarity.requested_side(pf.split_holdout(ratings, pf.latest_requests(req)))
    log = similarity.neighbor_side(ratings)
    past = similarity.in_lanes(own, []).where("NOT is_target")
    found = similarity.lane_distances(past, similarity.deal_neighbors(own, log, ["movie_id"]), ["movie_id"]).collect()
    assert len(found) == 64
    assert all(len(r.distances) == 64 / similarity.LANE for r in found)
