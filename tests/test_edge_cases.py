"""Edge cases of each operator, on rows the tests build themselves."""

from __future__ import annotations

import math

import pytest

from kinrate.functions.blocks import user_block
from kinrate.operators import evaluate as ev
from kinrate.operators.similarity import blocked_user_similarity, user_similarity


def _write(tmp_path, name, body):
    p = tmp_path / name
    p.write_text(body)
    return str(p)


def test_user_blocks(spark):
    ids = [-1, 0, 1, 264943, 264944, 2384487, 2384488, 9999999]
    df = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    got = [r.b for r in df.select(user_block("user_id").alias("b")).collect()]
    assert got == [9, 9, 0, 0, 1, 8, 9, 9]


def _aligned(spark, preds, actuals):
    p = spark.createDataFrame(preds, "user_id bigint, movie_id string, prediction double")
    a = spark.createDataFrame(actuals, "user_id bigint, movie_id string, actual double")
    return ev.score(ev.align_predictions(ev.best_predictions(p), a))


def test_repeated_prediction_keys_keep_the_largest(spark):
    rows = _aligned(spark, [(1, "a", 2.0), (1, "a", 3.0)], [(1, "a", 3.0)]).collect()
    assert len(rows) == 1 and rows[0].prediction == 3.0


def test_relative_error_of_missing_or_zero_actuals(spark):
    rows = {r.movie_id: r.relative_error for r in
            _aligned(spark, [(1, "a", 3.0), (1, "b", 0.0)], [(1, "b", 0.0)]).collect()}
    assert rows["a"] == math.inf
    assert math.isnan(rows["b"])


def test_missing_prediction_scores_as_zero(spark):
    row = _aligned(spark, [], [(1, "a", 1.0)]).collect()[0]
    assert row.prediction == 0.0 and row.relative_error == 1.0 and row.is_hit


@pytest.mark.parametrize("p,a,hit", [(2.5, 4.0, True), (2.49, 4.0, False), (4.0, 3.5, True),
                                     (2.4999999995, 4.0, True), (2.499999998, 4.0, False)])
def test_hits_round_half_up(spark, p, a, hit):
    assert _aligned(spark, [(1, "a", p)], [(1, "a", a)]).collect()[0].is_hit is hit


def test_error_metric_is_a_ratio_of_sums(spark):
    s = spark.createDataFrame([(1, 1.0), (3, 0.0)], "n bigint, sum_error double")
    assert ev.mean_relative_error(s).collect()[0].mean_relative_error == 0.25
    z = spark.createDataFrame([(0, 0.0)], "n bigint, sum_error double")
    assert math.isnan(ev.mean_relative_error(z).collect()[0].mean_relative_error)


def test_hit_totals_sum_both_counts(spark):
    s = spark.createDataFrame([(2, 1), (3, 4)], "correct bigint, wrong bigint")
    row = ev.hit_totals(s).collect()[0]
    assert (row.correct, row.wrong) == (5, 5)


def test_staged_scoring_carries_nan_and_infinite_sums(spark, tmp_path):
    from kinrate.plans import chain
    # Made-up keys: actual 0 with prediction 3 (infinite error) and actual 0 with no prediction (NaN).
    preds = spark.createDataFrame([(1, "a", 3.0), (1, "c", 4.0)], "user_id bigint, movie_id string, prediction double")
    actuals = spark.createDataFrame([(1, "a", 0.0), (1, "b", 0.0), (1, "c", 4.0)],
                                    "user_id bigint, movie_id string, actual double")
    m = chain.run_scores(spark, preds, actuals, str(tmp_path / "run"), parts=1).collect()[0]
    assert m.n == 3 and math.isnan(m.mean_relative_error)
    preds_only = preds.where("movie_id = 'a'")
    m2 = chain.run_scores(spark, preds_only, actuals.where("movie_id = 'a'"), str(tmp_path / "run2")).collect()[0]
    assert m2.mean_relative_error == math.inf
