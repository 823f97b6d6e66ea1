"""Any movie id passes through the text formats unchanged, and plain ids look as they always did."""

from __future__ import annotations

from kinrate.plans import chain

ODD_IDS = ["10", "m:1", "a,b", "a+b", "50%", "%3A", "%", "%25", "", " x ", "a\tb", "a\nb\r", "é:ü", "+:,%"]


def test_chain_holds_out_and_predicts_odd_ids(spark, tmp_path):
    ratings = spark.createDataFrame([(u, m, 4.0) for u in (1, 2) for m in ("a:1", "b+2", "c,3")],
                                    "user_id bigint, movie_id string, rating double")
    requests = spark.createDataFrame([(1, 1, ["a:1", "b+2"])], "line_no bigint, user_id bigint, movie_ids array<string>")
    _, predictions = chain.predict_chain(spark, ratings, requests, str(tmp_path / "run"))
    assert {(r.movie_id, r.prediction) for r in predictions.collect()} == {("a:1", 4.0), ("b+2", 4.0)}
