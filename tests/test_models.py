"""Graph clusters against a union-find, and the factor model by held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from kinrate.plans import jobs


def test_similar_user_groups_match_union_find(spark, mid_dir):
    edges = [(r.user_id, r.neighbor_id) for r in
             jobs.user_similarity(spark, mid_dir).where("similarity >= 0.5").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    expected = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r.user_id: (r.group_id, r.size) for r in jobs.similar_user_groups(spark, mid_dir).collect()}
    assert got == expected
    assert all(size >= 2 for _, size in got.values())


def test_factor_model_beats_predicting_nothing(spark, mid_dir):
    rows = jobs.matrix_factorization_predictions(spark, mid_dir).collect()
    targets = jobs.per_movie_error(spark, mid_dir).groupBy().sum("n").collect()[0][0]
    assert len(rows) == targets
    scored = [r for r in rows if r.has_prediction]
    assert scored, "the model predicts at least some held-out ratings"
    # Predicting 0 gives relative error 1 for every key; the model must do far better.
    assert sum(r.relative_error for r in scored) / len(scored) < 0.5
    assert all(r.prediction is not None for r in scored)


def test_dense_index_is_a_bijection_onto_0_to_n(spark):
    from kinrate.operators.factorization import dense_index
    df = spark.range(5000).select((F.col("id") % 1234).cast("string").alias("k")).repartition(7)
    idx = dense_index(df, "k", "i").collect()
    assert sorted(r.i for r in idx) == list(range(1234))
    assert len({r.k for r in idx}) == 1234
