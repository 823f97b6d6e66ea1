"""Snapshots of the streaming stores: same rows, and earlier batches are no longer read."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from kinrate.streaming import store


@pytest.mark.parametrize("kind", ["latest", "largest"])
def test_snapshots_keep_the_state_and_bound_what_is_read(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(store, "SNAPSHOT_EVERY", 3)
    path = str(tmp_path / "rows")
    if kind == "latest":
        table = store.UpsertTable(path, ["k"])
    else:
        table = store.MergedTable(path, lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")))
    expected: dict[int, int] = {}

    def write(batch: int) -> None:
        for k, v in (rows := {batch % 4: 100 - batch, 9: batch}).items():
            expected[k] = v if kind == "latest" else max(v, expected.get(k, v))
        table.write(spark.createDataFrame(list(rows.items()), "k int, v int"), batch)

    for batch in range(8):
        write(batch)
        assert {r.k: r.v for r in table.read(spark, upto=batch).collect()} == expected
    write(7)  # replayed after a restart
    table.write(spark.createDataFrame([(1, 95), (9, 5)], "k int, v int"), 5)  # and one that made a snapshot
    state = table.read(spark)
    assert {r.k: r.v for r in state.collect()} == expected
    files = {re.search(r"(rows\w*)/batch_id=(\d+)", f).groups() for f in state.inputFiles()}
    assert ("rows_snapshots", "5") in files
