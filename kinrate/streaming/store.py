"""Idempotent micro-batch outputs for ``foreachBatch`` sinks.

A streaming query replays a micro-batch with the same ``batch_id`` after a restart if
the batch's output was written but its commit was not recorded. Every output here is
therefore written to its own ``batch_id=<n>`` folder with ``overwrite``: a replay
replaces the earlier attempt instead of adding to it.

:class:`UpsertTable` keeps the latest row per key across batches (merge on read: the
row from the largest batch id wins), which is what an update-mode aggregate needs.
:class:`MergedTable` merges the batches' rows in another way; both are compacted into
snapshots. :class:`AppendTable` keeps every batch's rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SNAPSHOT_EVERY = 20


class AppendTable:
    """Rows appended per micro-batch; reading returns all of them once."""

    def __init__(self, path: str):
        self.path = path

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        try:
            return spark.read.parquet(self.path).drop("batch_id")
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema)


class MergedTable(AppendTable):
    """Rows of all micro-batches, merged to one per key by ``merge`` (rows with their ``batch_id`` -> rows).

    Every ``SNAPSHOT_EVERY`` batches the merged rows are written as a snapshot. Reading takes the last
    snapshot and the batches after it, so it doesn't get slower as earlier batches add up.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame]):
        super().__init__(path)
        self.merge = merge
        self.snapshots = path + "_snapshots"

    def _merged(self, spark: SparkSession, upto: int | None = None, before: int | None = None) -> DataFrame:
        """The state after batch ``upto`` (or the last one), from a snapshot older than ``before``."""
        rows = spark.read.parquet(self.path)
        if upto is not None:
            rows = rows.where(F.col("batch_id") <= upto)
        try:
            snapshots = spark.read.parquet(self.snapshots)
        except AnalysisException:
            return self.merge(rows)
        usable = F.lit(True) if upto is None else F.col("batch_id") <= upto
        if before is not None:
            usable = usable & (F.col("batch_id") < before)
        last = snapshots.where(usable).agg(F.max("batch_id")).first()[0]
        if last is None:
            return self.merge(rows)
        return self.merge(snapshots.where(F.col("batch_id") == last).unionByName(rows.where(F.col("batch_id") > last)))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        super().write(rows, batch_id)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:  # a replayed batch builds on the snapshot before its own
            (self._merged(rows.sparkSession, batch_id, before=batch_id)
             .write.mode("overwrite").parquet(os.path.join(self.snapshots, f"batch_id={batch_id}")))

    def read(self, spark: SparkSession, schema=None, upto: int | None = None) -> DataFrame:
        try:
            return self._merged(spark, upto)
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema)


class UpsertTable(MergedTable):
    """The latest row per key, where later micro-batches replace earlier ones."""

    def __init__(self, path: str, keys: Sequence[str]):
        super().__init__(path, self._latest)
        self.keys = list(keys)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, "_v.*")
