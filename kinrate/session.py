"""Session settings and the shared folder that staged jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every kinrate job expects. Adaptive execution re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed join partitions (a few
# movies and the signed-out user 0 carry a large share of all ratings).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Treat opening a file as cheap (256 KiB instead of 4 MiB), so that the small text
    # folders handed between stages split across tasks; large files are unaffected.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Let adaptive coalescing keep shuffle partitions down to 128 KiB: a small shuffle
    # that feeds a fanning-out join (pairs -> all of a neighbor's movies) keeps its tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(128 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kinrate",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with kinrate's settings.

    On a cluster leave ``master`` unset so spark-submit decides, and set
    ``spark.checkpoint.dir`` to shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stage outputs.

    Read from ``spark.checkpoint.dir``. When it is unset, a local session gets a fresh
    folder of its own (as in tests); a cluster session must name shared storage,
    because a machine-local folder would vanish with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for staged jobs")
        root = tempfile.mkdtemp(prefix="kinrate-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder under the checkpoint root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` once to the checkpoint folder and continue from the written copy.

    Used for an intermediate that several branches of one job read (the holdout split,
    the pair table): it is computed once, and a lost executor no longer sends the
    recomputation back to the rating log.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, job: str):
    """Write ``df`` as Parquet to a new folder of ``job`` and read it back.

    Like :func:`materialize`, but Spark then knows the measured size, and so broadcasts the
    table in a join exactly when it is small.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
