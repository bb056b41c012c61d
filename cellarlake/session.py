"""Session settings and the shared folder that checkpoints and job outputs use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job of this package expects. Adaptive execution re-plans joins
# from measured shuffle sizes (switching to a broadcast only when a side
# turns out small) and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cellarlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: the session's
    checkpoint folder, else ``spark.checkpoint.dir``, else a folder in the
    session's warehouse."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        place = sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(place or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's written tables, under the shared folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:12]}"
