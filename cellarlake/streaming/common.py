"""Pieces shared by the streaming jobs: arriving-file sources and sinks that
are exactly-once across restarts.

A micro-batch is written to a partition named after its batch id, replacing
only that partition. After a stop, Spark replays any batch not yet committed
in the checkpoint with the same id and the same input files, so the replay
overwrites the partial output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_ID = "batch_id"


def file_stream(spark: SparkSession, source_dir: str, file_glob: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir`` whose names match ``file_glob``,
    or arriving inside folders of such names.

    The schema is taken once from the files already there, as streams need a
    fixed schema.
    """
    if not set("*?[{") & set(file_glob):
        # Streams take a path without a pattern for a folder; this may be a file.
        file_glob = f"{file_glob[:-1]}[{file_glob[-1]}]"
    path = f"{source_dir.rstrip('/')}/{file_glob}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id`` of ``path``."""
    (df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_ID).parquet(path))


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the whole table at ``path``. For results that the stream's
    state holds in full: a run that stopped while writing simply writes again."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        output_mode: str = "append", available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a foreachBatch ``handler`` and a checkpoint.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs on ``processing_time`` until stopped.
    """
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The most recent row per key of an update log written by batch id.

    Each batch of an update-mode aggregation carries the full current value
    of every key it touched, so the latest batch's row is the current one.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_ID]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])
