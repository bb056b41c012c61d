"""Received lines kept right while new, corrected and cancelled ones stream in.

The stored table is cut into parts by line number. A micro-batch merges its
messages into the parts they belong to and writes these anew as a version of its
own, from versions of earlier batches only. So a batch that runs again after a
stop gives the same result, and parts without news are not touched. Lines are
numbered as they arrive, so most news are about the last parts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import ISO_DATE_FORMAT, parse_date
from ..functions.numbers import MONEY
from ..functions.text import strip_text
from .common import file_stream, run

PART, VERSION, OUTCOME = "part", "version", "outcome"
LOADED, CANCELLED = "loaded", "cancelled"
UNKNOWN_PRODUCT, UNKNOWN_PO = "unknown_product", "unknown_po"

MESSAGE = ("message_id bigint, revision bigint, action string, inventory_id string, store bigint, "
           "brand bigint, po_number bigint, receiving_date date, quantity bigint, "
           f"dollars {MONEY}")
LINE = f"line_id bigint, {MESSAGE}, product_id bigint, po_id bigint"
STORED = f"{LINE}, {PART} bigint, {VERSION} bigint, {OUTCOME} string"
VALUES = [field.split()[0] for field in MESSAGE.split(", ")]


def _messages(log: DataFrame, lines_per_part: int) -> DataFrame:
    """Keyed receipt messages in the types of the stored table."""
    return log.select(
        F.col("LineId").alias("line_id"), F.col("MessageId").alias("message_id"),
        F.col("Revision").alias("revision"), F.col("Action").alias("action"),
        strip_text("InventoryId").alias("inventory_id"), F.col("Store").alias("store"),
        F.col("Brand").alias("brand"), F.col("PONumber").alias("po_number"),
        parse_date(strip_text("ReceivingDate"), ISO_DATE_FORMAT).alias("receiving_date"),
        F.col("Quantity").alias("quantity"), F.col("Dollars").cast(MONEY).alias("dollars"),
        F.floor(F.col("LineId") / lines_per_part).cast("bigint").alias(PART))


def _current(stored: DataFrame, before: int | None = None) -> DataFrame:
    """Rows of the latest version of each part, or the latest before a batch."""
    if before is not None:
        stored = stored.where(F.col(VERSION) < before)
    latest = stored.groupBy(PART).agg(F.max(VERSION).alias(VERSION))
    return stored.join(latest, [PART, VERSION])


def receipt_corrections(spark: SparkSession, source_dir: str, files: str, products: DataFrame,
                        orders: DataFrame, table_path: str, checkpoint: str,
                        lines_per_part: int = 1_000_000,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``table_path`` at what each line's latest message says.

    The latest is the one of the highest revision, then of the highest message
    number, in whatever order messages arrive; a message sent again changes
    nothing, while lines of their own with equal values all stay. Cancelled lines
    are kept aside, so that a late earlier revision does not bring them back.
    ``products`` has brand and product_id, ``orders`` po_number and po_id. Versions
    that newer ones replace stay in the folder.
    """
    try:
        spark.read.parquet(table_path).schema
    except AnalysisException:  # a first version without rows
        spark.createDataFrame([], LINE).write.mode("overwrite").parquet(
            f"{table_path}/{PART}=0/{VERSION}=-1/{OUTCOME}={LOADED}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = _current(spark.read.schema(STORED).parquet(table_path), batch_id)
        touched = stored.join(batch.select(PART).distinct(), PART, "left_semi")
        columns = [PART, "line_id", *VALUES]
        lines = (touched.select(columns).unionByName(batch.select(columns))
                 .groupBy(PART, "line_id")
                 .agg(F.max_by(F.struct(*VALUES), F.struct("revision", "message_id")).alias("m"))
                 .select(PART, "line_id", "m.*")
                 .join(products.select("brand", "product_id"), "brand", "left")
                 .join(orders.select("po_number", "po_id"), "po_number", "left"))
        outcome = (F.when(F.col("action") == "void", CANCELLED)
                   .when(F.col("product_id").isNull(), UNKNOWN_PRODUCT)
                   .when(F.col("po_id").isNull(), UNKNOWN_PO).otherwise(LOADED))
        (lines.withColumn(VERSION, F.lit(batch_id).cast("bigint")).withColumn(OUTCOME, outcome)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART, VERSION, OUTCOME).parquet(table_path))

    log = file_stream(spark, source_dir, files, max_files_per_trigger)
    return run(_messages(log, lines_per_part), handle, checkpoint, available_now=available_now)


def read_corrected_receipts(spark: SparkSession, table_path: str) -> DataFrame:
    """The purchases as they now stand, one row per line."""
    lines = _current(spark.read.schema(STORED).parquet(table_path))
    return lines.where(F.col(OUTCOME) == LOADED).select(
        "line_id", "revision", "inventory_id", "store", "receiving_date", "quantity", "dollars",
        "po_id", "product_id")


def read_rejected_receipts(spark: SparkSession, table_path: str) -> DataFrame:
    """Lines of an unknown product or purchase order, with the reason."""
    lines = _current(spark.read.schema(STORED).parquet(table_path))
    return lines.where(F.col(OUTCOME).isin(UNKNOWN_PRODUCT, UNKNOWN_PO)).select(
        "line_id", "revision", "inventory_id", "store", "brand", "po_number", "receiving_date",
        "quantity", "dollars", F.col(OUTCOME).alias("reason"))
