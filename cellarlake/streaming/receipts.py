"""A per-purchase-order receipt status table kept current as receipt lines
arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import ISO_DATE_FORMAT, parse_date
from ..functions.numbers import TOTAL
from ..functions.text import clean_text
from ..plans.warehouse import _date_sql
from .common import file_stream, replace_table, run


def po_receipt_status(spark: SparkSession, source_dir: str, file_glob: str, table_path: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Lines, received units and dollars and the last receiving date per PO.

    A stateful aggregation keyed by PO number; after each micro-batch the table
    at ``table_path`` is written anew from the state, one row per PO. Receipt
    lines carry no reliable event time, so the state keeps every PO; a RocksDB
    state store keeps that off the heap on large deployments.
    """
    stream = file_stream(spark, source_dir, file_glob, max_files_per_trigger)
    received = parse_date(clean_text("ReceivingDate"), ISO_DATE_FORMAT)
    status = (stream.where(F.col("PONumber").isNotNull())
              .groupBy(F.col("PONumber").alias("po_number"))
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum("Quantity").cast("bigint").alias("received_quantity"),
                   F.sum("Dollars").cast(TOTAL).alias("received_dollars"),
                   F.max(received).alias("last_receiving_date")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table_path)

    return run(status, handle, checkpoint, output_mode="complete", available_now=available_now)


def read_po_receipt_status(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored status table."""
    return spark.read.parquet(table_path).select(
        "po_number", "lines", "received_quantity", "received_dollars", "last_receiving_date")


# DuckDB SQL over the raw feeds for the final status table.
STREAMING_PO_RECEIPT_STATUS_SQL = f"""
SELECT PONumber AS po_number, count(*) AS lines, sum(Quantity)::BIGINT AS received_quantity,
       sum(Dollars)::DECIMAL(38,2) AS received_dollars,
       max({_date_sql('ReceivingDate')}) AS last_receiving_date
FROM receipt_lines WHERE PONumber IS NOT NULL GROUP BY 1
"""
