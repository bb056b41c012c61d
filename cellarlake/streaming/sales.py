"""Streaming jobs over arriving point-of-sale files.

``ingest_sales`` keys each arriving sales line to its product and writes it
to the sales fact, sending lines of unknown products or with a bad date to a
quarantine table. ``daily_store_sales`` keeps running per-store daily totals,
accepting lines up to 30 days behind the latest date seen.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import SALES_DATE_FORMAT, parse_date
from ..functions.numbers import TOTAL
from ..functions.text import clean_text, strip_text
from ..plans.warehouse import WAREHOUSE_TABLES_SQL as _W
from ..schemas import FEED_COLUMNS, WAREHOUSE_SCHEMAS
from ..sources.feeds import stage_feed
from .common import file_stream, latest_per_key, run, write_batch_partition

UNKNOWN_PRODUCT, BAD_DATE = "unknown_product", "bad_date"
# Event-time lateness accepted by the daily totals.
ALLOWED_LATENESS = "30 days"


def ingest_sales(spark: SparkSession, source_dir: str, file_glob: str, products: DataFrame,
                 product_rows: int | None, fact_path: str, quarantine_path: str,
                 checkpoint: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Stream arriving sales files into the sales fact and a quarantine.

    ``products`` holds (brand, product_id) of the product dimension, a static
    table; it is broadcast only when ``product_rows`` fits the budget. Each
    micro-batch is keyed once, persisted, and written as its own partition of
    both outputs, so a replay after a restart replaces rather than repeats.
    """
    keys = products.select(F.col("brand").alias("__brand"), "product_id")
    stream = file_stream(spark, source_dir, file_glob, max_files_per_trigger)
    raw_columns = [c for c, _ in FEED_COLUMNS["store_sales"]]

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.join(keys, F.col("Brand") == F.col("__brand"), "left")
        date_ok = parse_date(clean_text("SalesDate"), SALES_DATE_FORMAT).isNotNull()
        reason = (F.when(F.col("product_id").isNull(), F.lit(UNKNOWN_PRODUCT))
                  .when(~date_ok, F.lit(BAD_DATE)))
        keyed = keyed.withColumn("reason", reason).persist(StorageLevel.MEMORY_AND_DISK)
        staged = stage_feed(keyed.where(F.col("reason").isNull()), "store_sales",
                            keep=("product_id",))
        facts = staged.select(
            strip_text("InventoryId").alias("inventory_id"), F.col("Store").alias("store"),
            F.col("SalesQuantity").alias("sales_quantity"),
            F.col("SalesDollars").alias("sales_dollars"),
            F.col("SalesPrice").alias("sales_price"), F.col("SalesDate").alias("sales_date"),
            F.col("ExciseTax").alias("excise_tax"), "product_id")
        facts = facts.select(*[F.col(f.name).cast(f.dataType)
                               for f in WAREHOUSE_SCHEMAS["fact_sales"].fields])
        write_batch_partition(facts, fact_path, batch_id)
        write_batch_partition(keyed.where(F.col("reason").isNotNull())
                              .select(*raw_columns, "reason"), quarantine_path, batch_id)
        keyed.unpersist()

    return run(stream, handle, checkpoint, available_now=available_now)


def read_ingested(spark: SparkSession, fact_path: str) -> DataFrame:
    """The streamed sales fact, without its batch column."""
    return spark.read.parquet(fact_path).select(*WAREHOUSE_SCHEMAS["fact_sales"].names)


def daily_store_sales(spark: SparkSession, source_dir: str, file_glob: str,
                      products: DataFrame, product_rows: int | None, log_path: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Running (store, day) totals of valid sales lines of known products.

    An update-mode aggregation with a 30-day watermark on the sales date:
    each micro-batch emits the current totals of the store-days it touched,
    appended to ``log_path`` by batch id; state older than the watermark is
    dropped, which bounds it to about a month of store-days.
    """
    keys = products.select(F.col("brand").alias("__brand"))
    stream = file_stream(spark, source_dir, file_glob, max_files_per_trigger)
    day = parse_date(clean_text("SalesDate"), SALES_DATE_FORMAT)
    valid = (stream.withColumn("__day", day).where(F.col("__day").isNotNull())
             .join(keys, F.col("Brand") == F.col("__brand"), "left_semi")
             .withColumn("event_time", F.col("__day").cast("timestamp")))
    totals = (valid.withWatermark("event_time", ALLOWED_LATENESS)
              .groupBy(F.col("Store").alias("store"), "event_time")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum("SalesQuantity").cast("bigint").alias("units"),
                   F.sum("SalesDollars").cast(TOTAL).alias("dollars")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("store", F.to_date("event_time").alias("sales_date"),
                           "lines", "units", "dollars")
        write_batch_partition(out, log_path, batch_id)

    return run(totals, handle, checkpoint, output_mode="update", available_now=available_now)


def read_daily_store_sales(spark: SparkSession, log_path: str) -> DataFrame:
    """Current (store, day) totals from the update log."""
    return latest_per_key(spark, log_path, ["store", "sales_date"]).select(
        "store", "sales_date", "lines", "units", "dollars")


# --- reference SQL -----------------------------------------------------------
# DuckDB SQL over the raw feeds for the final state of both streams.

STREAMING_SALES_INGEST_SQL = _W + "SELECT * FROM fact_sales WHERE sales_date IS NOT NULL"

STREAMING_DAILY_STORE_SALES_SQL = _W + """
SELECT store, sales_date, count(*) AS lines, sum(sales_quantity)::BIGINT AS units,
       sum(sales_dollars)::DECIMAL(38,2) AS dollars
FROM fact_sales WHERE sales_date IS NOT NULL GROUP BY 1, 2
"""
