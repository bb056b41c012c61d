"""Current stock of every store and product, kept up to date as sales and
receipts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import ISO_DATE_FORMAT, SALES_DATE_FORMAT, parse_date
from ..functions.text import strip_text
from .common import file_stream, replace_table, run

SHELF = ["store", "product_id"]
LEVELS = [*SHELF, "on_hand", "last_sale_date", "last_receipt_date"]
# First day whose movements the opening stock does not hold yet.
OPENING_DATE = "2016-01-01"


def _movements(feed: DataFrame, products: DataFrame, units, date, date_column: str) -> DataFrame:
    """(store, product_id, units, last_sale_date, last_receipt_date) of a feed's
    lines of known products dated since the opening."""
    keyed = feed.join(products.select(F.col("brand").alias("__brand"), "product_id"),
                      F.col("Brand") == F.col("__brand"))
    none = F.lit(None).cast("date")
    moved = keyed.select(F.col("Store").cast("bigint").alias("store"), "product_id",
                         units.cast("bigint").alias("units"), date.alias("date")) \
        .where(F.col("date") >= F.lit(OPENING_DATE).cast("date"))
    return moved.select(*SHELF, "units", *[
        (F.col("date") if c == date_column else none).alias(c)
        for c in ("last_sale_date", "last_receipt_date")])


def stock_levels(spark: SparkSession, source_dir: str, sales_files: str, receipt_files: str,
                 products: DataFrame, orders: DataFrame, opening: DataFrame, table_path: str,
                 checkpoint: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Keep one stored row per store and product: units on hand and the latest
    sale and receipt.

    Both feeds form one stream whose state holds each shelf's movements; units
    sold are taken off, units received added, in any order of arrival. After each
    micro-batch the table at ``table_path`` is written anew from the opening stock
    (store, product_id, on_hand) and that state, never from itself, so a batch
    that runs again after a stop counts nothing twice. ``products`` has brand and
    product_id, ``orders`` the po_number of known purchase orders; all three are
    stored tables that do not change while the stream runs.
    """
    sales = _movements(
        file_stream(spark, source_dir, sales_files, max_files_per_trigger), products,
        -F.col("SalesQuantity"), parse_date(strip_text("SalesDate"), SALES_DATE_FORMAT),
        "last_sale_date")
    received = file_stream(spark, source_dir, receipt_files, max_files_per_trigger).join(
        orders.select(F.col("po_number").alias("__po")), F.col("PONumber") == F.col("__po"))
    receipts = _movements(
        received, products, F.col("Quantity"),
        parse_date(strip_text("ReceivingDate"), ISO_DATE_FORMAT), "last_receipt_date")
    moved = sales.unionByName(receipts).groupBy(*SHELF).agg(
        F.sum("units").alias("units"), F.max("last_sale_date").alias("last_sale_date"),
        F.max("last_receipt_date").alias("last_receipt_date"))
    opening = opening.groupBy(*SHELF).agg(F.sum("on_hand").alias("opening"))

    def handle(batch: DataFrame, _: int) -> None:
        on_hand = F.coalesce("opening", F.lit(0)) + F.coalesce("units", F.lit(0))
        replace_table(opening.join(batch, SHELF, "full")
                      .withColumn("on_hand", on_hand.cast("bigint")).select(*LEVELS), table_path)

    return run(moved, handle, checkpoint, output_mode="complete", available_now=available_now)
