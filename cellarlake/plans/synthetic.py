"""Seeded stand-in sales for load and query testing.

Keys are drawn from real warehouse rows; every value is a pure function of
the row number and the seed (64-bit xxhash), so the same seed gives the
same rows whatever the partitioning, and rows are generated in parallel.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import MONEY
from ..operators.ordering import with_rank_and_running_total

# Ranges of the drawn columns, bounds included.
STORES = (1, 10)
QUANTITY = (1, 100)
DOLLARS_CENTS = (1000, 500000)
PRICE_CENTS = (100, 10000)
TAX_CENTS = (5, 20)
DATES = (datetime.date(2020, 1, 1), datetime.date(2023, 12, 30))
# Row numbers that are looked up together.
BLOCK = 128


def seeded_draw(row: Column, seed: int, tag: str, low: int, high: int) -> Column:
    """A uniform integer in [low, high], fixed by (row, seed, tag)."""
    span = high - low + 1
    return (F.pmod(F.xxhash64(row, F.lit(seed), F.lit(tag)), F.lit(span)) + F.lit(low)) \
        .cast("bigint")


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(18,0)") / F.lit(100)).cast(MONEY)


def value_ranges(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Where each value of ``column`` stands if the rows are numbered 1, 2, ...
    in its order, and the number of rows.

    One row (block, row, value) for each value and block of row numbers that it
    reaches into, ``row`` being its first number there. Rows are only counted,
    so a frequent value is no more work than others.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    placed = with_rank_and_running_total(counts, ["value"], "n", running_col="last")
    first = F.col("last") - F.col("n") + 1
    blocks = F.sequence(F.floor(first / BLOCK), F.floor(F.col("last") / BLOCK))
    ranges = placed.select(F.explode(blocks).alias("block"), first.alias("first"), "value")
    total = placed.agg(F.coalesce(F.max("last"), F.lit(0))).first()[0]
    return ranges.select(
        "block", F.greatest("first", F.col("block") * BLOCK).alias("row"), "value"), int(total)


def synthetic_sales(spark: SparkSession, n: int, products: int, orders: int,
                    purchases: DataFrame, seed: int) -> DataFrame:
    """``n`` sales rows with ids 1..n.

    product_id and po_id are uniform over dense dimension ids 1..products and
    1..orders; inventory_id comes from a uniformly drawn purchase row, so
    frequent inventory ids come up more often. The drawn row numbers are looked
    up block by block among the ranges of the ids, spread evenly by construction.
    """
    base = spark.range(1, n + 1).select(F.col("id").alias("sale_id"))
    sid = F.col("sale_id")
    ranges, rows = value_ranges(purchases, "inventory_id")
    days = (DATES[1] - DATES[0]).days
    drawn = base.select(
        "sale_id",
        seeded_draw(sid, seed, "product", 1, max(products, 1)).alias("product_id"),
        seeded_draw(sid, seed, "po", 1, max(orders, 1)).alias("po_id"),
        seeded_draw(sid, seed, "purchase_row", 1, max(rows, 1)).alias("__row"),
        seeded_draw(sid, seed, "store", *STORES).alias("store"),
        seeded_draw(sid, seed, "quantity", *QUANTITY).alias("sales_quantity"),
        _money(seeded_draw(sid, seed, "dollars", *DOLLARS_CENTS)).alias("sales_dollars"),
        _money(seeded_draw(sid, seed, "price", *PRICE_CENTS)).alias("sales_price"),
        F.date_add(F.lit(DATES[0]), seeded_draw(sid, seed, "date", 0, days).cast("int"))
        .alias("sales_date"),
        _money(seeded_draw(sid, seed, "tax", *TAX_CENTS)).alias("excise_tax"))
    # Each draw takes the id of the last range that starts at or before it.
    both = drawn.withColumn("block", F.floor(F.col("__row") / BLOCK)).unionByName(
        ranges.select("block", F.col("row").alias("__row"), F.struct("value").alias("__id")),
        allowMissingColumns=True)
    before = Window.partitionBy("block").orderBy("__row", F.col("__id").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("__id", F.last("__id", ignorenulls=True).over(before)).where(
        F.col("sale_id").isNotNull() & F.col("__id").isNotNull())
    return found.withColumn("inventory_id", F.col("__id.value")).select(
        "sale_id", "product_id", "po_id", "inventory_id", "store", "sales_quantity",
        "sales_dollars", "sales_price", "sales_date", "excise_tax")
