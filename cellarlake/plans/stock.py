"""Stock by what it cost and where it is needed.

Both plans match one running total against another: closing stock against the
latest receipts, and stores' surplus against other stores' need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import TOTAL

YEAR = 2016


def fifo_stock_value(w, until: str = f"{YEAR}-12-31") -> DataFrame:
    """Closing stock of each store and product, first in, first out.

    What was received last is still there: the latest receipts up to ``until``
    cover the stock until it is used up, on one day the dearer ones first, at
    what they cost. Units that no receipt covers count at the list's purchase
    price. Receipts of one day and cost are added up first, so a product that
    arrives often brings few rows.
    """
    shelf = ["store", "product_id"]
    stock = w.fact_inventory_end.groupBy(*shelf).agg(F.sum("on_hand").alias("units")) \
        .where("units > 0")
    cost = F.col("dollars") / F.col("quantity")
    received = (w.fact_purchases
                .where((F.col("quantity") > 0) & (F.col("receiving_date") <= F.lit(until).cast("date")))
                .groupBy(*shelf, "receiving_date", cost.alias("cost"))
                .agg(F.sum("quantity").alias("quantity")))
    latest = Window.partitionBy(*shelf).orderBy(F.desc("receiving_date"), F.desc("cost"))
    so_far = F.sum("quantity").over(latest.rowsBetween(Window.unboundedPreceding, 0))
    used = F.least(F.col("quantity"), F.col("units") - F.col("so_far") + F.col("quantity"))
    covered = (received.join(stock, shelf).withColumn("so_far", so_far)
               .withColumn("used", used).where("used > 0")
               .groupBy(*shelf).agg(
                   F.sum("used").alias("covered"), F.min("receiving_date").alias("oldest_receipt"),
                   F.sum(F.col("used") * F.col("cost").cast("double")).alias("paid")))
    prices = w.dim_product.select("product_id", "purchase_price")
    covered_units = F.coalesce("covered", F.lit(0))
    rest = (F.col("units") - covered_units) * F.col("purchase_price").cast("double")
    return (stock.join(covered, shelf, "left").join(prices, "product_id")
            .select("store", "product_id", "units", covered_units.cast("bigint")
                    .alias("covered_units"), "oldest_receipt",
                    (F.coalesce("paid", F.lit(0.0)) + rest).alias("fifo_value"),
                    (F.col("units") * F.col("purchase_price")).cast(TOTAL).alias("list_value")))


def store_transfer_plan(w, year: int = YEAR) -> DataFrame:
    """Moves of surplus stock to stores that ran out of the same product.

    A store gives what it holds beyond a year's sales; one without stock takes a
    month's sales. Both sides stand in a row, largest first, and units are handed
    over in that order. Each store's share is a range of the units so far: where
    two ranges overlap, their stores meet. The ends of all ranges cut the units
    into pieces with one giver and one taker each, so no pairs are tried.
    """
    shelf = ["product_id", "store"]
    zero = F.lit(0).cast("bigint")
    sold = w.fact_sales.where(w.in_year("sales_date", year)).select(
        *shelf, zero.alias("closing"), F.col("sales_quantity").alias("sold"))
    held = w.fact_inventory_end.select(*shelf, F.col("on_hand").alias("closing"), zero.alias("sold"))
    stores = sold.unionByName(held).groupBy(*shelf).agg(
        F.coalesce(F.sum("closing"), zero).alias("closing"),
        F.greatest(F.sum("sold"), zero).alias("sold"))
    surplus = F.when(F.col("closing") > F.col("sold"), F.col("closing") - F.col("sold"))
    need = F.when((F.col("closing") == 0) & (F.col("sold") > 0), F.ceil(F.col("sold") / 12))
    sides = stores.select(*shelf, surplus.isNotNull().alias("gives"),
                          F.coalesce(surplus, need).alias("units")).where("units IS NOT NULL")
    in_line = Window.partitionBy("product_id", "gives").orderBy(F.desc("units"), "store") \
        .rowsBetween(Window.unboundedPreceding, 0)
    ends = (sides.withColumn("end", F.sum("units").over(in_line)).groupBy("product_id", "end")
            .agg(F.max(F.when(F.col("gives"), F.col("store"))).alias("from_store"),
                 F.max(F.when(~F.col("gives"), F.col("store"))).alias("to_store")))
    back = Window.partitionBy("product_id").orderBy(F.desc("end"))
    moves = ends.select(
        "product_id", *[F.last(c, ignorenulls=True).over(back).alias(c)
                        for c in ("from_store", "to_store")],
        (F.col("end") - F.lead("end", 1, 0).over(back)).alias("units")) \
        .where("from_store IS NOT NULL AND to_store IS NOT NULL")
    prices = w.dim_product.select("product_id", "purchase_price")
    return moves.join(prices, "product_id").select(
        "product_id", "from_store", "to_store", "units",
        (F.col("units") * F.col("purchase_price")).cast(TOTAL).alias("value"))
