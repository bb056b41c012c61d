"""Stock through the year, from the shelf counts taken each month.

Between two counts, stock follows from what was received and sold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import ISO_DATE_FORMAT, parse_date, year_is
from ..functions.numbers import TOTAL, ratio, ratio_or_zero
from ..functions.text import strip_text

YEAR = 2016
SHELF = ["store", "product_id"]


def _or_zero(c: str | Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("bigint"))


def _valid_counts(w, stock_counts: DataFrame, year: int) -> DataFrame:
    """(store, product_id, day, count_id, counted) of the year's counts of known
    products that have a valid date and a number."""
    products = w.dim_product.select("brand", "product_id")
    return (stock_counts
            .select(F.col("Store").alias("store"), F.col("Brand").alias("brand"),
                    parse_date(strip_text("CountDate"), ISO_DATE_FORMAT).alias("day"),
                    F.col("CountId").alias("count_id"), F.col("onHand").alias("counted"))
            .where(year_is("day", year) & F.col("counted").isNotNull())
            .join(products, "brand").drop("brand"))


def stockout_periods(w, stock_counts: DataFrame, year: int = YEAR) -> DataFrame:
    """When each store ran out of each product it sold in ``year``, for how long,
    and the unit sales probably lost.

    A shelf's stock is its last count (at first the opening stock) plus what came
    in and less what was sold since. All rows of a shelf and day are added up
    first, so a shelf has at most one row a day however much it sells. Sales lost
    are those of an average day with stock, times the days without.
    """
    first, after = (F.lit(f"{y}-01-01").cast("date") for y in (year, year + 1))
    sales = w.fact_sales.where(w.in_year("sales_date", year)).select(
        *SHELF, F.col("sales_date").alias("day"), F.col("sales_quantity").alias("sold"),
        F.lit(True).alias("sale"))
    receipts = w.fact_purchases.where(w.in_year("receiving_date", year)).select(
        *SHELF, F.col("receiving_date").alias("day"), F.col("quantity").alias("received"))
    opening = w.fact_inventory_begin.select(
        *SHELF, first.alias("day"), F.col("on_hand").alias("opening"))
    rows = sales
    for more in (receipts, opening, _valid_counts(w, stock_counts, year)):
        rows = rows.unionByName(more, allowMissingColumns=True)
    days = rows.groupBy(*SHELF, "day").agg(
        _or_zero(F.sum("sold")).alias("sold"), _or_zero(F.sum("received")).alias("received"),
        F.sum("opening").alias("opening"), F.max_by("counted", "count_id").alias("counted"),
        F.max("sale").alias("sale"))

    shelf, in_order = Window.partitionBy(*SHELF), Window.partitionBy(*SHELF).orderBy("day")
    level = (days
             .withColumn("moved", F.sum(F.col("received") - F.col("sold")).over(in_order))
             .withColumn("base", F.last(F.coalesce(F.col("counted") - F.col("moved"), "opening"),
                                        ignorenulls=True).over(in_order))
             .withColumn("level", _or_zero("base") + F.col("moved"))
             .withColumn("sells", F.max("sale").over(shelf))
             .withColumn("before", F.lag("day").over(in_order)).where("sells"))
    # A shelf without opening stock is empty until its first row.
    empty = F.struct(first.alias("day"), *[F.lit(0).cast("bigint").alias(c) for c in ("level", "sold")])
    here = F.struct("day", "level", "sold")
    late = F.col("before").isNull() & (F.col("day") > first)
    spans = (level.select(*SHELF, F.inline(F.when(late, F.array(empty, here)).otherwise(F.array(here))))
             .withColumn("until", F.coalesce(F.lead("day").over(in_order), after))
             .withColumn("days", F.datediff("until", "day").cast("bigint"))
             .withColumn("out", F.col("level") <= 0)
             .withColumn("begins", F.col("out") & ~F.lag("out", 1, False).over(in_order))
             .withColumn("period", F.count_if("begins").over(in_order))
             .withColumn("a_day", ratio(F.sum(F.when(~F.col("out"), F.col("sold"))).over(shelf),
                                        F.sum(F.when(~F.col("out"), F.col("days"))).over(shelf))))
    return spans.where("out").groupBy(*SHELF, "period").agg(
        F.min("day").alias("first_day"), F.date_sub(F.max("until"), 1).alias("last_day"),
        F.sum("days").alias("days"), (F.sum("days") * F.first("a_day")).alias("lost_units")) \
        .drop("period")


def _month_end_values(w, stock_counts: DataFrame, year: int) -> DataFrame:
    """(store, month, value) of stock at retail price at the end of months 0 (the
    opening) to 12, for stores in a stock snapshot.

    A shelf not counted in a month keeps its units. So only changes of a shelf are
    added up, by store, and the running total of these is the store's value.
    """
    def snapshot(fact: DataFrame, month: int) -> DataFrame:
        return fact.groupBy(*SHELF).agg(_or_zero(F.sum("on_hand")).alias("units")) \
            .withColumn("month", F.lit(month))

    counts = (_valid_counts(w, stock_counts, year).withColumn("month", F.month("day"))
              .where("month < 12").groupBy(*SHELF, "month")
              .agg(F.max_by("counted", F.struct("day", "count_id")).alias("units")))
    units = snapshot(w.fact_inventory_begin, 0).unionByName(counts) \
        .unionByName(snapshot(w.fact_inventory_end, 12))
    before = F.lag("units", 1, 0).over(Window.partitionBy(*SHELF).orderBy("month"))
    # The closing snapshot is complete, so it needs no earlier units.
    change = F.col("units") - F.when(F.col("month") < 12, before).otherwise(0)
    changes = (units.withColumn("change", change)
               .join(w.dim_product.select("product_id", "price"), "product_id")
               .groupBy("store", "month")
               .agg(F.sum(F.col("change") * F.col("price")).cast(TOTAL).alias("change")))
    stores = changes.groupBy("store").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "change"))).alias("changes"),
        F.max(F.col("month").isin(0, 12)).alias("in_snapshot")).where("in_snapshot")
    months = stores.select("store", "changes", F.explode(F.sequence(F.lit(0), F.lit(12))).alias("month")) \
        .withColumn("change", F.coalesce(F.try_element_at("changes", "month"), F.lit(0)))
    so_far = F.sum("change").over(Window.partitionBy("store").orderBy("month"))
    return months.select("store", "month", F.when(F.col("month") < 12, so_far)
                         .otherwise(F.col("change")).cast(TOTAL).alias("value"))


def monthly_stock_turnover(w, stock_counts: DataFrame, year: int = YEAR) -> DataFrame:
    """Turnover and days of stock of every store in each month of ``year``.

    Cost is what the store received in the month of products it also sold in it;
    it is set against the mean of the stock's value at the month's two ends.
    """
    values = _month_end_values(w, stock_counts, year)
    earlier = F.lag("value").over(Window.partitionBy("store").orderBy("month"))
    average = (values.withColumn("average_value", ((F.col("value") + earlier) / 2).cast("double"))
               .where("month > 0"))
    sold = w.fact_sales.where(w.in_year("sales_date", year)).select(
        *SHELF, F.month("sales_date").alias("month"), F.lit(True).alias("sold"))
    received = w.fact_purchases.where(w.in_year("receiving_date", year)).select(
        *SHELF, F.month("receiving_date").alias("month"), "dollars")
    cost = (sold.unionByName(received, allowMissingColumns=True).groupBy(*SHELF, "month")
            .agg(F.max("sold").alias("sold"), F.sum("dollars").alias("cost")).where("sold")
            .groupBy("store", "month").agg(F.sum("cost").alias("cost")))
    month_days = F.dayofmonth(F.last_day(F.make_date(F.lit(year), "month", F.lit(1))))
    a_day = F.col("cost").cast("double") / month_days
    return (average.join(cost, ["store", "month"], "left")
            .withColumn("cost", F.coalesce("cost", F.lit(0)).cast(TOTAL))
            .select("store", F.col("month").cast("bigint").alias("month"),
                    F.col("value").alias("closing_value"), "average_value", "cost",
                    ratio_or_zero(a_day, "average_value").alias("turnover"),
                    ratio("average_value", a_day).alias("inventory_days")))
