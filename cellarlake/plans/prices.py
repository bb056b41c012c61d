"""What changes of shelf prices did to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import ISO_DATE_FORMAT, parse_date, year_is
from ..functions.numbers import TOTAL, ratio
from ..functions.text import strip_text


def price_change_impact(w, price_changes: DataFrame, year: int = 2016) -> DataFrame:
    """Each product's sales before and after its shelves took on the list price.

    A change counts if its shelf opened the year at another price than the
    list's and it has a valid date in ``year``. Sales on that shelf are split at
    the date, and a sale counts once for each change of its shelf. Sales are
    added up by day and changes by date before they meet.
    """
    products = w.dim_product.select("brand", "product_id", "price")
    shelf = ["inventory_id", "product_id"]
    off_list = w.feeds.raw("stock_begin").select(
        strip_text("InventoryId").alias("inventory_id"), F.col("Price").alias("opening"))
    date = parse_date(strip_text("EffectiveDate"), ISO_DATE_FORMAT)
    changes = (price_changes
               .select(strip_text("InventoryId").alias("inventory_id"),
                       F.col("Brand").alias("brand"), date.alias("date"))
               .where(year_is("date", year)).join(products, "brand")
               .groupBy(*shelf, "price", "date").agg(F.count("*").alias("changes")))
    changed = changes.select("inventory_id", "price").distinct() \
        .join(off_list, "inventory_id").where("opening != price") \
        .select("inventory_id", "price").distinct()
    changes = changes.join(changed, ["inventory_id", "price"]).drop("price")
    days = (w.fact_sales.where(w.in_year("sales_date", year)).groupBy(*shelf, "sales_date")
            .agg(F.sum("sales_quantity").alias("units"), F.sum("sales_dollars").alias("dollars")))
    after = F.col("sales_date") >= F.col("date")
    sides = {"before": F.col("sales_date") < F.col("date"), "after": after}
    sold = changes.join(days, shelf, "left").groupBy(*shelf, "date", "changes").agg(*[
        F.sum(F.when(when, F.col(value))).alias(f"{side}_{value}")
        for side, when in sides.items() for value in ("units", "dollars")])
    first, last = (F.lit(f"{y}-01-01").cast("date") for y in (year, year + 1))
    n = F.col("changes")
    total = sold.groupBy("product_id").agg(
        F.sum(n).alias("changes"), F.sum(F.datediff("date", first) * n).alias("before_days"),
        F.sum(F.datediff(last, F.col("date")) * n).alias("after_days"),
        *[F.coalesce(F.sum(F.col(f"{side}_{value}") * n), F.lit(0)).cast(kind)
          .alias(f"{side}_{value}")
          for value, kind in (("units", "bigint"), ("dollars", TOTAL)) for side in sides])
    per_day = {side: ratio(f"{side}_units", f"{side}_days") for side in sides}
    return total.withColumn(
        "units_change_pct", ratio(per_day["after"], per_day["before"]) * 100.0 - 100.0)
