"""Demand trends and forecasts from the year's unit sales.

Both are plain aggregates: a least-squares line over twelve monthly totals,
and exponential smoothing over the same months, reduce to weighted sums of
the sales lines by month, so no per-product series is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .kpis import YEAR
from .warehouse import WAREHOUSE_TABLES_SQL as _W

# Smoothing weight of the newest month in the forecast.
SMOOTHING = 0.3
# Standard-normal quantile for a 95% service level: safety stock multiplier.
SERVICE_Z = 1.645


def product_demand_trend(w, year: int = YEAR) -> DataFrame:
    """Least-squares monthly unit trend per product over months 1..12.

    With u_m the units of month m (0 when none), the slope is
    sum((m - 6.5)(u_m - mean u)) / 143 = (sum(m u_m) - 6.5 sum(u_m)) / 143,
    and the intercept mean u - 6.5 slope.
    """
    sales = w.fact_sales.where(w.in_year("sales_date", year))
    month = F.month("sales_date")
    per_product = sales.groupBy("product_id").agg(
        F.sum("sales_quantity").cast("bigint").alias("total_units"),
        F.sum(month * F.col("sales_quantity")).cast("double").alias("moment"))
    slope = (F.col("moment") - F.lit(6.5) * F.col("total_units")) / F.lit(143.0)
    return per_product.select(
        "product_id", "total_units", slope.alias("slope"),
        (F.col("total_units") / F.lit(12.0) - F.lit(6.5) * slope).alias("intercept"))


def _smoothing_weight(month, alpha: float):
    """Weight of month m in simple exponential smoothing started at month 1."""
    return F.when(month == 1, F.pow(F.lit(1 - alpha), F.lit(11.0))).otherwise(
        F.lit(alpha) * F.pow(F.lit(1 - alpha), F.lit(12.0) - month))


def monthly_demand_forecast(w, year: int = YEAR, alpha: float = SMOOTHING,
                            z: float = SERVICE_Z) -> DataFrame:
    """Next month's unit forecast per store and product, and what to order.

    forecast: exponentially smoothed monthly units of the year; safety_stock:
    z times the standard deviation of the twelve monthly totals;
    reorder_units: what tops the closing stock up to forecast + safety stock.
    Store-products with closing stock but no sales forecast 0.
    """
    sales = w.fact_sales.where(w.in_year("sales_date", year))
    monthly = sales.groupBy("store", "product_id", F.month("sales_date").alias("m")).agg(
        F.sum("sales_quantity").cast("double").alias("u"))
    per_pair = monthly.groupBy("store", "product_id").agg(
        F.sum(_smoothing_weight(F.col("m"), alpha) * F.col("u")).alias("forecast"),
        F.sum("u").alias("s1"), F.sum(F.col("u") * F.col("u")).alias("s2"))
    mean = F.col("s1") / F.lit(12.0)
    variance = F.greatest(F.col("s2") / F.lit(12.0) - mean * mean, F.lit(0.0))
    demand = per_pair.select("store", "product_id", "forecast",
                             (F.lit(z) * F.sqrt(variance)).alias("safety_stock"),
                             F.lit(None).cast("bigint").alias("on_hand"))
    stock = w.fact_inventory_end.select("store", "product_id",
                                        F.lit(None).cast("double").alias("forecast"),
                                        F.lit(None).cast("double").alias("safety_stock"),
                                        "on_hand")
    # Demand and closing stock meet in one grouped pass over their union
    # rather than a full outer join of the two.
    both = demand.unionByName(stock).groupBy("store", "product_id").agg(
        F.max("forecast").alias("forecast"), F.max("safety_stock").alias("safety_stock"),
        F.sum("on_hand").alias("on_hand"))
    forecast = F.coalesce("forecast", F.lit(0.0))
    safety = F.coalesce("safety_stock", F.lit(0.0))
    on_hand = F.coalesce("on_hand", F.lit(0)).cast("bigint")
    order = F.greatest(F.ceil(forecast + safety - on_hand), F.lit(0)).cast("bigint")
    return both.select("store", "product_id", forecast.alias("forecast_units"),
                       safety.alias("safety_stock"), on_hand.alias("on_hand"),
                       order.alias("reorder_units"))


# Days in the month the forecast covers, to turn it into a daily rate.
DAYS_PER_MONTH = 30


def product_lead_days(w) -> DataFrame:
    """Mean days from PO date to receipt per product, over its receipt lines
    with both dates (lines are counted per PO and date before meeting the
    PO dimension)."""
    lines = (w.fact_purchases.where(F.col("receiving_date").isNotNull())
             .groupBy("product_id", "po_id", "receiving_date")
             .agg(F.count(F.lit(1)).alias("n")))
    orders = w.dim_purchase_order.select("po_id", "po_date")
    dated = lines.join(orders, "po_id", "inner").where(F.col("po_date").isNotNull())
    return dated.groupBy("product_id").agg(
        (F.sum(F.datediff("receiving_date", "po_date") * F.col("n")).cast("double")
         / F.sum("n")).alias("lead_days"))


def store_reorder_plan(w, year: int = YEAR) -> DataFrame:
    """Store-products whose closing stock will not cover demand until a new
    order arrives, and how much to order.

    reorder_point = daily forecast x the product's lead days (0 when it was
    never received) + safety stock; a pair is listed when its closing stock
    is below that point, with order_units topping it up to the reorder
    point plus a month of forecast demand.
    """
    plan = monthly_demand_forecast(w, year)
    lead = product_lead_days(w)
    daily = F.col("forecast_units") / F.lit(float(DAYS_PER_MONTH))
    point = daily * F.coalesce(F.col("lead_days"), F.lit(0.0)) + F.col("safety_stock")
    joined = plan.join(lead, "product_id", "left").withColumn("reorder_point", point)
    short = joined.where(F.col("on_hand") < F.col("reorder_point"))
    order = F.ceil(F.col("reorder_point") + F.col("forecast_units") - F.col("on_hand"))
    return short.select("store", "product_id", "on_hand", "forecast_units", "lead_days",
                        "reorder_point", order.cast("bigint").alias("order_units"))


PRODUCT_DEMAND_TREND_SQL = _W + """
, u AS (SELECT product_id, sum(sales_quantity) AS total_units,
               sum(month(sales_date) * sales_quantity) AS moment
        FROM fact_sales WHERE year(sales_date) = 2016 GROUP BY 1)
SELECT product_id, total_units::BIGINT AS total_units,
       (moment - 6.5 * total_units)::DOUBLE / 143 AS slope,
       total_units::DOUBLE / 12 - 6.5 * ((moment - 6.5 * total_units)::DOUBLE / 143) AS intercept
FROM u
"""

