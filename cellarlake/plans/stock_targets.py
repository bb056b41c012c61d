"""How much stock to keep: the year's rhythm of sales, and what other stock levels
would have lost and tied up."""

from __future__ import annotations

import datetime
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import ratio

YEAR = 2016


def weekly_store_seasonality(w, year: int = YEAR) -> DataFrame:
    """Each store's unit sales per ISO week as shares of its ISO year, and the
    part sold at weekends. Weeks without sales are included."""
    first, after = (datetime.date.fromisocalendar(y, 1, 1) for y in (year, year + 1))
    weeks = (after - first).days // 7
    day = F.datediff("sales_date", F.lit(first))
    units = F.coalesce(F.col("sales_quantity"), F.lit(0))
    sold = (w.fact_sales.where(F.floor(day / 7).between(0, weeks - 1))
            .groupBy("store", (F.floor(day / 7) + 1).cast("int").alias("iso_week"))
            .agg(F.sum(units).alias("units"),
                 F.sum(F.when(day % 7 >= 5, units).otherwise(0)).alias("weekend_units")))
    # One row a store, with at most 53 weeks in it.
    stores = sold.groupBy("store").agg(
        F.sum("units").alias("total"), F.map_from_entries(F.collect_list(F.struct(
            "iso_week", F.struct("units", "weekend_units")))).alias("sold"))
    every = stores.select("store", "total", "sold",
                          F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("iso_week"))
    found = every.withColumn("week", F.try_element_at("sold", "iso_week")).select(
        "store", F.col("iso_week").cast("bigint").alias("iso_week"), "total",
        *[F.coalesce(F.col(f"week.{c}"), F.lit(0)).cast("bigint").alias(c)
          for c in ("units", "weekend_units")])
    return found.select("store", "iso_week", "units", ratio("units", "total").alias("share"),
                        "weekend_units", ratio("weekend_units", "units").alias("weekend_share"))


def replay(demand: np.ndarray, target: np.ndarray, lead_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Units lost, and units in stock summed over the days' ends, for each row of
    ``demand`` (shelves x days) when stock and orders are kept at ``target``.

    What is sold on a day is what then lacks to the target, so it is ordered and
    arrives ``lead_days`` (at least 1) later.
    """
    stock, held, met = target.copy(), np.zeros_like(target), np.zeros_like(demand)
    for day in range(demand.shape[1]):
        if day >= lead_days:
            stock += met[:, day - lead_days]
        met[:, day] = np.minimum(demand[:, day], stock)
        stock -= met[:, day]
        held += stock
    return (demand - met).sum(axis=1), held


def stock_level_simulation(w, year: int = YEAR, lead_days: int = 7,
                           weeks: Sequence[int] = (1, 2, 4, 8)) -> DataFrame:
    """Replay the year's daily sales of every store and product with stock for
    each number of ``weeks``: units lost and mean stock.

    Sales are added up by day first, so a shelf is one row with at most 366 days.
    """
    if lead_days < 1:
        raise ValueError("lead_days must be at least 1")
    n_days = 366 if datetime.date(year, 12, 31).timetuple().tm_yday == 366 else 365
    days = (w.fact_sales.where(w.in_year("sales_date", year))
            .groupBy("store", "product_id", F.dayofyear("sales_date").alias("day"))
            .agg(F.sum("sales_quantity").alias("units")).where("units > 0"))
    shelves = days.groupBy("store", "product_id").agg(
        F.collect_list(F.struct("day", "units")).alias("sold")) \
        .select("store", "product_id", F.col("sold.day").alias("days"), F.col("sold.units").alias("units"))

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            demand = np.zeros((len(batch), n_days), dtype="int64")
            row = np.repeat(np.arange(len(batch)), batch["days"].map(len))
            demand[row, np.concatenate(list(batch["days"])) - 1] = np.concatenate(list(batch["units"]))
            total = demand.sum(axis=1)
            for n in weeks:
                target = -(-(n * 7 * total) // n_days)
                lost, held = replay(demand, target, lead_days)
                yield pd.DataFrame({
                    "store": batch["store"], "product_id": batch["product_id"], "weeks": n,
                    "target_units": target, "demand_units": total, "lost_units": lost,
                    "average_stock": held / n_days})

    return shelves.mapInPandas(simulate, (
        "store bigint, product_id bigint, weeks bigint, target_units bigint, "
        "demand_units bigint, lost_units bigint, average_stock double"))
