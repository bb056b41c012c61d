"""Products a store could add, by what stores like it sell."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

YEAR = 2016


def _matrix(stores: pd.DataFrame, products: np.ndarray) -> np.ndarray:
    """Units of every store (row) and product (column)."""
    units = np.zeros((len(stores), len(products)))
    for row, (sold, n) in enumerate(zip(stores["products"], stores["units"])):
        units[row, np.searchsorted(products, sold)] = n
    return units


def similar_stores(units: DataFrame, peers: int = 5, blocks: int = 8) -> DataFrame:
    """The ``peers`` stores most like each store, from rows (store, product_id,
    units): (store, peer). Likeness is the cosine of the angle between two stores'
    units, to 9 decimals; ties go to the smaller store number.

    Stores are compared block by block, each pair of blocks in a task of its own
    that holds two tables of stores by products. Use more ``blocks`` for a chain of
    over 10,000 stores.
    """
    profiles = units.groupBy("store").agg(F.collect_list(F.struct("product_id", "units")).alias("sold")) \
        .select("store", F.col("sold.product_id").alias("products"), F.col("sold.units").alias("units"),
                F.pmod(F.xxhash64("store"), F.lit(blocks)).cast("int").alias("block"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asking = profiles.withColumn("other", every)
    asked = profiles.withColumnRenamed("block", "other").withColumn("block", every)

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = {"store": [], "peer": [], "likeness": []}
        if len(left) and len(right):
            products = np.unique(np.concatenate([*left["products"], *right["products"]]))
            a, b = _matrix(left, products), _matrix(right, products)
            likeness = np.round(a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1))), 9)
            others = right["store"].to_numpy()
            for store, row in zip(left["store"], likeness):
                best = np.lexsort((others, -row))
                best = best[others[best] != store][:peers]
                found["store"] += [store] * len(best)
                found["peer"] += list(others[best])
                found["likeness"] += list(row[best])
        return pd.DataFrame(found)

    near = asking.groupBy("block", "other").cogroup(asked.groupBy("block", "other")).applyInPandas(
        compare, "store bigint, peer bigint, likeness double")
    best = Window.partitionBy("store").orderBy(F.desc("likeness"), "peer")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= peers) \
        .select("store", "peer")


def assortment_gaps(w, year: int = YEAR, peers: int = 5) -> DataFrame:
    """Products that a store did not sell in ``year`` but stores like it did, with
    the units to expect: their mean share of those stores' units, times the
    store's own units."""
    checkpoint_dir(w.fact_sales.sparkSession)
    units = (w.fact_sales.where(w.in_year("sales_date", year)).groupBy("store", "product_id")
             .agg(F.sum("sales_quantity").alias("units")).where("units > 0").checkpoint())
    totals = units.groupBy("store").agg(F.sum("units").alias("total"))
    alike = similar_stores(units, peers)
    n_peers = F.count("*").over(Window.partitionBy("store"))
    shares = units.join(totals, "store").select(
        F.col("store").alias("peer"), "product_id", (F.col("units") / F.col("total")).alias("share"))
    offered = alike.withColumn("n_peers", n_peers).join(shares, "peer").groupBy("store", "product_id").agg(
        F.count("*").alias("peers_selling"), (F.sum("share") / F.first("n_peers")).alias("share"))
    return offered.join(units, ["store", "product_id"], "left_anti").join(totals, "store").select(
        "store", "product_id", "peers_selling", (F.col("share") * F.col("total")).alias("expected_units"))
