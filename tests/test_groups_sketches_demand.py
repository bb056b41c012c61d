"""Vendor alias groups, approximate answers and demand models."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from cellarlake import jobs
from cellarlake.operators.components import connected_components
from cellarlake.plans import demand, vendors
from cellarlake.plans.warehouse import Warehouse

from .compare import assert_same_rows
from .conftest import duck, feeds_dir

DATA_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name,sql", [
    ("vendor_alias_groups", vendors.VENDOR_ALIAS_GROUPS_SQL),
    ("product_demand_trend", demand.PRODUCT_DEMAND_TREND_SQL),
])
def test_matches_sql(spark, data_set, name, sql):
    got = getattr(jobs, f"{name}_job")(spark, feeds_dir(data_set)).collect()
    assert_same_rows(got, duck(data_set).sql(sql).fetchall())


def test_components_follow_chains(spark):
    # Made-up graph: a path of 200 nodes, a star, a pair given twice, a node
    # linked to itself and one linked to null.
    path = [(n, n + 1) for n in range(1, 200)]
    star = [(1000, n) for n in range(990, 999)]
    edges = spark.createDataFrame(path + star + [(7001, 7000), (7000, 7001), (8, 8), (9000, 9000),
                                                 (9001, None)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    want = {n: 1 for n in range(2, 201)} | {n: 990 for n in [*range(991, 999), 1000]} | {7001: 7000}
    assert {n: c for n, c in got.items() if n != c} == want


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_distinct_products_within_five_percent(spark, data_set):
    got = {r.store: r.products for r in jobs.approx_distinct_products_by_store_job(
        spark, feeds_dir(data_set)).collect()}
    exact = dict(duck(data_set).sql(
        "SELECT Store, count(DISTINCT Brand) FROM store_sales WHERE Store IS NOT NULL "
        "GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for store, n in exact.items():
        assert abs(got[store] - n) <= 0.05 * n


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_quantiles_within_rank_error(spark, data_set):
    got = jobs.approx_sales_line_quantiles_job(spark, feeds_dir(data_set)).collect()
    values = duck(data_set).sql(
        "SELECT Classification, SalesDollars::DOUBLE FROM store_sales "
        "WHERE Classification IS NOT NULL AND SalesDollars IS NOT NULL").fetchall()
    by_class: dict[int, list[float]] = {}
    for c, v in values:
        by_class.setdefault(c, []).append(v)
    assert {r.classification for r in got} == set(by_class)
    for row in got:
        ordered = sorted(by_class[row.classification])
        n = len(ordered)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(ordered) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_forecast_matches_brute_force(spark):
    w = Warehouse.from_feeds_dir(spark, feeds_dir("sf0.001"))
    got = {(r.store, r.product_id): r for r in demand.monthly_demand_forecast(w).collect()}
    sales = w.fact_sales.toPandas()
    sales = sales[pd.to_datetime(sales.sales_date).dt.year == 2016]
    stock = w.fact_inventory_end.toPandas().groupby(["store", "product_id"]).on_hand.sum()
    keys = set(stock.index) | set(zip(sales.store, sales.product_id))
    assert set(got) == keys
    months = pd.to_datetime(sales.sales_date).dt.month
    units = sales.assign(m=months).groupby(["store", "product_id", "m"]).sales_quantity.sum()
    for key in keys:
        series = [float(units.get((key[0], key[1], m), 0)) for m in range(1, 13)]
        level = series[0]
        for u in series[1:]:
            level = demand.SMOOTHING * u + (1 - demand.SMOOTHING) * level
        mean = sum(series) / 12
        safety = demand.SERVICE_Z * math.sqrt(max(sum(u * u for u in series) / 12 - mean ** 2, 0))
        on_hand = int(stock.get(key, 0))
        row = got[key]
        assert row.forecast_units == pytest.approx(level, abs=1e-9)
        assert row.safety_stock == pytest.approx(safety, abs=1e-6)
        assert row.on_hand == on_hand
        assert row.reorder_units == max(math.ceil(level + safety - on_hand - 1e-9), 0)


def test_reorder_plan_matches_brute_force(spark):
    w = Warehouse.from_feeds_dir(spark, feeds_dir("sf0.001"))
    got = {(r.store, r.product_id): r for r in demand.store_reorder_plan(w).collect()}
    plan = {(r.store, r.product_id): r for r in demand.monthly_demand_forecast(w).collect()}
    purchases = w.fact_purchases.toPandas()
    orders = w.dim_purchase_order.toPandas()[["po_id", "po_date"]]
    lines = purchases.merge(orders, on="po_id").dropna(subset=["receiving_date", "po_date"])
    lines["days"] = (pd.to_datetime(lines.receiving_date) - pd.to_datetime(lines.po_date)).dt.days
    lead = lines.groupby("product_id").days.mean().to_dict()
    want = {}
    for key, row in plan.items():
        days = lead.get(key[1])
        point = row.forecast_units / demand.DAYS_PER_MONTH * (days or 0.0) + row.safety_stock
        if row.on_hand < point:
            want[key] = (point, math.ceil(point + row.forecast_units - row.on_hand - 1e-9), days)
    assert set(got) == set(want) and got
    for key, (point, units, days) in want.items():
        assert got[key].reorder_point == pytest.approx(point, abs=1e-9)
        assert got[key].order_units == units
        assert (got[key].lead_days is None) == (days is None)
