"""Stock value, transfers and price changes against plain loops over the rows."""

import datetime
from collections import defaultdict
from decimal import Decimal

import pytest

from cellarlake.plans import prices, stock
from cellarlake.plans.warehouse import StoredWarehouse, Warehouse, write_warehouse
from cellarlake.sources.feeds import read_feed

from .conftest import feeds_dir


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    w = Warehouse.from_feeds_dir(spark, feeds_dir("odd"))
    place = str(tmp_path_factory.mktemp("shop"))
    write_warehouse(w, place)
    stored = StoredWarehouse(spark, place)
    stored.feeds = w.feeds
    return stored


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def by_key(df, *keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_fifo_value_equals_a_walk_back_through_the_receipts(shop):
    price = {r["product_id"]: r["purchase_price"] for r in rows_of(shop.dim_product)}
    units, receipts = defaultdict(int), defaultdict(list)
    for r in rows_of(shop.fact_inventory_end):
        units[r["store"], r["product_id"]] += r["on_hand"] or 0
    for r in rows_of(shop.fact_purchases):
        day = r["receiving_date"]
        if day and day <= datetime.date(2016, 12, 31) and (r["quantity"] or 0) > 0:
            receipts[r["store"], r["product_id"]].append(
                (day, r["dollars"] / r["quantity"], r["quantity"]))
    got = by_key(stock.fifo_stock_value(shop), "store", "product_id")
    assert set(got) == {k for k, n in units.items() if n > 0}
    assert sum(r.covered_units < r.units for r in got.values()) and \
        sum(r.covered_units == r.units for r in got.values())
    for key, row in got.items():
        left, paid, oldest = units[key], 0.0, None
        for day, cost, quantity in sorted(receipts[key], reverse=True):
            if left > 0:
                paid, oldest = paid + float(cost) * min(left, quantity), day
                left -= min(left, quantity)
        assert (row.units, row.covered_units, row.oldest_receipt) == \
            (units[key], units[key] - left, oldest)
        assert row.fifo_value == pytest.approx(paid + left * float(price[key[1]]))
        assert row.list_value == round(units[key] * price[key[1]], 2)


def test_transfers_equal_handing_over_unit_by_unit(shop):
    closing, sold = defaultdict(int), defaultdict(int)
    for r in rows_of(shop.fact_inventory_end):
        closing[r["product_id"], r["store"]] += r["on_hand"] or 0
    for r in rows_of(shop.fact_sales):
        if r["sales_date"] and r["sales_date"].year == 2016:
            sold[r["product_id"], r["store"]] += r["sales_quantity"] or 0
    givers, takers = defaultdict(list), defaultdict(list)
    for product, store in {*closing, *sold}:
        have, need = closing[product, store], max(0, sold[product, store])
        if have > need:
            givers[product].append([need - have, store])
        elif have == 0 and need > 0:
            takers[product].append([-need // 12, store])
    want = {}
    for product, givers_here in givers.items():
        give, take = sorted(givers_here), sorted(takers[product])
        while give and take:
            n = min(-give[0][0], -take[0][0])
            want[product, give[0][1], take[0][1]] = n
            for side in (give, take):
                side[0][0] += n
                if not side[0][0]:
                    side.pop(0)
    got = by_key(stock.store_transfer_plan(shop), "product_id", "from_store", "to_store")
    assert {k: r.units for k, r in got.items()} == want and want


def test_price_change_impact_equals_nested_loops(spark, shop):
    changes = read_feed(spark, feeds_dir("odd"), "price_changes")
    product = {r["brand"]: r for r in rows_of(shop.dim_product)}
    opening = defaultdict(set)
    for r in rows_of(shop.feeds.stock_begin):
        opening[r["InventoryId"].strip()].add(r["Price"])
    sales = defaultdict(list)
    for r in rows_of(shop.fact_sales):
        if r["sales_date"] and r["sales_date"].year == 2016:
            sales[r["inventory_id"], r["product_id"]].append(r)
    want = defaultdict(lambda: [0, 0, 0, 0, 0, Decimal(0), Decimal(0)])
    for change in rows_of(changes):
        its, shelf = product.get(change["Brand"]), change["InventoryId"].strip()
        if not its or all(p == its["price"] for p in opening[shelf]) or not change["EffectiveDate"]:
            continue
        day = datetime.date.fromisoformat(change["EffectiveDate"].strip())
        if day.year != 2016:
            continue
        total, before = want[its["product_id"]], (day - datetime.date(2016, 1, 1)).days
        total[0], total[1], total[2] = total[0] + 1, total[1] + before, total[2] + 366 - before
        for sale in sales[shelf, its["product_id"]]:
            later = sale["sales_date"] >= day
            total[3 + later] += sale["sales_quantity"]
            total[5 + later] += sale["sales_dollars"]
    got = by_key(prices.price_change_impact(shop, changes), "product_id")
    assert {k[0]: list(r)[1:8] for k, r in got.items()} == want and want
    for row in got.values():
        if row.before_units and row.before_days:
            assert row.units_change_pct == pytest.approx(
                row.after_units / row.after_days / (row.before_units / row.before_days) * 100 - 100)
        else:
            assert row.units_change_pct is None
