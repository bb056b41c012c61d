"""Stock through the year and stock levels against plain loops over the days."""

import datetime
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellarlake.plans import assortment, stock_history, stock_targets
from cellarlake.plans.warehouse import StoredWarehouse, Warehouse, write_warehouse
from cellarlake.sources.feeds import read_feed

from .conftest import feeds_dir

DAYS = [datetime.date(2016, 1, 1) + datetime.timedelta(n) for n in range(366)]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def shop(spark, tmp_path_factory, request):
    place = str(tmp_path_factory.mktemp("history"))
    write_warehouse(Warehouse.from_feeds_dir(spark, feeds_dir(request.param)), place)
    stored = StoredWarehouse(spark, place)
    stored.counts = read_feed(spark, feeds_dir(request.param), "stock_counts")
    return stored


def sums(df, value, *keys):
    found = defaultdict(int)
    for r in df.collect():
        found[tuple(r[k] for k in keys)] += r[value] or 0
    return found


def valid_counts(w):
    """(day, count id, store, product, units) in order."""
    product = {r.brand: r.product_id for r in w.dim_product.collect()}
    for r in sorted(w.counts.collect(), key=lambda r: (r.CountDate or "", r.CountId)):
        try:
            day = datetime.date.fromisoformat((r.CountDate or "").strip())
        except ValueError:
            continue
        if r.Brand in product and r.onHand is not None and day.year == 2016:
            yield day, r.Store, product[r.Brand], r.onHand


def by_key(df, *keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_stockouts_equal_walking_through_the_days(shop):
    shelf = ("store", "product_id")
    sold = sums(shop.fact_sales, "sales_quantity", *shelf, "sales_date")
    received = sums(shop.fact_purchases, "quantity", *shelf, "receiving_date")
    stock = sums(shop.fact_inventory_begin, "on_hand", *shelf)
    counted = {(store, product, day): n for day, store, product, n in valid_counts(shop)}
    want = {}
    for pair in {k[:2] for k in sold if k[2] and k[2].year == 2016}:
        level, levels = stock.get(pair, 0), []
        for day in DAYS:
            level += received.get((*pair, day), 0) - sold.get((*pair, day), 0)
            level = counted.get((*pair, day), level)
            levels.append(level)
        good = [sold.get((*pair, d), 0) for d, n in zip(DAYS, levels) if n > 0]
        start = None
        for n, level in enumerate([*levels, 1]):
            if level <= 0 and start is None:
                start = n
            elif level > 0 and start is not None:
                want[(*pair, DAYS[start])] = (DAYS[n - 1], n - start, (n - start) * sum(good) / len(good)
                                              if good else None)
                start = None
    got = by_key(stock_history.stockout_periods(shop, shop.counts), *shelf, "first_day")
    assert set(got) == set(want) and want
    for key, (last, days, lost) in want.items():
        row = got[key]
        assert (row.last_day, row.days) == (last, days)
        assert row.lost_units == (None if lost is None else pytest.approx(lost))


def test_turnover_equals_carrying_counts_from_month_to_month(shop):
    price = {r.product_id: r.price for r in shop.dim_product.collect()}
    opening, closing = (sums(f, "on_hand", "store", "product_id")
                        for f in (shop.fact_inventory_begin, shop.fact_inventory_end))
    counts = {(day.month, store, product): n for day, store, product, n in valid_counts(shop)}
    shelves = {*opening, *closing, *[k[1:] for k in counts]}
    value = defaultdict(int)
    for shelf in shelves:
        units = opening.get(shelf, 0)
        for month in range(13):
            units = closing.get(shelf, 0) if month == 12 else counts.get((month, *shelf), units)
            value[shelf[0], month] += units * price[shelf[1]]
    sold = {(r.store, r.product_id, r.sales_date.month) for r in shop.fact_sales.collect()
            if r.sales_date and r.sales_date.year == 2016}
    cost = defaultdict(int)
    for r in shop.fact_purchases.collect():
        day = r.receiving_date
        if day and day.year == 2016 and (r.store, r.product_id, day.month) in sold:
            cost[r.store, day.month] += r.dollars
    got = by_key(stock_history.monthly_stock_turnover(shop, shop.counts), "store", "month")
    assert set(got) == {(s, m) for s, _ in {*opening, *closing} for m in range(1, 13)}
    for (store, month), row in got.items():
        average = float(value[store, month] + value[store, month - 1]) / 2
        after = datetime.date(2016 + month // 12, month % 12 + 1, 1)
        a_day = float(cost[store, month]) / (after - datetime.date(2016, month, 1)).days
        assert (row.closing_value, row.cost) == (value[store, month], cost[store, month])
        assert row.average_value == pytest.approx(average)
        assert row.turnover == pytest.approx(a_day / average if average else 0)
        assert row.inventory_days == (pytest.approx(average / a_day) if a_day else None)


def test_weeks_equal_the_calendar(shop):
    units, weekend, stores = defaultdict(int), defaultdict(int), set()
    for r in shop.fact_sales.collect():
        if r.sales_date and r.sales_date.isocalendar()[0] == 2016:
            _, week, day = r.sales_date.isocalendar()
            stores.add(r.store)
            units[r.store, week] += r.sales_quantity or 0
            weekend[r.store, week] += (r.sales_quantity or 0) * (day > 5)
    got = by_key(stock_targets.weekly_store_seasonality(shop), "store", "iso_week")
    assert set(got) == {(s, n) for s in stores for n in range(1, 53)}
    for (store, week), row in got.items():
        total = sum(units[store, n] for n in range(1, 53))
        assert (row.units, row.weekend_units) == (units[store, week], weekend[store, week])
        assert row.share == (pytest.approx(row.units / total) if total else None)
        assert row.weekend_share == (pytest.approx(row.weekend_units / row.units) if row.units else None)


def test_simulation_equals_keeping_books_by_day(shop):
    sold = sums(shop.fact_sales, "sales_quantity", "store", "product_id", "sales_date")
    demand = defaultdict(dict)
    for (store, product, day), n in sold.items():
        if day and day.year == 2016 and n > 0:
            demand[store, product][day] = n
    got = by_key(stock_targets.stock_level_simulation(shop), "store", "product_id", "weeks")
    assert {k[:2] for k in got} == set(demand) and len(got) == 4 * len(demand)
    for (store, product, weeks), row in got.items():
        days = demand[store, product]
        total = sum(days.values())
        target = -(-weeks * 7 * total // 366)
        stock, orders, lost, held = target, {}, 0, 0
        for n, day in enumerate(DAYS):
            stock += orders.pop(n, 0)
            met = min(stock, days.get(day, 0))
            stock, lost = stock - met, lost + days.get(day, 0) - met
            orders[n + 7] = target - stock - sum(orders.values())
            held += stock
        assert (row.target_units, row.demand_units, row.lost_units) == (target, total, lost)
        assert row.average_stock == pytest.approx(held / 366)
        if weeks > 1:
            assert lost <= got[store, product, weeks // 2].lost_units


def test_gaps_equal_comparing_all_stores(shop):
    units = defaultdict(dict)
    for (store, product, year), n in sums(
            shop.fact_sales.withColumn("year", F.year("sales_date")), "sales_quantity",
            "store", "product_id", "year").items():
        if year == 2016 and n > 0:
            units[store][product] = n
    total = {s: sum(sold.values()) for s, sold in units.items()}

    def likeness(a, b):
        dot = sum(n * units[b].get(p, 0) for p, n in units[a].items())
        return round(dot / math.sqrt(math.prod(sum(n * n for n in units[s].values()) for s in (a, b))), 9)
    want = {}
    for store in units:
        peers = sorted((s for s in units if s != store), key=lambda s: (-likeness(store, s), s))[:5]
        for product in {p for s in peers for p in units[s]} - set(units[store]):
            share = [units[s].get(product, 0) / total[s] for s in peers]
            want[store, product] = (sum(x > 0 for x in share), total[store] * sum(share) / len(peers))
    got = by_key(assortment.assortment_gaps(shop), "store", "product_id")
    assert set(got) == set(want) and want
    for key, (n, expected) in want.items():
        assert got[key].peers_selling == n and got[key].expected_units == pytest.approx(expected)
