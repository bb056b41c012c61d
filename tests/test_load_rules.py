"""The loaders' rules and vendor corrections against plain loops."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from cellarlake.plans.load_rules import RULE_SETS, apply_rules, rule_report
from cellarlake.plans.warehouse import FEED_ROW, Warehouse
from cellarlake.schemas import DIMENSIONS, PARENT_KEYS, TABLE_SPECS, WAREHOUSE_SCHEMAS
from cellarlake.sources.feeds import Feeds

from .conftest import feeds_dir


@pytest.fixture(scope="module")
def tables(spark):
    w = Warehouse(Feeds.read(spark, feeds_dir("odd")).with_places(FEED_ROW))
    built = {n: t.persist() for n, t in w.tables().items()}
    # A product and an order with a missing value, so that facts lose their parents.
    built["dim_product"] = built["dim_product"].withColumn(
        "size", F.when(F.col("product_id") > 3, F.col("size")))
    built["dim_purchase_order"] = built["dim_purchase_order"].withColumn(
        "freight", F.when(F.col("po_id") % 5 > 0, F.col("freight")))
    return built


def plain_rules(rules, tables):
    """Rows left and dropped per table, one step after the other."""
    kept, report = {}, {}
    for name in (*DIMENSIONS, *rules.facts):
        rows, dropped = sorted(tables[name], key=lambda r: r.get(FEED_ROW) or ()), {}
        names = WAREHOUSE_SCHEMAS[name].names
        for step in rules.steps if name not in DIMENSIONS else ["nulls"]:
            left, seen = [], set()
            for row in rows:
                one = name in ("fact_sales", "fact_purchases")
                key = row["inventory_id"] if one else tuple(row[c] for c in names)
                if step == "nulls":
                    good = all(row[c] is not None for c in names)
                elif step == "repeats":
                    good = key not in seen
                    seen.add(key)
                else:
                    good = name in rules.trusted or all(
                        row[c] in kept[p] for c, p in TABLE_SPECS[name].foreign_keys.items())
                if good:
                    left.append(row)
            dropped[step], rows = len(rows) - len(left), left
        if name in DIMENSIONS:
            kept[name] = {r[PARENT_KEYS[name]] for r in rows}
        report[name] = (len(tables[name]), *[dropped.get(s, 0) for s in ("nulls", "repeats", "orphans")],
                        len(rows))
    return report


def test_rules_drop_what_plain_loops_drop(tables):
    plain = {n: [r.asDict() for r in t.collect()] for n, t in tables.items()}
    tagged = {name: apply_rules({n: t.repartition(3) for n, t in tables.items()}, rules)
              for name, rules in RULE_SETS.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in rule_report(tagged).collect()}
    want = {(name, table): counts for name, rules in RULE_SETS.items()
            for table, counts in plain_rules(rules, plain).items()}
    assert got == want
    assert all(rows_in == sum(rest) for rows_in, *rest in got.values())
    assert len(got) == 19 and any(r[3] for r in got.values())
    together = rule_report(apply_rules(tables, RULE_SETS)).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in together} == want and len(together) == len(want)


def test_all_loaders_share_one_reading_of_a_fact(spark, tables):
    folder = tempfile.mkdtemp(prefix="cellarlake-rules-")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    stored = {n: spark.read.schema(t.schema).parquet(f"{folder}/{n}") for n, t in tables.items()}
    report = rule_report(apply_rules(stored, RULE_SETS))
    plan = report._jdf.queryExecution().executedPlan().toString()
    # Once to find the first row of each key and once to tag the rows.
    assert len(re.findall(r"FileScan parquet \[[^\]]*excise_tax", plan)) == 2


def test_steps_of_rows_with_missing_and_repeated_keys(spark, tables):
    # Made-up sales: (inventory id, store, product), in the feed's order.
    sales = [(None, 1, 4), (None, 1, 4), ("a", None, 4), ("a", 1, 4), ("a", 2, 4), ("b", 1, -1),
             ("b", 1, 4), ("c", 1, 4)]
    rows = spark.createDataFrame([(*r, ("sales", i)) for i, r in enumerate(sales)],
                                 "inventory_id string, store long, product_id long, "
                                 f"{FEED_ROW} struct<file: string, row: long>")
    rows = rows.withColumn("sales_date", F.lit("2016-01-05").cast("date")).withColumns(
        {c: F.lit(1) for c in ("sales_quantity", "sales_dollars", "sales_price", "excise_tax")})
    tagged = apply_rules({**tables, "fact_sales": rows}, RULE_SETS)
    found = tagged["fact_sales"].orderBy(f"{FEED_ROW}.row").select("step.*").collect()
    assert [r.final for r in found] == ["nulls"] * 3 + [None] * 5
    assert [r.loader2 for r in found] == [
        "nulls", "nulls", "nulls", None, "repeats", "orphans", "repeats", None]
    assert [r.loader1 for r in found] == [
        "nulls", "repeats", "nulls", "repeats", "repeats", "orphans", "repeats", None]


def test_corrected_names_reach_both_dimensions(spark):
    feeds = Feeds.read(spark, feeds_dir("odd"))
    plain = Warehouse(feeds)
    names = {r.vendor_number: r.vendor_name for r in plain.dim_vendor.collect()}
    first, second = sorted(names)[:2]
    given = [(first, "Größe  & Söhne "), (second, names[second]), (-1, "of no invoice")]
    corrections = spark.createDataFrame(given, "vendor_number long, vendor_name string")
    want = names | dict(given[:2])
    # Giving the same correction twice changes nothing.
    w = Warehouse(feeds, corrections.unionAll(corrections))
    assert {r.vendor_number: r.vendor_name for r in w.dim_vendor.collect()} == want
    orders = w.dim_purchase_order.collect()
    assert all(r.vendor_name == want[r.vendor_number] for r in orders)
    assert len(orders) == plain.dim_purchase_order.count()
