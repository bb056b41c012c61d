"""Validation, loads, appends, merges, exports, JDBC and the audit."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from cellarlake.plans.synthetic import DATES, seeded_draw, synthetic_sales, value_ranges
from cellarlake.plans.warehouse import Warehouse
from cellarlake.schemas import WAREHOUSE_SCHEMAS
from cellarlake.sources.csv import (CSV_OPTIONS, _first_lines, csv_headers, read_csv_text,
                                    write_csv)
from cellarlake.sources.feeds import Feeds

from .compare import assert_same_rows
from .conftest import feeds_dir


def _fresh(label: str) -> str:
    return tempfile.mkdtemp(prefix=f"cellarlake-{label}-")


@pytest.fixture(scope="module")
def small(spark):
    return Warehouse.from_feeds_dir(spark, feeds_dir("sf0.001"))


def _shop(spark, brands):
    """A made-up warehouse with one vendor, one PO and one sale of each brand;
    the sale's price is its brand number."""
    one = "1 AS vendor_id, 5 AS vendor_number, 'NA' AS vendor_name"
    day = "DATE'2016-01-02'"
    rows = {
        "dim_vendor": [one],
        "dim_product": [f"{i} AS product_id, {b} AS brand, 'x' AS description, 1 AS price, "
                        "'1L' AS size, 1000 AS volume, 1 AS classification, 1 AS purchase_price, "
                        "1 AS vendor_id" for i, b in enumerate(brands, 1)],
        "dim_purchase_order": [f"1 AS po_id, 9 AS po_number, {day} AS po_date, {day} AS "
                               f"invoice_date, {day} AS pay_date, 1 AS quantity, 1 AS dollars, "
                               "1 AS freight, 5 AS vendor_number, 'NA' AS vendor_name"],
        "fact_sales": [f"'a' AS inventory_id, 1 AS store, 1 AS sales_quantity, 1 AS sales_dollars, "
                       f"{b} AS sales_price, {day} AS sales_date, 1 AS excise_tax, "
                       f"{i} AS product_id" for i, b in enumerate(brands, 1)],
    }
    tables = {}
    for name, schema in WAREHOUSE_SCHEMAS.items():
        if name in rows:
            df = spark.sql(" UNION ALL ".join(f"SELECT {r}" for r in rows[name]))
            tables[name] = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema])
        else:
            tables[name] = spark.createDataFrame([], schema)
    return tables


def test_csv_files_stay_as_small_as_asked(spark):
    path = _fresh("small-files") + "/csv"
    write_csv(spark.range(0, 100, 1, 1), path, rows_per_file=30)
    sizes = read_csv_text(spark, path).groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in sizes) == [10, 30, 30, 30]


def test_large_csv_files_are_split_unless_fields_hold_line_breaks(spark):
    for last, split in [('say "hi", twice', True), ("two\nlines", False), ("two\rlines", False)]:
        path = _fresh("split") + "/csv"
        texts = spark.range(20000).select("id", F.when(F.col("id") == 19999, last).otherwise(
            F.concat(F.lit(" row "), "id")).alias("text")).coalesce(1)
        write_csv(texts, path)
        size = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        try:
            back = read_csv_text(spark, path)
            assert (back.rdd.getNumPartitions() > 1) == split
            assert back.count() == 20000 and back.where("id = 19999").first().text == last
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_headers_are_found_without_sorting_lines(spark):
    path = _fresh("headers")
    # Made-up files: paired quotes, an unpaired one, a blank line first, only blank lines.
    for name, lines in {"whole": ["a,b", '1,"x ""y"" z"'], "open": ["a,b", '1,"x', 'y"'],
                        "late": [" ", "b,a", "1,2"], "blank": ["", " "]}.items():
        spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1) \
            .write.text(f"{path}/{name}")
    found = _first_lines(spark, f"{path}/*")
    assert {r.file.split("/")[-2]: (r.header, r.broken) for r in found.collect()} == {
        "whole": ("a,b", False), "open": ("a,b", True), "late": ("b,a", True),
        "blank": (None, True)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and "Sort" not in plan
    headers = [(names, len(files), broken) for names, files, broken in csv_headers(spark, f"{path}/*")]
    assert headers == [(["a", "b"], 2, True), (["b", "a"], 1, True)]


def test_synthetic_sales_ranges_and_determinism(spark, small):
    n = 2000
    a = synthetic_sales(spark, n, small.rows("dim_product"), small.rows("dim_purchase_order"),
                        small.fact_purchases, seed=7)
    b = synthetic_sales(spark, n, small.rows("dim_product"), small.rows("dim_purchase_order"),
                        small.fact_purchases.repartition(5), seed=7)
    c = synthetic_sales(spark, n, small.rows("dim_product"), small.rows("dim_purchase_order"),
                        small.fact_purchases, seed=8)
    rows = a.collect()
    assert sorted(rows) == sorted(b.collect()) and sorted(rows) != sorted(c.collect())
    assert sorted(r.sale_id for r in rows) == list(range(1, n + 1))
    ids = {r.inventory_id for r in small.fact_purchases.collect()}
    for r in rows:
        assert 1 <= r.product_id <= small.rows("dim_product")
        assert 1 <= r.po_id <= small.rows("dim_purchase_order")
        assert r.inventory_id in ids and 1 <= r.store <= 10 and 1 <= r.sales_quantity <= 100
        assert 10 <= r.sales_dollars <= 5000 and 1 <= r.sales_price <= 100
        assert 0.05 <= float(r.excise_tax) <= 0.20 and DATES[0] <= r.sales_date <= DATES[1]


def test_synthetic_sales_count_frequent_ids_without_numbering_their_rows(spark):
    ids = ["b"] * 20000 + [None] * 3 + [f"a{i}" for i in range(50)] + ["c"] * 5000
    purchases = spark.createDataFrame([(i,) for i in ids], "inventory_id string")
    ranges, rows = value_ranges(purchases, "inventory_id")
    assert rows == len(ids) and ranges.count() < rows / 50
    ordered = sorted(ids, key=lambda i: (i is not None, i or ""))
    drawn = spark.range(1, 3001).select("id", seeded_draw(F.col("id"), 7, "purchase_row", 1, rows))
    sales = synthetic_sales(spark, 3000, 5, 5, purchases, seed=7)
    assert {r.sale_id: r.inventory_id for r in sales.collect()} == {
        i: ordered[row - 1] for i, row in drawn.collect()}
    assert synthetic_sales(spark, 10, 5, 5, purchases.limit(0), seed=7).count() == 0


def test_warehouse_from_csv_feeds_equals_that_from_parquet(spark, small):
    folder = _fresh("csv-feeds")
    for name, feed in small.feeds.items():
        first = F.col("PONumber" if "PONumber" in feed.columns else "Brand") % 2 == 0
        for part, columns in ((feed.where(first), feed.columns),
                              (feed.where(~first), feed.columns[::-1])):
            part.select(*columns).write.mode("append").options(**CSV_OPTIONS).csv(f"{folder}/{name}")
    text = Warehouse(Feeds.read_csv(spark, folder))
    for name in WAREHOUSE_SCHEMAS:
        assert_same_rows(text.built(name).table.collect(), small.built(name).table.collect())
