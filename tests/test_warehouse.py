"""The warehouse builders against independent DuckDB SQL over the same feeds."""

from __future__ import annotations

import pytest

from cellarlake.plans import warehouse as wh
from cellarlake.functions.text import clean_text
from cellarlake.plans.warehouse import (Warehouse, build_dim_vendor, canonical_vendor_names,
                                        clean_price_list)
from cellarlake.schemas import WAREHOUSE_SCHEMAS

from .compare import assert_same_rows
from .conftest import duck, feeds_dir

DATA_SETS = ["sf0.01", "odd"]

TABLE_SQL = {
    "dim_vendor": wh.DIM_VENDOR_SQL,
    "dim_purchase_order": wh.DIM_PURCHASE_ORDER_SQL,
    "dim_product": wh.DIM_PRODUCT_SQL,
    "fact_sales": wh.FACT_SALES_SQL,
    "fact_purchases": wh.FACT_PURCHASES_SQL,
    "fact_inventory_begin": wh.FACT_INVENTORY_BEGIN_SQL,
    "fact_inventory_end": wh.FACT_INVENTORY_END_SQL,
}


@pytest.fixture(scope="module", params=DATA_SETS)
def built(request, spark):
    return request.param, Warehouse.from_feeds_dir(spark, feeds_dir(request.param))


@pytest.mark.parametrize("table", list(TABLE_SQL))
def test_table_matches_sql(built, table):
    name, w = built
    df = getattr(w, table)
    assert [(f.name, f.dataType) for f in df.schema.fields] == \
        [(f.name, f.dataType) for f in WAREHOUSE_SCHEMAS[table].fields]
    assert_same_rows(df.collect(), duck(name).sql(TABLE_SQL[table]).fetchall())


def test_kept_plus_rejected_is_every_row(built):
    name, w = built
    for table, feed in [("fact_sales", "store_sales"), ("fact_purchases", "receipt_lines"),
                        ("fact_inventory_begin", "stock_begin"),
                        ("fact_inventory_end", "stock_end")]:
        b = w.built(table)
        assert b.table.count() + b.rejected.count() == w.feeds.raw(feed).count()
    product = w.built("dim_product")
    assert product.table.count() + product.rejected.count() == w.feeds.price_list.count()


def test_dimension_ids_are_dense_and_unique(built):
    _, w = built
    for table, key in [("dim_vendor", "vendor_id"), ("dim_product", "product_id"),
                       ("dim_purchase_order", "po_id")]:
        ids = sorted(r[0] for r in getattr(w, table).select(key).collect())
        assert ids == list(range(1, len(ids) + 1))


def test_canonical_names_and_price_status(built, spark):
    name, w = built
    con = duck(name)
    names = canonical_vendor_names(w.feeds.staged("invoice_headers"), w.feeds.staged("price_list"))
    assert_same_rows(names.collect(), con.sql(wh.CANONICAL_VENDOR_NAMES_SQL).fetchall())
    status = clean_price_list(w.feeds.staged("price_list"))
    assert_same_rows(status.collect(), con.sql(wh.CLEAN_PRICE_LIST_SQL).fetchall())


def test_canonical_name_rules(spark):
    invoices = spark.createDataFrame(
        [(1, 10, "  ACME  "), (1, 11, "ACME"), (1, 12, "Acme Co"), (1, 12, "Acme Co"),
         (1, 13, "Acme Co"), (2, 20, "Bee"), (2, 21, "Ant")],
        "VendorNumber bigint, PONumber bigint, VendorName string")
    prices = spark.createDataFrame([(3, "Cat"), (3, "Cat Ltd"), (1, "acme")],
                                   "VendorNumber bigint, VendorName string")
    rows = {(r.vendor_number, r.name_seen): r.canonical_name
            for r in canonical_vendor_names(invoices, prices).collect()}
    # ACME is on two POs, Acme Co on two (a re-sent row counts once): tie -> smaller name.
    assert rows[(1, "ACME")] == "ACME" and rows[(1, "Acme Co")] == "ACME"
    assert rows[(1, "acme")] == "ACME"
    assert rows[(2, "Bee")] == "Ant"
    assert rows[(3, "Cat")] == "Cat" and rows[(3, "Cat Ltd")] == "Cat Ltd"


def test_vendor_with_only_blank_names_is_kept(spark):
    # Made-up invoices: vendor 2 only ever sends a blank name.
    invoices = spark.createDataFrame(
        [(1, 10, "Acme"), (2, 11, "   "), (2, 12, None)],
        "VendorNumber bigint, PONumber bigint, VendorName string")
    staged = invoices.withColumn("VendorName", clean_text("VendorName"))
    rows = {r.vendor_number: (r.vendor_id, r.vendor_name)
            for r in build_dim_vendor(staged).table.collect()}
    assert rows == {1: (1, "Acme"), 2: (2, None)}


def test_words_for_nothing_are_names_and_huge_volumes_are_rejected(spark):
    # Made-up rows with a vendor called NA, a size N/A and a 14-digit volume.
    invoices = spark.createDataFrame([(1, 5, " NA ")], "PONumber long, VendorNumber long, "
                                                       "VendorName string")
    listed = spark.createDataFrame([(5, "NA", 1, "N/A", "750"), (6, "None", 2, "1L", "9" * 14),
                                    (6, "None", 3, " ", "750")],
                                   "VendorNumber long, VendorName string, Brand long, "
                                   "Size string, Volume string")
    names = wh.canonical_vendor_names(invoices, listed).collect()
    assert {tuple(r) for r in names} == {(5, "NA", "NA"), (6, "None", "None")}
    statuses = {r.brand: r.status for r in wh.clean_price_list(listed).collect()}
    assert statuses == {1: "kept", 2: "bad_volume", 3: "null_size"}
