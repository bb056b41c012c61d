"""Profiling and data-quality reports over the raw feeds.

These reports are how the cleaning rules were found: which columns hold
nulls, which columns are keys, which vendor numbers carry several names,
which products are unusable and where they are used, and which rows break
the feeds' arithmetic and reference rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.dates import ISO_DATE_FORMAT, SALES_DATE_FORMAT, parse_date
from ..functions.numbers import is_plain_number
from ..functions.text import blank_to_null, clean_text, strip_text
from ..operators import profiling as prof
from ..schemas import FEED_COLUMNS, FEEDS, INT, MONEY, TEXT
from ..sources.feeds import Feeds, stage_feed_with_bad_dates
from .warehouse import (WAREHOUSE_TABLES_SQL, Warehouse, _clean_sql, _date_sql,
                        _strip_sql)

# Keys each feed declares, and the references between feeds
# (child feed, child column, parent feed, parent column).
DECLARED_KEYS = [("price_list", "Brand"), ("invoice_headers", "PONumber"),
                 ("stock_begin", "InventoryId"), ("stock_end", "InventoryId")]
DECLARED_REFERENCES = [
    ("receipt_lines", "Brand", "price_list", "Brand"),
    ("store_sales", "Brand", "price_list", "Brand"),
    ("stock_begin", "Brand", "price_list", "Brand"),
    ("stock_end", "Brand", "price_list", "Brand"),
    ("receipt_lines", "PONumber", "invoice_headers", "PONumber"),
    ("price_list", "VendorNumber", "invoice_headers", "VendorNumber"),
    ("receipt_lines", "VendorNumber", "invoice_headers", "VendorNumber"),
    ("store_sales", "VendorNo", "invoice_headers", "VendorNumber"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def table_profile(feeds: Feeds) -> DataFrame:
    """Per column of every feed: its type, the row count and non-null count."""
    return _union([prof.table_profile(df, name) for name, df in feeds.items()])


def null_counts(feeds: Feeds) -> DataFrame:
    """Columns of the feeds that hold nulls, with how many."""
    return _union([prof.null_counts(df, name) for name, df in feeds.items()])


def count_distinct(feeds: Feeds) -> DataFrame:
    """Exact distinct non-null values per column of every feed."""
    return _union([prof.distinct_counts(df, name) for name, df in feeds.items()]) \
        .drop("row_count")


def candidate_keys(feeds: Feeds) -> DataFrame:
    """Whether each column of every feed could serve as a key."""
    return _union([prof.candidate_keys(df, name) for name, df in feeds.items()])


def brand_frequency(feeds: Feeds) -> DataFrame:
    """Sales rows per product number, most frequent first, to expose skew."""
    return prof.value_counts(feeds.store_sales, "Brand", "brand")


def vendor_spellings(feeds: Feeds) -> DataFrame:
    """Invoice rows per (vendor number, vendor name) exactly as spelled."""
    return prof.combination_counts(feeds.invoice_headers, ["VendorNumber", "VendorName"],
                                   ["vendor_number", "vendor_name"])


def size_labels(feeds: Feeds) -> DataFrame:
    """Distinct size labels of the price list as stored, null included."""
    return feeds.price_list.select(F.col("Size").alias("size")).distinct()


def vendor_name_conflicts(feeds: Feeds) -> DataFrame:
    """Vendor numbers carrying several stripped names, per feed."""
    return _union([
        prof.dependency_violations(feeds.invoice_headers, "VendorNumber",
                                   strip_text("VendorName"), "invoice_headers",
                                   "vendor_number"),
        prof.dependency_violations(feeds.price_list, "VendorNumber",
                                   strip_text("VendorName"), "price_list", "vendor_number"),
    ])


def row_rules(feeds: Feeds) -> DataFrame:
    """Rows breaking the feeds' arithmetic and reference rules, per rule."""
    receipts, sales = feeds.receipt_lines, feeds.store_sales
    po = parse_date(clean_text("PODate"), ISO_DATE_FORMAT)
    received = parse_date(clean_text("ReceivingDate"), ISO_DATE_FORMAT)
    cities = (feeds.stock_begin.where(F.col("City").isNotNull())
              .select(F.col("Store").alias("__store")).distinct()
              .withColumn("__has_city", F.lit(True)))
    closing = feeds.stock_end.join(cities, F.col("Store") == F.col("__store"), "left")
    return _union([
        prof.all_match(receipts, "receipt_dollars",
                       F.col("Dollars") == F.col("Quantity") * F.col("PurchasePrice")),
        prof.all_match(sales, "sales_dollars",
                       F.col("SalesDollars") == F.col("SalesQuantity") * F.col("SalesPrice")),
        prof.all_match(receipts, "receipt_after_po", received >= po,
                       applies=po.isNotNull() & received.isNotNull()),
        prof.all_match(closing, "closing_city_known", F.col("__has_city"),
                       applies=F.col("City").isNull()),
    ])


def declared_key_duplicates(feeds: Feeds) -> DataFrame:
    """Every value of a declared key found in more than one row."""
    return _union([prof.duplicate_keys(feeds.raw(t), c, t) for t, c in DECLARED_KEYS])


def rejected_product_usage(w: Warehouse) -> DataFrame:
    """Where each price-list product unusable for the warehouse is used.

    All four feeds are reduced to per-brand row counts in one grouped pass
    (combined map-side) before meeting the rejected products.
    """
    feeds = w.feeds
    tagged = _union([
        feeds.raw(name).select(F.col("Brand").alias("__brand"), F.lit(tag).alias("__feed"))
        for name, tag in [("store_sales", "sales"), ("receipt_lines", "receipt"),
                          ("stock_begin", "begin"), ("stock_end", "end")]])
    usage = tagged.groupBy("__brand").agg(
        *[F.count_if(F.col("__feed") == tag).alias(f"{tag}_rows")
          for tag in ("sales", "receipt", "begin", "end")])
    rejected = w.product.rejected
    joined = rejected.join(usage, rejected["brand"] == usage["__brand"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select("brand", "reason",
                         *[F.coalesce(f"{tag}_rows", zero).alias(f"{tag}_rows")
                           for tag in ("sales", "receipt", "begin", "end")])


def non_numeric_volumes(feeds: Feeds) -> DataFrame:
    """Price-list rows whose volume is missing or not a plain number."""
    volume = blank_to_null("Volume")
    return feeds.price_list.where(~is_plain_number(volume)).select(
        F.col("Brand").alias("brand"), F.col("Volume").alias("volume"))


def receipts_without_invoice(feeds: Feeds) -> DataFrame:
    """Receipt lines whose PO number is null or has no invoice, unchanged."""
    return prof.orphan_rows(feeds.receipt_lines, feeds.invoice_headers, "PONumber", "PONumber")


def receipts_with_known_keys(feeds: Feeds) -> DataFrame:
    """Every receipt line, with its PO number and brand nulled where the
    invoices or the price list do not know them."""
    pos = feeds.invoice_headers.select(F.col("PONumber").alias("__po")).distinct()
    brands = feeds.price_list.select(F.col("Brand").alias("__brand")).distinct()
    keyed = (feeds.receipt_lines
             .join(pos, F.col("PONumber") == F.col("__po"), "left")
             .join(brands, F.col("Brand") == F.col("__brand"), "left"))
    return keyed.select(F.col("InventoryId").alias("inventory_id"), F.col("Store").alias("store"),
                        F.col("Quantity").alias("quantity"), F.col("Dollars").alias("dollars"),
                        F.col("__po").alias("po_number"), F.col("__brand").alias("brand"))


def first_sale_per_inventory_id(sales: DataFrame) -> DataFrame:
    """The first sales row per inventory id in file order, all columns kept.

    File order is (file path, row index within the file), read from the
    Parquet scan's metadata, so the answer does not depend on partitioning.
    The places alone decide which rows are first, so no task has to sort whole
    rows; these are then looked up by place, which spreads them evenly.
    """
    place = ["__file", "__row"]
    positioned = sales.select("*", F.col("_metadata.file_path").alias("__file"),
                              F.col("_metadata.row_index").alias("__row"))
    per_file = positioned.groupBy("InventoryId", "__file").agg(F.min("__row").alias("__row"))
    first = prof.keep_first(per_file, ["InventoryId"], [F.col(c) for c in place])
    return positioned.join(first.select(*place).hint("shuffle_hash"), place) \
        .select(*sales.columns)


def filled_purchase_sizes(feeds: Feeds) -> DataFrame:
    """Receipt lines with a missing size filled from the price list, when the
    price list gives that product exactly one size."""
    sizes = (feeds.price_list.select(F.col("Brand").alias("__brand"),
                                     blank_to_null("Size").alias("__size"))
             .where(F.col("__size").isNotNull())
             .groupBy("__brand").agg(F.min("__size").alias("__lo"), F.max("__size").alias("__hi"))
             .where(F.col("__lo") == F.col("__hi")))
    joined = feeds.receipt_lines.join(sizes, F.col("Brand") == F.col("__brand"), "left")
    return joined.select(F.col("Brand").alias("brand"), F.col("PONumber").alias("po_number"),
                         F.col("InventoryId").alias("inventory_id"),
                         F.col("Quantity").alias("quantity"),
                         F.coalesce(blank_to_null("Size"), F.col("__lo")).alias("size"))


def _orphan_check(feeds: Feeds, child: str, column: str, parent: str, key: str) -> DataFrame:
    orphans = prof.orphan_rows(feeds.raw(child).select(column), feeds.raw(parent), column, key)
    return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(child).alias("table_name"), F.lit("orphan").alias("check_name"),
        F.lit(column).alias("column_name"), "violations")


def _duplicate_check(feeds: Feeds, table: str, column: str) -> DataFrame:
    dups = prof.duplicate_keys(feeds.raw(table), column, table)
    return dups.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
        F.lit(column).alias("column_name"), "violations")


def audit_feeds(feeds: Feeds) -> DataFrame:
    """Duplicate key values and orphan rows per declared key and reference
    of the raw feeds, one row per check, zero results included."""
    return _union([_duplicate_check(feeds, t, c) for t, c in DECLARED_KEYS]
                  + [_orphan_check(feeds, *ref) for ref in DECLARED_REFERENCES])


def stage_feeds(feeds: Feeds, location: str) -> DataFrame:
    """Write each feed's typed, cleaned staging table under ``location``.

    Returns (table_name, rows_in, rows_out, bad_dates): rows read and date
    values that are present but invalid are counted while writing; rows out
    are counted from the written table.
    """
    spark = feeds.price_list.sparkSession
    location = location.rstrip("/")
    summary = []
    for name in FEEDS:
        seen = Observation()
        staged = stage_feed_with_bad_dates(feeds.raw(name), name, "__bad")
        (staged.observe(seen, F.count(F.lit(1)).alias("rows"), F.sum("__bad").alias("bad"))
         .drop("__bad").write.mode("overwrite").parquet(f"{location}/{name}"))
        rows_out = spark.read.parquet(f"{location}/{name}").count()
        metrics = seen.get
        summary.append((name, int(metrics["rows"]), rows_out, int(metrics["bad"] or 0)))
    return spark.createDataFrame(summary, "table_name string, rows_in bigint, rows_out bigint, "
                                          "bad_dates bigint")


# --- reference SQL -----------------------------------------------------------
# DuckDB SQL over the raw feeds for the reports above, generated from the
# declared feed columns and their stored types.

def _stored_type(kind: str) -> str:
    return {INT: "bigint", MONEY: "decimal(12,2)"}.get(kind, "string")


def _per_column_sql(select_one: str) -> str:
    parts = []
    for feed, columns in FEED_COLUMNS.items():
        for column, kind in columns:
            parts.append(select_one.format(t=feed, c=column, ty=_stored_type(kind)))
    return "\nUNION ALL ".join(parts)


TABLE_PROFILE_SQL = "SELECT * FROM (" + _per_column_sql(
    "SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, "
    "count(*) AS row_count, count(\"{c}\") AS non_null_count FROM {t}") + ")"

NULL_COUNTS_SQL = "SELECT * FROM (" + _per_column_sql(
    "SELECT '{t}' AS table_name, '{c}' AS column_name, "
    "count(*) - count(\"{c}\") AS null_count FROM {t}") + ") WHERE null_count > 0"

COUNT_DISTINCT_SQL = "SELECT * FROM (" + _per_column_sql(
    "SELECT '{t}' AS table_name, '{c}' AS column_name, "
    "count(DISTINCT \"{c}\") AS distinct_count FROM {t}") + ")"

CANDIDATE_KEYS_SQL = "SELECT * FROM (" + _per_column_sql(
    "SELECT '{t}' AS table_name, '{c}' AS column_name, "
    "count(DISTINCT \"{c}\") = count(*) AS is_key FROM {t}") + ")"

VALUE_COUNTS_SQL = """
SELECT Brand AS brand, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, Brand) AS rank
FROM store_sales WHERE Brand IS NOT NULL GROUP BY Brand
"""

COMBINATION_COUNTS_SQL = """
SELECT VendorNumber AS vendor_number, VendorName AS vendor_name, count(*) AS row_count
FROM invoice_headers WHERE VendorNumber IS NOT NULL AND VendorName IS NOT NULL
GROUP BY 1, 2
"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT Size AS size FROM price_list"

DEPENDENCY_VIOLATIONS_SQL = f"""
SELECT table_name, vendor_number, count(DISTINCT name) AS name_count FROM (
  SELECT 'invoice_headers' AS table_name, VendorNumber AS vendor_number,
         {_strip_sql('VendorName')} AS name FROM invoice_headers
  UNION ALL
  SELECT 'price_list', VendorNumber, {_strip_sql('VendorName')} FROM price_list) n
WHERE vendor_number IS NOT NULL AND name IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT name) > 1
"""

ALL_MATCH_SQL = f"""
WITH r AS (
  SELECT 'receipt_dollars' AS rule,
         count(*) FILTER (WHERE NOT coalesce(Dollars = Quantity * PurchasePrice, false)) AS v
  FROM receipt_lines
  UNION ALL
  SELECT 'sales_dollars',
         count(*) FILTER (WHERE NOT coalesce(SalesDollars = SalesQuantity * SalesPrice, false))
  FROM store_sales
  UNION ALL
  SELECT 'receipt_after_po', count(*) FILTER (WHERE NOT (rd >= pd)) FROM (
    SELECT {_date_sql('PODate')} AS pd, {_date_sql('ReceivingDate')} AS rd FROM receipt_lines) d
  WHERE pd IS NOT NULL AND rd IS NOT NULL
  UNION ALL
  SELECT 'closing_city_known', count(*) FILTER (WHERE Store NOT IN (
      SELECT Store FROM stock_begin WHERE City IS NOT NULL AND Store IS NOT NULL)
      OR Store IS NULL)
  FROM stock_end WHERE City IS NULL)
SELECT rule, v = 0 AS holds, v AS violations FROM r
"""

DUPLICATE_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, "
    f"count(*) AS row_count FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in DECLARED_KEYS)

KEY_USAGE_SQL = WAREHOUSE_TABLES_SQL + """
, rejected AS (
  SELECT p.brand, CASE WHEN p.status <> 'kept' THEN p.status ELSE 'no_vendor' END AS reason
  FROM price_status p LEFT JOIN dim_vendor v ON p.VendorNumber = v.vendor_number
  WHERE p.status <> 'kept' OR v.vendor_id IS NULL)
SELECT r.brand, r.reason,
       (SELECT count(*) FROM store_sales s WHERE s.Brand = r.brand) AS sales_rows,
       (SELECT count(*) FROM receipt_lines s WHERE s.Brand = r.brand) AS receipt_rows,
       (SELECT count(*) FROM stock_begin s WHERE s.Brand = r.brand) AS begin_rows,
       (SELECT count(*) FROM stock_end s WHERE s.Brand = r.brand) AS end_rows
FROM rejected r
"""

NON_NUMERIC_VOLUMES_SQL = f"""
SELECT Brand AS brand, Volume AS volume FROM price_list
WHERE NOT coalesce(regexp_full_match({_clean_sql('Volume')}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)'),
                   false)
"""

ORPHAN_ROWS_SQL = """
SELECT r.* FROM receipt_lines r
WHERE r.PONumber IS NULL
   OR NOT EXISTS (SELECT 1 FROM invoice_headers i WHERE i.PONumber = r.PONumber)
"""

NULLIFY_ORPHAN_KEYS_SQL = """
SELECT r.InventoryId AS inventory_id, r.Store AS store, r.Quantity AS quantity,
       r.Dollars AS dollars,
       CASE WHEN EXISTS (SELECT 1 FROM invoice_headers i WHERE i.PONumber = r.PONumber)
            THEN r.PONumber END AS po_number,
       CASE WHEN EXISTS (SELECT 1 FROM price_list p WHERE p.Brand = r.Brand)
            THEN r.Brand END AS brand
FROM receipt_lines r
"""

FILL_PURCHASE_SIZES_SQL = f"""
WITH sizes AS (
  SELECT Brand, min(s) AS size FROM (SELECT Brand, {_clean_sql('Size')} AS s FROM price_list) p
  WHERE s IS NOT NULL GROUP BY Brand HAVING count(DISTINCT s) = 1)
SELECT r.Brand AS brand, r.PONumber AS po_number, r.InventoryId AS inventory_id,
       r.Quantity AS quantity, coalesce({_clean_sql('r.Size')}, sizes.size) AS size
FROM receipt_lines r LEFT JOIN sizes ON r.Brand = sizes.Brand
"""

AUDIT_INTEGRITY_SQL = "\nUNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'duplicate_key' AS check_name, '{c}' AS column_name, "
     f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} "
     f"HAVING count(*) > 1) d) AS violations" for t, c in DECLARED_KEYS]
    + [f"SELECT '{ct}', 'orphan', '{cc}', (SELECT count(*) FROM {ct} x WHERE x.{cc} IS NULL OR "
       f"NOT EXISTS (SELECT 1 FROM {pt} y WHERE y.{pc} = x.{cc}))"
       for ct, cc, pt, pc in DECLARED_REFERENCES])


def _bad_dates_sql(feed: str) -> str:
    terms = []
    for column, kind in FEED_COLUMNS[feed]:
        if kind in (INT, MONEY, TEXT):
            continue
        text = _clean_sql(column)
        parsed = _date_sql(column, sales=(kind == SALES_DATE_FORMAT))
        terms.append(f"count(*) FILTER (WHERE {text} IS NOT NULL AND {parsed} IS NULL)")
    return " + ".join(terms) if terms else "0"


RAW_FEED_INGEST_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_in, count(*) AS rows_out, "
    f"({_bad_dates_sql(t)}) AS bad_dates FROM {t}" for t in FEEDS)
