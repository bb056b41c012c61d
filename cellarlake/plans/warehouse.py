"""Building the star-schema warehouse from the staged feeds.

Dimensions: ``dim_vendor`` (vendors that invoice), ``dim_product`` (clean
price-list products of those vendors) and ``dim_purchase_order`` (one row per
invoiced PO). Facts: sales, purchases (receipt lines) and the opening and
closing stock snapshots, each keyed to the dimensions. Every builder returns
the rows it leaves out with a reason, so nothing is dropped silently.

Surrogate ids are dense in natural-key order (vendor number, PO number,
brand), so they do not depend on file order or partitioning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import in_year, year_is
from ..functions.numbers import MONEY, TOTAL, is_plain_number
from ..functions.text import blank_to_null, clean_text, strip_text
from ..operators.ordering import with_dense_ids
from ..schemas import (DIMENSIONS, FACTS, FEED_COLUMNS, LOAD_ORDER, TABLE_SPECS,
                       WAREHOUSE_SCHEMAS)
from ..sources.feeds import Feeds, stage_feed

UNKNOWN_PRODUCT, UNKNOWN_PO, NO_VENDOR = "unknown_product", "unknown_po", "no_vendor"
NULL_SIZE, BAD_VOLUME, KEPT = "null_size", "bad_volume", "kept"


# What identifies a dimension row from one build to the next.
NATURAL_KEYS = {"dim_vendor": "vendor_number", "dim_product": "brand",
                "dim_purchase_order": "po_number"}
# Place of a row in its feed's files, carried into the facts if the feed has it.
FEED_ROW = "feed_row"


@dataclass
class Built:
    """A built table, its rows left out (with a ``reason``) and, when known,
    its row count."""

    table: DataFrame
    rejected: DataFrame | None = None
    rows: int | None = None
    source: DataFrame | None = None  # keyed input that both parts derive from


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of a warehouse table, in order and with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in WAREHOUSE_SCHEMAS[table].fields],
                     *[c for c in df.columns if c == FEED_ROW])


# --- vendor names -----------------------------------------------------------

def invoice_vendor_names(invoices: DataFrame, corrections: DataFrame | None = None) -> DataFrame:
    """(vendor_number, canonical_name) for each vendor number on the invoices.

    A name that ``corrections`` (vendor_number, vendor_name) gives for a vendor
    is its canonical name; of several, the smallest. Without one:

    The canonical name is the stripped name carried by the most distinct
    POs; re-sent invoice rows count once and ties go to the smallest name.
    The per-(vendor, name, PO) reduction and the arg-max are both ordinary
    aggregates, so a vendor with a huge share of POs is combined map-side.
    """
    named = (invoices
             .select(F.col("VendorNumber").alias("vendor_number"),
                     strip_text("VendorName").alias("name"), "PONumber")
             .where(F.col("vendor_number").isNotNull() & F.col("name").isNotNull())
             .distinct())
    counts = named.groupBy("vendor_number", "name").agg(F.count(F.lit(1)).alias("pos"))
    best = counts.groupBy("vendor_number").agg(
        F.min(F.struct((-F.col("pos")).alias("neg_pos"), F.col("name"))).alias("best"))
    names = best.select("vendor_number", F.col("best.name").alias("canonical_name"))
    if corrections is None:
        return names
    given = corrections.groupBy("vendor_number").agg(F.min("vendor_name").alias("given"))
    return names.join(given, "vendor_number", "full").select(
        "vendor_number", F.coalesce("given", "canonical_name").alias("canonical_name"))


def canonical_vendor_names(invoices: DataFrame, price_list: DataFrame) -> DataFrame:
    """Every (vendor_number, name_seen) pair on invoices or the price list with
    its canonical name. Vendors that never invoice keep each of their names."""
    def seen(df: DataFrame) -> DataFrame:
        return df.select(F.col("VendorNumber").alias("vendor_number"),
                         strip_text("VendorName").alias("name_seen"))
    pairs = (seen(invoices).unionByName(seen(price_list))
             .where(F.col("vendor_number").isNotNull() & F.col("name_seen").isNotNull())
             .distinct())
    names = invoice_vendor_names(invoices)
    return (pairs.join(names, "vendor_number", "left")
            .select("vendor_number", "name_seen",
                    F.coalesce("canonical_name", "name_seen").alias("canonical_name")))


def _with_ids(rows: DataFrame, natural: str, id_col: str,
              numbered: bool) -> tuple[DataFrame, int | None]:
    """Rows with their surrogate ids, dense in order of the natural key, and their
    number; or with the natural key itself as id, which takes no job."""
    if numbered:
        return with_dense_ids(rows, [natural], id_col)
    return rows.withColumn(id_col, F.col(natural)), None


# --- dimensions -------------------------------------------------------------

def build_dim_vendor(invoices: DataFrame, corrections: DataFrame | None = None,
                     numbered: bool = True) -> Built:
    """One row per vendor number on the invoices, with its canonical name
    (null when every name it carries is blank)."""
    numbers = invoices.where(F.col("VendorNumber").isNotNull()) \
        .select(F.col("VendorNumber").alias("vendor_number")).distinct()
    vendors = numbers.join(invoice_vendor_names(invoices, corrections), "vendor_number", "left").select(
        "vendor_number", F.col("canonical_name").alias("vendor_name"))
    vendors, rows = _with_ids(vendors, "vendor_number", "vendor_id", numbered)
    return Built(_conform(vendors, "dim_vendor"), None, rows)


def build_dim_purchase_order(invoices: DataFrame, corrections: DataFrame | None = None,
                             numbered: bool = True) -> Built:
    """One row per invoiced PO with parsed dates, billed totals and vendor.

    Re-sent copies of a PO collapse into one row; the approval code is not
    kept and the vendor is carried by number and canonical name.
    """
    per_po = invoices.where(F.col("PONumber").isNotNull()).groupBy("PONumber").agg(
        F.min(F.struct("PODate", "InvoiceDate", "PayDate", "Quantity", "Dollars",
                       "Freight", "VendorNumber")).alias("po"))
    orders = per_po.select(
        F.col("PONumber").alias("po_number"), F.col("po.PODate").alias("po_date"),
        F.col("po.InvoiceDate").alias("invoice_date"), F.col("po.PayDate").alias("pay_date"),
        F.col("po.Quantity").alias("quantity"), F.col("po.Dollars").alias("dollars"),
        F.col("po.Freight").alias("freight"), F.col("po.VendorNumber").alias("vendor_number"))
    named = orders.join(invoice_vendor_names(invoices, corrections), "vendor_number", "left") \
        .withColumnRenamed("canonical_name", "vendor_name")
    named, rows = _with_ids(named, "po_number", "po_id", numbered)
    return Built(_conform(named, "dim_purchase_order"), None, rows)


def _with_price_status(price_list: DataFrame) -> DataFrame:
    size, volume = blank_to_null("Size"), blank_to_null("Volume")
    # A number too large for the column's type is no usable volume either.
    number = F.when(is_plain_number(volume), volume.try_cast(MONEY))
    status = (F.when(size.isNull(), F.lit(NULL_SIZE))
              .when(number.isNull(), F.lit(BAD_VOLUME))
              .otherwise(F.lit(KEPT)))
    return (price_list.withColumn("__status", status)
            .withColumn("__volume_ml", F.when(status == KEPT, number)))


def clean_price_list(price_list: DataFrame) -> DataFrame:
    """(brand, status, volume_ml) per price-list row.

    status is ``null_size`` when the size is missing, else ``bad_volume``
    when the volume is missing or not a plain number, else ``kept``;
    volume_ml is the numeric volume of kept rows.
    """
    return _with_price_status(price_list).select(
        F.col("Brand").alias("brand"), F.col("__status").alias("status"),
        F.col("__volume_ml").alias("volume_ml"))


def build_dim_product(price_list: DataFrame, dim_vendor: Built, numbered: bool = True) -> Built:
    """Kept price-list products whose vendor invoices, with vendor and dense
    product ids. Products rejected by cleaning or for an uninvoiced vendor
    are returned with their reason."""
    listed = _with_price_status(price_list)
    vendors = dim_vendor.table.select(F.col("vendor_number").alias("__vendor"),
                                            "vendor_id")
    keyed = listed.join(vendors, F.col("VendorNumber") == F.col("__vendor"), "left")
    reason = (F.when(F.col("__status") != KEPT, F.col("__status"))
              .when(F.col("vendor_id").isNull(), F.lit(NO_VENDOR)))
    keyed = keyed.withColumn("reason", reason)
    products = keyed.where(F.col("reason").isNull()).select(
        F.col("Brand").alias("brand"), strip_text("Description").alias("description"),
        F.col("Price").alias("price"), strip_text("Size").alias("size"),
        F.col("__volume_ml").alias("volume"), F.col("Classification").alias("classification"),
        F.col("PurchasePrice").alias("purchase_price"), "vendor_id")
    rejected = keyed.where(F.col("reason").isNotNull()).select(
        F.col("Brand").alias("brand"), "reason")
    products, rows = _with_ids(products, "brand", "product_id", numbered)
    return Built(_conform(products, "dim_product"), rejected, rows)


# --- facts ------------------------------------------------------------------
# Fact builders take a raw feed. They join on the (typed) keys first and
# clean only the rows they keep, so parsing and trimming are never spent on
# rows that are rejected; rejected rows keep their raw values and a reason.

def _product_keys(dim_product: Built) -> DataFrame:
    keys = dim_product.table.select(F.col("brand").alias("__brand"), "product_id")
    return keys


def _key(column: str) -> Column:
    """A feed's key column in its typed (bigint) form."""
    return F.col(column).cast("bigint")


def _split(keyed: DataFrame, reason: Column, feed: str, table: str, keep: tuple[str, ...],
           columns: list[Column]) -> Built:
    keyed = keyed.withColumn("reason", reason)
    place = tuple(c for c in keyed.columns if c == FEED_ROW)
    staged = stage_feed(keyed.where(F.col("reason").isNull()), feed, keep + place, blank_to_null)
    kept = _conform(staged.select(*columns, *place), table)
    raw_columns = [c for c, _ in FEED_COLUMNS[feed]]
    rejected = keyed.where(F.col("reason").isNotNull()).select(*raw_columns, "reason")
    return Built(kept, rejected, None, keyed)


def build_fact_sales(sales: DataFrame, dim_product: Built) -> Built:
    """Sales lines keyed to their product; lines of unknown products are
    rejected. Repeated identical lines stay separate rows."""
    keyed = sales.join(_product_keys(dim_product), _key("Brand") == F.col("__brand"), "left")
    reason = F.when(F.col("product_id").isNull(), F.lit(UNKNOWN_PRODUCT))
    return _split(keyed, reason, "store_sales", "fact_sales", ("product_id",), [
        F.col("InventoryId").alias("inventory_id"), F.col("Store").alias("store"),
        F.col("SalesQuantity").alias("sales_quantity"),
        F.col("SalesDollars").alias("sales_dollars"), F.col("SalesPrice").alias("sales_price"),
        F.col("SalesDate").alias("sales_date"), F.col("ExciseTax").alias("excise_tax"),
        "product_id"])


def build_fact_purchases(receipts: DataFrame, dim_product: Built,
                         dim_purchase_order: Built) -> Built:
    """Receipt lines keyed to product and PO; a line missing either is
    rejected, an unknown product being reported first."""
    orders = dim_purchase_order.table.select(F.col("po_number").alias("__po"), "po_id")
    keyed = (receipts
             .join(_product_keys(dim_product), _key("Brand") == F.col("__brand"), "left")
             .join(orders, _key("PONumber") == F.col("__po"), "left"))
    reason = (F.when(F.col("product_id").isNull(), F.lit(UNKNOWN_PRODUCT))
              .when(F.col("po_id").isNull(), F.lit(UNKNOWN_PO)))
    return _split(keyed, reason, "receipt_lines", "fact_purchases", ("product_id", "po_id"), [
        F.col("InventoryId").alias("inventory_id"), F.col("Store").alias("store"),
        F.col("ReceivingDate").alias("receiving_date"), F.col("Quantity").alias("quantity"),
        F.col("Dollars").alias("dollars"), "po_id", "product_id"])


def store_cities(stock_begin: DataFrame) -> DataFrame:
    """(store, city) for stores with exactly one distinct city in opening stock."""
    cities = stock_begin.select(_key("Store").alias("Store"), blank_to_null("City").alias("city")) \
        .where(F.col("city").isNotNull())
    per_store = cities.groupBy("Store").agg(F.min("city").alias("lo"), F.max("city").alias("hi"))
    return per_store.where(F.col("lo") == F.col("hi")).select(
        F.col("Store").alias("__store"), F.col("lo").alias("__city"))


def build_fact_inventory_begin(stock_begin: DataFrame, dim_product: Built) -> Built:
    """Opening stock keyed to products; rows of unknown products rejected."""
    keyed = stock_begin.join(_product_keys(dim_product), _key("Brand") == F.col("__brand"),
                             "left")
    reason = F.when(F.col("product_id").isNull(), F.lit(UNKNOWN_PRODUCT))
    return _split(keyed, reason, "stock_begin", "fact_inventory_begin", ("product_id",), [
        F.col("InventoryId").alias("inventory_id"), F.col("Store").alias("store"),
        F.col("City").alias("city"), F.col("onHand").alias("on_hand"),
        F.col("startDate").alias("start_date"), "product_id"])


def build_fact_inventory_end(stock_end: DataFrame, stock_begin: DataFrame,
                             dim_product: Built) -> Built:
    """Closing stock keyed to products. A missing city is taken from the
    store's single city in opening stock; the inventory id is left as is."""
    keyed = (stock_end
             .join(_product_keys(dim_product), _key("Brand") == F.col("__brand"), "left")
             .join(store_cities(stock_begin), _key("Store") == F.col("__store"), "left"))
    reason = F.when(F.col("product_id").isNull(), F.lit(UNKNOWN_PRODUCT))
    return _split(keyed, reason, "stock_end", "fact_inventory_end", ("product_id", "__city"), [
        F.col("InventoryId").alias("inventory_id"), F.col("Store").alias("store"),
        F.coalesce(F.col("City"), F.col("__city")).alias("city"),
        F.col("onHand").alias("on_hand"), F.col("endDate").alias("end_date"), "product_id"])


# --- the whole warehouse ----------------------------------------------------

class Warehouse:
    """The seven warehouse tables of one set of feeds, built lazily.

    Only what a query touches is built: monthly sales needs the vendor and
    product dimensions and the sales fact, nothing else. ``vendor_corrections``
    (vendor_number, vendor_name) override the names found on invoices. Questions
    that show no ids can do without numbering: the natural keys then serve as ids,
    in the same order, and nothing runs before the question itself.
    """

    def __init__(self, feeds: Feeds, vendor_corrections: DataFrame | None = None,
                 numbered: bool = True):
        self.feeds, self.vendor_corrections = feeds, vendor_corrections
        self.numbered = numbered

    def in_year(self, column: str, year: int) -> Column:
        """Year predicate for a fact date: its dates are parsed from text
        within the same plan, so the date is compared once."""
        return year_is(column, year)

    @classmethod
    def from_feeds_dir(cls, spark: SparkSession, feeds_dir: str,
                       numbered: bool = True) -> "Warehouse":
        return cls(Feeds.read(spark, feeds_dir), numbered=numbered)

    def with_ids(self, answer: DataFrame, table: str) -> DataFrame:
        """An answer over natural keys with the ids of dimension ``table`` in their
        place. Only the keys are numbered."""
        id_col, natural = TABLE_SPECS[table].primary_key, NATURAL_KEYS[table]
        keys, _ = with_dense_ids(self.built(table).table.select(natural), [natural], "__id")
        return answer.join(keys, F.col(id_col) == F.col(natural)) \
            .withColumn(id_col, F.col("__id")).select(answer.columns)

    @cached_property
    def staged_invoices(self) -> DataFrame:
        return self.feeds.staged("invoice_headers", blank_to_null)

    @cached_property
    def vendor(self) -> Built:
        return build_dim_vendor(self.staged_invoices, self.vendor_corrections, self.numbered)

    @cached_property
    def purchase_order(self) -> Built:
        return build_dim_purchase_order(self.staged_invoices, self.vendor_corrections,
                                        self.numbered)

    @cached_property
    def product(self) -> Built:
        return build_dim_product(self.feeds.staged("price_list", blank_to_null), self.vendor,
                                 self.numbered)

    @cached_property
    def sales(self) -> Built:
        return build_fact_sales(self.feeds.raw("store_sales"), self.product)

    @cached_property
    def purchases(self) -> Built:
        return build_fact_purchases(self.feeds.raw("receipt_lines"), self.product,
                                    self.purchase_order)

    @cached_property
    def inventory_begin(self) -> Built:
        return build_fact_inventory_begin(self.feeds.raw("stock_begin"), self.product)

    @cached_property
    def inventory_end(self) -> Built:
        return build_fact_inventory_end(self.feeds.raw("stock_end"),
                                        self.feeds.raw("stock_begin"), self.product)

    def built(self, table: str) -> Built:
        return {
            "dim_vendor": lambda: self.vendor,
            "dim_product": lambda: self.product,
            "dim_purchase_order": lambda: self.purchase_order,
            "fact_sales": lambda: self.sales,
            "fact_purchases": lambda: self.purchases,
            "fact_inventory_begin": lambda: self.inventory_begin,
            "fact_inventory_end": lambda: self.inventory_end,
        }[table]()

    def rows(self, table: str) -> int | None:
        return self.built(table).rows

    @property
    def dim_vendor(self) -> DataFrame:
        return self.vendor.table

    @property
    def dim_product(self) -> DataFrame:
        return self.product.table

    @property
    def dim_purchase_order(self) -> DataFrame:
        return self.purchase_order.table

    @property
    def fact_sales(self) -> DataFrame:
        return self.sales.table

    @property
    def fact_purchases(self) -> DataFrame:
        return self.purchases.table

    @property
    def fact_inventory_begin(self) -> DataFrame:
        return self.inventory_begin.table

    @property
    def fact_inventory_end(self) -> DataFrame:
        return self.inventory_end.table

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.built(name).table for name in LOAD_ORDER}


class StoredWarehouse(Warehouse):
    """A warehouse already written as Parquet folders named after its tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        self._built: dict[str, Built] = {}

    def in_year(self, column: str, year: int) -> Column:
        """Year predicate for a stored fact date: a range that Parquet
        statistics can use to skip row groups."""
        return in_year(column, year)

    def stored(self, table: str) -> DataFrame:
        return self.spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(
            f"{self.location}/{table}")

    def built(self, table: str) -> Built:
        if table not in self._built:
            df = self.stored(table)
            rows = df.count() if table.startswith("dim_") else None
            self._built[table] = Built(df, None, rows)
        return self._built[table]

    vendor = property(lambda self: self.built("dim_vendor"))
    product = property(lambda self: self.built("dim_product"))
    purchase_order = property(lambda self: self.built("dim_purchase_order"))
    sales = property(lambda self: self.built("fact_sales"))
    purchases = property(lambda self: self.built("fact_purchases"))
    inventory_begin = property(lambda self: self.built("fact_inventory_begin"))
    inventory_end = property(lambda self: self.built("fact_inventory_end"))


def _write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the rows
    written, counted by the write itself."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def rejected_rows(w: Warehouse) -> DataFrame:
    """Every row the warehouse leaves out, as (table_name, reason, row), where
    ``row`` is the left-out source row rendered as JSON."""
    parts = []
    for name in LOAD_ORDER:
        rejected = w.built(name).rejected
        if rejected is None:
            continue
        payload = [c for c in rejected.columns if c != "reason"]
        parts.append(rejected.select(F.lit(name).alias("table_name"), "reason",
                                     F.to_json(F.struct(*payload)).alias("row")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _write_rejected(w: Warehouse, location: str) -> dict[str, int]:
    seen = Observation()
    counts = [F.count(F.when(F.col("table_name") == n, 1)).alias(n) for n in LOAD_ORDER]
    (rejected_rows(w).observe(seen, *counts).write.mode("overwrite")
     .partitionBy("table_name").parquet(f"{location}/rejected"))
    return {n: int(v) for n, v in seen.get.items()}


# Spark jobs submitted at once by the warehouse writer: independent tables
# are written concurrently so small tables do not leave cores idle.
WRITERS = 4


def write_warehouse(w: Warehouse, location: str) -> DataFrame:
    """Write the seven tables (dimensions first) and the rows left out.

    Each table replaces earlier output at ``location/<table>``; the rows
    left out go to ``location/rejected``, partitioned by table name, with
    their reason, so a rerun replaces rather than duplicates. The three
    dimensions are written together, then the four facts and the rejected
    rows together, as concurrent Spark jobs. Kept and left-out rows are
    separate plans: each reads only the columns it needs, which costs less
    than caching every cleaned column of a feed. Returns (table_name,
    rows_written, rows_rejected), counted while writing.
    """
    location = location.rstrip("/")
    written: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        dims = {n: pool.submit(_write_counted, w.built(n).table, f"{location}/{n}")
                for n in DIMENSIONS}
        written.update({n: f.result() for n, f in dims.items()})
        facts = {n: pool.submit(_write_counted, w.built(n).table, f"{location}/{n}")
                 for n in FACTS}
        rejected_job = pool.submit(_write_rejected, w, location)
        written.update({n: f.result() for n, f in facts.items()})
        rejected = rejected_job.result()
    spark = w.built(LOAD_ORDER[0]).table.sparkSession
    summary = [(n, written[n], rejected.get(n, 0)) for n in LOAD_ORDER]
    return spark.createDataFrame(summary, "table_name string, rows_written bigint, "
                                          "rows_rejected bigint")


def written_totals(spark: SparkSession, location: str) -> DataFrame:
    """(table_name, units, dollars) of each written table: what was sold, bought
    or in stock, and its amount; null where a table has no such column or row."""
    w = StoredWarehouse(spark, location)
    parts = []
    for name in LOAD_ORDER:
        columns = {"units": ("sales_quantity", "quantity", "on_hand"),
                   "dollars": ("sales_dollars", "dollars")}
        table, kinds = w.stored(name), {"units": "bigint", "dollars": TOTAL}
        parts.append(table.agg(*[
            next((F.sum(c) for c in names if c in table.columns), F.max(F.lit(None)))
            .cast(kinds[total]).alias(total) for total, names in columns.items()])
            .select(F.lit(name).alias("table_name"), "units", "dollars"))
    return reduce(DataFrame.unionAll, parts)


# --- reference SQL -----------------------------------------------------------
# The same seven tables written as DuckDB SQL over the raw feeds (registered
# as views under their feed names). Tests compare the Spark builders with it.

def _strip_sql(expr: str) -> str:
    from ..functions.text import WHITESPACE_CODE_POINTS
    chars = " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS)
    return f"trim({expr}, {chars})"


def _clean_sql(expr: str) -> str:
    from ..functions.text import NULL_TOKENS
    tokens = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    stripped = _strip_sql(expr)
    return f"(CASE WHEN {stripped} IN ({tokens}) THEN NULL ELSE {stripped} END)"


def _date_sql(expr: str, sales: bool = False) -> str:
    text = _clean_sql(expr)
    if sales:
        return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                f"THEN try_strptime({text}, '%m/%d/%Y')::DATE END)")
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({text}, '%Y-%m-%d')::DATE END)")


WAREHOUSE_TABLES_SQL = f"""
WITH
inv_names AS (
  SELECT vendor_number, name, count(*) AS pos FROM (
    SELECT DISTINCT VendorNumber AS vendor_number, {_clean_sql('VendorName')} AS name, PONumber
    FROM invoice_headers) d
  WHERE vendor_number IS NOT NULL AND name IS NOT NULL
  GROUP BY vendor_number, name),
inv_canonical AS (
  SELECT vendor_number, arg_min(name, (-pos, name)) AS canonical_name
  FROM inv_names GROUP BY vendor_number),
dim_vendor AS (
  SELECT row_number() OVER (ORDER BY n.vendor_number)::BIGINT AS vendor_id, n.vendor_number,
         c.canonical_name AS vendor_name
  FROM (SELECT DISTINCT VendorNumber AS vendor_number FROM invoice_headers
        WHERE VendorNumber IS NOT NULL) n
  LEFT JOIN inv_canonical c USING (vendor_number)),
po_rows AS (
  SELECT DISTINCT ON (PONumber) PONumber AS po_number,
         {_date_sql('PODate')} AS po_date, {_date_sql('InvoiceDate')} AS invoice_date,
         {_date_sql('PayDate')} AS pay_date, Quantity AS quantity,
         Dollars::DECIMAL(18,5) AS dollars, Freight::DECIMAL(18,5) AS freight,
         VendorNumber AS vendor_number
  FROM invoice_headers WHERE PONumber IS NOT NULL
  ORDER BY PONumber, po_date, invoice_date, pay_date, quantity, dollars, freight, vendor_number),
dim_purchase_order AS (
  SELECT row_number() OVER (ORDER BY p.po_number)::BIGINT AS po_id, p.po_number, p.po_date,
         p.invoice_date, p.pay_date, p.quantity, p.dollars, p.freight, p.vendor_number,
         c.canonical_name AS vendor_name
  FROM po_rows p LEFT JOIN inv_canonical c USING (vendor_number)),
price_status AS (
  SELECT Brand AS brand, Description, Price, Size, Classification, PurchasePrice,
         VendorNumber,
         CASE WHEN {_clean_sql('Size')} IS NULL THEN 'null_size'
              WHEN NOT coalesce(regexp_full_match({_clean_sql('Volume')},
                                                  '([0-9]+\\.?[0-9]*|\\.[0-9]+)'), false)
              THEN 'bad_volume' ELSE 'kept' END AS status,
         {_clean_sql('Volume')} AS volume_text
  FROM price_list),
clean_price_list AS (
  SELECT brand, status,
         CASE WHEN status = 'kept' THEN volume_text::DECIMAL(18,5) END AS volume_ml
  FROM price_status),
dim_product AS (
  SELECT row_number() OVER (ORDER BY p.brand)::BIGINT AS product_id, p.brand,
         {_clean_sql('p.Description')} AS description, p.Price::DECIMAL(18,5) AS price,
         {_clean_sql('p.Size')} AS size, p.volume_text::DECIMAL(18,5) AS volume,
         p.Classification AS classification, p.PurchasePrice::DECIMAL(18,5) AS purchase_price,
         v.vendor_id
  FROM price_status p JOIN dim_vendor v ON p.VendorNumber = v.vendor_number
  WHERE p.status = 'kept'),
fact_sales AS (
  SELECT {_clean_sql('s.InventoryId')} AS inventory_id, s.Store AS store,
         s.SalesQuantity AS sales_quantity, s.SalesDollars::DECIMAL(18,5) AS sales_dollars,
         s.SalesPrice::DECIMAL(18,5) AS sales_price, {_date_sql('s.SalesDate', True)} AS sales_date,
         s.ExciseTax::DECIMAL(18,5) AS excise_tax, p.product_id
  FROM store_sales s JOIN dim_product p ON s.Brand = p.brand),
fact_purchases AS (
  SELECT {_clean_sql('r.InventoryId')} AS inventory_id, r.Store AS store,
         {_date_sql('r.ReceivingDate')} AS receiving_date, r.Quantity AS quantity,
         r.Dollars::DECIMAL(18,5) AS dollars, o.po_id, p.product_id
  FROM receipt_lines r JOIN dim_product p ON r.Brand = p.brand
  JOIN dim_purchase_order o ON r.PONumber = o.po_number),
fact_inventory_begin AS (
  SELECT {_clean_sql('b.InventoryId')} AS inventory_id, b.Store AS store,
         {_clean_sql('b.City')} AS city, b.onHand AS on_hand,
         {_date_sql('b.startDate')} AS start_date, p.product_id
  FROM stock_begin b JOIN dim_product p ON b.Brand = p.brand),
store_city AS (
  SELECT Store, min(city) AS city FROM (
    SELECT Store, {_clean_sql('City')} AS city FROM stock_begin) c
  WHERE city IS NOT NULL GROUP BY Store HAVING count(DISTINCT city) = 1),
fact_inventory_end AS (
  SELECT {_clean_sql('e.InventoryId')} AS inventory_id, e.Store AS store,
         coalesce({_clean_sql('e.City')}, sc.city) AS city, e.onHand AS on_hand,
         {_date_sql('e.endDate')} AS end_date, p.product_id
  FROM stock_end e JOIN dim_product p ON e.Brand = p.brand
  LEFT JOIN store_city sc ON e.Store = sc.Store)
"""

DIM_VENDOR_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM dim_vendor"
DIM_PURCHASE_ORDER_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM dim_purchase_order"
DIM_PRODUCT_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM dim_product"
CLEAN_PRICE_LIST_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM clean_price_list"
FACT_SALES_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM fact_sales"
FACT_PURCHASES_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM fact_purchases"
FACT_INVENTORY_BEGIN_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM fact_inventory_begin"
FACT_INVENTORY_END_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM fact_inventory_end"

CANONICAL_VENDOR_NAMES_SQL = WAREHOUSE_TABLES_SQL + f"""
, seen AS (
  SELECT VendorNumber AS vendor_number, {_clean_sql('VendorName')} AS name_seen
  FROM invoice_headers
  UNION
  SELECT VendorNumber, {_clean_sql('VendorName')} FROM price_list)
SELECT s.vendor_number, s.name_seen, coalesce(c.canonical_name, s.name_seen) AS canonical_name
FROM seen s LEFT JOIN inv_canonical c USING (vendor_number)
WHERE s.vendor_number IS NOT NULL AND s.name_seen IS NOT NULL
"""

WAREHOUSE_BUILD_SQL = WAREHOUSE_TABLES_SQL + """
SELECT 'dim_vendor' AS table_name, (SELECT count(*) FROM dim_vendor) AS rows_written,
       0::BIGINT AS rows_rejected
UNION ALL SELECT 'dim_purchase_order', (SELECT count(*) FROM dim_purchase_order), 0
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product),
       (SELECT count(*) FROM price_list) - (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales),
       (SELECT count(*) FROM store_sales) - (SELECT count(*) FROM fact_sales)
UNION ALL SELECT 'fact_purchases', (SELECT count(*) FROM fact_purchases),
       (SELECT count(*) FROM receipt_lines) - (SELECT count(*) FROM fact_purchases)
UNION ALL SELECT 'fact_inventory_begin', (SELECT count(*) FROM fact_inventory_begin),
       (SELECT count(*) FROM stock_begin) - (SELECT count(*) FROM fact_inventory_begin)
UNION ALL SELECT 'fact_inventory_end', (SELECT count(*) FROM fact_inventory_end),
       (SELECT count(*) FROM stock_end) - (SELECT count(*) FROM fact_inventory_end)
"""
