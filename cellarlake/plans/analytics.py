"""Inventory, purchasing and sales analytics over the warehouse.

Measures that come from several facts for one key (a store-product, a
product, a PO) are computed in one grouped pass over a union of the facts,
each contributing its own columns, instead of full outer joins between
per-fact aggregates: one shuffle, and partial aggregation map-side.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import MONEY, TOTAL, ratio, total
from ..operators.ordering import with_rank_and_running_total
from ..sources.feeds import Feeds
from .kpis import YEAR
from .warehouse import WAREHOUSE_TABLES_SQL as _W
from .warehouse import store_cities


def _stack(parts: Sequence[tuple[DataFrame, dict[str, Column]]], keys: Sequence[str],
           measures: dict[str, str]) -> DataFrame:
    """Union of facts projected to ``keys`` plus every measure column, where a
    fact fills only its own measures and leaves the rest null."""
    frames = []
    for df, cols in parts:
        frames.append(df.select(*keys, *[
            (cols[m] if m in cols else F.lit(None)).cast(t).alias(m)
            for m, t in measures.items()]))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _zero_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _product_prices(w) -> DataFrame:
    return w.dim_product.select("product_id", "purchase_price", "classification")


# --- stock movement ---------------------------------------------------------------

def stock_reconciliation(w, year: int = YEAR) -> DataFrame:
    """Opening + received - sold against closing stock per inventory id."""
    rows = _stack([
        (w.fact_inventory_begin, {"opening": F.col("on_hand")}),
        (w.fact_purchases, {"received": F.when(w.in_year("receiving_date", year),
                                               F.col("quantity"))}),
        (w.fact_sales, {"sold": F.when(w.in_year("sales_date", year), F.col("sales_quantity"))}),
        (w.fact_inventory_end, {"closing": F.col("on_hand")}),
    ], ["inventory_id"], {"opening": "bigint", "received": "bigint", "sold": "bigint",
                          "closing": "bigint"})
    per_id = rows.groupBy("inventory_id").agg(
        *[_zero_sum(c).alias(c) for c in ("opening", "received", "sold", "closing")])
    expected = F.col("opening") + F.col("received") - F.col("sold")
    return per_id.select("inventory_id", "opening", "received", "sold", "closing",
                         expected.alias("expected_closing"),
                         (F.col("closing") - expected).alias("discrepancy"))


def sell_through_rate(w, year: int = YEAR) -> DataFrame:
    """Units sold over units available (opening + received) per product."""
    rows = _stack([
        (w.fact_inventory_begin, {"b": F.col("on_hand")}),
        (w.fact_purchases.where(w.in_year("receiving_date", year)), {"r": F.col("quantity")}),
        (w.fact_sales.where(w.in_year("sales_date", year)), {"s": F.col("sales_quantity")}),
    ], ["product_id"], {"b": "bigint", "r": "bigint", "s": "bigint"})
    per_product = rows.groupBy("product_id").agg(
        _zero_sum("b").alias("begin_units"), _zero_sum("r").alias("received_units"),
        _zero_sum("s").alias("sold_units"))
    return per_product.select(
        "product_id", "begin_units", "received_units", "sold_units",
        ratio("sold_units", F.col("begin_units") + F.col("received_units")).alias("rate"))


def store_inventory_value(w) -> DataFrame:
    """Opening and closing units and cost value of stock per store.

    Stock is first reduced to (store, product) so the product price is
    joined once per pair, not once per stock row.
    """
    rows = _stack([
        (w.fact_inventory_begin, {"b": F.col("on_hand")}),
        (w.fact_inventory_end, {"e": F.col("on_hand")}),
    ], ["store", "product_id"], {"b": "bigint", "e": "bigint"})
    pairs = rows.groupBy("store", "product_id").agg(F.sum("b").alias("b"), F.sum("e").alias("e"))
    priced = pairs.join(_product_prices(w), "product_id", "inner")
    per_store = priced.groupBy("store").agg(
        _zero_sum("b").alias("begin_units"), _zero_sum("e").alias("end_units"),
        F.coalesce(total(F.col("b") * F.col("purchase_price")), F.lit(0).cast(TOTAL))
        .alias("begin_value"),
        F.coalesce(total(F.col("e") * F.col("purchase_price")), F.lit(0).cast(TOTAL))
        .alias("end_value"))
    return per_store.orderBy("store")


def product_days_of_supply(w, year: int = YEAR) -> DataFrame:
    """Days the closing stock of each product lasts at the year's average
    daily unit sales."""
    days = 366 if calendar.isleap(year) else 365
    rows = _stack([
        (w.fact_inventory_end, {"c": F.col("on_hand"), "n": F.lit(1)}),
        (w.fact_sales.where(w.in_year("sales_date", year)), {"s": F.col("sales_quantity")}),
    ], ["product_id"], {"c": "bigint", "s": "bigint", "n": "bigint"})
    per_product = rows.groupBy("product_id").agg(
        F.sum("n").alias("n"), _zero_sum("c").alias("closing_units"),
        _zero_sum("s").alias("units_sold")).where(F.col("n") > 0)
    daily = F.col("units_sold").cast("double") / F.lit(float(days))
    return per_product.select(
        "product_id", "closing_units", "units_sold", daily.alias("daily_units"),
        F.when(F.col("units_sold") != 0, F.col("closing_units").cast("double") / daily)
        .alias("days_of_supply"))


def _store_product_stock(w, year: int) -> DataFrame:
    rows = _stack([
        (w.fact_inventory_end, {"c": F.col("on_hand"), "ne": F.lit(1)}),
        (w.fact_sales.where(w.in_year("sales_date", year)),
         {"s": F.col("sales_quantity"), "ns": F.lit(1)}),
    ], ["store", "product_id"], {"c": "bigint", "ne": "bigint", "s": "bigint", "ns": "bigint"})
    return rows.groupBy("store", "product_id").agg(
        F.sum("c").alias("closing"), F.sum("ne").alias("end_rows"),
        F.sum("s").alias("units_sold"), F.sum("ns").alias("sale_rows"))


def stockout_products(w, year: int = YEAR) -> DataFrame:
    """Store-products sold in the year that end it with no stock."""
    pairs = _store_product_stock(w, year)
    closing = F.coalesce(F.col("closing"), F.lit(0)).cast("bigint")
    return pairs.where((F.col("sale_rows") > 0) & (closing == 0)).select(
        "store", "product_id", F.col("units_sold").cast("bigint").alias("units_sold"),
        closing.alias("closing_on_hand"))


def dead_stock(w, year: int = YEAR) -> DataFrame:
    """Store-products holding closing stock that sold nothing in the year."""
    pairs = _store_product_stock(w, year)
    held = pairs.where((F.col("closing") > 0) & F.col("sale_rows").isNull())
    priced = held.join(_product_prices(w), "product_id", "inner")
    return priced.select("store", "product_id", F.col("closing").cast("bigint").alias("on_hand"),
                         (F.col("closing") * F.col("purchase_price")).cast(TOTAL).alias("value"))


# --- product economics ---------------------------------------------------------------

def purchase_price_variance(w) -> DataFrame:
    """Paid unit cost against list purchase price per purchased product."""
    per_product = w.fact_purchases.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("dollars").alias("paid"))
    priced = per_product.join(_product_prices(w), "product_id", "inner")
    return priced.select(
        "product_id", "units", F.col("paid").cast(TOTAL).alias("dollars"),
        ratio("paid", "units").alias("avg_unit_cost"),
        F.col("purchase_price").cast(MONEY).alias("list_cost"),
        (F.col("paid") - F.col("units") * F.col("purchase_price")).cast(TOTAL).alias("variance"))


def gross_margin_by_product(w) -> DataFrame:
    """Sales, cost at list purchase price and gross margin per product."""
    per_product = w.fact_sales.groupBy("product_id").agg(
        F.sum("sales_quantity").cast("bigint").alias("units"),
        F.sum("sales_dollars").alias("sales"))
    priced = per_product.join(_product_prices(w), "product_id", "inner")
    cost = F.col("units") * F.col("purchase_price")
    margin = F.col("sales") - cost
    return priced.select(
        "product_id", "units", F.col("sales").cast(TOTAL).alias("sales_dollars"),
        cost.cast(TOTAL).alias("cost"), margin.cast(TOTAL).alias("margin"),
        (ratio(margin, "sales") * F.lit(100.0)).alias("margin_pct"))


def abc_classification(w, year: int = YEAR) -> DataFrame:
    """Class products A, B or C by their cumulative share of the year's sales.

    Ranking and running sums are distributed (range partitions plus
    per-partition offsets), so the product list never meets in one task.
    """
    per_product = w.fact_sales.where(w.in_year("sales_date", year)).groupBy("product_id").agg(
        F.sum("sales_dollars").cast(TOTAL).alias("sales_dollars"))
    ranked = with_rank_and_running_total(
        per_product, [F.desc("sales_dollars"), F.asc("product_id")], "sales_dollars",
        rank_col="rank", running_col="running")
    total = ranked.agg(F.sum("sales_dollars").cast("double")).first()[0]
    share = F.col("running").cast("double") / F.lit(total) if total else F.lit(None).cast("double")
    abc = (F.when(F.col("sales_dollars") <= 0, F.lit("C"))
           .when(share <= 0.80, F.lit("A")).when(share <= 0.95, F.lit("B")).otherwise(F.lit("C")))
    return ranked.select("product_id", "sales_dollars", "rank",
                         share.cast("double").alias("cumulative_share"), abc.alias("abc_class"))


# --- sales breakdowns ------------------------------------------------------------------

def store_monthly_sales(w, year: int = YEAR) -> DataFrame:
    """Lines, units and dollars per store and month of the year."""
    sales = w.fact_sales.where(w.in_year("sales_date", year))
    return sales.groupBy("store", F.month("sales_date").cast("bigint").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_quantity").cast("bigint").alias("units"),
        total("sales_dollars").alias("dollars"))


def excise_tax_by_month(w, year: int = YEAR) -> DataFrame:
    """Excise tax per month and product class, with lines missing a tax."""
    sales = w.fact_sales.where(w.in_year("sales_date", year))
    per_product = sales.groupBy(F.month("sales_date").cast("bigint").alias("month"),
                                "product_id").agg(
        F.sum("excise_tax").alias("tax"), F.count("excise_tax").alias("taxed"),
        F.count_if(F.col("excise_tax").isNull()).alias("untaxed"))
    classed = per_product.join(_product_prices(w), "product_id", "inner")
    return classed.groupBy("month", "classification").agg(
        F.coalesce(total("tax"), F.lit(0).cast(TOTAL)).alias("tax"),
        F.sum("taxed").cast("bigint").alias("taxed_lines"),
        F.sum("untaxed").cast("bigint").alias("untaxed_lines"))


def classification_sales_mix(w, year: int = YEAR) -> DataFrame:
    """Dollars and units per product class, with each class's dollar share.

    The share divides by the year's total, a single aggregated value, so
    no step gathers the per-class rows into one task.
    """
    sales = w.fact_sales.where(w.in_year("sales_date", year))
    per_product = sales.groupBy("product_id").agg(
        F.sum("sales_dollars").alias("d"), F.sum("sales_quantity").alias("u"))
    per_class = per_product.join(_product_prices(w), "product_id", "inner") \
        .groupBy("classification").agg(total("d").alias("dollars"),
                                       F.sum("u").cast("bigint").alias("units"))
    grand = per_class.agg(F.sum("dollars").alias("t")).first()["t"]
    everything = F.lit(grand).cast(TOTAL) if grand is not None else F.lit(None).cast(TOTAL)
    return per_class.select("classification", "dollars", "units",
                            ratio("dollars", everything).alias("share"))


def city_sales(w, feeds: Feeds, year: int = YEAR) -> DataFrame:
    """Sales per city, each store placed in the city opening stock gives it."""
    cities = store_cities(feeds.raw("stock_begin"))
    sales = w.fact_sales.where(w.in_year("sales_date", year))
    per_store = sales.groupBy("store").agg(F.sum("sales_dollars").alias("d"))
    placed = per_store.join(cities, F.col("store") == F.col("__store"), "left")
    return placed.groupBy(F.col("__city").alias("city")).agg(
        F.count(F.lit(1)).alias("stores"), total("d").alias("dollars"))


# --- purchasing ---------------------------------------------------------------------------

def invoice_receipt_match(feeds: Feeds) -> DataFrame:
    """What each invoice bills against what its PO received.

    Invoice copies collapse to one billed amount per PO; receipts are
    summed per PO in the same grouped pass.
    """
    invoices = feeds.invoice_headers.where(F.col("PONumber").isNotNull())
    receipts = feeds.receipt_lines.where(F.col("PONumber").isNotNull())
    rows = _stack([
        (invoices, {"bq": F.col("Quantity"), "bd": F.col("Dollars"), "inv": F.lit(1)}),
        (receipts, {"rq": F.col("Quantity"), "rd": F.col("Dollars"), "line": F.lit(1)}),
    ], ["PONumber"], {"bq": "bigint", "bd": "decimal(18,2)", "inv": "bigint",
                      "rq": "bigint", "rd": "decimal(18,2)", "line": "bigint"})
    per_po = rows.groupBy(F.col("PONumber").alias("po_number")).agg(
        F.max("bq").alias("billed_quantity"), F.max("bd").cast(TOTAL).alias("billed_dollars"),
        F.sum("inv").alias("invoices"),
        _zero_sum("rq").alias("received_quantity"),
        F.coalesce(total("rd"), F.lit(0).cast(TOTAL)).alias("received_dollars"),
        _zero_sum("line").alias("lines"))
    status = (F.when(F.col("invoices").isNull(), F.lit("no_invoice"))
              .when(F.col("lines") == 0, F.lit("no_receipts"))
              .when((F.col("received_quantity") == F.col("billed_quantity"))
                    & (F.col("received_dollars") == F.col("billed_dollars")), F.lit("matched"))
              .when(F.col("received_quantity") < F.col("billed_quantity"), F.lit("short"))
              .when(F.col("received_quantity") > F.col("billed_quantity"), F.lit("over"))
              .otherwise(F.lit("dollars_differ")))
    return per_po.select("po_number", "billed_quantity", "billed_dollars", "received_quantity",
                         "received_dollars", "lines", status.alias("status"))


def vendor_fill_rate(feeds: Feeds) -> DataFrame:
    """How completely each vendor delivers what it bills.

    Per vendor number on the invoices: invoiced POs, billed and received
    units and dollars over those POs, the units fill rate (received over
    billed, null when nothing was billed) and how many POs arrived short,
    over, exactly or not at all. Built on the per-PO match, so each PO
    counts once however many copies of its invoice were sent.
    """
    matched = invoice_receipt_match(feeds).where(F.col("status") != "no_invoice")
    vendors = (feeds.invoice_headers.where(F.col("PONumber").isNotNull())
               .groupBy(F.col("PONumber").alias("po_number"))
               .agg(F.min("VendorNumber").alias("vendor_number")))
    per_po = matched.join(vendors, "po_number", "inner")
    per_vendor = per_po.groupBy("vendor_number").agg(
        F.count(F.lit(1)).alias("po_count"),
        F.sum("billed_quantity").cast("bigint").alias("billed_units"),
        F.sum("received_quantity").cast("bigint").alias("received_units"),
        total("billed_dollars").alias("billed_dollars"),
        total("received_dollars").alias("received_dollars"),
        *[F.count_if(F.col("status") == s).alias(f"pos_{s}")
          for s in ("matched", "short", "over", "no_receipts")])
    return per_vendor.select(
        "vendor_number", "po_count", "billed_units", "received_units", "billed_dollars",
        "received_dollars", ratio("received_units", "billed_units").alias("fill_rate_units"),
        "pos_matched", "pos_short", "pos_over", "pos_no_receipts")


def vendor_payment_terms(w, year: int = YEAR) -> DataFrame:
    """Days from order to invoice and invoice to payment per vendor, and the
    payments made after the year."""
    po = w.dim_purchase_order
    both = F.col("po_date").isNotNull() & F.col("invoice_date").isNotNull()
    paid = F.col("invoice_date").isNotNull() & F.col("pay_date").isNotNull()
    return po.groupBy("vendor_number").agg(
        F.count(F.lit(1)).alias("po_count"),
        F.avg(F.when(both, F.datediff("invoice_date", "po_date"))).cast("double")
        .alias("avg_days_to_invoice"),
        F.avg(F.when(paid, F.datediff("pay_date", "invoice_date"))).cast("double")
        .alias("avg_days_to_pay"),
        F.count_if(F.col("pay_date") >= F.lit(f"{year + 1}-01-01").cast("date"))
        .alias("paid_after_year"))


def vendor_purchase_summary(w) -> DataFrame:
    """POs, billed units, dollars and freight per vendor, and freight share."""
    po = w.dim_purchase_order
    per_vendor = po.groupBy("vendor_number").agg(
        F.min("vendor_name").alias("vendor_name"), F.count(F.lit(1)).alias("po_count"),
        F.sum("quantity").cast("bigint").alias("quantity"), total("dollars").alias("dollars"),
        total("freight").alias("freight"))
    return per_vendor.select("vendor_number", "vendor_name", "po_count", "quantity", "dollars",
                             "freight", ratio("freight", "dollars").alias("freight_share"))


def vendor_lead_time(w) -> DataFrame:
    """Days from PO to receipt per vendor of the order: mean, min and max.

    Receipts are first reduced per (PO, receiving date), so the PO
    dimension is joined once per distinct pair, not once per line.
    """
    lines = w.fact_purchases.where(F.col("receiving_date").isNotNull()) \
        .groupBy("po_id", "receiving_date").agg(F.count(F.lit(1)).alias("n"))
    orders = w.dim_purchase_order.select("po_id", "po_date", "vendor_number")
    dated = lines.join(orders, "po_id", "inner").where(F.col("po_date").isNotNull()) \
        .withColumn("days", F.datediff("receiving_date", "po_date"))
    per_vendor = dated.groupBy("vendor_number").agg(
        F.sum("n").alias("lines"), F.sum(F.col("days") * F.col("n")).alias("total_days"),
        F.min("days").cast("bigint").alias("min_days"),
        F.max("days").cast("bigint").alias("max_days"))
    return per_vendor.select("vendor_number", F.col("lines").cast("bigint").alias("lines"),
                             (F.col("total_days").cast("double") / F.col("lines")).alias("avg_days"),
                             "min_days", "max_days")


# --- reference SQL -----------------------------------------------------------------------
# DuckDB SQL over the raw feeds for the answers above, for tests.

STOCK_RECONCILIATION_SQL = _W + """
, ids AS (SELECT inventory_id FROM fact_inventory_begin UNION SELECT inventory_id FROM fact_purchases
          UNION SELECT inventory_id FROM fact_sales UNION SELECT inventory_id FROM fact_inventory_end),
o AS (SELECT inventory_id, sum(on_hand) v FROM fact_inventory_begin GROUP BY 1),
r AS (SELECT inventory_id, sum(quantity) v FROM fact_purchases WHERE year(receiving_date) = 2016
      GROUP BY 1),
s AS (SELECT inventory_id, sum(sales_quantity) v FROM fact_sales WHERE year(sales_date) = 2016
      GROUP BY 1),
c AS (SELECT inventory_id, sum(on_hand) v FROM fact_inventory_end GROUP BY 1),
t AS (SELECT ids.inventory_id, coalesce(o.v, 0)::BIGINT AS opening,
             coalesce(r.v, 0)::BIGINT AS received, coalesce(s.v, 0)::BIGINT AS sold,
             coalesce(c.v, 0)::BIGINT AS closing
      FROM ids LEFT JOIN o USING (inventory_id) LEFT JOIN r USING (inventory_id)
      LEFT JOIN s USING (inventory_id) LEFT JOIN c USING (inventory_id))
SELECT inventory_id, opening, received, sold, closing, opening + received - sold AS expected_closing,
       closing - (opening + received - sold) AS discrepancy FROM t
"""

SELL_THROUGH_RATE_SQL = _W + """
, ids AS (SELECT product_id FROM fact_inventory_begin
          UNION SELECT product_id FROM fact_purchases WHERE year(receiving_date) = 2016
          UNION SELECT product_id FROM fact_sales WHERE year(sales_date) = 2016),
b AS (SELECT product_id, sum(on_hand) v FROM fact_inventory_begin GROUP BY 1),
r AS (SELECT product_id, sum(quantity) v FROM fact_purchases WHERE year(receiving_date) = 2016
      GROUP BY 1),
s AS (SELECT product_id, sum(sales_quantity) v FROM fact_sales WHERE year(sales_date) = 2016
      GROUP BY 1),
t AS (SELECT ids.product_id, coalesce(b.v, 0)::BIGINT AS begin_units,
             coalesce(r.v, 0)::BIGINT AS received_units, coalesce(s.v, 0)::BIGINT AS sold_units
      FROM ids LEFT JOIN b USING (product_id) LEFT JOIN r USING (product_id)
      LEFT JOIN s USING (product_id))
SELECT *, CASE WHEN begin_units + received_units <> 0
               THEN sold_units::DOUBLE / (begin_units + received_units) END AS rate FROM t
"""

STORE_INVENTORY_VALUE_SQL = _W + """
, stores AS (SELECT store FROM fact_inventory_begin UNION SELECT store FROM fact_inventory_end),
b AS (SELECT f.store, sum(f.on_hand) u, sum(f.on_hand * d.purchase_price) v
      FROM fact_inventory_begin f JOIN dim_product d USING (product_id) GROUP BY 1),
e AS (SELECT f.store, sum(f.on_hand) u, sum(f.on_hand * d.purchase_price) v
      FROM fact_inventory_end f JOIN dim_product d USING (product_id) GROUP BY 1)
SELECT s.store, coalesce(b.u, 0)::BIGINT AS begin_units, coalesce(e.u, 0)::BIGINT AS end_units,
       coalesce(b.v, 0)::DECIMAL(38,2) AS begin_value, coalesce(e.v, 0)::DECIMAL(38,2) AS end_value
FROM stores s LEFT JOIN b USING (store) LEFT JOIN e USING (store)
"""

PRODUCT_DAYS_OF_SUPPLY_SQL = _W + """
, c AS (SELECT product_id, sum(on_hand)::BIGINT AS closing_units FROM fact_inventory_end GROUP BY 1),
s AS (SELECT product_id, sum(sales_quantity) v FROM fact_sales WHERE year(sales_date) = 2016
      GROUP BY 1)
SELECT c.product_id, c.closing_units, coalesce(s.v, 0)::BIGINT AS units_sold,
       coalesce(s.v, 0)::DOUBLE / 366 AS daily_units,
       CASE WHEN coalesce(s.v, 0) <> 0 THEN c.closing_units / (s.v::DOUBLE / 366) END
         AS days_of_supply
FROM c LEFT JOIN s USING (product_id)
"""

STOCKOUT_PRODUCTS_SQL = _W + """
, s AS (SELECT store, product_id, sum(sales_quantity)::BIGINT AS units_sold FROM fact_sales
        WHERE year(sales_date) = 2016 GROUP BY 1, 2),
c AS (SELECT store, product_id, sum(on_hand) AS on_hand FROM fact_inventory_end GROUP BY 1, 2)
SELECT s.store, s.product_id, s.units_sold, coalesce(c.on_hand, 0)::BIGINT AS closing_on_hand
FROM s LEFT JOIN c USING (store, product_id) WHERE coalesce(c.on_hand, 0) = 0
"""

DEAD_STOCK_SQL = _W + """
, c AS (SELECT store, product_id, sum(on_hand) AS on_hand FROM fact_inventory_end GROUP BY 1, 2)
SELECT c.store, c.product_id, c.on_hand::BIGINT AS on_hand,
       (c.on_hand * d.purchase_price)::DECIMAL(38,2) AS value
FROM c JOIN dim_product d USING (product_id)
WHERE c.on_hand > 0 AND NOT EXISTS (
  SELECT 1 FROM fact_sales s WHERE s.store = c.store AND s.product_id = c.product_id
    AND year(s.sales_date) = 2016)
"""

PURCHASE_PRICE_VARIANCE_SQL = _W + """
, p AS (SELECT product_id, sum(quantity)::BIGINT AS units, sum(dollars) AS paid
        FROM fact_purchases GROUP BY 1)
SELECT p.product_id, p.units, p.paid::DECIMAL(38,2) AS dollars,
       CASE WHEN p.units <> 0 THEN p.paid::DOUBLE / p.units END AS avg_unit_cost,
       d.purchase_price AS list_cost,
       (p.paid - p.units * d.purchase_price)::DECIMAL(38,2) AS variance
FROM p JOIN dim_product d USING (product_id)
"""

GROSS_MARGIN_BY_PRODUCT_SQL = _W + """
, s AS (SELECT product_id, sum(sales_quantity)::BIGINT AS units, sum(sales_dollars) AS sales
        FROM fact_sales GROUP BY 1)
SELECT s.product_id, s.units, s.sales::DECIMAL(38,2) AS sales_dollars,
       (s.units * d.purchase_price)::DECIMAL(38,2) AS cost,
       (s.sales - s.units * d.purchase_price)::DECIMAL(38,2) AS margin,
       CASE WHEN s.sales <> 0 THEN (s.sales - s.units * d.purchase_price)::DOUBLE
            / s.sales::DOUBLE * 100 END AS margin_pct
FROM s JOIN dim_product d USING (product_id)
"""

ABC_CLASSIFICATION_SQL = _W + """
, p AS (SELECT product_id, sum(sales_dollars)::DECIMAL(38,2) AS sales_dollars FROM fact_sales
        WHERE year(sales_date) = 2016 GROUP BY 1),
r AS (SELECT product_id, sales_dollars,
             row_number() OVER (ORDER BY sales_dollars DESC, product_id) AS rank,
             sum(sales_dollars) OVER (ORDER BY sales_dollars DESC, product_id
                                      ROWS UNBOUNDED PRECEDING)::DOUBLE
               / sum(sales_dollars) OVER ()::DOUBLE AS cumulative_share
      FROM p)
SELECT product_id, sales_dollars, rank::BIGINT AS rank, cumulative_share,
       CASE WHEN sales_dollars <= 0 THEN 'C' WHEN cumulative_share <= 0.80 THEN 'A'
            WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

STORE_MONTHLY_SALES_SQL = _W + """
SELECT store, month(sales_date)::BIGINT AS month, count(*) AS lines,
       sum(sales_quantity)::BIGINT AS units, sum(sales_dollars)::DECIMAL(38,2) AS dollars
FROM fact_sales WHERE year(sales_date) = 2016 GROUP BY 1, 2
"""

EXCISE_TAX_BY_MONTH_SQL = _W + """
SELECT month(s.sales_date)::BIGINT AS month, d.classification,
       coalesce(sum(s.excise_tax), 0)::DECIMAL(38,2) AS tax, count(s.excise_tax) AS taxed_lines,
       count(*) FILTER (WHERE s.excise_tax IS NULL) AS untaxed_lines
FROM fact_sales s JOIN dim_product d USING (product_id)
WHERE year(s.sales_date) = 2016 GROUP BY 1, 2
"""

CLASSIFICATION_SALES_MIX_SQL = _W + """
, c AS (SELECT d.classification, sum(s.sales_dollars)::DECIMAL(38,2) AS dollars,
               sum(s.sales_quantity)::BIGINT AS units
        FROM fact_sales s JOIN dim_product d USING (product_id)
        WHERE year(s.sales_date) = 2016 GROUP BY 1)
SELECT classification, dollars, units,
       CASE WHEN sum(dollars) OVER () <> 0
            THEN dollars::DOUBLE / (sum(dollars) OVER ())::DOUBLE END AS share
FROM c
"""

CITY_SALES_SQL = _W + """
SELECT sc.city, count(DISTINCT s.store) AS stores, sum(s.sales_dollars)::DECIMAL(38,2) AS dollars
FROM fact_sales s LEFT JOIN store_city sc ON s.store = sc.Store
WHERE year(s.sales_date) = 2016 GROUP BY 1
"""

INVOICE_RECEIPT_MATCH_SQL = """
WITH inv AS (SELECT DISTINCT PONumber, Quantity, Dollars FROM invoice_headers
             WHERE PONumber IS NOT NULL),
rec AS (SELECT PONumber, sum(Quantity) AS q, sum(Dollars) AS d, count(*) AS n
        FROM receipt_lines WHERE PONumber IS NOT NULL GROUP BY 1),
pos AS (SELECT PONumber FROM inv UNION SELECT PONumber FROM rec),
t AS (SELECT p.PONumber AS po_number, i.Quantity AS billed_quantity,
             i.Dollars::DECIMAL(38,2) AS billed_dollars, coalesce(r.q, 0)::BIGINT AS received_quantity,
             coalesce(r.d, 0)::DECIMAL(38,2) AS received_dollars, coalesce(r.n, 0) AS lines,
             i.PONumber IS NOT NULL AS invoiced
      FROM pos p LEFT JOIN inv i USING (PONumber) LEFT JOIN rec r USING (PONumber))
SELECT po_number, billed_quantity, billed_dollars, received_quantity, received_dollars, lines,
       CASE WHEN NOT invoiced THEN 'no_invoice' WHEN lines = 0 THEN 'no_receipts'
            WHEN received_quantity = billed_quantity AND received_dollars = billed_dollars
              THEN 'matched'
            WHEN received_quantity < billed_quantity THEN 'short'
            WHEN received_quantity > billed_quantity THEN 'over'
            ELSE 'dollars_differ' END AS status
FROM t
"""

VENDOR_PAYMENT_TERMS_SQL = _W + """
SELECT vendor_number, count(*) AS po_count,
       avg(date_diff('day', po_date, invoice_date))::DOUBLE AS avg_days_to_invoice,
       avg(date_diff('day', invoice_date, pay_date))::DOUBLE AS avg_days_to_pay,
       count(*) FILTER (WHERE pay_date >= DATE '2017-01-01') AS paid_after_year
FROM dim_purchase_order GROUP BY 1
"""

VENDOR_PURCHASE_SUMMARY_SQL = _W + """
SELECT vendor_number, min(vendor_name) AS vendor_name, count(*) AS po_count,
       sum(quantity)::BIGINT AS quantity, sum(dollars)::DECIMAL(38,2) AS dollars,
       sum(freight)::DECIMAL(38,2) AS freight,
       CASE WHEN sum(dollars) <> 0 THEN sum(freight)::DOUBLE / sum(dollars)::DOUBLE END
         AS freight_share
FROM dim_purchase_order GROUP BY 1
"""

VENDOR_LEAD_TIME_SQL = _W + """
SELECT o.vendor_number, count(*) AS lines,
       avg(date_diff('day', o.po_date, f.receiving_date))::DOUBLE AS avg_days,
       min(date_diff('day', o.po_date, f.receiving_date))::BIGINT AS min_days,
       max(date_diff('day', o.po_date, f.receiving_date))::BIGINT AS max_days
FROM fact_purchases f JOIN dim_purchase_order o USING (po_id)
WHERE f.receiving_date IS NOT NULL AND o.po_date IS NOT NULL GROUP BY 1
"""


VENDOR_FILL_RATE_SQL = """
WITH inv AS (SELECT DISTINCT PONumber, VendorNumber, Quantity, Dollars FROM invoice_headers
             WHERE PONumber IS NOT NULL),
rec AS (SELECT PONumber, sum(Quantity) AS q, sum(Dollars) AS d, count(*) AS n
        FROM receipt_lines WHERE PONumber IS NOT NULL GROUP BY 1),
t AS (SELECT i.VendorNumber AS vendor_number, i.Quantity AS bq, i.Dollars AS bd,
             coalesce(r.q, 0) AS rq, coalesce(r.d, 0) AS rd, coalesce(r.n, 0) AS n
      FROM inv i LEFT JOIN rec r USING (PONumber)),
s AS (SELECT *, CASE WHEN n = 0 THEN 'no_receipts' WHEN rq = bq AND rd = bd THEN 'matched'
                     WHEN rq < bq THEN 'short' WHEN rq > bq THEN 'over'
                     ELSE 'dollars_differ' END AS status FROM t)
SELECT vendor_number, count(*) AS po_count, sum(bq)::BIGINT AS billed_units,
       sum(rq)::BIGINT AS received_units, sum(bd)::DECIMAL(38,2) AS billed_dollars,
       sum(rd)::DECIMAL(38,2) AS received_dollars,
       CASE WHEN sum(bq) <> 0 THEN sum(rq)::DOUBLE / sum(bq) END AS fill_rate_units,
       count(*) FILTER (WHERE status = 'matched') AS pos_matched,
       count(*) FILTER (WHERE status = 'short') AS pos_short,
       count(*) FILTER (WHERE status = 'over') AS pos_over,
       count(*) FILTER (WHERE status = 'no_receipts') AS pos_no_receipts
FROM s GROUP BY 1
"""
