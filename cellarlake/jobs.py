"""Runnable jobs: one function per question, taking a session and the folder
that holds the six raw feeds (``<name>.parquet``).

Each job reads the feeds, builds as much of the warehouse as it needs and
returns its answer as a DataFrame. Jobs that write (staging, warehouse,
loads, exports, streams) write under a fresh folder inside the session's
shared checkpoint folder and return what they wrote or counted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.text import blank_to_null
from .plans import (analytics, answers, assortment, demand, kpis, load_rules, loading, prices,
                    quality, sketches, stock, stock_history, stock_targets, vendors)
from .plans.synthetic import synthetic_sales
from .plans.warehouse import (FEED_ROW, Warehouse, canonical_vendor_names, clean_price_list,
                              invoice_vendor_names, write_warehouse, written_totals)
from .session import new_run_dir
from .sources.feeds import Feeds, read_feed
from .sources.tables import TableStore
from .streaming import corrections
from .streaming import receipts as receipt_stream
from .streaming import sales as sales_stream
from .streaming import stock as stock_stream


def _warehouse(spark: SparkSession, feeds_dir: str) -> Warehouse:
    return Warehouse.from_feeds_dir(spark, feeds_dir)


def _by_keys(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """The warehouse for questions whose answers show no ids."""
    return Warehouse.from_feeds_dir(spark, feeds_dir, numbered=False)


def _stored(spark: SparkSession, feeds_dir: str, table: str) -> DataFrame:
    """Write one warehouse table and the rows it rejects; return the table."""
    built, run = _warehouse(spark, feeds_dir).built(table), new_run_dir(spark, table)
    built.table.write.parquet(f"{run}/{table}")
    if built.rejected is not None:
        built.rejected.write.parquet(f"{run}/{table}_rejected")
    return spark.read.parquet(f"{run}/{table}")


# --- warehouse build ------------------------------------------------------------

def canonical_vendor_names_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every vendor number and spelling mapped to its canonical name."""
    feeds = Feeds.read(spark, feeds_dir)
    return canonical_vendor_names(*[feeds.staged(f, blank_to_null)
                                    for f in ("invoice_headers", "price_list")])


def clean_price_list_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each price-list product classed kept, null_size or bad_volume."""
    return clean_price_list(Feeds.read(spark, feeds_dir).raw("price_list"))


def build_dim_vendor_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The vendor dimension."""
    return _stored(spark, feeds_dir, "dim_vendor")


def build_dim_purchase_order_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The purchase-order dimension."""
    return _stored(spark, feeds_dir, "dim_purchase_order")


def build_dim_product_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The product dimension."""
    return _stored(spark, feeds_dir, "dim_product")


def build_fact_sales_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The sales fact."""
    return _stored(spark, feeds_dir, "fact_sales")


def build_fact_purchases_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The purchases fact."""
    return _stored(spark, feeds_dir, "fact_purchases")


def build_fact_inventory_begin_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The opening-stock fact."""
    return _stored(spark, feeds_dir, "fact_inventory_begin")


def build_fact_inventory_end_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The closing-stock fact, cities repaired from opening stock."""
    return _stored(spark, feeds_dir, "fact_inventory_end")


def warehouse_build_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write all seven tables and their rejected rows; return the counts."""
    return write_warehouse(_warehouse(spark, feeds_dir), new_run_dir(spark, "warehouse"))


def csv_warehouse_job(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Write all seven tables from feeds delivered as CSV folders; return each
    table's counts with its total units and dollars."""
    location = new_run_dir(spark, "csv-warehouse")
    counts = write_warehouse(Warehouse(Feeds.read_csv(spark, csv_dir)), location)
    return counts.join(written_totals(spark, location), "table_name")


def vendor_corrections_job(spark: SparkSession, feeds_dir: str,
                           corrections: DataFrame) -> DataFrame:
    """Write the vendor and purchase-order dimensions with corrected vendor names
    (vendor_number, vendor_name); return each vendor's name before and after."""
    w, run = Warehouse(Feeds.read(spark, feeds_dir), corrections), new_run_dir(spark, "names")
    for name in ("dim_vendor", "dim_purchase_order"):
        w.built(name).table.write.parquet(f"{run}/{name}")
    automatic = invoice_vendor_names(w.staged_invoices).withColumnRenamed(
        "canonical_name", "automatic_name")
    return (spark.read.parquet(f"{run}/dim_vendor").join(automatic, "vendor_number", "left")
            .select("vendor_number", "automatic_name", "vendor_name",
                    (~F.col("automatic_name").eqNullSafe(F.col("vendor_name"))).alias("corrected")))


# --- business questions ---------------------------------------------------------

def monthly_sales_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.monthly_sales(_by_keys(spark, feeds_dir))


def monthly_purchases_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.monthly_purchases(_by_keys(spark, feeds_dir))


def monthly_sales_vs_purchases_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.monthly_sales_vs_purchases(_by_keys(spark, feeds_dir))


def monthly_chart_series_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.monthly_chart_series(_by_keys(spark, feeds_dir))


def top_products_by_sales_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    w = _by_keys(spark, feeds_dir)
    return w.with_ids(kpis.top_products_by_sales(w), "dim_product").orderBy("rank")


def top_products_by_purchases_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    w = _by_keys(spark, feeds_dir)
    return w.with_ids(kpis.top_products_by_purchases(w), "dim_product").orderBy("rank")


def top_products_by_quantity_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    w = _by_keys(spark, feeds_dir)
    return w.with_ids(kpis.top_products_by_quantity(w), "dim_product").orderBy("rank")


def cost_of_goods_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.cost_of_goods(_by_keys(spark, feeds_dir))


def average_inventory_value_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.average_inventory_value(_by_keys(spark, feeds_dir))


def inventory_turnover_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.inventory_turnover(_by_keys(spark, feeds_dir))


def days_of_inventory_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.days_of_inventory(_by_keys(spark, feeds_dir))


def obsolescence_rate_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.obsolescence_rate(_by_keys(spark, feeds_dir))


def lead_time_top_sellers_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    w = _by_keys(spark, feeds_dir)
    return w.with_ids(kpis.lead_time_top_sellers(w), "dim_product").orderBy("product_id")


def ending_inventory_value_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.ending_inventory_value(_by_keys(spark, feeds_dir))


def average_stock_line_value_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.average_stock_line_value(_by_keys(spark, feeds_dir))


def product_turnover_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.product_turnover(_by_keys(spark, feeds_dir))


def inventory_value_change_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.inventory_value_change(_by_keys(spark, feeds_dir))


def ending_inventory_units_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.ending_inventory_units(_by_keys(spark, feeds_dir))


def vendor_credit_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    w = _by_keys(spark, feeds_dir)
    return w.with_ids(kpis.vendor_credit(w), "dim_vendor").orderBy("vendor_id")


def inventory_kpi_summary_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return kpis.inventory_kpi_summary(_by_keys(spark, feeds_dir))


# --- profiling and data quality ---------------------------------------------------

def table_profile_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.table_profile(Feeds.read(spark, feeds_dir))


def null_counts_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.null_counts(Feeds.read(spark, feeds_dir))


def count_distinct_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.count_distinct(Feeds.read(spark, feeds_dir))


def candidate_keys_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.candidate_keys(Feeds.read(spark, feeds_dir))


def value_counts_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.brand_frequency(Feeds.read(spark, feeds_dir))


def combination_counts_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.vendor_spellings(Feeds.read(spark, feeds_dir))


def distinct_values_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.size_labels(Feeds.read(spark, feeds_dir))


def dependency_violations_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.vendor_name_conflicts(Feeds.read(spark, feeds_dir))


def all_match_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.row_rules(Feeds.read(spark, feeds_dir))


def duplicate_keys_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.declared_key_duplicates(Feeds.read(spark, feeds_dir))


def key_usage_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.rejected_product_usage(_warehouse(spark, feeds_dir))


def non_numeric_volumes_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.non_numeric_volumes(Feeds.read(spark, feeds_dir))


def orphan_rows_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.receipts_without_invoice(Feeds.read(spark, feeds_dir))


def nullify_orphan_keys_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.receipts_with_known_keys(Feeds.read(spark, feeds_dir))


def dedup_keep_first_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.first_sale_per_inventory_id(Feeds.read(spark, feeds_dir).store_sales)


def fill_purchase_sizes_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.filled_purchase_sizes(Feeds.read(spark, feeds_dir))


def audit_integrity_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.audit_feeds(Feeds.read(spark, feeds_dir))


def raw_feed_ingest_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write typed, cleaned staging tables of the six feeds; return counts."""
    return quality.stage_feeds(Feeds.read(spark, feeds_dir), new_run_dir(spark, "staging"))


# --- analytics ------------------------------------------------------------------------

def stock_reconciliation_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.stock_reconciliation(_warehouse(spark, feeds_dir))


def sell_through_rate_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.sell_through_rate(_warehouse(spark, feeds_dir))


def store_inventory_value_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.store_inventory_value(_warehouse(spark, feeds_dir))


def product_days_of_supply_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.product_days_of_supply(_warehouse(spark, feeds_dir))


def stockout_products_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.stockout_products(_warehouse(spark, feeds_dir))


def dead_stock_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.dead_stock(_warehouse(spark, feeds_dir))


def purchase_price_variance_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.purchase_price_variance(_warehouse(spark, feeds_dir))


def gross_margin_by_product_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.gross_margin_by_product(_warehouse(spark, feeds_dir))


def abc_classification_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.abc_classification(_warehouse(spark, feeds_dir))


def store_monthly_sales_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.store_monthly_sales(_warehouse(spark, feeds_dir))


def excise_tax_by_month_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.excise_tax_by_month(_warehouse(spark, feeds_dir))


def classification_sales_mix_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.classification_sales_mix(_warehouse(spark, feeds_dir))


def city_sales_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    w = _warehouse(spark, feeds_dir)
    return analytics.city_sales(w, w.feeds)


def invoice_receipt_match_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.invoice_receipt_match(Feeds.read(spark, feeds_dir))


def vendor_fill_rate_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Billed against received units and dollars per vendor, with fill rate."""
    return analytics.vendor_fill_rate(Feeds.read(spark, feeds_dir))


def vendor_payment_terms_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.vendor_payment_terms(_warehouse(spark, feeds_dir))


def vendor_purchase_summary_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.vendor_purchase_summary(_warehouse(spark, feeds_dir))


def vendor_lead_time_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.vendor_lead_time(_warehouse(spark, feeds_dir))


def fifo_stock_value_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stock.fifo_stock_value(_warehouse(spark, feeds_dir))


def store_transfer_plan_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stock.store_transfer_plan(_warehouse(spark, feeds_dir))


def price_change_impact_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return prices.price_change_impact(_warehouse(spark, feeds_dir),
                                      read_feed(spark, feeds_dir, "price_changes"))


def stockout_periods_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stock_history.stockout_periods(_warehouse(spark, feeds_dir),
                                          read_feed(spark, feeds_dir, "stock_counts"))


def monthly_stock_turnover_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stock_history.monthly_stock_turnover(_by_keys(spark, feeds_dir),
                                                read_feed(spark, feeds_dir, "stock_counts"))


def weekly_store_seasonality_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stock_targets.weekly_store_seasonality(_by_keys(spark, feeds_dir))


def stock_level_simulation_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stock_targets.stock_level_simulation(_warehouse(spark, feeds_dir))


def assortment_gaps_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return assortment.assortment_gaps(_warehouse(spark, feeds_dir))


# --- validation, loading and exports ------------------------------------------------

def validate_tables_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Row counts of each warehouse table after each validation step."""
    w = _warehouse(spark, feeds_dir)
    return loading.validate_tables(w.tables()).counts


def validate_by_load_rules_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """What each loader's rules drop from every table. The tables are built and
    written once, with each row's place in its feed."""
    run = new_run_dir(spark, "load-rules")
    built = Warehouse(Feeds.read(spark, feeds_dir).with_places(FEED_ROW)).tables()
    for name, table in built.items():
        table.write.parquet(f"{run}/{name}")
    tables = {n: spark.read.schema(t.schema).parquet(f"{run}/{n}") for n, t in built.items()}
    return load_rules.rule_report(load_rules.apply_rules(tables, load_rules.RULE_SETS))


def load_warehouse_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Validate and store the warehouse (overwrite); return what is stored."""
    store = TableStore(spark, new_run_dir(spark, "stored"))
    w = _warehouse(spark, feeds_dir)
    return loading.load_warehouse(w.tables(), store)


def stored_warehouse_answers_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the warehouse once, answer all business questions from what is
    stored, and return every answer's numbers."""
    run = new_run_dir(spark, "answers")
    store = TableStore(spark, f"{run}/warehouse")
    loading.load_warehouse(_warehouse(spark, feeds_dir).tables(), store, by_month=True)
    return answers.all_measures(
        answers.write_answers(loading.LoadedWarehouse(store), f"{run}/answers"))


def audit_loaded_warehouse_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the warehouse, then audit the stored keys and references."""
    store = TableStore(spark, new_run_dir(spark, "stored"))
    w = _warehouse(spark, feeds_dir)
    loading.load_warehouse(w.tables(), store).collect()
    return loading.audit_stored(store)


def business_views_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Register the business SQL views; return each view's row count."""
    return loading.register_business_views(spark, _warehouse(spark, feeds_dir))


def warehouse_csv_export_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Export the seven tables as CSV folders; return rows written."""
    return loading.export_csv(_warehouse(spark, feeds_dir).tables(),
                              new_run_dir(spark, "csv-export"))


def warehouse_jdbc_load_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Append the dimensions to an in-process database and read the PO
    dimension back in partitions."""
    w = _warehouse(spark, feeds_dir)
    url = f"jdbc:derby:memory:cellarlake_{uuid.uuid4().hex[:12]};create=true"
    dims = {n: w.built(n).table for n in ("dim_vendor", "dim_product", "dim_purchase_order")}
    orders, _ = loading.jdbc_round_trip(dims, url)
    return orders


def synthetic_sales_job(spark: SparkSession, feeds_dir: str, seed: int = 42) -> DataFrame:
    """As many seeded stand-in sales as the sales feed has rows."""
    w = _warehouse(spark, feeds_dir)
    n = w.feeds.store_sales.count()
    return synthetic_sales(spark, n, w.rows("dim_product"), w.rows("dim_purchase_order"),
                           w.fact_purchases, seed)


# --- streams ------------------------------------------------------------------------------

def _written_products(spark: SparkSession, w: Warehouse, run: str) -> tuple[DataFrame, int]:
    """The product keys written once for a stream to join against."""
    path = f"{run}/dim_product_keys"
    w.dim_product.select("brand", "product_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), w.rows("dim_product")


def streaming_sales_ingest_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stream the sales feed into the sales fact (quarantining bad lines)
    until caught up; return the fact rows written."""
    run = new_run_dir(spark, "sales-stream")
    products, rows = _written_products(spark, _warehouse(spark, feeds_dir), run)
    query = sales_stream.ingest_sales(spark, feeds_dir, "store_sales.parquet", products, rows,
                                      f"{run}/fact_sales", f"{run}/quarantine",
                                      f"{run}/checkpoint")
    query.awaitTermination()
    return sales_stream.read_ingested(spark, f"{run}/fact_sales")


def streaming_daily_store_sales_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Running daily sales per store from the sales stream, once caught up."""
    run = new_run_dir(spark, "daily-stream")
    products, rows = _written_products(spark, _warehouse(spark, feeds_dir), run)
    query = sales_stream.daily_store_sales(spark, feeds_dir, "store_sales.parquet", products,
                                           rows, f"{run}/daily", f"{run}/checkpoint")
    query.awaitTermination()
    return sales_stream.read_daily_store_sales(spark, f"{run}/daily")


def streaming_po_receipt_status_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per-PO receipt status from the receipt-line stream, once caught up."""
    run = new_run_dir(spark, "po-stream")
    query = receipt_stream.po_receipt_status(spark, feeds_dir, "receipt_lines.parquet",
                                             f"{run}/status", f"{run}/checkpoint")
    query.awaitTermination()
    return receipt_stream.read_po_receipt_status(spark, f"{run}/status")


def streaming_stock_levels_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current stock per store and product from the sales and receipt streams,
    once caught up."""
    w, run = _warehouse(spark, feeds_dir), new_run_dir(spark, "stock-stream")
    static = {"products": w.dim_product.select("brand", "product_id"),
              "orders": w.dim_purchase_order.select("po_number"),
              "opening": w.fact_inventory_begin.select("store", "product_id", "on_hand")}
    for name, df in static.items():
        df.write.parquet(f"{run}/{name}")
    query = stock_stream.stock_levels(
        spark, feeds_dir, "store_sales.parquet", "receipt_lines.parquet",
        *[spark.read.parquet(f"{run}/{name}") for name in static], f"{run}/levels",
        f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/levels")


def streaming_receipt_corrections_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The purchases that the stream of receipt messages leaves, once caught up."""
    w, run = _warehouse(spark, feeds_dir), new_run_dir(spark, "receipt-stream")
    static = {"products": w.dim_product.select("brand", "product_id"),
              "orders": w.dim_purchase_order.select("po_number", "po_id")}
    for name, df in static.items():
        df.write.parquet(f"{run}/{name}")
    query = corrections.receipt_corrections(
        spark, feeds_dir, "receipt_log.parquet",
        *[spark.read.parquet(f"{run}/{name}") for name in static], f"{run}/lines",
        f"{run}/checkpoint")
    query.awaitTermination()
    return corrections.read_corrected_receipts(spark, f"{run}/lines")


# --- vendor groups, sketches and demand ------------------------------------------------

def vendor_alias_groups_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return vendors.vendor_alias_groups(Feeds.read(spark, feeds_dir))


def approx_distinct_products_by_store_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return sketches.approx_distinct_products_by_store(Feeds.read(spark, feeds_dir))


def approx_sales_line_quantiles_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return sketches.approx_sales_line_quantiles(Feeds.read(spark, feeds_dir))


def approx_top_brands_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return sketches.approx_top_brands(Feeds.read(spark, feeds_dir))


def product_demand_trend_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return demand.product_demand_trend(_warehouse(spark, feeds_dir))


def monthly_demand_forecast_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return demand.monthly_demand_forecast(_warehouse(spark, feeds_dir))


def store_reorder_plan_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store-products to reorder, with the point and quantity."""
    return demand.store_reorder_plan(_warehouse(spark, feeds_dir))
