"""Inventory, purchasing and sales analytics against DuckDB SQL."""

from __future__ import annotations

import pytest

from cellarlake import jobs
from cellarlake.plans import analytics as a

from .compare import assert_same_rows
from .conftest import duck, feeds_dir

CASES = {
    "stock_reconciliation": (jobs.stock_reconciliation_job, a.STOCK_RECONCILIATION_SQL),
    "sell_through_rate": (jobs.sell_through_rate_job, a.SELL_THROUGH_RATE_SQL),
    "store_inventory_value": (jobs.store_inventory_value_job, a.STORE_INVENTORY_VALUE_SQL),
    "product_days_of_supply": (jobs.product_days_of_supply_job, a.PRODUCT_DAYS_OF_SUPPLY_SQL),
    "stockout_products": (jobs.stockout_products_job, a.STOCKOUT_PRODUCTS_SQL),
    "dead_stock": (jobs.dead_stock_job, a.DEAD_STOCK_SQL),
    "purchase_price_variance": (jobs.purchase_price_variance_job, a.PURCHASE_PRICE_VARIANCE_SQL),
    "gross_margin_by_product": (jobs.gross_margin_by_product_job, a.GROSS_MARGIN_BY_PRODUCT_SQL),
    "abc_classification": (jobs.abc_classification_job, a.ABC_CLASSIFICATION_SQL),
    "store_monthly_sales": (jobs.store_monthly_sales_job, a.STORE_MONTHLY_SALES_SQL),
    "excise_tax_by_month": (jobs.excise_tax_by_month_job, a.EXCISE_TAX_BY_MONTH_SQL),
    "classification_sales_mix": (jobs.classification_sales_mix_job,
                                 a.CLASSIFICATION_SALES_MIX_SQL),
    "city_sales": (jobs.city_sales_job, a.CITY_SALES_SQL),
    "invoice_receipt_match": (jobs.invoice_receipt_match_job, a.INVOICE_RECEIPT_MATCH_SQL),
    "vendor_payment_terms": (jobs.vendor_payment_terms_job, a.VENDOR_PAYMENT_TERMS_SQL),
    "vendor_purchase_summary": (jobs.vendor_purchase_summary_job, a.VENDOR_PURCHASE_SUMMARY_SQL),
    "vendor_lead_time": (jobs.vendor_lead_time_job, a.VENDOR_LEAD_TIME_SQL),
    "vendor_fill_rate": (jobs.vendor_fill_rate_job, a.VENDOR_FILL_RATE_SQL),
}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_analytic_matches_sql(spark, data_set, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, feeds_dir(data_set)).collect(), duck(data_set).sql(sql).fetchall())
