"""Declared shapes of the raw feeds and of the warehouse tables.

Feeds are bound by header name. Each feed column has a kind that decides its
staging type: ``int`` (bigint), ``money`` (decimal(18,5)), ``text`` (cleaned
string) or a date format (parsed to date).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from .functions.dates import ISO_DATE_FORMAT, SALES_DATE_FORMAT

INT, MONEY, TEXT = "int", "money", "text"

FEED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "price_list": [
        ("Brand", INT), ("Description", TEXT), ("Price", MONEY), ("Size", TEXT),
        ("Volume", TEXT), ("Classification", INT), ("PurchasePrice", MONEY),
        ("VendorNumber", INT), ("VendorName", TEXT),
    ],
    "invoice_headers": [
        ("PONumber", INT), ("VendorNumber", INT), ("VendorName", TEXT),
        ("InvoiceDate", ISO_DATE_FORMAT), ("PODate", ISO_DATE_FORMAT),
        ("PayDate", ISO_DATE_FORMAT), ("Quantity", INT), ("Dollars", MONEY),
        ("Freight", MONEY), ("Approval", TEXT),
    ],
    "receipt_lines": [
        ("InventoryId", TEXT), ("Store", INT), ("Brand", INT), ("Description", TEXT),
        ("Size", TEXT), ("VendorNumber", INT), ("VendorName", TEXT), ("PONumber", INT),
        ("PODate", ISO_DATE_FORMAT), ("ReceivingDate", ISO_DATE_FORMAT),
        ("InvoiceDate", ISO_DATE_FORMAT), ("PayDate", ISO_DATE_FORMAT),
        ("PurchasePrice", MONEY), ("Quantity", INT), ("Dollars", MONEY),
        ("Classification", INT),
    ],
    "store_sales": [
        ("InventoryId", TEXT), ("Store", INT), ("Brand", INT), ("Description", TEXT),
        ("Size", TEXT), ("SalesQuantity", INT), ("SalesDollars", MONEY),
        ("SalesPrice", MONEY), ("SalesDate", SALES_DATE_FORMAT), ("Volume", TEXT),
        ("Classification", INT), ("ExciseTax", MONEY), ("VendorNo", INT),
        ("VendorName", TEXT),
    ],
    "stock_begin": [
        ("InventoryId", TEXT), ("Store", INT), ("City", TEXT), ("Brand", INT),
        ("Description", TEXT), ("Size", TEXT), ("onHand", INT), ("Price", MONEY),
        ("startDate", ISO_DATE_FORMAT),
    ],
    "stock_end": [
        ("InventoryId", TEXT), ("Store", INT), ("City", TEXT), ("Brand", INT),
        ("Description", TEXT), ("Size", TEXT), ("onHand", INT), ("Price", MONEY),
        ("endDate", ISO_DATE_FORMAT),
    ],
}

FEEDS = tuple(FEED_COLUMNS)


def date_columns(feed: str) -> list[tuple[str, str]]:
    """(column, format) for every date column of a feed."""
    return [(c, k) for c, k in FEED_COLUMNS[feed] if k not in (INT, MONEY, TEXT)]


def _money() -> T.DecimalType:
    return T.DecimalType(18, 5)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, S, D = T.LongType(), T.StringType(), T.DateType()

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_vendor": _schema(("vendor_id", L), ("vendor_number", L), ("vendor_name", S)),
    "dim_product": _schema(
        ("product_id", L), ("brand", L), ("description", S), ("price", _money()),
        ("size", S), ("volume", _money()), ("classification", L),
        ("purchase_price", _money()), ("vendor_id", L)),
    "dim_purchase_order": _schema(
        ("po_id", L), ("po_number", L), ("po_date", D), ("invoice_date", D),
        ("pay_date", D), ("quantity", L), ("dollars", _money()), ("freight", _money()),
        ("vendor_number", L), ("vendor_name", S)),
    "fact_sales": _schema(
        ("inventory_id", S), ("store", L), ("sales_quantity", L),
        ("sales_dollars", _money()), ("sales_price", _money()), ("sales_date", D),
        ("excise_tax", _money()), ("product_id", L)),
    "fact_purchases": _schema(
        ("inventory_id", S), ("store", L), ("receiving_date", D), ("quantity", L),
        ("dollars", _money()), ("po_id", L), ("product_id", L)),
    "fact_inventory_begin": _schema(
        ("inventory_id", S), ("store", L), ("city", S), ("on_hand", L),
        ("start_date", D), ("product_id", L)),
    "fact_inventory_end": _schema(
        ("inventory_id", S), ("store", L), ("city", S), ("on_hand", L),
        ("end_date", D), ("product_id", L)),
}

DIMENSIONS = ("dim_vendor", "dim_product", "dim_purchase_order")
FACTS = ("fact_sales", "fact_purchases", "fact_inventory_begin", "fact_inventory_end")
# Parents before children: the order tables are built, validated and loaded in.
LOAD_ORDER = ("dim_vendor", "dim_product", "dim_purchase_order") + FACTS


@dataclass(frozen=True)
class TableSpec:
    """Keys of a warehouse table. Fact keys exist only once loaded."""

    name: str
    primary_key: str | None
    identity: str | None = None
    foreign_keys: dict[str, str] = field(default_factory=dict)  # column -> parent table


TABLE_SPECS: dict[str, TableSpec] = {
    "dim_vendor": TableSpec("dim_vendor", "vendor_id"),
    "dim_product": TableSpec("dim_product", "product_id",
                             foreign_keys={"vendor_id": "dim_vendor"}),
    "dim_purchase_order": TableSpec("dim_purchase_order", "po_id"),
    "fact_sales": TableSpec("fact_sales", None, "sale_id",
                            {"product_id": "dim_product"}),
    "fact_purchases": TableSpec("fact_purchases", None, "purchase_id",
                                {"po_id": "dim_purchase_order",
                                 "product_id": "dim_product"}),
    "fact_inventory_begin": TableSpec("fact_inventory_begin", None, "begin_id",
                                      {"product_id": "dim_product"}),
    "fact_inventory_end": TableSpec("fact_inventory_end", None, "end_id",
                                    {"product_id": "dim_product"}),
}

# Key of each parent table, by parent name.
PARENT_KEYS = {"dim_vendor": "vendor_id", "dim_product": "product_id",
               "dim_purchase_order": "po_id"}


def stored_schema(table: str) -> T.StructType:
    """Schema of a stored table: facts gain their identity column first."""
    spec, schema = TABLE_SPECS[table], WAREHOUSE_SCHEMAS[table]
    if spec.identity:
        return T.StructType([T.StructField(spec.identity, L, True)] + list(schema.fields))
    return schema
