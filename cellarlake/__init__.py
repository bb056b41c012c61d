"""Spark-native inventory, purchasing and sales analytics for a drinks retailer.

The package turns six raw feeds (price list, vendor invoices, receipt lines,
point-of-sale lines and two stock snapshots) into a star-schema warehouse
(vendor, product and purchase-order dimensions; sales, purchase and stock
facts), loads and audits it, and answers the business questions asked of it.
Every function takes and returns DataFrames; no table rows are collected.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
