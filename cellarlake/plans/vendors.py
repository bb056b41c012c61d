"""Vendor numbers that are one business under several numbers.

Two vendor numbers belong together when they share a vendor name, directly
or through a chain of shared names, on any feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE, normalize_name
from ..operators.components import connected_components
from ..sources.feeds import Feeds

# Feeds and their (vendor number, vendor name) columns.
VENDOR_COLUMNS = [("invoice_headers", "VendorNumber", "VendorName"),
                  ("price_list", "VendorNumber", "VendorName"),
                  ("receipt_lines", "VendorNumber", "VendorName"),
                  ("store_sales", "VendorNo", "VendorName")]


def vendor_alias_groups(feeds: Feeds) -> DataFrame:
    """(vendor_number, group_id, group_size) for every vendor number seen.

    Names are compared normalized (stripped, inner white space collapsed,
    lower case). Each feed is first reduced to its distinct (number, name)
    pairs, and each number is linked to the smallest one of its names.
    """
    pairs = None
    for feed, number, name in VENDOR_COLUMNS:
        part = feeds.raw(feed).select(F.col(number).alias("node"),
                                      F.col(name).alias("raw_name")).distinct()
        pairs = part if pairs is None else pairs.unionByName(part)
    pairs = pairs.where(F.col("node").isNotNull())
    named = (pairs.where(F.col("raw_name").isNotNull())
             .select("node", normalize_name("raw_name").alias("name")).distinct())
    first = named.groupBy("name").agg(F.min("node").alias("first"))
    groups = connected_components(named.join(first, "name").select("node", "first"))
    components = pairs.select("node").distinct().join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("vendor_number"), F.col("component").alias("group_id"), "group_size")


def _normalized_sql(column: str) -> str:
    chars = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
    return (f"lower(regexp_replace(trim({column}, {chars}), "
            f"'[' || {chars} || ']+', ' ', 'g'))")


# DuckDB SQL: components found by a recursive walk over vendor numbers that
# share a normalized name, a brute-force check of the label propagation.
VENDOR_ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS (
  SELECT VendorNumber AS node, VendorName AS raw_name FROM invoice_headers
  UNION SELECT VendorNumber, VendorName FROM price_list
  UNION SELECT VendorNumber, VendorName FROM receipt_lines
  UNION SELECT VendorNo, VendorName FROM store_sales),
nodes AS (SELECT DISTINCT node FROM pairs WHERE node IS NOT NULL),
edges AS (SELECT DISTINCT node, {_normalized_sql('raw_name')} AS name FROM pairs
          WHERE node IS NOT NULL AND raw_name IS NOT NULL),
links AS (SELECT DISTINCT a.node AS a, b.node AS b FROM edges a JOIN edges b USING (name)
          UNION SELECT node, node FROM nodes),
reach(a, b) AS (SELECT a, b FROM links
                UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT a AS vendor_number, min(b) AS group_id, count(DISTINCT b) AS group_size
FROM reach GROUP BY a
"""
