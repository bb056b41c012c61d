"""Profiling and data-quality reports against DuckDB SQL and brute force."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellarlake import jobs
from cellarlake.functions.text import (NULL_TOKENS, blank_to_null, clean_text, is_some_text,
                                       strip_text)
from cellarlake.operators import profiling as prof
from cellarlake.plans import quality as q
from cellarlake.schemas import FEED_COLUMNS
from cellarlake.sources.feeds import stage_feed_with_bad_dates

from .compare import assert_same_rows
from .conftest import duck, feeds_dir

CASES = {
    "table_profile": (jobs.table_profile_job, q.TABLE_PROFILE_SQL),
    "null_counts": (jobs.null_counts_job, q.NULL_COUNTS_SQL),
    "count_distinct": (jobs.count_distinct_job, q.COUNT_DISTINCT_SQL),
    "candidate_keys": (jobs.candidate_keys_job, q.CANDIDATE_KEYS_SQL),
    "value_counts": (jobs.value_counts_job, q.VALUE_COUNTS_SQL),
    "combination_counts": (jobs.combination_counts_job, q.COMBINATION_COUNTS_SQL),
    "distinct_values": (jobs.distinct_values_job, q.DISTINCT_VALUES_SQL),
    "dependency_violations": (jobs.dependency_violations_job, q.DEPENDENCY_VIOLATIONS_SQL),
    "all_match": (jobs.all_match_job, q.ALL_MATCH_SQL),
    "duplicate_keys": (jobs.duplicate_keys_job, q.DUPLICATE_KEYS_SQL),
    "key_usage": (jobs.key_usage_job, q.KEY_USAGE_SQL),
    "non_numeric_volumes": (jobs.non_numeric_volumes_job, q.NON_NUMERIC_VOLUMES_SQL),
    "orphan_rows": (jobs.orphan_rows_job, q.ORPHAN_ROWS_SQL),
    "nullify_orphan_keys": (jobs.nullify_orphan_keys_job, q.NULLIFY_ORPHAN_KEYS_SQL),
    "fill_purchase_sizes": (jobs.fill_purchase_sizes_job, q.FILL_PURCHASE_SIZES_SQL),
    "audit_integrity": (jobs.audit_integrity_job, q.AUDIT_INTEGRITY_SQL),
    "raw_feed_ingest": (jobs.raw_feed_ingest_job, q.RAW_FEED_INGEST_SQL),
}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_report_matches_sql(spark, data_set, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, feeds_dir(data_set)).collect(), duck(data_set).sql(sql).fetchall())


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_first_sale_follows_file_order(spark, data_set):
    got = jobs.dedup_keep_first_job(spark, feeds_dir(data_set)).collect()
    table = pq.read_table(f"{feeds_dir(data_set)}/store_sales.parquet").to_pylist()
    first = {}
    for row in table:
        first.setdefault(row["InventoryId"], tuple(row.values()))
    assert sorted(tuple(r) for r in got) == sorted(first.values())


def test_keep_first_ignores_partitioning(spark):
    df = spark.createDataFrame([(k % 3, i, f"v{i}") for i, k in enumerate(range(60))],
                               "k bigint, pos bigint, v string")
    a = prof.keep_first(df.repartition(7), ["k"], [df["pos"]]).collect()
    assert sorted((r.k, r.pos) for r in a) == [(0, 0), (1, 1), (2, 2)]


def test_orphan_rows_keep_null_keys(spark):
    child = spark.createDataFrame([(1,), (None,), (3,)], "fk bigint")
    parent = spark.createDataFrame([(1,), (None,)], "pk bigint")
    got = sorted((r.fk is None, r.fk) for r in prof.orphan_rows(child, parent, "fk", "pk").collect())
    assert got == [(False, 3), (True, None)]


def test_first_rows_are_found_without_sorting_whole_rows(spark):
    sales = spark.read.parquet(f"{feeds_dir('sf0.001')}/store_sales.parquet")
    plan = q.first_sale_per_inventory_id(sales)._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan =="):]
    grouped = [line for line in physical.splitlines() if "Aggregate(" in line]
    assert grouped and not any("VendorName" in line for line in grouped)


def test_each_staged_date_is_parsed_once_and_bad_ones_are_counted(spark):
    # Made-up dates: padded, impossible, missing in several ways, and of another form.
    dates = [" 2016-02-29\t", "2015-02-29", "NA ", "\u00a0", "", None, "1/5/2016", "0000-01-01",
             "2016-01-05"]
    raw = spark.createDataFrame([(d,) for d in dates], "startDate string").select(
        *[F.col(c) if c == "startDate" else F.lit("1").alias(c) for c, _ in FEED_COLUMNS["stock_begin"]])
    staged = stage_feed_with_bad_dates(raw, "stock_begin", "bad")
    assert [(str(r.startDate), r.bad) for r in staged.collect()] == [
        ("2016-02-29", 0), ("None", 1), *[("None", 0)] * 4, ("None", 1), ("None", 1), ("2016-01-05", 0)]
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as date)") == 1


def test_cleaning_equals_python_strip(spark):
    # Made-up texts with white space and placeholders at their edges.
    texts = ["a", " a", "a\u3000", "a b", "\ta\nb\n", "", " ", "NA", " NA", "NA b", "None\u00a0", "é", " é ",
             "a\n", "\u200b", "nan", "N/A.", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", strip_text("t"), blank_to_null("t"), clean_text("t"), is_some_text("t")).collect()
    for text, stripped, blank, clean, some in rows:
        want = text if text is None else text.strip()
        known = None if want in NULL_TOKENS else want
        assert (stripped, blank, clean, some) == (want, want or None, known, known is not None)
