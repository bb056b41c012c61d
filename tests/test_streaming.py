"""Streams: final state equals the batch answer, also across restarts."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from cellarlake import jobs
from cellarlake.plans.warehouse import Warehouse
from cellarlake.streaming import corrections
from cellarlake.streaming import receipts as rs
from cellarlake.streaming import sales as ss
from cellarlake.streaming.stock import stock_levels

from .compare import assert_same_rows
from .conftest import duck, feeds_dir


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("streaming_sales_ingest", ss.STREAMING_SALES_INGEST_SQL),
    ("streaming_daily_store_sales", ss.STREAMING_DAILY_STORE_SALES_SQL),
    ("streaming_po_receipt_status", rs.STREAMING_PO_RECEIPT_STATUS_SQL),
])
def test_stream_final_state_matches_sql(spark, data_set, name, sql):
    got = getattr(jobs, f"{name}_job")(spark, feeds_dir(data_set)).collect()
    assert_same_rows(got, duck(data_set).sql(sql).fetchall())


def _split_feed(spark, data_set: str, feed: str, parts: int) -> list[str]:
    """The feed cut into ``parts`` files of consecutive rows, in file order,
    as a feed's files would arrive."""
    staging = tempfile.mkdtemp(prefix="cellarlake-split-")
    table = pq.read_table(f"{feeds_dir(data_set)}/{feed}.parquet")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{staging}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _arrive(files: list[str], landing: str, start: int, stop: int) -> None:
    for i, path in enumerate(files[start:stop], start):
        os.link(path, f"{landing}/{i:03d}-{os.path.basename(path)}")


def _forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit record, as if the job stopped before it."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"),
                     key=lambda p: int(p.rsplit("/", 1)[1]))
    last = commits[-1]
    os.remove(last)
    crc = f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_sales_ingest_restarts_without_loss_or_duplicates(spark):
    files = _split_feed(spark, "sf0.001", "store_sales", 4)
    run = tempfile.mkdtemp(prefix="cellarlake-ingest-")
    landing = f"{run}/landing"
    os.makedirs(landing)
    w = Warehouse.from_feeds_dir(spark, feeds_dir("sf0.001"))
    products = w.dim_product.select("brand", "product_id")

    def start():
        return ss.ingest_sales(spark, landing, "*.parquet", products, w.rows("dim_product"),
                               f"{run}/fact", f"{run}/quarantine", f"{run}/ckpt",
                               max_files_per_trigger=1)
    _arrive(files, landing, 0, 2)
    start().awaitTermination()
    _arrive(files, landing, 2, 4)
    start().awaitTermination()
    _forget_last_commit(f"{run}/ckpt")
    start().awaitTermination()
    got = ss.read_ingested(spark, f"{run}/fact").collect()
    assert_same_rows(got, duck("sf0.001").sql(ss.STREAMING_SALES_INGEST_SQL).fetchall())
    quarantined = spark.read.parquet(f"{run}/quarantine")
    assert len(got) + quarantined.count() == sum(
        spark.read.parquet(f).count() for f in files)


def test_daily_totals_and_po_status_survive_restart(spark):
    run = tempfile.mkdtemp(prefix="cellarlake-daily-")
    w = Warehouse.from_feeds_dir(spark, feeds_dir("sf0.001"))
    products = w.dim_product.select("brand", "product_id")
    for feed, make, read, sql in [
        ("store_sales",
         lambda src, log, ck: ss.daily_store_sales(spark, src, "*.parquet", products,
                                                   w.rows("dim_product"), log, ck,
                                                   max_files_per_trigger=1),
         ss.read_daily_store_sales, ss.STREAMING_DAILY_STORE_SALES_SQL),
        ("receipt_lines",
         lambda src, log, ck: rs.po_receipt_status(spark, src, "*.parquet", log, ck,
                                                   max_files_per_trigger=1),
         rs.read_po_receipt_status, rs.STREAMING_PO_RECEIPT_STATUS_SQL),
    ]:
        files = _split_feed(spark, "sf0.001", feed, 3)
        landing, log, ck = f"{run}/{feed}/in", f"{run}/{feed}/log", f"{run}/{feed}/ck"
        os.makedirs(landing)
        _arrive(files, landing, 0, 1)
        make(landing, log, ck).awaitTermination()
        _arrive(files, landing, 1, 3)
        make(landing, log, ck).awaitTermination()
        _forget_last_commit(ck)
        make(landing, log, ck).awaitTermination()
        assert_same_rows(read(spark, log).collect(), duck("sf0.001").sql(sql).fetchall())


def plain_levels(w):
    """Opening stock with every sale and receipt since, one after the other."""
    levels = {}

    def shelf(row):
        return levels.setdefault((row.store, row.product_id), [0, None, None])
    for row in w.fact_inventory_begin.collect():
        shelf(row)[0] += row.on_hand
    for rows, date, units, sign, place in (
            (w.fact_sales, "sales_date", "sales_quantity", -1, 1),
            (w.fact_purchases, "receiving_date", "quantity", 1, 2)):
        for row in rows.collect():
            day = row[date]
            if day and day.year >= 2016:
                its = shelf(row)
                its[0] += sign * (row[units] or 0)
                its[place] = max(day, its[place] or day)
    return sorted((*key, *values) for key, values in levels.items())


def test_stock_levels_whatever_arrives_first_and_after_a_restart(spark):
    w = Warehouse.from_feeds_dir(spark, feeds_dir("sf0.001"))
    run = tempfile.mkdtemp(prefix="cellarlake-levels-")
    sales, receipts = (_split_feed(spark, "sf0.001", feed, 3)
                       for feed in ("store_sales", "receipt_lines"))
    for folder in ("sales", "receipts"):
        os.makedirs(f"{run}/in/{folder}")

    def catch_up():
        stock_levels(spark, f"{run}/in", "sales/*.parquet", "receipts/*.parquet",
                     w.dim_product, w.dim_purchase_order, w.fact_inventory_begin,
                     f"{run}/levels", f"{run}/ckpt", max_files_per_trigger=1).awaitTermination()
    _arrive(sales[::-1], f"{run}/in/sales", 0, 2)
    _arrive(receipts, f"{run}/in/receipts", 2, 3)
    catch_up()
    _arrive(sales[::-1], f"{run}/in/sales", 2, 3)
    _arrive(receipts, f"{run}/in/receipts", 0, 2)
    catch_up()
    _forget_last_commit(f"{run}/ckpt")
    catch_up()
    rows = spark.read.parquet(f"{run}/levels").collect()
    assert len({r[:2] for r in rows}) == len(rows)  # one stored row per store and product
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == plain_levels(w)


def test_stock_levels_of_whole_feeds(spark):
    got = jobs.streaming_stock_levels_job(spark, feeds_dir("odd")).collect()
    want = plain_levels(Warehouse.from_feeds_dir(spark, feeds_dir("odd")))
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == want


def test_stream_reads_a_feed_of_several_part_files(spark, tmp_path):
    feed = spark.read.parquet(f"{feeds_dir('sf0.001')}/receipt_lines.parquet")
    feed.repartition(3).write.parquet(f"{tmp_path}/receipt_lines.parquet")
    parts = jobs.streaming_po_receipt_status_job(spark, str(tmp_path)).collect()
    whole = jobs.streaming_po_receipt_status_job(spark, feeds_dir("sf0.001")).collect()
    assert sorted(map(tuple, parts)) == sorted(map(tuple, whole)) and parts


def plain_corrections(spark, w, data_set):
    """(loaded lines, rejected lines with their reason), by a loop over the messages."""
    product = {r.brand: r.product_id for r in w.dim_product.collect()}
    order = {r.po_number: r.po_id for r in w.dim_purchase_order.collect()}
    latest = {}
    for r in spark.read.parquet(f"{feeds_dir(data_set)}/receipt_log.parquet").collect():
        old = latest.get(r.LineId)
        if old is None or (r.Revision, r.MessageId) > (old.Revision, old.MessageId):
            latest[r.LineId] = r
    loaded, rejected = {}, {}
    for line, r in latest.items():
        if r.Action == "void":
            continue
        if r.Brand not in product or r.PONumber not in order:
            rejected[line] = "unknown_po" if r.Brand in product else "unknown_product"
        else:
            loaded[line] = (r.Revision, r.InventoryId.strip(), r.Store, r.ReceivingDate, r.Quantity,
                            r.Dollars, order[r.PONumber], product[r.Brand])
    return loaded, rejected


def as_plain(lines):
    rows = lines.collect()
    found = {r.line_id: (r.revision, r.inventory_id, r.store, r.receiving_date and
                         r.receiving_date.isoformat(), *r[5:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_corrections_whatever_arrives_first_and_after_a_restart(spark):
    w = Warehouse.from_feeds_dir(spark, feeds_dir("odd"))
    run = tempfile.mkdtemp(prefix="cellarlake-corrections-")
    parts = _split_feed(spark, "odd", "receipt_log", 4)[::-1]
    os.makedirs(f"{run}/in")

    def catch_up():
        corrections.receipt_corrections(
            spark, f"{run}/in", "*.parquet", w.dim_product, w.dim_purchase_order, f"{run}/lines",
            f"{run}/ckpt", lines_per_part=500, max_files_per_trigger=1).awaitTermination()
    _arrive(parts, f"{run}/in", 0, 3)
    catch_up()
    _forget_last_commit(f"{run}/ckpt")
    _arrive(parts, f"{run}/in", 3, 4)
    catch_up()
    shutil.copy(parts[0], f"{run}/in/sent-again.parquet")
    catch_up()
    loaded, rejected = plain_corrections(spark, w, "odd")
    assert as_plain(corrections.read_corrected_receipts(spark, f"{run}/lines")) == loaded
    got = corrections.read_rejected_receipts(spark, f"{run}/lines").collect()
    assert sorted((r.line_id, r.reason) for r in got) == sorted(rejected.items())
    assert loaded and rejected


def test_corrections_of_a_whole_log(spark):
    got = jobs.streaming_receipt_corrections_job(spark, feeds_dir("sf0.001"))
    w = Warehouse.from_feeds_dir(spark, feeds_dir("sf0.001"))
    assert as_plain(got) == plain_corrections(spark, w, "sf0.001")[0]
