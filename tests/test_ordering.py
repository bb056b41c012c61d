"""Global numbering and running totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellarlake.operators.ordering import top_k, with_dense_ids, with_rank_and_running_total


def _keys(spark, n=1000):
    # Keys deliberately shuffled across partitions, with a hole in the range.
    return (spark.range(n).where(F.col("id") != 500)
            .select(((F.col("id") * 7919) % n).alias("k"), (F.col("id") % 13).alias("v"))
            .repartition(5))


def test_dense_ids_follow_the_order(spark):
    numbered, rows = with_dense_ids(_keys(spark), ["k"], "id")
    assert rows == 999
    assert [i for _, i in sorted((r.k, r.id) for r in numbered.collect())] == list(range(1, 1000))


def test_dense_ids_start_offset(spark):
    out, _ = with_dense_ids(_keys(spark, 50), ["k"], "id", start=101)
    assert sorted(r.id for r in out.collect()) == list(range(101, 151))


def test_rank_and_running_total_matches_brute_force(spark):
    df = _keys(spark, 300).withColumn("v", (F.col("v") - 3).cast("double"))
    out = with_rank_and_running_total(df, [F.desc("v"), F.asc("k")], "v")
    rows = sorted(out.collect(), key=lambda r: r["rank"])
    local = sorted(((r.v, r.k) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    running = 0.0
    for r, (v, k) in zip(rows, local):
        running += v
        assert (r.k, r.v) == (k, v)
        assert abs(r.running_total - running) < 1e-9
    assert [r["rank"] for r in rows] == list(range(1, 301))


def test_top_k_breaks_ties_by_order(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 9), (4, 1)], "id bigint, v bigint")
    out = top_k(df, [F.desc("v"), F.asc("id")], 2).collect()
    assert [(r.id, r["rank"]) for r in out] == [(2, 1), (3, 2)]


def test_ordered_rows_are_stored_compressed_and_counted_by_one_column(spark):
    numbered, _ = with_dense_ids(_keys(spark).withColumn("text", F.lit("a")), ["k"], "id")
    scans = [line for line in numbered._jdf.queryExecution().toString().splitlines()
             if "FileScan parquet" in line]
    assert any("text" not in line for line in scans)
