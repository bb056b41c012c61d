"""Global numbering and running totals without funnelling rows into one task.

Rows are range-partitioned on the order, numbered within their partition and
shifted by the rows of the partitions before. Range bounds are sampled, so the
partitioned rows are written to the shared folder before numbering: a lost
executor then reads the same places again. They are written as Parquet, in one
pass and compressed, and counting them reads one column. The shifts are a table
with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir

_PART, _POS = "__part", "__pos"


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def _range_numbered(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """``df`` with the range of the order that each row is in and its position
    there from 0."""
    order = _order_columns(order_by)
    position = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), 33)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn(_PART, F.spark_partition_id()).withColumn(_POS, position))
    path = new_run_dir(df.sparkSession, "ordered")
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def _shifts(ranged: DataFrame, **totals: Column) -> DataFrame:
    """Sums over all earlier partitions, one row per partition."""
    sums = ranged.groupBy(_PART).agg(*[t.alias(n) for n, t in totals.items()])
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(sums.select(_PART, *[
        F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n) for n in totals]))


def with_dense_ids(df: DataFrame, order_by: Sequence[str | Column], id_col: str,
                   start: int = 1) -> tuple[DataFrame, int]:
    """Number rows ``start, start+1, ...`` in the given order, as ``id_col``.

    Returns the numbered frame and its row count. Rows equal in every order
    column get consecutive numbers in no set order, so give a total order
    where the numbers must be reproducible.
    """
    ranged = _range_numbered(df, order_by)
    numbered = ranged.join(_shifts(ranged, __rows=F.count(F.lit(1))), _PART)
    return numbered.select(
        (F.col("__rows") + F.col(_POS) + start).cast("bigint").alias(id_col),
        *df.columns), ranged.count()


def with_rank_and_running_total(df: DataFrame, order_by: Sequence[str | Column],
                                value: str, rank_col: str = "rank",
                                running_col: str = "running_total") -> DataFrame:
    """Add a 1-based rank in the given order and the running sum of ``value``
    up to and including each row, exact for decimals; nulls add nothing."""
    ranged = _range_numbered(df, order_by)
    shifts = _shifts(ranged, __rows=F.count(F.lit(1)), __sum=F.sum(value))
    so_far = F.sum(value).over(Window.partitionBy(_PART).orderBy(_POS))
    return ranged.withColumn("__so_far", F.coalesce(so_far, F.lit(0))).join(shifts, _PART).select(
        *df.columns, (F.col("__rows") + F.col(_POS) + 1).cast("bigint").alias(rank_col),
        (F.col("__sum") + F.col("__so_far")).alias(running_col))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int,
          rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, optionally with a 1..k rank.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    at most k rows per partition, so only k rows ever meet in one task.
    """
    best = df.orderBy(*order_by).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("bigint"))

