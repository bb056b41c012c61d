"""Stored tables: typed Parquet folders under one location.

Facts are partitioned by ``load_batch``. A full load replaces every
partition; an appended batch replaces only its own partition (dynamic
partition overwrite), so running the same batch again after a stop leaves
exactly one copy of it. A table may also be partitioned by the month of its
date, so that questions about a period read only its months. Dimensions that are merged keep each merge result
as a new ``snapshot`` partition and are read at their latest snapshot, so a
merge never overwrites the data it reads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH, MONTH, SNAPSHOT = "load_batch", "load_month", "snapshot"


def month_number(date: Column) -> Column:
    """Year and month as one number, such as 201612."""
    return (F.year(date) * 100 + F.month(date)).cast("int")


def _with_month(df: DataFrame) -> DataFrame:
    """``df`` with the month of its date column, which is the only one."""
    date = next(f.name for f in df.schema if isinstance(f.dataType, T.DateType))
    return df.withColumn(MONTH, month_number(F.col(date)))


class TableStore:
    """Typed tables kept as Parquet folders named after the table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def create_missing(self, schemas: dict[str, T.StructType],
                       partitioned: tuple[str, ...] = ()) -> list[str]:
        """Create empty typed tables for the names not stored yet, in the
        given order; returns the names created."""
        created = []
        for name, schema in schemas.items():
            if self.exists(name):
                continue
            self._write_empty(name, schema, "none" if name in partitioned else None)
            created.append(name)
        return created

    def _write_empty(self, name: str, schema: T.StructType, batch: str | None) -> None:
        """A file without rows that keeps the table's columns readable."""
        place = self.path(name) + (f"/{BATCH}={batch}" if batch else "")
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(place)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the whole table."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .parquet(self.path(name))

    def overwrite_batches(self, name: str, df: DataFrame, batch: str,
                          by_month: bool = False) -> None:
        """Replace the whole table with ``df`` as its only batch."""
        keys = [BATCH, MONTH] if by_month else [BATCH]
        rows = (_with_month(df) if by_month else df).withColumn(BATCH, F.lit(batch))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*keys).parquet(self.path(name)))
        if not self.exists(name):
            self._write_empty(name, df.schema, f"{batch}/{MONTH}=0" if by_month else batch)

    def write_batch(self, name: str, df: DataFrame, batch: str) -> None:
        """Write ``df`` as batch ``batch``, replacing only that batch."""
        keys, gone = [BATCH], []
        stored = self.read(name)
        if MONTH in stored.columns:
            keys, df = [BATCH, MONTH], _with_month(df)
            gone = [r[0] for r in stored.where(F.col(BATCH) == batch).select(MONTH)
                    .exceptAll(df.select(MONTH)).distinct().collect()]
        (df.withColumn(BATCH, F.lit(batch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*keys)
         .parquet(self.path(name)))
        for month in gone:  # months that the batch no longer has
            value = "__HIVE_DEFAULT_PARTITION__" if month is None else month
            self._write_empty(name, df.drop(MONTH).schema, f"{batch}/{MONTH}={value}")

    def max_value(self, name: str, column: str) -> int:
        """Largest value of ``column`` in the stored table (0 when empty)."""
        return int(self.read(name).agg(F.max(column)).first()[0] or 0)

    def first_id(self, name: str, column: str, batch: str, rows: int) -> int:
        """The id that the ``rows`` rows of ``batch`` start with. A batch that is
        stored already keeps its ids if they suffice; else its rows come after
        those of all other batches."""
        mine = F.col(BATCH) == batch
        first, stored, others = self.read(name).agg(
            F.min(F.when(mine, F.col(column))), F.count_if(mine),
            F.max(F.when(~mine, F.col(column)))).first()
        return int(first) if first and rows <= stored else int(others or 0) + 1

    # -- snapshot tables -----------------------------------------------------

    def latest_snapshot(self, name: str) -> int:
        if not self.exists(name):
            return 0
        df = self.read(name)
        if SNAPSHOT not in df.columns:
            return 0
        return int(df.agg(F.max(SNAPSHOT).alias("s")).first()["s"] or 0)

    def read_latest(self, name: str) -> DataFrame:
        """The table at its latest snapshot, without the snapshot column."""
        snap = self.latest_snapshot(name)
        return self.read(name).where(F.col(SNAPSHOT) == snap).drop(SNAPSHOT)

    def write_snapshot(self, name: str, df: DataFrame, snapshot: int) -> None:
        """Store ``df`` as snapshot ``snapshot`` (replacing only that one)."""
        (df.withColumn(SNAPSHOT, F.lit(snapshot).cast("int")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT)
         .parquet(self.path(name)))
