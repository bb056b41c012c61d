"""Reading the six raw feeds and turning them into typed staging frames.

Feeds are Parquet files (or folders) named after the feed, or folders of CSV
files. Columns are always
bound by name, so a feed whose columns arrive in another order still loads.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.numbers import MONEY
from ..functions.text import clean_text, is_some_text, strip_text
from ..schemas import FEED_COLUMNS, FEEDS, INT, TEXT, date_columns
from ..schemas import MONEY as MONEY_KIND
from .csv import read_csv_text


def feed_path(feeds_dir: str, name: str) -> str:
    """Location of one feed inside a feeds folder."""
    return f"{feeds_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """A raw feed exactly as stored."""
    return spark.read.parquet(feed_path(feeds_dir, name))


def read_csv_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw feed from the CSV folder ``<folder>/<name>``, bound by header name.

    Numbers get their types; dates and other text stay as they are, except that
    empty text is null."""
    kinds = dict(FEED_COLUMNS[name])
    text = read_csv_text(spark, f"{folder.rstrip('/')}/{name}", list(kinds))
    types = {INT: "bigint", MONEY_KIND: MONEY}
    return text.select(*[F.when(F.col(c) != "", F.col(c)).cast(types.get(k, "string")).alias(c)
                         for c, k in kinds.items()])


def staged_column(name: str, kind: str, text: Callable[[Column], Column] = clean_text) -> Column:
    """One feed column in its staging type, under its own name."""
    col = F.col(name)
    if kind == INT:
        return col.cast("bigint").alias(name)
    if kind == MONEY_KIND:
        return col.cast(MONEY).alias(name)
    if kind == TEXT:
        return text(col.cast("string")).alias(name)
    # Null placeholders never have a date's shape, so stripping is enough.
    return parse_date(strip_text(col.cast("string")), kind).alias(name)


def stage_feed(raw: DataFrame, name: str, keep: tuple[str, ...] = (),
               text: Callable[[Column], Column] = clean_text) -> DataFrame:
    """Typed, cleaned staging form of a feed (plus the ``keep`` columns as
    they are).

    Text loses edge white space and null placeholders, or what ``text`` takes
    from it; integers become
    bigint, money decimal(18,5); dates are parsed strictly (bad ones null).
    Rows are neither dropped nor merged.
    """
    return raw.select(*[staged_column(c, k, text) for c, k in FEED_COLUMNS[name]], *keep)


def stage_feed_with_bad_dates(raw: DataFrame, name: str, count: str) -> DataFrame:
    """The staging form of a feed with the number of a row's date values that are
    present but do not parse, as column ``count``. Each date is parsed once."""
    dates = [c for c, _ in date_columns(name)]
    texts = {c: f"__text_{c}" for c in dates}
    staged = stage_feed(raw.withColumns({t: F.col(c).cast("string") for c, t in texts.items()}),
                        name, tuple(texts.values()))
    bad = [F.when(F.col(c).isNull() & is_some_text(t), 1).otherwise(0)
           for c, t in texts.items()]
    return staged.withColumn(count, sum(bad, F.lit(0))).drop(*texts.values())


@dataclass
class Feeds:
    """The six raw feeds of one data set, as stored and as staged."""

    price_list: DataFrame
    invoice_headers: DataFrame
    receipt_lines: DataFrame
    store_sales: DataFrame
    stock_begin: DataFrame
    stock_end: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, feeds_dir: str) -> "Feeds":
        return cls(**{name: read_feed(spark, feeds_dir, name) for name in FEEDS})

    def with_places(self, column: str) -> "Feeds":
        """The same feeds with each row's place in its (Parquet) files as
        ``column``: the file and the row's number there."""
        place = F.struct(F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("row"))
        return Feeds(**{name: feed.select("*", place.alias(column)) for name, feed in self.items()})

    @classmethod
    def read_csv(cls, spark: SparkSession, folder: str) -> "Feeds":
        """The feeds delivered as six folders of CSV files."""
        return cls(**{name: read_csv_feed(spark, folder, name) for name in FEEDS})

    def raw(self, name: str) -> DataFrame:
        return getattr(self, name)

    def staged(self, name: str, text: Callable[[Column], Column] = clean_text) -> DataFrame:
        return stage_feed(self.raw(name), name, text=text)

    def items(self):
        return [(name, self.raw(name)) for name in FEEDS]
