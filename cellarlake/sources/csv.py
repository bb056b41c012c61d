"""CSV at the edges: writing tables with a header and reading them back by
header name.

Fields holding a comma, a quote or a line break are quoted, with inner
quotes doubled; leading and trailing spaces are kept; null is an empty
field and the empty string a quoted empty field.

Large files are split among tasks unless a field holds a line break: only a
reader that starts at the top of the file can then tell where rows end.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Write ``df`` as a folder of CSV files with a header, replacing it. No file
    gets more than ``rows_per_file`` rows (0: any number)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def _first_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, header, broken) per file of a CSV folder: its first line that is not
    blank, and whether a line of it may not be a whole row.

    Collecting the flags makes Spark aggregate by hash. With their maximum it would
    first sort all lines, since the header is text.
    """
    line, at = F.col("value"), F.col("_metadata.file_block_start")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    unpaired = line.contains('"') & (quotes % 2 == 1)  # few lines have quotes to count
    blank = ~line.rlike(r"[^\x00-\x20]")
    return (spark.read.text(path)
            .select(line, F.col("_metadata.file_path").alias("file"), blank.alias("blank"),
                    (unpaired | blank).alias("broken"),
                    F.struct(at, F.monotonically_increasing_id()).alias("place"))
            .groupBy("file").agg(
                F.min_by("value", F.when(~F.col("blank"), F.col("place"))).alias("header"),
                F.collect_set(F.when(F.col("broken"), True)).alias("flags"))
            .select("file", "header", (F.size("flags") > 0).alias("broken")))


def csv_headers(spark: SparkSession, path: str) -> list[tuple[list[str], list[str], bool]]:
    """What the files of a CSV folder look like: each distinct header as a list
    of column names, the files that have it, and whether a line of theirs may not
    be a whole row.

    That is so if a line has an unpaired quote, or is blank and so may be a row
    of one column. The files are read once, as lines; only a row per header
    reaches the driver, with the files' names.
    """
    files = _first_lines(spark, path)
    headers = files.where(F.col("header").isNotNull()).groupBy("header").agg(
        F.collect_list("file").alias("files"), F.max("broken").alias("broken"))
    return [(next(csv.reader([r.header])), r.files, r.broken)
            for r in headers.orderBy("header").collect()]


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The columns of a CSV folder as text, named by the header of each file.

    Files may list their columns in different orders. ``columns`` says which are
    wanted (by default all of the first header), and every file must have them.
    """
    found = csv_headers(spark, path)
    columns = list(columns or (found[0][0] if found else []))
    parts = []
    for names, files, broken in found:
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"{files[0]} lacks columns {missing}")
        part = spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])) \
            .options(**CSV_OPTIONS).csv(path, multiLine=broken)
        if len(found) > 1:  # a filter on names of files keeps the others unread
            part = part.where(F.col("_metadata.file_path").isin(files))
        parts.append(part.select(*[F.col(f"`{c}`") for c in columns]))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType())
                                                       for c in columns]))
    return reduce(DataFrame.unionAll, parts)


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder binding columns by header name, cast to ``schema``.

    Column order in the files does not matter; a column that a header lacks
    raises instead of shifting the others.
    """
    text = read_csv_text(spark, path, schema.names)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
