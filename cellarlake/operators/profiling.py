"""Profiling operators for any DataFrame.

Each computes its statistics in one aggregate over the input (several
columns at once), so a table is scanned once per report; partial
aggregation keeps frequent values from piling up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import with_dense_ids


def _long_form(one_row: DataFrame, table_name: str, measures: dict[str, list[Column]],
               columns: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with a group of measures per column into one
    row per column."""
    structs = [F.struct(F.lit(c).alias("column_name"),
                        *[m.alias(n) for n, m in zip(measures, ms)])
               for c, ms in zip(columns, zip(*measures.values()))]
    return one_row.select(F.explode(F.array(*structs)).alias("p")).select(
        F.lit(table_name).alias("table_name"), "p.*")


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, data_type, row_count, non_null_count) per
    column, values as stored: blank text is not null."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return _long_form(agg, table_name, {
        "data_type": [F.lit(types[c]) for c in cols],
        "row_count": [F.col("__rows") for _ in cols],
        "non_null_count": [F.col(f"__nn{i}") for i in range(len(cols))],
    }, cols)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count) for columns holding a null."""
    cols = df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    out = _long_form(agg, table_name, {"null_count": [F.col(f"__n{i}") for i in range(len(cols))]},
                     cols)
    return out.where(F.col("null_count") > 0)


def distinct_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, distinct_count, row_count): exact distinct
    non-null values per column, values as stored."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_distinct(F.col(c)).alias(f"__d{i}") for i, c in enumerate(cols)])
    return _long_form(agg, table_name, {
        "distinct_count": [F.col(f"__d{i}") for i in range(len(cols))],
        "row_count": [F.col("__rows") for _ in cols],
    }, cols)


def candidate_keys(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, is_key): no null and no value twice."""
    counts = distinct_counts(df, table_name)
    return counts.select("table_name", "column_name",
                         (F.col("distinct_count") == F.col("row_count")).alias("is_key"))


def value_counts(df: DataFrame, column: str, value_name: str | None = None) -> DataFrame:
    """(value, row_count, rank) per non-null value, most frequent first; ties
    rank by value, so ranks are unique."""
    name = value_name or column
    counts = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(name))
              .agg(F.count(F.lit(1)).alias("row_count")))
    ranked, _ = with_dense_ids(counts, [F.desc("row_count"), F.asc(name)], "rank")
    return ranked.select(name, "row_count", "rank")


def combination_counts(df: DataFrame, columns: Sequence[str],
                       names: Sequence[str] | None = None) -> DataFrame:
    """Row count per combination of values; rows with a null among the
    columns are left out."""
    names = list(names or columns)
    kept = df.dropna(subset=list(columns))
    return kept.groupBy(*[F.col(c).alias(n) for c, n in zip(columns, names)]) \
        .agg(F.count(F.lit(1)).alias("row_count"))


def dependency_violations(df: DataFrame, key: str, attribute: Column, table_name: str,
                          key_name: str | None = None) -> DataFrame:
    """Keys mapped to more than one distinct non-null attribute value, with
    how many: (table_name, key, name_count)."""
    pairs = df.select(F.col(key).alias("__k"), attribute.alias("__a")) \
        .where(F.col("__k").isNotNull() & F.col("__a").isNotNull()).distinct()
    counts = pairs.groupBy("__k").agg(F.count(F.lit(1)).alias("name_count"))
    return counts.where(F.col("name_count") > 1).select(
        F.lit(table_name).alias("table_name"), F.col("__k").alias(key_name or key), "name_count")


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table_name, column_name, key_value, row_count) for every non-null key
    value found in more than one row."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("column_name"),
        F.col(key).cast("string").alias("key_value"), "row_count")


def orphan_rows(child: DataFrame, parent: DataFrame, foreign_key: str,
                parent_key: str) -> DataFrame:
    """Child rows whose key is null or missing from the parent.

    An anti join, not ``NOT IN``: a null child key has no match and is kept,
    and nulls among parent keys never empty the result.
    """
    keys = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()) \
        .distinct()
    return child.join(keys, child[foreign_key] == keys["__pk"], "left_anti")


def all_match(df: DataFrame, rule: str, condition: Column,
              applies: Column | None = None) -> DataFrame:
    """(rule, holds, violations): rows (where ``applies``) failing
    ``condition``; an unknown (null) outcome counts as a failure."""
    scoped = df if applies is None else df.where(applies)
    failed = F.count_if(~F.coalesce(condition, F.lit(False)))
    return scoped.agg(failed.alias("violations")).select(
        F.lit(rule).alias("rule"), (F.col("violations") == 0).alias("holds"), "violations")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key in the given order, all columns unchanged.

    A grouped minimum over (order, row), not a window: the reduction runs
    map-side, so a key holding a third of the rows is never gathered into
    one task.
    """
    cols = [c for c in df.columns]
    ordered = df.select(*keys, F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                                        F.struct(*cols).alias("__row")).alias("__m"))
    first = ordered.groupBy(*keys).agg(F.min("__m").alias("__m"))
    return first.select("__m.__row.*")
