"""What different loaders would drop from the warehouse tables, and why.

A loader is a list of steps in its own order. Every row gets the first step that
drops it, so nothing is lost and each loader's tables can be had from the tags.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import DIMENSIONS, FACTS, PARENT_KEYS, TABLE_SPECS, WAREHOUSE_SCHEMAS
from .warehouse import FEED_ROW

NULLS, REPEATS, ORPHANS = "nulls", "repeats", "orphans"
# Facts of which one row per shelf is kept; of the others, one per distinct row.
ONE_PER_INVENTORY_ID = ("fact_sales", "fact_purchases")


@dataclass(frozen=True)
class LoadRules:
    """The steps of one loader for facts, in order; from dimensions only rows with
    a null are dropped. References of ``trusted`` tables are not checked."""

    steps: tuple[str, ...]
    facts: tuple[str, ...] = FACTS
    trusted: tuple[str, ...] = ()


RULE_SETS = {
    "final": LoadRules((NULLS, ORPHANS), trusted=("fact_sales",)),
    "loader2": LoadRules((NULLS, REPEATS, ORPHANS)),
    "loader1": LoadRules((REPEATS, ORPHANS, NULLS), facts=("fact_sales", "fact_purchases")),
}


def _has_null(name: str) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in WAREHOUSE_SCHEMAS[name].names])


def _check_parents(name: str, df: DataFrame, parent_keys: dict[str, DataFrame]) -> DataFrame:
    """Rows with whether one of their parents is missing, as ``__orphan``."""
    df = df.withColumn("__orphan", F.lit(False))
    for column, parent in TABLE_SPECS[name].foreign_keys.items():
        df = df.join(parent_keys[parent], F.col(column) == F.col("__key"), "left") \
            .withColumn("__orphan", F.col("__orphan") | F.col("__key").isNull()).drop("__key")
    return df


def _find_first(name: str, df: DataFrame, among: dict[str, Column]) -> DataFrame:
    """Rows with the place of the first row like them in the feed's order, once for
    each condition of ``among`` on the rows that count, under its name. Null keys
    equal each other."""
    keys = ["inventory_id"] if name in ONE_PER_INVENTORY_ID else WAREHOUSE_SCHEMAS[name].names
    first = df.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(
        *[F.min(F.when(counts, F.col(FEED_ROW))).alias(n) for n, counts in among.items()])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return df.join(first, same, "left")


def _tag_fact(name: str, df: DataFrame, rule_sets: dict[str, LoadRules],
              parent_keys: dict[str, DataFrame]) -> DataFrame:
    """Rows of a fact with the first step of each rule set that drops them. What the
    rule sets ask about a row is found out once; they differ in the order of steps."""
    checked = _check_parents(name, df.withColumn("__null", _has_null(name)), parent_keys)
    drops: dict[str, list[tuple[str, Column]]] = {}
    among: dict[str, Column] = {}
    for rule_set, rules in rule_sets.items():
        drops[rule_set], left = [], F.lit(True)
        for step in rules.steps:
            if step == ORPHANS and name in rules.trusted:
                continue
            if step == REPEATS:
                among[f"__first_{rule_set}"] = left
            dropped = {NULLS: F.col("__null"), ORPHANS: F.col("__orphan"),
                       REPEATS: F.col(FEED_ROW) != F.col(f"__first_{rule_set}")}[step]
            drops[rule_set].append((step, dropped))
            left = left & ~dropped
    if among:
        checked = _find_first(name, checked, among)
    return checked.select(*df.columns, F.struct(*[
        F.coalesce(*[F.when(dropped, F.lit(step)) for step, dropped in steps]).alias(rule_set)
        for rule_set, steps in drops.items()]).alias("step"))


def apply_rules(tables: dict[str, DataFrame],
                rules: LoadRules | dict[str, LoadRules]) -> dict[str, DataFrame]:
    """Every row of the loader's tables with the ``step`` that drops it, null for
    rows that it keeps. Facts need their place in the feed (``FEED_ROW``) for
    repeats.

    Several loaders can be given by name. ``step`` then has a field for each one
    that loads the table, and every row is checked once for all of them."""
    if isinstance(rules, LoadRules):
        return {name: df.withColumn("step", F.col("step.only"))
                for name, df in apply_rules(tables, {"only": rules}).items()}
    tagged: dict[str, DataFrame] = {}
    for name in DIMENSIONS:
        step = F.when(_has_null(name), F.lit(NULLS))
        tagged[name] = tables[name].withColumn("step", F.struct(*[step.alias(r) for r in rules]))
    parent_keys = {name: tables[name].where(~_has_null(name)).select(
        F.col(PARENT_KEYS[name]).alias("__key")).distinct() for name in DIMENSIONS}
    for name in FACTS:
        loaders = {n: r for n, r in rules.items() if name in r.facts}
        if loaders:
            tagged[name] = _tag_fact(name, tables[name], loaders, parent_keys)
    return tagged


def _table_report(name: str, df: DataFrame) -> DataFrame:
    counts = {"null_rows": NULLS, "repeated_rows": REPEATS, "orphan_rows": ORPHANS}
    rule_sets = df.schema["step"].dataType.names
    totals = df.agg(F.count("*").alias("rows_in"), *[
        F.struct(F.lit(r).alias("rule_set"),
                 *[F.count_if(F.col(f"step.{r}") == s).alias(c) for c, s in counts.items()],
                 F.count_if(F.col(f"step.{r}").isNull()).alias("rows_out")).alias(f"__{r}")
        for r in rule_sets])
    return totals.select("rows_in", F.inline(F.array(*[f"__{r}" for r in rule_sets]))).select(
        "rule_set", F.lit(name).alias("table_name"), "rows_in", *counts, "rows_out")


def rule_report(tagged: dict[str, DataFrame] | dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Rows in, dropped by each step, and out, per rule set and table.

    ``tagged`` holds the tables as several loaders tagged them together, or for
    each rule set the tables that its loader tagged alone."""
    parts = []
    for name, found in tagged.items():
        if isinstance(found, dict):
            parts += [_table_report(table, df.withColumn("step", F.struct(F.col("step").alias(name))))
                      for table, df in found.items()]
        else:
            parts.append(_table_report(name, found))
    return reduce(DataFrame.unionAll, parts)
