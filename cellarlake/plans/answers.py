"""The business questions answered from a stored warehouse, all at once.

The warehouse is cleaned, numbered and loaded once. Its sales and purchases are added
up by product and month once for all questions, which then read those totals instead
of the lines. Every answer is itself stored as a table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import LOAD_ORDER
from ..session import new_run_dir
from . import kpis
from .warehouse import WRITERS, Built, StoredWarehouse, Warehouse

QUESTIONS = {
    "monthly_sales": kpis.monthly_sales,
    "monthly_purchases": kpis.monthly_purchases,
    "monthly_sales_vs_purchases": kpis.monthly_sales_vs_purchases,
    "top_products_by_sales": kpis.top_products_by_sales,
    "top_products_by_purchases": kpis.top_products_by_purchases,
    "top_products_by_quantity": kpis.top_products_by_quantity,
    "lead_time_top_sellers": kpis.lead_time_top_sellers,
    "cost_of_goods": kpis.cost_of_goods,
    "average_inventory_value": kpis.average_inventory_value,
    "inventory_turnover": kpis.inventory_turnover,
    "days_of_inventory": kpis.days_of_inventory,
    "obsolescence_rate": kpis.obsolescence_rate,
    "ending_inventory_value": kpis.ending_inventory_value,
    "average_stock_line_value": kpis.average_stock_line_value,
    "inventory_value_change": kpis.inventory_value_change,
    "ending_inventory_units": kpis.ending_inventory_units,
    "vendor_credit": kpis.vendor_credit,
    "product_turnover": kpis.product_turnover,
}
# The date that each fact is added up by, and what is added up.
TOTALS = {"fact_sales": ("sales_date", ("sales_quantity", "sales_dollars")),
          "fact_purchases": ("receiving_date", ("quantity", "dollars"))}
# Questions about single purchase lines, which totals cannot answer.
ASK_PURCHASE_LINES = ("lead_time_top_sellers",)
# What an answer's rows are about, and the columns that only name it.
ITEMS, NAMES = ("month", "product_id", "vendor_id"), ("description", "vendor_name")


class SummedWarehouse(StoredWarehouse):
    """A warehouse with the given tables in place of its own."""

    def __init__(self, w: Warehouse, totals: dict[str, DataFrame]):
        self._built = {n: Built(totals[n]) if n in totals else w.built(n) for n in LOAD_ORDER}


def monthly_totals(w: Warehouse, fact: str) -> DataFrame:
    """A fact's amounts per product and month, stored. The date is the month's first
    day, so sums by month, year or product are those of the lines."""
    date, amounts = TOTALS[fact]
    lines = w.built(fact).table
    totals = lines.groupBy("product_id", F.trunc(date, "month").alias(date)).agg(
        *[F.sum(a).alias(a) for a in amounts])
    path = new_run_dir(lines.sparkSession, "totals")
    totals.write.parquet(path)
    return lines.sparkSession.read.schema(totals.schema).parquet(path)


def write_answers(w: Warehouse, location: str) -> dict[str, DataFrame]:
    """Store each question's answer at ``location/<question>``, replacing an
    earlier one, and return the stored answers."""
    spark, location = w.dim_product.sparkSession, location.rstrip("/")
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        totals = dict(zip(TOTALS, pool.map(lambda fact: monthly_totals(w, fact), TOTALS)))
    summed = SummedWarehouse(w, totals)
    with_lines = SummedWarehouse(w, {"fact_sales": totals["fact_sales"]})

    def write(question: str) -> DataFrame:
        answer = QUESTIONS[question](with_lines if question in ASK_PURCHASE_LINES else summed)
        answer.write.mode("overwrite").parquet(f"{location}/{question}")
        return spark.read.schema(answer.schema).parquet(f"{location}/{question}")
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        return dict(zip(QUESTIONS, pool.map(write, QUESTIONS)))


def as_measures(question: str, answer: DataFrame) -> DataFrame:
    """An answer's numbers in rows (question, item, measure, value). ``item`` is
    the month, product or vendor, or 0; formatted amounts are numbers again."""
    item = next((c for c in ITEMS if c in answer.columns), None)
    texts = {f.name for f in answer.schema if f.dataType.simpleString() == "string"}
    measures = [F.struct(F.lit(c).alias("measure"), (
        F.replace(F.col(c), F.lit(",")) if c in texts else F.col(c)).cast("double").alias("value"))
        for c in answer.columns if c not in (item, *NAMES)]
    return answer.select(F.lit(question).alias("question"),
                         (F.col(item) if item else F.lit(0)).cast("bigint").alias("item"),
                         F.inline(F.array(*measures)))


def all_measures(answers: dict[str, DataFrame]) -> DataFrame:
    """The numbers of every answer whose rows are about one item each; those of
    the turnover by description and stock are not."""
    return reduce(DataFrame.unionAll, [as_measures(q, a) for q, a in answers.items()
                                       if q != "product_turnover"])
