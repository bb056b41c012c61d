"""All business answers from one stored warehouse."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from cellarlake.plans import answers
from cellarlake.plans.warehouse import StoredWarehouse, Warehouse

from .compare import assert_same_rows
from .conftest import feeds_dir


def test_totals_answer_as_the_lines_do(spark):
    # Not validated, so lines without a date, a product or an amount are among them.
    folder = tempfile.mkdtemp(prefix="cellarlake-totals-")
    tables = Warehouse.from_feeds_dir(spark, feeds_dir("odd")).tables()
    gaps = {"fact_sales": ("sales_dollars", "sales_date", "product_id"),
            "fact_purchases": ("dollars", "receiving_date", "product_id")}
    for name, table in tables.items():
        for i, column in enumerate(gaps.get(name, ())):
            table = table.withColumn(column, F.when(F.hash("inventory_id", "store") % 7 != i,
                                                    F.col(column)))
        table.write.parquet(f"{folder}/{name}")
    w = StoredWarehouse(spark, folder)
    found = answers.write_answers(w, f"{folder}/answers")
    for question, ask in answers.QUESTIONS.items():
        assert_same_rows(found[question].collect(), ask(w).collect())
        assert found[question].dtypes == ask(w).dtypes
