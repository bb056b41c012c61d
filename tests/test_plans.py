"""Physical plans: the properties the jobs rely on at scale."""

from __future__ import annotations

import tempfile

import pytest

from cellarlake.plans import analytics
from cellarlake.plans.warehouse import StoredWarehouse, Warehouse, write_warehouse

from .conftest import feeds_dir


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def built(spark):
    return Warehouse.from_feeds_dir(spark, feeds_dir("sf0.01"))


@pytest.fixture(scope="module")
def stored(spark, built):
    location = tempfile.mkdtemp(prefix="cellarlake-plans-")
    write_warehouse(built, location).collect()
    return StoredWarehouse(spark, location)


def test_small_dimension_is_broadcast_to_the_fact(built, capsys):
    plan = _plan(built.fact_sales, capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("query", [
                                   analytics.stock_reconciliation])
def test_no_python_udfs_and_partial_aggregation(built, capsys, query):
    plan = _plan(query(built), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan and "partial_" in plan
