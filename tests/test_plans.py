"""Shape of the physical plans: no Python in the hot path, no pairs, one scan of orders."""

from __future__ import annotations

from shopkpi.plans import orders, report


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_kpis_plan(spark, tables_small):
    plan = _plan(report.daily_kpis(spark, tables_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("order_lines.parquet") == 1


def test_enrich_orders_plan(spark, tables_small):
    plan = _plan(orders.enrich_orders(spark, tables_small))
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert plan.count("order_lines.parquet") == 1
