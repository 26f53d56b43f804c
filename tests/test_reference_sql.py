"""Every job with reference SQL, compared with that SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from shopkpi.plans import audits, orders, rates, report
from shopkpi.plans.sql import REFERENCE_SQL

JOBS = {}
for module in (audits, orders, rates, report):
    for name in REFERENCE_SQL:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)

# The jobs worth running on the larger sample too: the report and its main inputs.
HEADLINE = ("rate_table", "enrich_orders", "daily_kpis", "dropped_orders_audit", "rate_gaps_report")


def test_every_reference_query_has_a_job():
    assert set(JOBS) == set(REFERENCE_SQL)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_small_tables(spark, tables_small, name):
    assert_same_rows(JOBS[name](spark, tables_small), REFERENCE_SQL[name], tables_small)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_odd_tables(spark, tables_odd, name):
    assert_same_rows(JOBS[name](spark, tables_odd), REFERENCE_SQL[name], tables_odd)


@pytest.mark.parametrize("name", HEADLINE)
def test_medium_tables(spark, tables_medium, name):
    assert_same_rows(JOBS[name](spark, tables_medium), REFERENCE_SQL[name], tables_medium)
