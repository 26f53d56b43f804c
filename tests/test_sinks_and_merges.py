"""Publishing the report, merging into stored tables and the streaming jobs."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

import fixture_data as fx
from shopkpi.operators import kpis as K
from shopkpi.operators import rates as R
from shopkpi.plans.sql import DAILY_KPIS_SQL, ENRICH_ORDERS_SQL
from shopkpi.schemas import REPORT
from shopkpi.sinks.report import publish_report


def _golden_report(spark):
    return K.daily_kpis(fx.orders(spark), fx.shops(spark), fx.costs(spark), R.rate_table(fx.replies(spark)))


def _csv_rows(folder):
    rows = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as handle:
            rows.extend(csv.reader(handle))
    return rows


def test_publish_replaces_the_report_and_writes_a_sorted_csv(spark, fresh_dir):
    table, copy = f"{fresh_dir}/table", f"{fresh_dir}/csv"
    full = _golden_report(spark)
    assert publish_report(full, table, copy).count() == 10
    shorter = full.where((F.col("country") == "UK") & (F.col("date") == dt.date(2021, 3, 1)))
    stored = publish_report(shorter, table, copy)
    assert stored.count() == 2 and spark.read.parquet(table).count() == 2
    rows = _csv_rows(copy)
    assert rows[0] == list(REPORT.fieldNames())
    assert [r[:3] for r in rows[1:]] == [["2021-03-01", "UK", "Audio"], ["2021-03-01", "UK", "Kitchen"]]


def test_publish_sorts_the_csv_copy(spark, fresh_dir):
    publish_report(_golden_report(spark), f"{fresh_dir}/t", f"{fresh_dir}/c")
    rows = _csv_rows(f"{fresh_dir}/c")
    assert rows.count(list(REPORT.fieldNames())) == 1
    keys = [tuple(r[:3]) for r in rows[1:]]
    assert len(keys) == 10 and keys == sorted(keys)


def _land(lines, folder, wave):
    lines.repartition(2).write.parquet(f"{folder}/landing/wave{wave}")
