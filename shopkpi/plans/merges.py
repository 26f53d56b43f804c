"""Merging new input into stored tables without recomputing them whole.

* ``upsert_rate_table``: newly fetched rate replies merged into a stored long rate table
  keyed by date and currency; changed and new cells are written, rows are never deleted.
* ``refresh_report``: order lines exported after the last run merged into a published
  daily report; only the date-and-country slices the new lines reach are recomputed.

Both tables are Parquet partitioned by month, and a merge rewrites only the months it
touches (``sinks.slices``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkpi.functions import to_calendar_date
from shopkpi.operators import kpis as K
from shopkpi.operators.rates import rate_table
from shopkpi.schemas import RATES, REPORT
from shopkpi.session import work_dir
from shopkpi.sinks.slices import changed_rows, finish_merges, read_stored, replace_slices

RATE_KEYS = ("date", "currency")
SLICE_KEYS = ("date", "country")


def upsert_rate_table(spark: SparkSession, table_path: str, replies: DataFrame,
                      base: str = "EUR") -> DataFrame:
    """Merge the rate table built from ``replies`` into the stored one at ``table_path``.

    Returns one row per date and currency that was inserted or whose rate changed, with
    the new values and ``action`` (``insert`` or ``update``). Stored cells that the
    replies no longer give are kept.
    """
    work_dir(spark)
    finish_merges(spark, table_path, RATES)
    stored = read_stored(spark, table_path, RATES)
    target = rate_table(replies, base).select(*RATES.fieldNames())
    changes = changed_rows(stored, target, RATE_KEYS, "conversion_rate").checkpoint(eager=True)
    replace_slices(spark, table_path, RATES, changes.drop("action"), RATE_KEYS)
    return changes


def affected_slices(new_lines: DataFrame, shops: DataFrame, costs: DataFrame,
                    rates: DataFrame, base: str = "EUR") -> DataFrame:
    """Distinct ``date, country`` that some new line reaches after the report's joins."""
    groups = K.category_day_groups(new_lines, shops, costs, rates, base)
    return groups.where(F.col("country").isNotNull()).select(*SLICE_KEYS).distinct()


def report_slices(lines: DataFrame, shops: DataFrame, costs: DataFrame, rates: DataFrame,
                  slices: DataFrame, base: str = "EUR") -> DataFrame:
    """The daily report rows of the given ``date, country`` slices.

    Lines and costs are read from the first to the last day of the slices only; of these,
    lines on the slices' days are aggregated.
    """
    first, last = slices.agg(F.min("date"), F.max("date")).first()
    if first is None:
        first, last = dt.date.max, dt.date.min + dt.timedelta(1)
    ordered = F.col("order_date")
    near = lines.where((ordered >= F.lit(first)) & (ordered < F.lit(last + dt.timedelta(1))))
    dated = near.join(slices.select(F.col("date").alias("_day")).distinct(),
                      to_calendar_date("order_date") == F.col("_day"), "left_semi")
    report = K.daily_kpis(dated, shops, costs.where(F.col("date").between(first, last)), rates, base)
    return report.join(slices, list(SLICE_KEYS), "left_semi")


def refresh_report(spark: SparkSession, report_path: str, new_lines: DataFrame,
                   all_lines: DataFrame, shops: DataFrame, costs: DataFrame,
                   rates: DataFrame, base: str = "EUR") -> DataFrame:
    """Replace the slices of the stored report that ``new_lines`` reach by their rows
    over ``all_lines`` (which include the new lines); returns the new rows."""
    work_dir(spark)
    slices = affected_slices(new_lines, shops, costs, rates, base).checkpoint(eager=True)
    rows = report_slices(all_lines, shops, costs, rates, slices, base)
    return replace_slices(spark, report_path, REPORT, rows, SLICE_KEYS)
