"""Report jobs: day-country totals, category revenue, ratios and the daily KPI report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopkpi.operators import exports as X
from shopkpi.operators import kpis as K
from shopkpi.plans import inputs


def _groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.category_day_groups(*inputs.report_inputs(spark, tables_dir))


def daily_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.daily_country_totals(_groups(spark, tables_dir))


def daily_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.daily_category_revenue(_groups(spark, tables_dir))


def join_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.join_category_totals(_groups(spark, tables_dir))


def cost_revenue_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.cost_revenue_ratios(daily_country_totals(spark, tables_dir))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.category_revenue_shares(join_category_totals(spark, tables_dir))


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.daily_kpis(*inputs.report_inputs(spark, tables_dir))


def report_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.report_order(daily_kpis(spark, tables_dir))


def daily_kpis_latest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report with each order line counted once, as last exported."""
    lines, shops, costs, rates = inputs.report_inputs(spark, tables_dir)
    return K.daily_kpis(X.latest_order_lines(lines), shops, costs, rates)
