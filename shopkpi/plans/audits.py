"""Audit jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopkpi.operators import audits as A
from shopkpi.operators import exports as X
from shopkpi.plans import inputs


def dropped_orders_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dropped_orders_audit(*inputs.report_inputs(spark, tables_dir))


def rate_gaps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rate_gaps_report(
        inputs.order_lines(spark, tables_dir), inputs.shops(spark, tables_dir),
        inputs.rates(spark, tables_dir),
    )


def duplicate_cost_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_cost_keys(inputs.ad_costs(spark, tables_dir))


def duplicate_shop_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_shop_ids(inputs.shops(spark, tables_dir))


def currency_label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.currency_label_profile(inputs.order_lines(spark, tables_dir))


def unused_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unused_ad_spend(*inputs.report_inputs(spark, tables_dir))


def repeated_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.repeated_order_lines(inputs.order_lines(spark, tables_dir))


def latest_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.latest_order_lines(inputs.order_lines(spark, tables_dir))
