"""Reading the input tables and the rate table every job shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopkpi.operators.rates import rate_table
from shopkpi.tables import read_table, without_nan


def shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shops")


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return without_nan(read_table(spark, tables_dir, "order_lines"))


def ad_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return without_nan(read_table(spark, tables_dir, "ad_costs"))


def rate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_responses")


def rates(spark: SparkSession, tables_dir: str, base: str = "EUR") -> DataFrame:
    return rate_table(rate_responses(spark, tables_dir), base)


def report_inputs(spark: SparkSession, tables_dir: str, base: str = "EUR"):
    """``orders, shops, costs, rates`` for the report jobs."""
    return (order_lines(spark, tables_dir), shops(spark, tables_dir),
            ad_costs(spark, tables_dir), rates(spark, tables_dir, base))
