"""Per-line jobs: label cleaning, calendar days, joins to shops, rates and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkpi import functions as fn
from shopkpi.operators import columns as C
from shopkpi.operators import enrich as E
from shopkpi.plans import inputs
from shopkpi.schemas import COST_COLUMNS

LINE_KEYS = ("order_id", "line_no", "exported_at")


def country_from_shop_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.shops(spark, tables_dir).select(
        "shop_id", "shop_name", fn.country_from_shop_name("shop_name").alias("country")
    )


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.order_lines(spark, tables_dir).select(
        *LINE_KEYS, "discount_currency",
        fn.strip_punctuation("discount_currency").alias("stripped"),
    )


def strip_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strip_punctuation(spark, tables_dir).select(
        *LINE_KEYS, "discount_currency", fn.strip_whitespace("stripped").alias("compact")
    )


def normalize_currency_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.order_lines(spark, tables_dir).select(
        *LINE_KEYS, "discount_currency",
        fn.normalize_currency_label("discount_currency").alias("clean_label"),
    )


def to_calendar_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.order_lines(spark, tables_dir).select(
        *LINE_KEYS, "order_date", fn.to_calendar_date("order_date").alias("date")
    )


def to_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.ad_costs(spark, tables_dir).select(
        "date", "shop_id", fn.to_double("adv_cost_local_currency").alias("adv_cost_local_currency")
    )


def rename_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rename_positional(inputs.ad_costs(spark, tables_dir), COST_COLUMNS)


def rename_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rename_substring(inputs.order_lines(spark, tables_dir), "order_date", "date")


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_columns(inputs.order_lines(spark, tables_dir), ["year", "month", "day"])


def join_costs_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.join_costs_shops(inputs.ad_costs(spark, tables_dir), inputs.shops(spark, tables_dir))


def join_costs_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.join_costs_rates(join_costs_shops(spark, tables_dir), inputs.rates(spark, tables_dir))


def cost_to_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.convert_costs(join_costs_rates(spark, tables_dir))


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.select_columns(
        cost_to_base(spark, tables_dir),
        ["date", "shop_id", "adv_cost_local_currency", "adv_cost_eur"],
    )


def join_orders_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.join_orders_shops(
        inputs.order_lines(spark, tables_dir), inputs.shops(spark, tables_dir)
    )


def resolve_local_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.label_orders(join_orders_shops(spark, tables_dir)).select(
        *LINE_KEYS, "shop_id", "discount_currency", "clean_label", "currency", "label"
    )


def _orders_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = E.label_orders(join_orders_shops(spark, tables_dir))
    return E.join_orders_rates(labelled, inputs.rates(spark, tables_dir))


def join_orders_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orders_rates(spark, tables_dir).select(
        *LINE_KEYS, "shop_id", "date", "currency", "country", "conversion_rate"
    )


def _discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.convert_discounts(_orders_rates(spark, tables_dir))


def discount_to_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _discounts(spark, tables_dir).select(
        *LINE_KEYS, "shop_id", "date", "discount",
        F.col("label").alias("discount_currency"), "conversion_rate", "discount_eur",
    )


def net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _discounts(spark, tables_dir).select(
        *LINE_KEYS, "shop_id", "date", "revenue_before_discount", "discount_eur",
        fn.net_revenue("revenue_before_discount", "discount_eur").alias("total_revenue"),
    )


def join_orders_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.join_orders_costs(_discounts(spark, tables_dir), select_columns(spark, tables_dir)).select(
        *LINE_KEYS, "shop_id", "date", "discount_eur", "adv_cost_local_currency", "adv_cost_eur"
    )


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.enrich_orders(*inputs.report_inputs(spark, tables_dir))
