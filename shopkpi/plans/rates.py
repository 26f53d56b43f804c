"""Rate jobs: stored replies to quotes, wide and long daily rate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopkpi.operators import rates as R
from shopkpi.operators.columns import tag_base_currency as tag_base
from shopkpi.operators.kpis import round_measures as round_columns
from shopkpi.plans import inputs
from shopkpi.schemas import RATES

BASE = "EUR"


def _wide(spark: SparkSession, tables_dir: str):
    quotes = R.long_quotes(inputs.rate_responses(spark, tables_dir), BASE)
    codes = R.quoted_codes(quotes, BASE)
    return R.flatten_rates(quotes, codes), codes


def extract_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote of every parsable reply, all bases."""
    return R.extract_quotes(inputs.rate_responses(spark, tables_dir), base=None)


def rejected_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies that give no EUR rates, with the reason."""
    return R.rejected_replies(inputs.rate_responses(spark, tables_dir), BASE)


def flatten_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide, codes = _wide(spark, tables_dir)
    return wide.select("date", *codes)


def add_identity_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide, codes = _wide(spark, tables_dir)
    return R.add_identity_rate(wide, BASE).select("date", *codes, BASE)


def unpivot_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide, codes = _wide(spark, tables_dir)
    return R.unpivot_rates(R.add_identity_rate(wide, BASE), [*codes, BASE])


def tag_base_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_base(unpivot_rates(spark, tables_dir), BASE)


def rate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.rates(spark, tables_dir, BASE).select(*RATES.fieldNames())


def round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate table with rates rounded as the report rounds its measures."""
    return round_columns(rate_table(spark, tables_dir), ["conversion_rate"])


def scan_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quotes for EUR that the orders and shops need."""
    return R.needed_rate_history(
        inputs.rate_responses(spark, tables_dir), inputs.order_lines(spark, tables_dir),
        inputs.shops(spark, tables_dir), BASE)


def order_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.order_date_bounds(inputs.order_lines(spark, tables_dir))


def distinct_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_currencies(inputs.shops(spark, tables_dir))


def currency_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.currency_list(inputs.shops(spark, tables_dir))
