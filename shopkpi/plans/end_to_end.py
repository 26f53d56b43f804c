"""The whole job: delivered files to the published daily KPI report.

Inputs are the shop-list text files, the order and cost workbooks and the stored
exchange-rate replies. Decoded workbooks are written once to staging tables, so the
Python decoding runs once and later stages read Parquet. The rate scope (first to last
order day, and the shops' currency codes) comes from one single-row aggregate; it and the
quoted codes that name the rate columns are the only values that reach the driver. The
quotes are then filtered inside each reply before they are exploded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopkpi.operators import audits as A
from shopkpi.operators import kpis as K
from shopkpi.operators import rates as R
from shopkpi.sinks.report import publish_report, stage_table
from shopkpi.sources.rate_replies import reply_files
from shopkpi.sources.shop_lists import scan_shops_csv, shop_list_files
from shopkpi.sources.workbooks import scan_cost_workbooks, scan_order_workbooks
from shopkpi.tables import without_nan


def scoped_rates(replies: DataFrame, orders: DataFrame, shops: DataFrame,
                 base: str = "EUR") -> DataFrame:
    """The rate table built from the quotes of the order-day range and shop currencies."""
    history = R.needed_rate_history(replies, orders, shops, base)
    return R.rate_table_from_history(history, base)


def stage_inputs(shop_files: DataFrame, order_files: DataFrame, cost_files: DataFrame,
                 staging_dir: str, keep_file_names: bool = False):
    """Decode the shop list and workbooks once into a new folder under ``staging_dir``;
    returns ``shops, orders, costs`` read back from the staged Parquet tables."""
    # A new folder for each run, so a run never touches another run's staged files.
    staging = f"{staging_dir.rstrip('/')}/{uuid.uuid4().hex}"
    drop = () if keep_file_names else ("file_name",)
    shops = stage_table(scan_shops_csv(shop_files).drop("file_name"), f"{staging}/shops", False)
    orders = stage_table(scan_order_workbooks(order_files).drop(*drop), f"{staging}/orders", False)
    costs = stage_table(scan_cost_workbooks(cost_files).drop("file_name"), f"{staging}/costs", False)
    return shops, orders, costs


def dropped_file_lines(shop_files: DataFrame, order_files: DataFrame, cost_files: DataFrame,
                       replies: DataFrame, staging_dir: str, base: str = "EUR") -> DataFrame:
    """Order rows of the delivered workbooks that ``kpi_report_from_files`` leaves out of
    the report, named by ``file_name, order_id``, with ``shop_id, date`` and the first
    reason: ``no_shop``, ``no_rate`` (no rate row for the shop's currency that day, with
    the rates scoped as the report scopes them) or ``no_cost``."""
    shops, orders, costs = stage_inputs(shop_files, order_files, cost_files, staging_dir, True)
    rates = scoped_rates(replies, orders, shops, base)
    return A.dropped_orders_audit(orders, shops, costs, rates, ids=("file_name", "order_id"))


def kpi_report_from_files(shop_files: DataFrame, order_files: DataFrame, cost_files: DataFrame,
                          replies: DataFrame, table_path: str, csv_path: str, staging_dir: str,
                          base: str = "EUR") -> DataFrame:
    """Decode every input file, build the report and publish it; returns the stored rows.

    A shop-list line with other than three fields, a shop id that is not an integer or a
    cost sheet with more than three columns fails the job before anything is published.
    """
    shops, orders, costs = stage_inputs(shop_files, order_files, cost_files, staging_dir)
    rates = scoped_rates(replies, orders, shops, base)
    report = K.daily_kpis(orders, shops, costs, rates, base)
    return publish_report(report, table_path, csv_path)


def kpi_report_from_folders(spark: SparkSession, shops_dir: str, replies_dir: str, orders_dir: str,
                            costs_dir: str, table_path: str, csv_path: str, base: str = "EUR") -> DataFrame:
    """The report from folder paths alone; publishes it and returns the stored rows.

    The folders hold shop lists as text, rate replies (see ``sources.rate_replies``), and
    order and cost exports as Parquet, in which NaN counts as a missing number. A malformed
    shop line fails the job before anything is published.
    """
    shops = scan_shops_csv(shop_list_files(spark, shops_dir)).drop("file_name")
    orders, costs = (without_nan(spark.read.parquet(folder)) for folder in (orders_dir, costs_dir))
    report = K.daily_kpis(orders, shops, costs, R.rate_table(reply_files(spark, replies_dir), base), base)
    return publish_report(report, table_path, csv_path)
