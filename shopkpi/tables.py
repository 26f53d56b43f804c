"""Loading the input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = (
    "shops", "shop_list_files", "order_lines", "ad_costs", "rate_responses",
    "order_workbooks", "cost_workbooks",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; Parquet gives Catalyst column pruning and filter pushdown."""
    return spark.read.parquet(table_path(tables_dir, name))


def without_nan(df: DataFrame) -> DataFrame:
    """The table with NaN, which some exports write for a missing number, turned into null."""
    return df.withColumns({
        name: F.when(~F.isnan(name), F.col(name)) for name, kind in df.dtypes if kind in ("double", "float")
    })
