"""Order and advertising-cost exports delivered as ``.xlsx`` workbooks.

The input is a DataFrame of files, ``file_name, content`` (a table of stored files, or
``spark.read.format("binaryFile")`` over a folder, see ``workbook_files``). Files are spread
over tasks by a hash of their name, and each task decodes its files one at a time with
``mapInPandas``, yielding Arrow batches; the decoder is the only Python that runs on
executors in the whole job. Order columns bind by header text in any order; cost columns
bind by position under headers whose names vary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkpi.schemas import WORKBOOK_COSTS, WORKBOOK_ORDERS
from shopkpi.sources import xlsx

# Header text of each order column that is not simply its name.
ORDER_HEADERS = {"revenue_before_discount": "revenue_before_discount (in euro)"}


def _typed(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name != "file_name"]


def workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Workbook files of a folder as ``file_name, modified_at, content``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def _spread(files: DataFrame) -> DataFrame:
    """One shuffle of the file rows on their name, so that files decode in parallel
    whatever the layout of the table that stores them."""
    return files.select("file_name", "content").repartition(F.col("file_name"))


def scan_order_workbooks(files: DataFrame, spread: bool = True) -> DataFrame:
    """Order rows of every workbook's first sheet, columns bound by header text."""
    decode = xlsx.header_decoder(_typed(WORKBOOK_ORDERS), ORDER_HEADERS)
    source = _spread(files) if spread else files.select("file_name", "content")
    return source.mapInPandas(decode, WORKBOOK_ORDERS)


def scan_cost_workbooks(files: DataFrame, spread: bool = True) -> DataFrame:
    """Cost rows ``file_name, date, shop_id, adv_cost_local_currency`` by position; a sheet
    with more than three columns fails the job."""
    decode = xlsx.position_decoder(_typed(WORKBOOK_COSTS))
    source = _spread(files) if spread else files.select("file_name", "content")
    return source.mapInPandas(decode, WORKBOOK_COSTS)
