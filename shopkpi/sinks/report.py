"""Publishing the daily KPI report.

The report goes to a Parquet table, replacing everything written there before, and to a
comma-separated copy for spreadsheets, with one header row and rows in ascending date,
country, product_category order. The copy is sorted by Spark (range partitioning, so no
task sorts the whole report) and written as part files whose name order is the row order;
the header is one extra row that sorts first, so the parts concatenated in name order form
one CSV file with exactly one header. Any write error propagates; the caller sees rows
only after both outputs are complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkpi.schemas import REPORT
from shopkpi.session import work_dir

REPORT_KEYS = ("date", "country", "product_category")


def stage_table(df: DataFrame, path: str, replace: bool = True) -> DataFrame:
    """Write ``df`` to a Parquet table at ``path`` and read it back; with
    ``replace=False`` the path must not exist yet.

    Cuts the lineage: later steps read the written files, computed once, and survive
    the loss of the executors that computed them.
    """
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sorted_csv(df: DataFrame, path: str, keys: Sequence[str] = REPORT_KEYS) -> None:
    """Write ``df`` as CSV part files sorted by ``keys``, with one header row in total."""
    names = df.columns
    header = df.sparkSession.createDataFrame([tuple(names)], ", ".join(f"`{n}` string" for n in names))
    body = df.select(
        F.lit(1).alias("_part"), *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        *[F.col(n).cast("string").alias(n) for n in names],
    )
    head = header.select(
        F.lit(0).alias("_part"),
        *[F.lit(None).cast(df.schema[k].dataType).alias(f"_key{i}") for i, k in enumerate(keys)],
        *names,
    )
    ordered = head.unionByName(body).orderBy("_part", *[f"_key{i}" for i in range(len(keys))])
    ordered.select(*names).write.mode("overwrite").option("header", "false").csv(path)


def publish_report(report: DataFrame, table_path: str, csv_path: str) -> DataFrame:
    """Replace the stored report and its CSV copy; return the report read back.

    The report is computed once, before the stored one is touched: if that fails, the earlier
    report stays. The copy is written from the table.
    """
    work_dir(report.sparkSession)
    ready = report.select(*REPORT.fieldNames()).checkpoint()
    stored = stage_table(ready, table_path)
    write_sorted_csv(stored, csv_path)
    return stored
