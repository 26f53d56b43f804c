"""Order workbooks decoded as they land in a folder, appended to an orders table.

Spark's file source lists the folder on each trigger and remembers every file it has
taken in its checkpoint, so a file is decoded once, and a restart resumes with the files
not yet taken. Files are taken oldest first. The decoded rows go through the file sink,
which commits each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopkpi.sources.workbooks import scan_order_workbooks


# The columns of Spark's binary file source.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def workbook_file_stream(spark: SparkSession, folder: str, pattern: str = "*.xlsx",
                         files_per_batch: int = 16) -> DataFrame:
    """A stream of workbook files landing in ``folder``: ``file_name, modified_at, content``."""
    return (
        spark.readStream.format("binaryFile").schema(BINARY_FILE)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
        .select(
            F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            "content",
        )
    )


def ingest_order_workbooks(files: DataFrame, table_path: str, checkpoint_path: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start appending the decoded rows of each arriving workbook to ``table_path``."""
    writer = (
        scan_order_workbooks(files).writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
