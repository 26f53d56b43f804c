"""Rate service replies kept as files, one reply each, in a folder for each base currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def reply_files(spark: SparkSession, folder: str) -> DataFrame:
    """``response_id, source, payload`` of the files under ``folder/source=<base>/``.

    The file path serves as the reply's id.
    """
    path = F.col("_metadata.file_path")
    return spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True).select(
        path.alias("response_id"), F.regexp_extract(path, "/source=([^/]+)/", 1).alias("source"),
        F.col("value").alias("payload"))
