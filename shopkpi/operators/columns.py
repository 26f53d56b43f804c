"""Binding and projecting columns: positional and substring renames, narrowing, tagging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name every column by position; a wrong column count fails at once."""
    if len(df.columns) != len(names):
        raise ValueError(
            f"expected {len(names)} columns {list(names)}, got {len(df.columns)}: {df.columns}"
        )
    return df.toDF(*names)


def rename_substring(df: DataFrame, old: str, new: str) -> DataFrame:
    """Replace the substring ``old`` by ``new`` inside every column name."""
    mapping = {c: c.replace(old, new) for c in df.columns if old in c}
    return df.withColumnsRenamed(mapping) if mapping else df


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep only the named columns, in the given order."""
    return df.select(*names)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns; a name that is absent is ignored."""
    return df.drop(*names)


def tag_base_currency(df: DataFrame, base: str = "EUR") -> DataFrame:
    """Add the base currency as the constant column ``base_currency``."""
    return df.withColumn("base_currency", F.lit(base))
