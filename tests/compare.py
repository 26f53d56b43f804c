"""Order-insensitive comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

INPUT_VIEWS = ("shops", "order_lines", "ad_costs", "rate_responses", "shop_list_files")


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_VIEWS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    # Python objects, not a pandas frame: pandas would turn DATE values into timestamps.
    return pd.DataFrame(result.fetchall(), columns=columns, dtype=object)


def _cell(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value == 0:
            return 0.0
        # Relative rounding: sums of doubles differ in their last bits between engines.
        scale = digits - int(math.floor(math.log10(abs(value))))
        return round(value, scale)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item"):
        return value.item()
    return value


def normalized(frame: pd.DataFrame, digits: int = 9) -> Counter:
    frame = frame.astype(object)
    frame = frame.where(frame.notna(), None)
    return Counter(tuple(_cell(v, digits) for v in row) for row in frame.itertuples(index=False))


def spark_rows(df: DataFrame) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns)


def assert_same_rows(actual: DataFrame, expected_sql: str, tables_dir: str, digits: int = 9):
    expected = duckdb_rows(expected_sql, tables_dir)
    got = spark_rows(actual)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    left, right = normalized(got, digits), normalized(expected, digits)
    missing, extra = right - left, left - right
    assert not missing and not extra, (
        f"{len(got)} rows against {len(expected)}; "
        f"missing {list(missing.items())[:5]}, extra {list(extra.items())[:5]}"
    )
