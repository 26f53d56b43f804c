"""Days on which a shop's revenue or ad spend is far off its own level and weekday pattern.

Missing exports, double uploads and wrong units show up as days that fit neither the weeks
around them nor the weekday. Medians are used throughout, so odd days don't shift what is usual.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkpi.functions import to_calendar_date

AROUND = 14
FAR_OFF = 5.0
MOST_EMPTY = 0.1
NO_SPREAD = 1e-6
UNUSUAL = "measure string, shop_id long, date date, amount double, usual_amount double, score double"


def daily_amounts(rows: DataFrame, measure: str, date: str, amount: str) -> DataFrame:
    """``measure, shop_id, date, amount, last``: sums per shop and day, and the table's last day."""
    day = to_calendar_date(date)
    return rows.where(F.col("shop_id").isNotNull()).groupBy("shop_id", day.alias("date")).agg(
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount")).where("date IS NOT NULL").select(
        F.lit(measure).alias("measure"), "shop_id", "date", "amount", rows.select(F.max(day)).scalar().alias("last"))


def _scores(amount: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The usual size and the score of each day; ``amount`` has one value a day, without gaps."""
    size = np.sign(amount) * np.log1p(np.abs(amount))
    level = pd.Series(size).rolling(2 * AROUND + 1, center=True, min_periods=1).median().to_numpy()
    off, usual = size - level, level.copy()
    for start in range(min(7, len(size))):  # every seventh day is the same weekday
        usual[start::7] += np.nanmedian(off[start::7])
    spread = 1.4826 * np.nanmedian(np.abs(size - usual))
    return usual, (size - usual) / spread if spread >= NO_SPREAD else np.zeros(len(size))


def _judge(key: tuple[pa.Scalar, ...], shop: pa.Table) -> pa.Table:
    """The unusual days of one shop and measure."""
    day, last = (shop[name].cast(pa.int32()).to_numpy() for name in ("date", "last"))
    first = day.min()
    amount = np.zeros(last[0] - first + 1)
    amount[day - first] = shop["amount"].to_numpy()
    judged = (amount == 0).mean() <= MOST_EMPTY
    usual, score = _scores(amount) if judged else (amount, np.zeros(len(amount)))
    found = np.flatnonzero(np.abs(score) > FAR_OFF)
    usual = usual[found]
    return pa.table({
        "measure": pa.repeat(key[0], len(found)), "shop_id": pa.repeat(key[1], len(found)),
        "date": pa.array(first + found, pa.int32()).cast(pa.date32()), "amount": amount[found],
        "usual_amount": np.sign(usual) * np.expm1(np.abs(usual)), "score": score[found]})


def unusual_shop_days(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """The days of each shop whose revenue or spend is far off, with the usual amount.

    ``score`` counts typical deviations. Days without rows have amount 0; shops with amount 0 on
    over a tenth of their days, or without any spread, are not judged.
    """
    amounts = daily_amounts(orders, "revenue", "order_date", "revenue_before_discount").unionByName(
        daily_amounts(costs, "spend", "date", "adv_cost_local_currency"))
    # At most one row a day in each group.
    return amounts.groupBy("measure", "shop_id").applyInArrow(_judge, UNUSUAL)
