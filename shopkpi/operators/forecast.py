"""Forecasts of daily revenue per country, with a test on days already known.

Each country is fitted on its own, in parallel, from one number a day. Revenue is taken as a
level times a weekday factor times, if it helps, the change that the same weeks brought a year
earlier. Several variants are averaged, weighted by how well each would have forecast earlier
weeks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 28
WEEK = 7
YEAR = 52 * WEEK  # whole weeks, so that weekdays match
RECENT = 2 * HORIZON
TRIALS = 8
SHARPNESS = 8
FORECASTS = "phase string, country string, date date, predicted double, baseline double, actual double"


def weekday_means(past: np.ndarray) -> np.ndarray:
    """The mean of each weekday over the last four weeks, for each of the next four."""
    last = np.r_[np.zeros(max(0, HORIZON - len(past))), past[-HORIZON:]]
    return np.tile(last.reshape(-1, WEEK).mean(axis=0), HORIZON // WEEK)


def seasonal_level(past: np.ndarray, average, yearly: bool) -> np.ndarray:
    """The next four weeks as the recent level with weekday factors, ``yearly`` changes included."""
    weekdays = (np.arange(len(past) + HORIZON) - len(past)) % WEEK
    mean = past.mean() if len(past) else 0.0
    if mean <= 0:
        return np.zeros(HORIZON)
    factors = np.array([past[weekdays[:-HORIZON] == d].mean() if (weekdays[:-HORIZON] == d).any() else mean
                        for d in range(WEEK)]) / mean
    factors = np.where(factors > 0, factors, 1.0)
    level = average(past[-RECENT:] / factors[weekdays[:-HORIZON]][-RECENT:])
    if yearly and len(past) >= YEAR + RECENT:
        before = past[-YEAR - RECENT:-YEAR].mean()
        after = past[-YEAR:len(past) - YEAR + HORIZON].mean()
        # The mean keeps a few odd weeks from making a season.
        level *= max(0.0, after + mean) / max(mean, before + mean)
    return level * factors[weekdays[-HORIZON:]]


MODELS = [weekday_means] + [
    lambda past, average=average, yearly=yearly: seasonal_level(past, average, yearly)
    for average in (np.mean, np.median) for yearly in (False, True)]


def forecast(past: np.ndarray) -> np.ndarray:
    """The next four weeks by all models, each counting the more the better it forecast earlier weeks."""
    starts = [len(past) - k * HORIZON for k in range(1, TRIALS + 1) if len(past) > k * HORIZON]
    errors = np.array([sum(np.abs(model(past[:s]) - past[s:s + HORIZON]).sum() for s in starts) for model in MODELS])
    least = errors.min()
    weights = (least / errors) ** SHARPNESS if least > 0 else (errors == 0).astype(float)
    return np.average([model(past) for model in MODELS], axis=0, weights=weights)


def revenue_forecast(totals: DataFrame) -> DataFrame:
    """Forecast ``totals(date, country, total_revenue)`` for four weeks, in two phases.

    ``backtest`` covers the last four weeks known, forecast from earlier days only; ``forecast``
    the four weeks after them. ``baseline`` is the mean of the same weekday in the four weeks
    before. Days without a row have revenue 0. Errors are measured as absolute differences, so a
    country that sells on few days is forecast close to 0.
    """
    span = F.struct(F.min("date").alias("first"), F.max("date").alias("last"))
    dated = totals.select("date", "country", "total_revenue", totals.select(span).scalar().alias("span"))

    def predict(country: pd.DataFrame) -> pd.DataFrame:
        first, last = (pd.Timestamp(country["span"].iloc[0][k]) for k in ("first", "last"))
        days = pd.date_range(first, last)
        daily = country.assign(date=pd.to_datetime(country["date"])).set_index("date")["total_revenue"]
        known = daily.reindex(days, fill_value=0.0).to_numpy(float)
        parts = []
        for phase, past in (("backtest", known[:-HORIZON]), ("forecast", known)):
            dates = pd.date_range(end=last, periods=HORIZON) + pd.Timedelta(days=0 if phase == "backtest" else HORIZON)
            parts.append(pd.DataFrame({
                "phase": phase, "country": country["country"].iloc[0], "date": dates.date, "predicted": forecast(past),
                "baseline": weekday_means(past),
                "actual": daily.reindex(dates, fill_value=0.0).to_numpy() if phase == "backtest" else np.nan}))
        return pd.concat(parts)

    found = dated.groupBy("country").applyInPandas(predict, FORECASTS)
    return found.withColumn("actual", F.when(F.col("phase") == "backtest", F.col("actual")))
