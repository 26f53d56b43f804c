"""Forecasts: they see no later day, beat weekday means on seasonal series, and fill all days."""

from __future__ import annotations

import datetime as dt

import numpy as np

from shopkpi.operators.forecast import revenue_forecast

SCHEMA = "date date, country string, total_revenue double"
FIRST = dt.date(2021, 1, 1)


def seasonal_rows(n: int = 500):
    """Revenue made up for the test: weekends and the end of the year sell more."""
    rng = np.random.default_rng(1)
    for country, level in ((f"{c}{k}", 90.0 * k) for c in "ABC" for k in range(1, 5)):
        for i in range(n):
            day = FIRST + dt.timedelta(i)
            mean = level * (1.3 if day.weekday() > 4 else 1.0) * (1.6 if day.month > 10 else 1.0)
            yield day, country, float(mean * rng.uniform(0.5, 1.5))


def test_later_days_change_no_backtest(spark):
    rows = list(seasonal_rows())
    last = max(r[0] for r in rows)
    changed = [(d, c, v * 7 if d > last - dt.timedelta(28) else v) for d, c, v in rows]
    before, after = (revenue_forecast(spark.createDataFrame(r, SCHEMA)).toPandas() for r in (rows, changed))
    for frame in (before, after):
        frame.sort_values(["phase", "country", "date"], inplace=True, ignore_index=True)
    test = before["phase"] == "backtest"
    assert before[test][["date", "predicted", "baseline"]].equals(after[test][["date", "predicted", "baseline"]])
    assert not before[~test]["predicted"].equals(after[~test]["predicted"])
    error = lambda column: (before[test][column] - before[test]["actual"]).abs().sum()
    assert error("predicted") < error("baseline")
    assert before[~test]["actual"].isna().all()
    assert set(before[~test]["date"]) == {last + dt.timedelta(i) for i in range(1, 29)}


def test_short_and_empty_series(spark):
    rows = [(FIRST, "DE", 5.0), (FIRST + dt.timedelta(2), "DE", 6.0), (FIRST, "HU", -3.0)]
    found = revenue_forecast(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(found) == 2 * 2 * 28 and np.isfinite(found["predicted"]).all()
    known = found[(found["phase"] == "backtest") & (found["country"] == "DE")].set_index("date")["actual"]
    assert (known[FIRST], known[FIRST + dt.timedelta(1)], known.sum()) == (5.0, 0.0, 11.0)
    assert revenue_forecast(spark.createDataFrame([], SCHEMA)).count() == 0


def test_baseline_is_the_mean_of_the_same_weekday(spark):
    rows = [(FIRST + dt.timedelta(i), "DE", float(i)) for i in range(84)]
    found = revenue_forecast(spark.createDataFrame(rows, SCHEMA)).where("phase = 'forecast'").orderBy("date").collect()
    assert found[0].baseline == np.mean([56, 63, 70, 77]) and found[27].baseline == np.mean([62, 69, 76, 83])
