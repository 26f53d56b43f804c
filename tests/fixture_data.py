"""A hand-made golden case: six shops, one rate reply, twelve cost rows, sixteen order
lines, and the report worked out by hand from the rules of the job.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopkpi.schemas import AD_COSTS, ORDER_LINES, RATE_RESPONSES, SHOPS

SHOP_ROWS = [
    (1, "store.de", "EUR"),
    (2, "store.hu", "HUF"),
    (3, "store.cz", "CZK"),
    (4, "store.co.uk", "GBP"),
    (5, "outlet.DE", "EUR"),
    (6, "store.pl", "PLN"),
]

# PLN is never quoted, and GBP is missing on the second day.
REPLY = ('{"quotes": {"2021-03-01": {"EURHUF": 400.0, "EURCZK": 25.0, "EURGBP": 0.625},'
         ' "2021-03-02": {"EURHUF": 320.0, "EURCZK": 20.0}}}')

COST_ROWS = [
    ("2021-03-01", 1, 30.0), ("2021-03-01", 2, 8000.0), ("2021-03-01", 3, 250.0),
    ("2021-03-01", 4, 5.0), ("2021-03-01", 5, 10.0), ("2021-03-01", 6, 45.0),
    ("2021-03-01", 9, 99.0), ("2021-03-02", 2, 3200.0), ("2021-03-02", 3, 100.0),
    ("2021-03-02", 4, 8.0), ("2021-03-02", 5, 7.0), ("2021-03-03", 1, 12.0),
]

# order_id, order_date, shop_id, category, gross, discount, discount label
ORDER_ROWS = [
    (1, "2021-03-01 09:00:00", 1, "Audio", 100.0, -10.0, "EUR"),
    (2, "2021-03-01 23:59:59", 1, "Kitchen", 70.0, -10.0, "local"),
    (3, "2021-03-01 10:00:00", 5, "Audio", 50.0, 0.0, " Euro."),
    (4, "2021-03-01 10:00:00", 2, "Audio", 110.0, -4000.0, "Lo_cal!"),
    (5, "2021-03-01 10:00:00", 2, "Kitchen", 65.0, -5.0, "e u r o"),
    (6, "2021-03-01 10:00:00", 3, "Audio", 62.0, -50.0, "€"),
    (7, "2021-03-01 10:00:00", 3, None, 44.0, -100.0, None),
    (8, "2021-03-01 10:00:00", 4, "Audio", 72.0, -5.0, "USD"),
    (9, "2021-03-01 10:00:00", 4, "Kitchen", 30.0, None, "EUR"),
    (10, "2021-03-01 10:00:00", 6, "Audio", 10.0, 0.0, "EUR"),
    (11, "2021-03-01 10:00:00", 9, "Audio", 10.0, 0.0, "EUR"),
    (12, "2021-03-02 00:00:00", 1, "Audio", 10.0, 0.0, "EUR"),
    (13, "2021-03-02 10:00:00", 2, "Audio", 10.0, -3200.0, "HUF"),
    (14, "2021-03-02 10:00:00", 3, "Audio", 31.0, -20.0, "euros"),
    (15, "2021-03-02 10:00:00", 4, "Audio", 20.0, -2.0, "EUR"),
    (16, "2021-03-03 10:00:00", 1, "Audio", 10.0, 0.0, "EUR"),
]

# date, country, category, category revenue, rate, country-day revenue, crr, share
EXPECTED_REPORT = [
    ("2021-03-01", "CZ", "Audio", 60.0, 25.0, 100.0, 10.0, 60.0),
    ("2021-03-01", "DE", "Audio", 140.0, 1.0, 200.0, 15.0, 70.0),
    ("2021-03-01", "DE", "Kitchen", 60.0, 1.0, 200.0, 15.0, 30.0),
    ("2021-03-01", "HU", "Audio", 100.0, 400.0, 160.0, 12.5, 62.5),
    ("2021-03-01", "HU", "Kitchen", 60.0, 400.0, 160.0, 12.5, 37.5),
    ("2021-03-01", "UK", "Audio", 64.0, 0.62, 64.0, 12.5, 100.0),
    ("2021-03-01", "UK", "Kitchen", 0.0, 0.62, 64.0, 12.5, 0.0),
    ("2021-03-02", "CZ", "Audio", 30.0, 20.0, 30.0, 16.67, 100.0),
    ("2021-03-02", "HU", "Audio", 0.0, 320.0, 0.0, None, None),
    ("2021-03-02", "UK", "Audio", 18.0, None, 18.0, None, 100.0),
]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def shops(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else SHOP_ROWS, SHOPS)


def replies(spark: SparkSession, payloads=None, source: str = "EUR") -> DataFrame:
    payloads = payloads if payloads is not None else [REPLY]
    rows = [
        (i + 1, _ts("2021-03-03 08:00:00"), source, dt.date(2021, 3, 1), dt.date(2021, 3, 2),
         "HUF,CZK,GBP", 200, body)
        for i, body in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, RATE_RESPONSES)


def costs(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows if rows is not None else COST_ROWS
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), s, c) for d, s, c in rows], AD_COSTS
    )


def orders(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows if rows is not None else ORDER_ROWS
    out = []
    for order_id, when, shop, category, gross, disc, label in rows:
        stamp = _ts(when)
        out.append((order_id, 1, stamp, stamp.year, stamp.month, stamp.day, shop, category,
                    f"SKU{order_id}", 1, gross, disc, label, stamp + dt.timedelta(hours=1)))
    return spark.createDataFrame(out, ORDER_LINES)


def expected_report() -> list[tuple]:
    return [
        (dt.date.fromisoformat(d), c, k, rev, rate, tot, crr, share, "EUR")
        for d, c, k, rev, rate, tot, crr, share in EXPECTED_REPORT
    ]
