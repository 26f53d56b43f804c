"""Quoted codes, the scope of the rate history, and rate joins with broadcasting on and off."""

from __future__ import annotations

import datetime as dt

from shopkpi.operators import rates as R

QUOTES = "response_id string, date date, key_pos int, currency string, rate double"


def _quotes(spark):
    d1, d2, d3 = dt.date(2021, 3, 1), dt.date(2021, 3, 2), dt.date(2021, 3, 3)
    rows = [
        ("r2", d1, 0, "GBP", 0.86),
        ("r1", d2, 1, "HUF", 360.0),
        ("r1", d2, 0, "CZK", 26.1),
        ("r1", d1, 2, "EUR", 1.0),       # the base itself is not a pivot column
        ("r3", d3, None, None, None),    # a quoted day with an empty object
        ("r3", None, 0, "SEK", 10.1),    # an unreadable date text
        ("r3", d1, 0, "GBP", 0.87),      # a repeated code
    ]
    return spark.createDataFrame(rows, QUOTES)


def test_quoted_codes_in_first_seen_order(spark):
    # (r1, d1) has only the base; (r1, d2) gives CZK at position 0 before HUF at 1;
    # r2 then gives GBP; r3's null date sorts before its dates, as in Spark.
    assert R.quoted_codes(_quotes(spark)) == ["CZK", "HUF", "GBP", "SEK"]


def test_quoted_codes_empty(spark):
    assert R.quoted_codes(spark.createDataFrame([], QUOTES)) == []


def test_table_has_every_day_and_code(spark):
    # Three quoted days and the unreadable one, each with four codes and the base.
    assert R.rates_from_quotes(_quotes(spark)).count() == 4 * 5


def test_rate_scope_equals_bounds_and_currency_list(spark):
    orders = spark.createDataFrame(
        [(dt.datetime(2021, 3, 5, 23, 59),), (dt.datetime(2021, 3, 1, 0, 0),), (None,)],
        "order_date timestamp",
    )
    shops = spark.createDataFrame(
        [(1, "a.hu", "HUF"), (2, "b.cz", None), (3, "c.cz", "CZK"), (3, "c.cz", "CZK")],
        "shop_id int, shop_name string, currency string",
    )
    scope = R.rate_scope(orders, shops).first()
    bounds = R.order_date_bounds(orders).first()
    assert (scope["from_date"], scope["to_date"]) == (bounds["from_date"], bounds["to_date"])
    assert scope["currencies"] == R.currency_list(shops).first()["currencies"] == "CZK,HUF"


def test_rate_scope_empty(spark):
    orders = spark.createDataFrame([], "order_date timestamp")
    shops = spark.createDataFrame([], "shop_id int, shop_name string, currency string")
    scope = R.rate_scope(orders, shops).first()
    assert scope["from_date"] is None and scope["currencies"] == ""


def test_rate_join_is_the_same_with_and_without_broadcasting(spark):
    import fixture_data as fx
    from shopkpi.operators.enrich import join_orders_rates, join_orders_shops

    def joined() -> list[str]:
        lines = join_orders_rates(join_orders_shops(fx.orders(spark), fx.shops(spark)),
                                  R.rate_table(fx.replies(spark)))
        assert "ResolvedHint" not in lines._jdf.queryExecution().analyzed().toString()
        return sorted(map(str, lines.collect()))

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        shuffled = joined()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
        assert shuffled and joined() == shuffled
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
