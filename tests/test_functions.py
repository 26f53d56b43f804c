"""Column functions and small DataFrame steps on rows built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import fixture_data as fx
from shopkpi import functions as fn
from shopkpi.operators import columns as C
from shopkpi.operators import rates as R


def _one_column(spark, values, kind=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", kind)]))


def test_country_from_shop_name(spark):
    df = _one_column(spark, ["store.de", "store.co.uk", "store.com", "x", None])
    got = [r[0] for r in df.select(fn.country_from_shop_name("v")).collect()]
    assert got == ["DE", "UK", "OM", "X", None]


def test_currency_label_cleaning(spark):
    values = ["Euro.", "Lo_cal!", "E UR", "Kč", "€", "euros", None, " e u r o ", "EUR　"]
    df = _one_column(spark, values)
    got = [r[0] for r in df.select(fn.normalize_currency_label("v")).collect()]
    assert got == ["EUR", "LOCAL", "EUR", "KČ", "", "EURS", "NAN", "EUR", "EUR"]


def test_strip_steps_keep_letters_digits_and_spaces(spark):
    df = _one_column(spark, ["a_b-c 1!", None])
    stripped = [r[0] for r in df.select(fn.strip_punctuation("v")).collect()]
    assert stripped == ["abc 1", None]
    compact = [r[0] for r in df.select(fn.strip_whitespace(fn.strip_punctuation("v"))).collect()]
    assert compact == ["abc1", "nan"]


def test_resolve_local_currency(spark):
    df = spark.createDataFrame([("LOCAL", "HUF"), ("EUR", "HUF"), ("USD", "GBP")], "l string, c string")
    got = [r[0] for r in df.select(fn.resolve_local_currency("l", "c")).collect()]
    assert got == ["HUF", "EUR", "USD"]


def test_round_half_even_like_the_report(spark):
    df = _one_column(spark, [0.625, 0.545, 0.575, 0.005, -0.001, None], T.DoubleType())
    got = [r[0] for r in df.select(fn.round_half_even("v")).collect()]
    assert got == [0.62, 0.55, 0.57, 0.0, 0.0, None]
    assert str(got[4]) == "0.0"


def test_divisions_by_zero_or_null_give_null(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, None), (10.0, 4.0)], "a double, b double")
    got = [tuple(r) for r in df.select(fn.cost_to_base("a", "b"), fn.cost_revenue_ratio("a", "b"),
                                        fn.category_revenue_share("a", "b")).collect()]
    assert got == [(None, None, None), (None, None, None), (2.5, 250.0, 250.0)]


def test_discount_to_base_keeps_eur_and_divides_others(spark):
    df = spark.createDataFrame([(-10.0, "EUR", 400.0), (-4000.0, "HUF", 400.0), (-5.0, "USD", 0.5)],
                               "d double, l string, r double")
    got = [r[0] for r in df.select(fn.discount_to_base("d", "l", "r")).collect()]
    assert got == [-10.0, -10.0, -10.0]


def test_to_calendar_date(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 1, 23, 59, 59, 999999),)], "t timestamp_ntz")
    assert df.select(fn.to_calendar_date("t")).first()[0] == dt.date(2021, 3, 1)
    text = _one_column(spark, ["03/01/2021"])
    assert text.select(fn.to_calendar_date("v", "MM/dd/yyyy")).first()[0] == dt.date(2021, 3, 1)


def test_rename_positional_fails_on_wrong_count(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    with pytest.raises(ValueError):
        C.rename_positional(df, ["date", "shop_id", "adv_cost_local_currency"])
    assert C.rename_positional(df.drop("d"), ["x", "y", "z"]).columns == ["x", "y", "z"]


def test_rename_substring_and_drop(spark):
    df = spark.createDataFrame([(1, 2)], "order_date int, first_order_date_seen int")
    assert C.rename_substring(df, "order_date", "date").columns == ["date", "first_date_seen"]
    assert C.drop_columns(df, ["order_date", "absent"]).columns == ["first_order_date_seen"]


def test_rate_table_ignores_order_key_form_and_repeats(spark):
    reordered = ('{"quotes":{"2021-03-02":{"CZK":20.0,"HUF":320.0},'
                 '"2021-03-01":{"GBP":0.625,"CZK":25.0,"HUF":400.0}}}')
    base = sorted(map(tuple, R.rate_table(fx.replies(spark)).collect()))
    other = sorted(map(tuple, R.rate_table(fx.replies(spark, [reordered, fx.REPLY])).collect()))
    assert base == other


def test_replies_without_quotes_are_rejected(spark):
    bodies = [fx.REPLY, '{"success": false, "error": {"code": 104}}', "<html>busy</html>"]
    rejected = R.rejected_replies(fx.replies(spark, bodies)).orderBy("response_id").collect()
    assert [(r.response_id, r.reason) for r in rejected] == [(2, "no_quotes"), (3, "not_json")]
    assert R.rate_table(fx.replies(spark, bodies)).count() == 8


def test_other_base_gives_no_rates(spark):
    usd = fx.replies(spark, source="USD")
    assert R.rate_table(usd).count() == 0
    assert [r.reason for r in R.rejected_replies(usd).collect()] == ["other_base"]


def test_scan_rate_history_filters_inside_the_map(spark):
    rows = R.scan_rate_history(fx.replies(spark), "2021-03-02", "2021-03-05", ["GBP", "CHF"]).collect()
    # 2021-03-02 has no GBP: one row with null currency and rate.
    assert [(r.date, r.currency, r.rate) for r in rows] == [(dt.date(2021, 3, 2), None, None)]


def test_currency_list_sorted_and_skips_nulls(spark):
    shops = fx.shops(spark, fx.SHOP_ROWS + [(7, "x.de", None), (8, "y.de", "EUR")])
    assert R.currency_list(shops).first()[0] == "CZK,EUR,GBP,HUF,PLN"
    assert R.order_date_bounds(fx.orders(spark)).first() == (dt.date(2021, 3, 1), dt.date(2021, 3, 3))
