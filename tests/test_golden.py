"""The report and its building blocks on the hand-made golden case."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import fixture_data as fx
from shopkpi.operators import audits as A
from shopkpi.operators import enrich as E
from shopkpi.operators import kpis as K
from shopkpi.operators import rates as R


def _inputs(spark):
    return fx.orders(spark), fx.shops(spark), fx.costs(spark), R.rate_table(fx.replies(spark))


def test_rate_table_has_every_quoted_day_and_code(spark):
    rates = R.rate_table(fx.replies(spark))
    rows = {(r.date.isoformat(), r.currency): r.conversion_rate for r in rates.collect()}
    assert len(rows) == 8
    assert rows[("2021-03-01", "EUR")] == 1.0
    assert rows[("2021-03-02", "GBP")] is None
    assert rows[("2021-03-02", "HUF")] == 320.0
    assert {r.base_currency for r in rates.collect()} == {"EUR"}


def test_enriched_lines_survive_the_joins(spark):
    enriched = E.enrich_orders(*_inputs(spark))
    kept = sorted(r.order_id for r in enriched.collect())
    # 11 has no shop, 10 an unquoted currency, 16 an unquoted day and 12 no cost row.
    assert kept == [1, 2, 3, 4, 5, 6, 7, 8, 9, 13, 14, 15]
    labels = {r.order_id: r.discount_currency for r in enriched.collect()}
    assert labels[2] == "EUR" and labels[4] == "HUF" and labels[6] == ""
    assert labels[7] == "NAN" and labels[14] == "EURS" and labels[8] == "USD"


def test_daily_kpis_golden_report(spark):
    report = K.daily_kpis(*_inputs(spark)).orderBy("date", "country", "product_category")
    assert [tuple(r) for r in report.collect()] == fx.expected_report()


def test_report_order_positions(spark):
    ordered = K.report_order(K.daily_kpis(*_inputs(spark))).orderBy("position").collect()
    assert [r.position for r in ordered] == list(range(1, 11))
    keys = [(r.date, r.country, r.product_category) for r in ordered]
    assert keys == sorted(keys)


def test_repeated_cost_row_doubles_the_shops_revenue(spark):
    doubled = fx.COST_ROWS + [("2021-03-01", 2, 8000.0)]
    orders, shops, _, rates = _inputs(spark)
    report = K.daily_kpis(orders, shops, fx.costs(spark, doubled), rates)
    hu = report.where((F.col("date") == dt.date(2021, 3, 1)) & (F.col("country") == "HU")).collect()
    assert {r.total_revenue for r in hu} == {320.0}
    assert {r.crr for r in hu} == {6.25}


def test_null_shop_id_never_matches(spark):
    shops = fx.shops(spark, fx.SHOP_ROWS + [(None, "nowhere.de", "EUR")])
    rows = fx.ORDER_ROWS + [(99, "2021-03-01 10:00:00", None, "Audio", 5.0, 0.0, "EUR")]
    joined = E.join_orders_shops(fx.orders(spark, rows), shops)
    assert joined.where(F.col("order_id") == 99).count() == 0


def test_country_day_cost_is_the_largest_shop_cost(spark):
    totals = K.daily_country_totals(K.category_day_groups(*_inputs(spark)))
    de = totals.where((F.col("date") == dt.date(2021, 3, 1)) & (F.col("country") == "DE")).first()
    assert de.adv_cost_eur == 30.0 and de.total_revenue == 200.0


def test_discounts_that_cancel_revenue_give_no_ratio_and_no_share(spark):
    # Three lines of 0.1 EUR, each with a discount of exactly 0.1 EUR in HUF (rate 320).
    rows = [(i, "2021-03-02 10:00:00", 2, "Audio", 0.1, -32.0, "HUF") for i in (1, 2, 3)]
    _, shops, costs, rates = _inputs(spark)
    row = K.daily_kpis(fx.orders(spark, rows), shops, costs, rates).first()
    assert (row.total_revenue, row.crr, row.revenue_share_per_category_after_discount) == (0.0, None, None)


def test_line_sums_are_formed_before_they_are_shuffled(spark):
    plan = K.category_day_groups(*_inputs(spark))._jdf.queryExecution().executedPlan().toString()
    final, partial = plan.index("functions=[sum(line_revenue"), plan.index("functions=[partial_sum(line_revenue")
    assert "Exchange hashpartitioning(date" in plan[final:partial]


def test_only_replies_that_are_json_as_a_whole_give_rates(spark):
    # Deliberately damaged replies: stray text, two values, cut off, an error page, no text.
    bad = [fx.REPLY + " stray", fx.REPLY + "," + fx.REPLY, fx.REPLY[:-1], "<html></html>", "", None]
    replies = fx.replies(spark, [fx.REPLY, f" {fx.REPLY}\n", *bad])
    assert {r.response_id for r in R.extract_quotes(replies).collect()} == {1, 2}
    rejected = {r.response_id: r.reason for r in R.rejected_replies(replies).collect()}
    assert rejected == {i: "not_json" for i in range(3, 9)}


def test_audits_of_a_few_lines(spark):
    _, shops, costs, rates = _inputs(spark)
    dropped = A.dropped_orders_audit(fx.orders(spark), shops, costs, rates, ids=("order_id",)).collect()
    assert {r.order_id: r.reason for r in dropped} == {10: "no_rate", 11: "no_shop", 12: "no_cost", 16: "no_rate"}
    # Only shop 5 has a cost but no order on 2 March, and shop 6's currency has no rate;
    # 3 March has no rates at all.
    unused = A.unused_ad_spend(fx.orders(spark), shops, costs, rates).collect()
    assert {(r.date.day, r.shop_id) for r in unused} == {(2, 5), (1, 6), (3, 1)}
