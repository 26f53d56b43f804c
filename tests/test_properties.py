"""Properties of the report over generated order lines (made up for the tests)."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import fixture_data as fx
from shopkpi.operators import kpis as K
from shopkpi.operators import rates as R

SETTINGS = settings(max_examples=3, deadline=None, derandomize=True,
                    phases=[Phase.explicit, Phase.generate],
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

lines = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, 4, 5]),
        st.sampled_from(["2021-03-01 10:00:00", "2021-03-02 11:00:00"]),
        st.sampled_from(["Audio", "Kitchen", "Garden"]),
        st.integers(min_value=1, max_value=500).map(float),
        st.integers(min_value=-50, max_value=0).map(float),
        st.sampled_from(["EUR", "local", "HUF", " Euro.", "€"]),
    ),
    min_size=1, max_size=30,
)


def _rows(generated):
    return [(i + 1, when, shop, cat, gross, disc, label)
            for i, (shop, when, cat, gross, disc, label) in enumerate(generated)]


def _report(spark, order_rows, cost_rows=None, payloads=None):
    return K.daily_kpis(fx.orders(spark, order_rows), fx.shops(spark),
                        fx.costs(spark, cost_rows), R.rate_table(fx.replies(spark, payloads)))


@SETTINGS
@given(lines)
def test_unrounded_shares_add_up_to_100(spark, generated):
    orders = fx.orders(spark, _rows(generated))
    groups = K.category_day_groups(orders, fx.shops(spark), fx.costs(spark),
                                   R.rate_table(fx.replies(spark)))
    shares = K.category_revenue_shares(K.join_category_totals(groups))
    totals = K.daily_country_totals(groups).where(F.col("total_revenue") != 0)
    summed = shares.groupBy("date", "country").agg(F.sum("share").alias("s")) \
        .join(totals, ["date", "country"], "left_semi").collect()
    assert all(abs(r.s - 100.0) < 1e-6 for r in summed)


@SETTINGS
@given(lines)
def test_scaling_a_currency_leaves_revenue_alone(spark, generated):
    rows = _rows(generated)
    # In the HUF shop every label but EUR is local money, a bare symbol included.
    scaled_rows = [(i, w, s, c, g, d * 2 if s == 2 and label in ("local", "HUF", "€") else d, label)
                   for i, w, s, c, g, d, label in rows]
    scaled_costs = [(d, s, c * 2 if s == 2 else c) for d, s, c in fx.COST_ROWS]
    scaled_reply = fx.REPLY.replace("400.0", "800.0").replace("320.0", "640.0")
    keep = [c for c in _report(spark, rows).columns if c != "exchange_rate"]
    base = sorted(map(tuple, _report(spark, rows).select(*keep).collect()), key=str)
    scaled = sorted(map(tuple, _report(spark, scaled_rows, scaled_costs, [scaled_reply])
                        .select(*keep).collect()), key=str)
    assert base == scaled


@SETTINGS
@given(lines, st.integers(min_value=0, max_value=1000))
def test_row_order_does_not_matter(spark, generated, seed):
    rows = _rows(generated)
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    first = sorted(map(tuple, _report(spark, rows).collect()), key=str)
    second = sorted(map(tuple, _report(spark, shuffled).collect()), key=str)
    assert first == second
