"""Monthly views and filled rates on the hand-made golden case."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest

import fixture_data as fx
from shopkpi.operators import kpis as K
from shopkpi.operators import rates as R


def _inputs(spark):
    return fx.orders(spark), fx.shops(spark), fx.costs(spark), R.rate_table(fx.replies(spark))


def test_revenue_that_cancels_out_gives_no_ratios(spark):
    _, shops, costs, rates = _inputs(spark)
    # In doubles, these add up to a tiny number that depends on their order.
    for revenues in itertools.permutations((0.3, -0.1, -0.2)):
        orders = fx.orders(spark, [(i, "2021-03-01 09:00:00", 1, "Audio", v, 0.0, "EUR") for i, v in enumerate(revenues)])
        (row,) = K.daily_kpis(orders.coalesce(1), shops, costs, rates).collect()
        assert (row.total_revenue, row.crr, row.revenue_share_per_category_after_discount) == (0.0, None, None)
