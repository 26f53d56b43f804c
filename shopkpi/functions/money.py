"""Currency conversion, revenue, ratios and report rounding.

A zero or null divisor gives null, independent of the session's ANSI setting. A rate is units of local currency per one unit of the base, so
conversion to the base divides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Sums of money closer to zero than this have cancelled out; what is left is a rounding error
#: that depends on the order of the rows.
NO_AMOUNT = 1e-6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cost_to_base(cost: Column | str, rate: Column | str) -> Column:
    """Local advertising cost in the base currency."""
    return F.try_divide(_col(cost), _col(rate))


def discount_to_base(discount: Column | str, label: Column | str, rate: Column | str,
                     base: str = "EUR") -> Column:
    """Keep a discount labelled with the base code; divide any other by the shop's rate.

    Any other label, including a foreign code such as ``USD``, is read as the shop's
    currency, since only the shop's rate is joined.
    """
    discount = _col(discount)
    return F.when(_col(label) == F.lit(base), discount).otherwise(
        F.try_divide(discount, _col(rate))
    )


def net_revenue(gross: Column | str, discount_base: Column | str) -> Column:
    """Gross revenue (already in the base currency) plus the signed converted discount."""
    return _col(gross) + _col(discount_base)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``part`` as a percentage of ``whole``; null when that is null, or zero but for rounding."""
    return F.when(F.abs(_col(whole)) > F.lit(NO_AMOUNT), _col(part) / _col(whole) * F.lit(100.0))


def cost_revenue_ratio(cost: Column | str, revenue: Column | str) -> Column:
    """Advertising cost as a percentage of revenue; null on a zero or null revenue."""
    return percentage(cost, revenue)


def category_revenue_share(part: Column | str, total: Column | str) -> Column:
    """A category's share of its country-day revenue in percent."""
    return percentage(part, total)


def round_half_even(value: Column | str, digits: int = 2) -> Column:
    """Scale by 10**digits in double arithmetic, round half to even, unscale.

    ``rint`` rounds the scaled double exactly like NumPy's ``around``; ``bround`` and
    ``round`` work in decimal and differ on values such as 0.575. Adding 0.0 turns a
    negative zero into zero.
    """
    scale = float(10 ** digits)
    return F.rint(_col(value) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
