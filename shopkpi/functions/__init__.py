"""Column -> Column helpers: label cleaning, calendar days, money arithmetic and rounding."""

from shopkpi.functions.dates import to_calendar_date, to_double
from shopkpi.functions.labels import (
    country_from_shop_name,
    normalize_currency_label,
    resolve_local_currency,
    strip_punctuation,
    strip_whitespace,
)
from shopkpi.functions.money import (
    category_revenue_share,
    cost_revenue_ratio,
    cost_to_base,
    discount_to_base,
    net_revenue,
    percentage,
    round_half_even,
)

__all__ = [
    "category_revenue_share", "cost_revenue_ratio", "cost_to_base", "country_from_shop_name",
    "discount_to_base", "net_revenue", "normalize_currency_label", "percentage", "resolve_local_currency",
    "round_half_even", "strip_punctuation", "strip_whitespace", "to_calendar_date", "to_double",
]
