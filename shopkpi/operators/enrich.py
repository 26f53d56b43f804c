"""Per-line enrichment: shops, daily rates and daily advertising costs joined to orders.

Join strategy. No side carries a hint: the planner broadcasts rates, shops and costs only
when their measured size is under the broadcast threshold and
otherwise shuffles, and adaptive execution re-plans from runtime sizes and splits a skewed
shop-day key on the orders side. In the whole enrichment the order lines meet a single
shop-day table (costs, shops and rates joined first), so they are shuffled at most once.

Semantics kept on purpose. Null keys never match. Repeated shops rows or cost rows
multiply lines, and a line with no shop, no rate row or no cost row is dropped; the audits
in ``operators.audits`` list such lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkpi.functions import (
    cost_to_base,
    country_from_shop_name,
    discount_to_base,
    net_revenue,
    normalize_currency_label,
    resolve_local_currency,
    to_calendar_date,
    to_double,
)
from shopkpi.schemas import ENRICHED_COLUMNS


def rate_lookup(rates: DataFrame) -> DataFrame:
    """The rate table narrowed to its join keys and rate."""
    return rates.select("date", "currency", "conversion_rate")


def shops_with_country(shops: DataFrame) -> DataFrame:
    """Shops with ``country`` derived from the web name, computed once per shop."""
    return shops.select(
        "shop_id", "shop_name", "currency", country_from_shop_name("shop_name").alias("country")
    )


def join_costs_shops(costs: DataFrame, shops: DataFrame) -> DataFrame:
    """Each cost row paired with every shops row of equal ``shop_id``."""
    return costs.select(
        "date", "shop_id", to_double("adv_cost_local_currency").alias("adv_cost_local_currency")
    ).join(shops_with_country(shops), "shop_id", "inner").select(
        "date", "shop_id", "adv_cost_local_currency", "shop_name", "currency", "country"
    )


def join_costs_rates(costs_shops: DataFrame, rates: DataFrame) -> DataFrame:
    """That day's rate of the shop's currency, or null; every cost row is kept once."""
    return costs_shops.join(rate_lookup(rates), ["date", "currency"], "left").select(
        *costs_shops.columns, "conversion_rate"
    )


def convert_costs(costs_rates: DataFrame) -> DataFrame:
    """Add ``adv_cost_eur``: local cost divided by the rate."""
    return costs_rates.withColumn(
        "adv_cost_eur", cost_to_base("adv_cost_local_currency", "conversion_rate")
    )


def costs_in_base(costs: DataFrame, shops: DataFrame, rates: DataFrame) -> DataFrame:
    """Shop-day costs with shop, rate and converted amount."""
    return convert_costs(join_costs_rates(join_costs_shops(costs, shops), rates))


def cost_keys_and_amounts(converted_costs: DataFrame) -> DataFrame:
    """Converted costs narrowed to ``date, shop_id`` and the two amounts."""
    return converted_costs.select("date", "shop_id", "adv_cost_local_currency", "adv_cost_eur")


def join_orders_shops(orders: DataFrame, shops: DataFrame) -> DataFrame:
    """All order columns, plus the shop's name, currency and country, per matching shops row."""
    return orders.join(shops_with_country(shops), "shop_id", "inner").select(
        *orders.columns, "shop_name", "currency", "country"
    )


def label_orders(orders_shops: DataFrame) -> DataFrame:
    """Add ``clean_label`` and ``label`` (``LOCAL`` resolved to the shop's currency)."""
    clean = normalize_currency_label("discount_currency")
    return orders_shops.withColumn("clean_label", clean).withColumn(
        "label", resolve_local_currency("clean_label", "currency")
    )


def join_orders_rates(orders_shops: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``date`` (order day) and that day's rate of the shop's currency; lines without
    a rate row are dropped, a quoted day without the code keeps a null rate."""
    dated = orders_shops.withColumn("date", to_calendar_date("order_date"))
    return dated.join(rate_lookup(rates), ["date", "currency"], "inner")


def convert_discounts(orders_rates: DataFrame, base: str = "EUR") -> DataFrame:
    """Add ``discount_eur``; needs ``label`` and ``conversion_rate``."""
    return orders_rates.withColumn(
        "discount_eur", discount_to_base("discount", "label", "conversion_rate", base)
    )


def join_orders_costs(orders_converted: DataFrame, cost_amounts: DataFrame) -> DataFrame:
    """Repeat the shop's whole daily cost on each of its lines that day."""
    return orders_converted.join(cost_amounts, ["date", "shop_id"], "inner")


def shop_days(shops: DataFrame, costs: DataFrame, rates: DataFrame) -> DataFrame:
    """Everything an order line takes from its shop-day, one row per combination of a
    converted cost row and a shops row of the shop: ``date, shop_id, shop_name, currency,
    country, conversion_rate, adv_cost_local_currency, adv_cost_eur``.

    The inner joins of a line with its shops row, that day's rate and the day's cost rows
    all agree on ``date`` and ``shop_id``, so they are done here, on the cost side, and the
    lines then need a single join on ``date, shop_id``. This side grows with shops times
    days, not with order lines.
    """
    amounts = cost_keys_and_amounts(costs_in_base(costs, shops, rates))
    return (
        amounts.join(shops_with_country(shops), "shop_id", "inner")
        .join(rate_lookup(rates), ["date", "currency"], "inner")
        .select("date", "shop_id", "shop_name", "currency", "country", "conversion_rate",
                "adv_cost_local_currency", "adv_cost_eur")
    )


def enrich_orders(orders: DataFrame, shops: DataFrame, costs: DataFrame, rates: DataFrame,
                  base: str = "EUR") -> DataFrame:
    """Clean order lines and attach shop, country, daily rate and ad cost; ``total_revenue``
    is gross revenue plus the converted signed discount, per line.

    The order lines, by far the largest input, go through one shuffle join on ``date,
    shop_id`` with ``shop_days``; adaptive execution splits the partitions of a very large
    shop's days.
    """
    return enrich_lines(orders, shop_days(shops, costs, rates), base)


def enrich_lines(orders: DataFrame, days: DataFrame, base: str = "EUR") -> DataFrame:
    """``enrich_orders`` from a ready ``shop_days`` table."""
    lines = orders.drop("year", "month", "day").withColumn("date", to_calendar_date("order_date"))
    joined = lines.join(days, ["date", "shop_id"], "inner")
    converted = convert_discounts(label_orders(joined), base).withColumn(
        "total_revenue", net_revenue("revenue_before_discount", "discount_eur")
    )
    # The cleaned, resolved label replaces the raw one, as the report's input.
    return converted.withColumn("discount_currency", F.col("label")).select(*ENRICHED_COLUMNS)
