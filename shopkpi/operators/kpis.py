"""Daily KPIs per country and product category.

The report needs, per day, country and category, the sum of net revenue and the largest
rate, and per day and country the revenue total and the largest shop ad cost:

* Shops, rates and costs are first joined into one table per shop-day, currency and
  country (the number of shops-row and cost-row pairs, the rate and the largest
  converted cost), so the order lines need one join on (day, shop), and the line
  multiplicity caused by repeated rows becomes a multiplication.
* Net revenue is worked out per line and summed map-side by day, country and category, so
  only sums leave a task. A discount that cancels a line's revenue gives exactly zero.

The day-country totals come from a window over the category groups.

Kept on purpose: a country's cost is the **largest** cost over its shops with orders that
day, never a sum; lines with no category count in the country total but get no row, so
shares may add up to less than 100; a null discount nulls a line's revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopkpi.functions import (
    category_revenue_share,
    cost_revenue_ratio,
    discount_to_base,
    net_revenue,
    normalize_currency_label,
    resolve_local_currency,
    round_half_even,
    to_calendar_date,
)
from shopkpi.operators import enrich as E
from shopkpi.schemas import REPORT_COLUMNS
from shopkpi.session import work_dir

MEASURES = (
    "total_revenue_by_category", "exchange_rate", "total_revenue", "crr",
    "revenue_share_per_category_after_discount",
)


def shop_day_pairs(shops: DataFrame, costs: DataFrame, rates: DataFrame) -> DataFrame:
    """Per shop-day, shop currency and country: the day's rate, over how many (shops row, cost
    row) ``pairs`` each line is repeated, and the largest converted cost.

    Identical shops rows fall into one group and raise its pair count, so every multiplicity
    of the per-line join is kept.
    """
    return pairs_of_days(E.shop_days(shops, costs, rates))


def pairs_of_days(days: DataFrame) -> DataFrame:
    """``shop_day_pairs`` from a ready ``shop_days`` table."""
    return days.groupBy(
        "date", "shop_id", "currency", "country", "conversion_rate"
    ).agg(F.count(F.lit(1)).alias("pairs"), F.max("adv_cost_eur").alias("adv_cost_eur"))


def category_day_groups(orders: DataFrame, shops: DataFrame, costs: DataFrame,
                        rates: DataFrame, base: str = "EUR") -> DataFrame:
    """Unrounded groups per ``date, country, product_category``, null keys kept:
    ``revenue`` (null when no line has a revenue), ``rate`` and ``cost`` maxima."""
    return groups_from_lines(orders, shop_day_pairs(shops, costs, rates), base)


def priced_lines(orders: DataFrame, pairs: DataFrame, base: str = "EUR", keep: tuple[str, ...] = ()) -> DataFrame:
    """Order lines with a shop-day of ``shop_day_pairs``: their ``date``, ``country`` and category,
    ``line_revenue`` over all pairs, rate and cost; ``keep`` names further columns to pass on."""
    lines = orders.select(
        to_calendar_date("order_date").alias("date"), "shop_id", "product_category",
        normalize_currency_label("discount_currency").alias("clean_label"),
        "revenue_before_discount", "discount", *keep,
    )
    joined = lines.join(pairs, ["date", "shop_id"], "inner").withColumn(
        "label", resolve_local_currency("clean_label", "currency")
    )
    revenue = net_revenue(
        "revenue_before_discount", discount_to_base("discount", "label", "conversion_rate", base))
    return joined.withColumn("line_revenue", revenue * F.col("pairs"))


def groups_from_lines(orders: DataFrame, pairs: DataFrame, base: str = "EUR") -> DataFrame:
    """``category_day_groups`` from order lines, also streamed ones, and ``shop_day_pairs``."""
    return (
        priced_lines(orders, pairs, base)
        .groupBy("date", "country", "product_category")
        .agg(F.sum("line_revenue").alias("revenue"), F.max("conversion_rate").alias("rate"),
             F.max("adv_cost_eur").alias("cost"))
    )


def _day_country() -> Window:
    return Window.partitionBy("date", "country")


def daily_country_totals(groups: DataFrame) -> DataFrame:
    """Per day and country: ``total_revenue`` (0 when no revenue), the largest rate and
    the largest shop ad cost; rows with a null country are left out."""
    return (
        groups.where(F.col("country").isNotNull())
        .groupBy("date", "country")
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
            F.max("rate").alias("conversion_rate"),
            F.max("cost").alias("adv_cost_eur"),
        )
    )


def daily_category_revenue(groups: DataFrame) -> DataFrame:
    """Per day, country and category: revenue (0 when none) and the largest rate."""
    return groups.where(
        F.col("country").isNotNull() & F.col("product_category").isNotNull()
    ).select(
        "date", "country", "product_category",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("total_revenue_by_category"),
        F.col("rate").alias("exchange_rate"),
    )


def join_category_totals(groups: DataFrame) -> DataFrame:
    """Category rows with their day-country total revenue and top ad cost, unrounded.

    A window over the groups replaces a join back of the totals;
    null categories count in the totals and are dropped only afterwards.
    """
    w = _day_country()
    return (
        groups.where(F.col("country").isNotNull())
        .select(
            "date", "country", "product_category",
            F.coalesce(F.col("revenue"), F.lit(0.0)).alias("total_revenue_by_category"),
            F.col("rate").alias("exchange_rate"),
            F.coalesce(F.sum("revenue").over(w), F.lit(0.0)).alias("total_revenue"),
            F.max("cost").over(w).alias("adv_cost_eur"),
        )
        .where(F.col("product_category").isNotNull())
    )


def cost_revenue_ratios(totals: DataFrame) -> DataFrame:
    """``crr``: the day-country ad cost as a percentage of its revenue, unrounded."""
    return totals.select(
        "date", "country", "total_revenue", "adv_cost_eur",
        cost_revenue_ratio("adv_cost_eur", "total_revenue").alias("crr"),
    )


def category_revenue_shares(category_totals: DataFrame) -> DataFrame:
    """``share``: each category's revenue as a percentage of its day-country total."""
    return category_totals.select(
        "date", "country", "product_category",
        category_revenue_share("total_revenue_by_category", "total_revenue").alias("share"),
    )


def round_measures(df: DataFrame, columns, digits: int = 2) -> DataFrame:
    """Round the named double columns half to even at ``digits`` places."""
    return df.withColumns({c: round_half_even(c, digits) for c in columns})


def report_from_category_totals(category_totals: DataFrame, base: str = "EUR") -> DataFrame:
    """The nine-column report from unrounded category rows with day-country totals."""
    report = category_totals.select(
        "date", "country", "product_category", "total_revenue_by_category", "exchange_rate",
        "total_revenue",
        cost_revenue_ratio("adv_cost_eur", "total_revenue").alias("crr"),
        category_revenue_share("total_revenue_by_category", "total_revenue").alias(
            "revenue_share_per_category_after_discount"
        ),
        F.lit(base).alias("base_currency"),
    )
    return round_measures(report, MEASURES).select(*REPORT_COLUMNS)


def daily_kpis(orders: DataFrame, shops: DataFrame, costs: DataFrame, rates: DataFrame,
               base: str = "EUR") -> DataFrame:
    """The daily report per country and category: revenue, share, rate and cost ratio,
    rounded to two places half to even."""
    groups = category_day_groups(orders, shops, costs, rates, base)
    return report_from_category_totals(join_category_totals(groups), base)


def report_order(report: DataFrame) -> DataFrame:
    """The report with ``position``: the 1-based rank by date, country and category.

    Ranks are computed per day and offset by the row counts of the earlier days, so no
    single task sorts the whole report; the per-day counts are one row per calendar day. The
    report is stored once for both.
    """
    work_dir(report.sparkSession)
    report = report.checkpoint()
    per_day = report.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    offsets = per_day.select(
        "date",
        (F.sum("rows").over(Window.orderBy("date")) - F.col("rows")).alias("offset"),
    )
    in_day = Window.partitionBy("date").orderBy("country", "product_category")
    return report.withColumn("rank_in_day", F.row_number().over(in_day)).join(
        offsets, "date"
    ).select(
        (F.col("offset") + F.col("rank_in_day")).cast("long").alias("position"),
        *report.columns,
    )
