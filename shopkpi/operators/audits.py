"""Data-quality audits: where rows silently leave the report, and why.

Each audit is a set of joins against distinct key sets (anti and left joins), so it
scales like the enrichment itself and never gathers rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkpi.functions import normalize_currency_label, to_calendar_date
from shopkpi.operators.enrich import costs_in_base, rate_lookup


def rated_shop_days(days: DataFrame, shops: DataFrame, rates: DataFrame) -> DataFrame:
    """Those of the ``shop_id, date`` pairs on which some shops row's currency has a rate row."""
    return (
        days.join(shops.select("shop_id", "currency"), "shop_id", "inner")
        .join(rate_lookup(rates).select("date", "currency"), ["date", "currency"], "left_semi")
        .select("shop_id", "date")
        .distinct()
    )


def dropped_orders_audit(orders: DataFrame, shops: DataFrame, costs: DataFrame,
                         rates: DataFrame,
                         ids: tuple[str, ...] = ("order_id", "line_no", "exported_at")) -> DataFrame:
    """Every order line that yields no enriched row, with the first reason it is lost:
    ``no_shop``, then ``no_rate``, then ``no_cost``. Repeated lines give repeated rows.

    ``ids`` are the columns that name a line in the output, before ``shop_id, date,
    reason``; lines decoded from workbooks are named by file and order id instead.
    """
    lines = orders.select(*ids, "shop_id", to_calendar_date("order_date").alias("date"))
    known = shops.where(F.col("shop_id").isNotNull()).select("shop_id").distinct() \
        .withColumn("has_shop", F.lit(True))
    days = lines.select("shop_id", "date").distinct()
    rated = rated_shop_days(days, shops, rates).withColumn("has_rate", F.lit(True))
    costed = costs.select("date", "shop_id").distinct().withColumn("has_cost", F.lit(True))
    # All flags in one table of the lines' shop-days, so that the lines take one join.
    flags = (
        days.join(known, "shop_id", "left").join(rated, ["shop_id", "date"], "left")
        .join(costed, ["shop_id", "date"], "left").withColumnsRenamed({"shop_id": "flag_shop", "date": "flag_date"})
    )
    flagged = lines.join(flags, F.col("shop_id").eqNullSafe(F.col("flag_shop"))
                         & F.col("date").eqNullSafe(F.col("flag_date")), "left")
    reason = (
        F.when(F.col("has_shop").isNull(), F.lit("no_shop"))
        .when(F.col("has_rate").isNull(), F.lit("no_rate"))
        .when(F.col("has_cost").isNull(), F.lit("no_cost"))
    )
    return flagged.select(*ids, "shop_id", "date", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def day_currency_grid(orders: DataFrame, shops: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order day, times every distinct
    currency of the shop list.

    One global aggregate over order days and shop currencies gives the two bounds and the
    set of codes (partial aggregates combine map-side; the set holds distinct currency
    texts only), and the grid is exploded from that one row, with no join.
    """
    days = orders.select(to_calendar_date("order_date").alias("day"),
                         F.lit(None).cast("string").alias("code"))
    codes = shops.select(F.lit(None).cast("date").alias("day"), F.col("currency").alias("code"))
    scope = days.unionByName(codes).agg(
        F.min("day").alias("from_date"), F.max("day").alias("to_date"),
        F.collect_set("code").alias("codes"),
    )
    return scope.select(
        F.explode(F.sequence("from_date", "to_date")).alias("date"), "codes"
    ).select("date", F.explode("codes").alias("currency"))


def rate_gaps_report(orders: DataFrame, shops: DataFrame, rates: DataFrame) -> DataFrame:
    """Per order day (first to last) and shop currency without a usable rate: ``gap`` is
    ``no_date`` (day absent from the rate table), ``not_quoted`` (no row for the
    currency) or ``null_rate``; ``affected_lines`` counts the shop-joined lines."""
    grid = day_currency_grid(orders, shops)
    rate_days = rates.select("date").distinct().withColumn("has_day", F.lit(True))
    cells = rates.select(
        "date", "currency", F.lit(True).alias("has_row"),
        F.col("conversion_rate").isNotNull().alias("has_value"),
    )
    gaps = (
        grid.join(rate_days, "date", "left")
        .join(cells, ["date", "currency"], "left")
        .select(
            "date", "currency",
            F.when(F.col("has_day").isNull(), F.lit("no_date"))
            .when(F.col("has_row").isNull(), F.lit("not_quoted"))
            .when(~F.col("has_value"), F.lit("null_rate"))
            .alias("gap"),
        )
        .where(F.col("gap").isNotNull())
    )
    per_shop_day = (
        orders.where(F.col("shop_id").isNotNull())
        .groupBy(to_calendar_date("order_date").alias("date"), "shop_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    affected = (
        per_shop_day.join(shops.select("shop_id", "currency"), "shop_id", "inner")
        .groupBy("date", "currency")
        .agg(F.sum("lines").alias("affected_lines"))
    )
    return gaps.join(affected, ["date", "currency"], "left").select(
        "date", "currency", "gap",
        F.coalesce(F.col("affected_lines"), F.lit(0)).cast("long").alias("affected_lines"),
    )


def duplicate_cost_keys(costs: DataFrame) -> DataFrame:
    """Shop-days with two or more cost rows, which multiply the shop's lines."""
    return (
        costs.groupBy("date", "shop_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("adv_cost_local_currency").alias("distinct_amounts"),
            F.min("adv_cost_local_currency").alias("min_cost"),
            F.max("adv_cost_local_currency").alias("max_cost"),
        )
        .where(F.col("rows") >= 2)
    )


def duplicate_shop_ids(shops: DataFrame) -> DataFrame:
    """Shop ids listed two or more times, with their distinct names and currencies."""
    return (
        shops.where(F.col("shop_id").isNotNull())
        .groupBy("shop_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("shop_name").alias("distinct_names"),
            F.count_distinct("currency").alias("distinct_currencies"),
        )
        .where(F.col("rows") >= 2)
    )


def currency_label_profile(orders: DataFrame) -> DataFrame:
    """Each distinct raw discount label (null included), its cleaned form and line count.

    Lines are counted first and each distinct label is cleaned once.
    """
    return (
        orders.groupBy("discount_currency")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("discount_currency",
                normalize_currency_label("discount_currency").alias("clean_label"), "lines")
    )


def unused_ad_spend(orders: DataFrame, shops: DataFrame, costs: DataFrame,
                    rates: DataFrame) -> DataFrame:
    """Converted cost rows whose shop-day has no order line with a rate row."""
    order_days = (
        orders.where(F.col("shop_id").isNotNull())
        .select(to_calendar_date("order_date").alias("date"), "shop_id")
        .distinct()
    )
    active = rated_shop_days(order_days, shops, rates)
    return costs_in_base(costs, shops, rates).join(
        active, ["date", "shop_id"], "left_anti"
    ).select("date", "shop_id", "country", "adv_cost_local_currency", "adv_cost_eur")
