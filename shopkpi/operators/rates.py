"""Stored exchange-rate replies to daily rate tables.

A reply body holds ``quotes``: date text (``yyyy-MM-dd``) -> key -> rate, where a key is
the base plus a code (``EURHUF``) or the bare code (``HUF``); the code is always the last
three characters. A rate is units of the code per one unit of the base.

The rate table holds at most one row per quoted day and code. The one small action that
names the pivot columns also counts the quoted days, so that product is known before any
join: the table is hinted for broadcast only when it fits under the session's broadcast
threshold, and otherwise the planner and adaptive execution choose the join from sizes.
Replies are parsed with ``from_json`` on the JVM, one reply per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkpi.functions.dates import to_calendar_date
from shopkpi.operators.columns import tag_base_currency

QUOTES_SCHEMA = "quotes map<string, map<string, double>>"
DATE_FORMAT = "yyyy-MM-dd"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each payload; adds ``quotes`` (null when absent) and ``is_json``.

    The parser reads the first value of a text and ignores what follows. Wrapped in brackets,
    a reply must be one whole value: cut-off, doubled or trailing text makes it no JSON.
    """
    whole = F.concat(F.lit("["), F.col("payload"), F.lit("]"))
    is_json = F.coalesce(F.json_array_length(whole) == 1, F.lit(False)) & F.json_object_keys("payload").isNotNull()
    return replies.withColumns({
        "quotes": F.when(is_json, F.from_json("payload", QUOTES_SCHEMA)["quotes"]),
        "is_json": is_json,
    })


def rejected_replies(replies: DataFrame, base: str | None = "EUR") -> DataFrame:
    """Replies that give no rates, with the reason: ``not_json``, ``no_quotes`` or ``other_base``.

    With ``base=None`` only unparsable replies are listed. A live fetch would stop the
    job on such a reply; stored replies are kept and listed instead.
    """
    parsed = parse_replies(replies)
    reason = (
        F.when(~F.col("is_json"), F.lit("not_json"))
        .when(F.col("quotes").isNull(), F.lit("no_quotes"))
    )
    if base is not None:
        reason = reason.when(F.col("source") != F.lit(base), F.lit("other_base"))
    return (
        parsed.select("response_id", "source", "status_code", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def select_replies(replies: DataFrame, base: str | None = "EUR") -> DataFrame:
    """Replies with a quotes object, and for the base when one is given."""
    parsed = parse_replies(replies).where(F.col("quotes").isNotNull())
    if base is not None:
        parsed = parsed.where(F.col("source") == F.lit(base))
    return parsed


def extract_quotes(replies: DataFrame, base: str | None = None) -> DataFrame:
    """One row per reply, quoted date and key: ``response_id, source, date, quote_key, rate``."""
    selected = select_replies(replies, base)
    by_date = selected.select(
        "response_id", "source", F.explode("quotes").alias("date_text", "rates")
    )
    return by_date.select(
        "response_id",
        "source",
        to_calendar_date("date_text", DATE_FORMAT).alias("date"),
        F.explode("rates").alias("quote_key", "rate"),
    )


def quote_code(key) -> F.Column:
    """The currency code of a quote key: its last three characters."""
    return F.right(F.col(key) if isinstance(key, str) else key, F.lit(3))


def long_quotes(replies: DataFrame, base: str = "EUR") -> DataFrame:
    """Selected quotes as ``date, currency, rate``; a quoted date with an empty object keeps
    one row with null currency, so that the date still exists in the rate table."""
    selected = select_replies(replies, base)
    by_date = selected.select("response_id", F.explode("quotes").alias("date_text", "rates"))
    return by_date.select(
        "response_id",
        to_calendar_date("date_text", DATE_FORMAT).alias("date"),
        F.posexplode_outer("rates").alias("key_pos", "quote_key", "rate"),
    ).withColumn("currency", quote_code("quote_key"))


def quoted_codes(quotes: DataFrame, base: str = "EUR") -> list[str]:
    """Distinct codes of the quotes in first-seen order (reply id, date, key position).

    Codes are three-letter currency codes, so the list is small; it names the wide columns.
    """
    order = [c for c in ("response_id", "date", "key_pos") if c in quotes.columns]
    rows = (
        quotes.where(F.col("currency").isNotNull() & (F.col("currency") != F.lit(base)))
        .groupBy("currency")
        .agg(F.min(F.struct(*order)).alias("first"))
        .collect()
    )
    return [r["currency"] for r in sorted(rows, key=lambda r: (_nulls_first(r["first"]), r["currency"]))]


def _nulls_first(values) -> tuple:
    """A sort key ordering like Spark's ascending sort: nulls before any value."""
    return tuple((v is not None, v) for v in values)


def flatten_rates(quotes: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Wide daily rates: one row per quoted date, one column per code, the largest quoted
    value per cell and null where a date lacks a code. Overlapping replies collapse here."""
    return (
        quotes.groupBy("date")
        .pivot("currency", list(codes))
        .agg(F.max("rate"))
    )


def add_identity_rate(wide: DataFrame, base: str = "EUR") -> DataFrame:
    """The base currency's rate, 1.0, on every quoted date."""
    return wide.withColumn(base, F.lit(1.0))


def unpivot_rates(wide: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Wide to long ``date, currency, conversion_rate``, keeping null rates."""
    return wide.unpivot("date", list(codes), "currency", "conversion_rate")


def rate_table(replies: DataFrame, base: str = "EUR") -> DataFrame:
    """Long daily rate table ``date, currency, conversion_rate, base_currency``.

    Dates are every date of any selected reply; codes are the base plus every quoted code.
    Each cell is the largest non-null quoted value, null when none; the base has 1.0.
    """
    return rates_from_quotes(long_quotes(replies, base), base)


def scan_rate_history(replies: DataFrame, start_date: str, end_date: str,
                      codes: Sequence[str], base: str = "EUR") -> DataFrame:
    """Stored quotes for one base, an inclusive date range and a list of codes.

    One row per selected reply, date in range and listed code: ``response_id, date,
    currency, rate``. A date a reply holds with none of the listed codes keeps one row
    with null currency and rate. The map is filtered on the JVM before it is exploded.
    """
    selected = select_replies(replies, base)
    wanted = F.array(*[F.lit(c) for c in codes]) if codes else F.array().cast("array<string>")
    lo, hi = F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
    in_range = F.map_filter(
        "quotes",
        lambda d, _: to_calendar_date(d, DATE_FORMAT).between(lo, hi),
    )
    listed = F.transform_values(
        in_range,
        lambda _, rates: F.map_filter(rates, lambda k, __: F.array_contains(wanted, F.right(k, F.lit(3)))),
    )
    by_date = selected.select("response_id", F.explode(listed).alias("date_text", "rates"))
    return by_date.select(
        "response_id",
        to_calendar_date("date_text", DATE_FORMAT).alias("date"),
        F.explode_outer("rates").alias("quote_key", "rate"),
    ).select("response_id", "date", quote_code("quote_key").alias("currency"), "rate")


def rate_table_from_history(history: DataFrame, base: str = "EUR") -> DataFrame:
    """Rate table over rows shaped like ``scan_rate_history``'s output."""
    return rates_from_quotes(history, base)


def rates_from_quotes(quotes: DataFrame, base: str = "EUR") -> DataFrame:
    """Long quotes (``date, currency, rate``) to the long rate table."""
    codes = quoted_codes(quotes, base)
    wide = add_identity_rate(flatten_rates(quotes, codes), base)
    return tag_base_currency(unpivot_rates(wide, [*codes, base]), base)


def order_date_bounds(orders: DataFrame, column: str = "order_date") -> DataFrame:
    """First and last calendar day of the orders: ``from_date, to_date``."""
    day = to_calendar_date(column)
    return orders.agg(F.min(day).alias("from_date"), F.max(day).alias("to_date"))


def rate_scope(orders: DataFrame, shops: DataFrame, column: str = "order_date") -> DataFrame:
    """One row ``from_date, to_date, codes, currencies``: ``order_date_bounds``, the distinct
    currencies and their ``currency_list`` from a single aggregate over both inputs, so that
    scoping the rate history costs one job. Partial aggregates combine map-side; the set holds
    distinct currency texts only."""
    days = orders.select(to_calendar_date(column).alias("day"),
                         F.lit(None).cast("string").alias("code"))
    codes = shops.select(F.lit(None).cast("date").alias("day"), F.col("currency").alias("code"))
    return days.unionByName(codes).agg(
        F.min("day").alias("from_date"), F.max("day").alias("to_date"),
        F.sort_array(F.collect_set("code")).alias("codes"),
    ).withColumn("currencies", F.array_join("codes", ","))


def needed_rate_history(replies: DataFrame, orders: DataFrame, shops: DataFrame, base: str = "EUR") -> DataFrame:
    """``scan_rate_history`` over the order-day range and the shops' currencies."""
    scope = rate_scope(orders, shops).first()
    # Without orders, an empty range selects no quotes.
    first, last = (scope["from_date"], scope["to_date"]) if scope["from_date"] else ("1970-01-02", "1970-01-01")
    return scan_rate_history(replies, str(first), str(last), scope["codes"], base)


def distinct_currencies(shops: DataFrame) -> DataFrame:
    """Distinct non-null local currencies as written in the shop list."""
    return shops.select("currency").where(F.col("currency").isNotNull()).distinct()


def currency_list(shops: DataFrame) -> DataFrame:
    """The distinct currencies sorted by code point and joined with commas."""
    codes = distinct_currencies(shops)
    return codes.agg(
        F.coalesce(
            F.array_join(F.sort_array(F.collect_list("currency")), ","), F.lit("")
        ).alias("currencies")
    )
