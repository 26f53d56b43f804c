"""Reference SQL (DuckDB dialect) stating what each job returns, line by line.

Each constant is a standalone query over the input tables registered as views under their
own names (``shops``, ``order_lines``, ``ad_costs``, ``rate_responses``). They compute the
same results as the Spark jobs the plain way: per-line joins, then grouping. The tests run
them in DuckDB and compare. Doubles are written ``1e0`` since ``1.0`` is a decimal there,
and rounding is scale, ``round_even``, unscale, as in the report.
"""

# Rate table: replies for EUR with a quotes object; codes are a key's last three
# characters; every quoted date times every quoted code plus EUR, the largest value.
_RATES = r"""
rr_sel AS (
    SELECT response_id, source, CAST(payload AS JSON) -> '$.quotes' AS q
    FROM rate_responses
    WHERE json_valid(payload)
),
rr_dates AS (
    SELECT s.response_id, s.source, e.key AS date_text, CAST(e.key AS DATE) AS date, e.value AS r
    FROM rr_sel s, json_each(s.q) e
    WHERE json_type(s.q) = 'OBJECT'
),
rr_all_quotes AS (
    SELECT d.response_id, d.source, d.date, e.key AS quote_key, CAST(e.value AS DOUBLE) AS rate
    FROM rr_dates d, json_each(d.r) e
),
rr_quotes AS (
    SELECT date, right(quote_key, 3) AS currency, rate FROM rr_all_quotes WHERE source = 'EUR'
),
rr_days AS (SELECT DISTINCT date FROM rr_dates WHERE source = 'EUR'),
rr_codes AS (SELECT currency FROM rr_quotes WHERE currency <> 'EUR' UNION SELECT 'EUR'),
rr_best AS (SELECT date, currency, max(rate) AS rate FROM rr_quotes GROUP BY date, currency),
rates AS (
    SELECT dd.date, cc.currency,
           CASE WHEN cc.currency = 'EUR' THEN 1e0 ELSE b.rate END AS conversion_rate,
           'EUR' AS base_currency
    FROM rr_days dd CROSS JOIN rr_codes cc
    LEFT JOIN rr_best b ON b.date = dd.date AND b.currency = cc.currency
)"""

_CLEAN_LABEL = (
    r"replace(upper(regexp_replace(coalesce(o.discount_currency, 'nan'), '[^\p{L}\p{N}]', '', 'g')),"
    r" 'EURO', 'EUR')"
)

# Per-line enrichment: shops, rates (inner), costs (inner), net revenue.
_ENRICHED = _RATES + rf""",
shops_c AS (
    SELECT shop_id, shop_name, currency, right(upper(shop_name), 2) AS country FROM shops
),
costs_c AS (
    SELECT c.date, c.shop_id, CAST(c.adv_cost_local_currency AS DOUBLE) AS adv_cost_local_currency,
           s.shop_name, s.currency, s.country, r.conversion_rate,
           CASE WHEN r.conversion_rate = 0 THEN NULL
                ELSE CAST(c.adv_cost_local_currency AS DOUBLE) / r.conversion_rate END AS adv_cost_eur
    FROM ad_costs c
    JOIN shops_c s ON c.shop_id = s.shop_id
    LEFT JOIN rates r ON r.date = c.date AND r.currency = s.currency
),
lines_s AS (
    SELECT o.*, CAST(o.order_date AS DATE) AS date, s.shop_name, s.currency, s.country,
           {_CLEAN_LABEL} AS clean_label
    FROM order_lines o JOIN shops_c s ON o.shop_id = s.shop_id
),
lines_l AS (
    SELECT *, CASE WHEN clean_label = 'LOCAL' THEN currency ELSE clean_label END AS label
    FROM lines_s
),
lines_r AS (
    SELECT l.*, r.conversion_rate,
           CASE WHEN l.label = 'EUR' THEN l.discount
                WHEN r.conversion_rate = 0 THEN NULL
                ELSE l.discount / r.conversion_rate END AS discount_eur
    FROM lines_l l JOIN rates r ON r.date = l.date AND r.currency = l.currency
),
enriched AS (
    SELECT l.*, k.adv_cost_local_currency, k.adv_cost_eur,
           l.revenue_before_discount + l.discount_eur AS total_revenue
    FROM lines_r l JOIN costs_c k ON k.date = l.date AND k.shop_id = l.shop_id
),
cat AS (
    SELECT date, country, product_category,
           coalesce(sum(total_revenue), 0e0) AS total_revenue_by_category,
           max(conversion_rate) AS exchange_rate
    FROM enriched WHERE country IS NOT NULL AND product_category IS NOT NULL
    GROUP BY date, country, product_category
),
tot AS (
    SELECT date, country, coalesce(sum(total_revenue), 0e0) AS total_revenue,
           max(conversion_rate) AS conversion_rate, max(adv_cost_eur) AS adv_cost_eur
    FROM enriched WHERE country IS NOT NULL
    GROUP BY date, country
),
cat_tot AS (
    SELECT c.date, c.country, c.product_category, c.total_revenue_by_category, c.exchange_rate,
           t.total_revenue, t.adv_cost_eur
    FROM cat c JOIN tot t ON t.date = c.date AND t.country = c.country
),
report AS (
    SELECT date, country, product_category,
           round_even(total_revenue_by_category * 100e0, 0) / 100e0 + 0e0 AS total_revenue_by_category,
           round_even(exchange_rate * 100e0, 0) / 100e0 + 0e0 AS exchange_rate,
           round_even(total_revenue * 100e0, 0) / 100e0 + 0e0 AS total_revenue,
           round_even(CASE WHEN abs(total_revenue) <= 1e-6 THEN NULL
                           ELSE adv_cost_eur / total_revenue * 100e0 END * 100e0, 0) / 100e0 + 0e0 AS crr,
           round_even(CASE WHEN abs(total_revenue) <= 1e-6 THEN NULL
                           ELSE total_revenue_by_category / total_revenue * 100e0 END * 100e0, 0) / 100e0
               + 0e0 AS revenue_share_per_category_after_discount,
           'EUR' AS base_currency
    FROM cat_tot
)"""

ORDER_DATE_BOUNDS_SQL = """
SELECT min(CAST(order_date AS DATE)) AS from_date, max(CAST(order_date AS DATE)) AS to_date
FROM order_lines
"""

DISTINCT_CURRENCIES_SQL = """
SELECT DISTINCT currency FROM shops WHERE currency IS NOT NULL
"""

CURRENCY_LIST_SQL = """
SELECT coalesce(string_agg(currency, ',' ORDER BY currency), '') AS currencies
FROM (SELECT DISTINCT currency FROM shops WHERE currency IS NOT NULL)
"""

COUNTRY_FROM_SHOP_NAME_SQL = """
SELECT shop_id, shop_name, right(upper(shop_name), 2) AS country FROM shops
"""

STRIP_PUNCTUATION_SQL = r"""
SELECT order_id, line_no, exported_at, discount_currency,
       regexp_replace(discount_currency, '[^\p{L}\p{N}\s\p{Z}\x{1c}-\x{1f}\x{85}]', '', 'g') AS stripped
FROM order_lines
"""

STRIP_WHITESPACE_SQL = r"""
SELECT order_id, line_no, exported_at, discount_currency,
       regexp_replace(coalesce(regexp_replace(discount_currency,
                                              '[^\p{L}\p{N}\s\p{Z}\x{1c}-\x{1f}\x{85}]', '', 'g'), 'nan'),
                      '[\s\p{Z}\x{1c}-\x{1f}\x{85}]', '', 'g') AS compact
FROM order_lines
"""

NORMALIZE_CURRENCY_LABEL_SQL = f"""
SELECT order_id, line_no, exported_at, discount_currency, {_CLEAN_LABEL} AS clean_label
FROM order_lines o
"""

TO_CALENDAR_DATE_SQL = """
SELECT order_id, line_no, exported_at, order_date, CAST(order_date AS DATE) AS date FROM order_lines
"""

TO_DOUBLE_SQL = """
SELECT date, shop_id, CAST(adv_cost_local_currency AS DOUBLE) AS adv_cost_local_currency FROM ad_costs
"""

RENAME_POSITIONAL_SQL = """
SELECT date, shop_id, adv_cost_local_currency FROM ad_costs
"""

RENAME_SUBSTRING_SQL = """
SELECT order_id, line_no, order_date AS date, year, month, day, shop_id, product_category, sku,
       quantity, revenue_before_discount, discount, discount_currency, exported_at
FROM order_lines
"""

DROP_COLUMNS_SQL = """
SELECT order_id, line_no, order_date, shop_id, product_category, sku, quantity,
       revenue_before_discount, discount, discount_currency, exported_at
FROM order_lines
"""

EXTRACT_QUOTES_SQL = "WITH" + _RATES + """
SELECT response_id, source, date, quote_key, rate FROM rr_all_quotes
"""

FLATTEN_RATES_SQL = "WITH" + _RATES + """
SELECT d.date,
       max(CASE WHEN q.currency = 'HUF' THEN q.rate END) AS HUF,
       max(CASE WHEN q.currency = 'CZK' THEN q.rate END) AS CZK,
       max(CASE WHEN q.currency = 'GBP' THEN q.rate END) AS GBP,
       max(CASE WHEN q.currency = 'PLN' THEN q.rate END) AS PLN,
       max(CASE WHEN q.currency = 'SEK' THEN q.rate END) AS SEK,
       max(CASE WHEN q.currency = 'RON' THEN q.rate END) AS RON
FROM rr_days d LEFT JOIN rr_quotes q ON q.date = d.date
GROUP BY d.date
"""

ADD_IDENTITY_RATE_SQL = "WITH" + _RATES + """
SELECT d.date,
       max(CASE WHEN q.currency = 'HUF' THEN q.rate END) AS HUF,
       max(CASE WHEN q.currency = 'CZK' THEN q.rate END) AS CZK,
       max(CASE WHEN q.currency = 'GBP' THEN q.rate END) AS GBP,
       max(CASE WHEN q.currency = 'PLN' THEN q.rate END) AS PLN,
       max(CASE WHEN q.currency = 'SEK' THEN q.rate END) AS SEK,
       max(CASE WHEN q.currency = 'RON' THEN q.rate END) AS RON,
       1e0 AS EUR
FROM rr_days d LEFT JOIN rr_quotes q ON q.date = d.date
GROUP BY d.date
"""

UNPIVOT_RATES_SQL = "WITH" + _RATES + """
SELECT date, currency, conversion_rate FROM rates
"""

RATE_TABLE_SQL = "WITH" + _RATES + """
SELECT date, currency, conversion_rate, base_currency FROM rates
"""

TAG_BASE_CURRENCY_SQL = RATE_TABLE_SQL

ROUND_MEASURES_SQL = "WITH" + _RATES + """
SELECT date, currency, round_even(conversion_rate * 100e0, 0) / 100e0 + 0e0 AS conversion_rate,
       base_currency
FROM rates
"""

SCAN_RATE_HISTORY_SQL = "WITH" + _RATES + """,
bounds AS (SELECT min(CAST(order_date AS DATE)) AS lo, max(CAST(order_date AS DATE)) AS hi FROM order_lines),
kept AS (
    SELECT d.response_id, d.date, e.key AS quote_key, CAST(e.value AS DOUBLE) AS rate
    FROM bounds b, rr_dates d, json_each(d.r) e
    WHERE d.source = 'EUR' AND d.date BETWEEN b.lo AND b.hi
      AND right(e.key, 3) IN (SELECT currency FROM shops)
),
empty_dates AS (
    SELECT d.response_id, d.date FROM bounds b, rr_dates d
    WHERE d.source = 'EUR' AND d.date BETWEEN b.lo AND b.hi
      AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.response_id = d.response_id AND k.date = d.date)
)
SELECT response_id, date, right(quote_key, 3) AS currency, rate FROM kept
UNION ALL
SELECT response_id, date, NULL AS currency, NULL AS rate FROM empty_dates
"""

JOIN_COSTS_SHOPS_SQL = "WITH" + _ENRICHED + """
SELECT date, shop_id, adv_cost_local_currency, shop_name, currency, country FROM costs_c
"""

JOIN_COSTS_RATES_SQL = "WITH" + _ENRICHED + """
SELECT date, shop_id, adv_cost_local_currency, shop_name, currency, country, conversion_rate
FROM costs_c
"""

COST_TO_BASE_SQL = "WITH" + _ENRICHED + """
SELECT date, shop_id, adv_cost_local_currency, shop_name, currency, country, conversion_rate,
       adv_cost_eur
FROM costs_c
"""

SELECT_COLUMNS_SQL = "WITH" + _ENRICHED + """
SELECT date, shop_id, adv_cost_local_currency, adv_cost_eur FROM costs_c
"""

JOIN_ORDERS_SHOPS_SQL = "WITH" + _ENRICHED + """
SELECT order_id, line_no, order_date, year, month, day, shop_id, product_category, sku, quantity,
       revenue_before_discount, discount, discount_currency, exported_at, shop_name, currency, country
FROM lines_s
"""

RESOLVE_LOCAL_CURRENCY_SQL = "WITH" + _ENRICHED + """
SELECT order_id, line_no, exported_at, shop_id, discount_currency, clean_label, currency, label
FROM lines_l
"""

JOIN_ORDERS_RATES_SQL = "WITH" + _ENRICHED + """
SELECT order_id, line_no, exported_at, shop_id, date, currency, country, conversion_rate FROM lines_r
"""

DISCOUNT_TO_BASE_SQL = "WITH" + _ENRICHED + """
SELECT order_id, line_no, exported_at, shop_id, date, discount, label AS discount_currency,
       conversion_rate, discount_eur
FROM lines_r
"""

NET_REVENUE_SQL = "WITH" + _ENRICHED + """
SELECT order_id, line_no, exported_at, shop_id, date, revenue_before_discount, discount_eur,
       revenue_before_discount + discount_eur AS total_revenue
FROM lines_r
"""

JOIN_ORDERS_COSTS_SQL = "WITH" + _ENRICHED + """
SELECT order_id, line_no, exported_at, shop_id, date, discount_eur, adv_cost_local_currency, adv_cost_eur
FROM enriched
"""

ENRICH_ORDERS_SQL = "WITH" + _ENRICHED + """
SELECT date, shop_id, order_id, line_no, sku, quantity, exported_at, product_category,
       revenue_before_discount, discount, label AS discount_currency, shop_name, currency, country,
       conversion_rate, discount_eur, adv_cost_local_currency, adv_cost_eur, total_revenue
FROM enriched
"""

DAILY_COUNTRY_TOTALS_SQL = "WITH" + _ENRICHED + """
SELECT date, country, total_revenue, conversion_rate, adv_cost_eur FROM tot
"""

DAILY_CATEGORY_REVENUE_SQL = "WITH" + _ENRICHED + """
SELECT date, country, product_category, total_revenue_by_category, exchange_rate FROM cat
"""

JOIN_CATEGORY_TOTALS_SQL = "WITH" + _ENRICHED + """
SELECT date, country, product_category, total_revenue_by_category, exchange_rate, total_revenue,
       adv_cost_eur
FROM cat_tot
"""

COST_REVENUE_RATIO_SQL = "WITH" + _ENRICHED + """
SELECT date, country, total_revenue, adv_cost_eur,
       CASE WHEN abs(total_revenue) <= 1e-6 THEN NULL ELSE adv_cost_eur / total_revenue * 100e0 END AS crr
FROM tot
"""

CATEGORY_REVENUE_SHARE_SQL = "WITH" + _ENRICHED + """
SELECT date, country, product_category,
       CASE WHEN abs(total_revenue) <= 1e-6 THEN NULL
            ELSE total_revenue_by_category / total_revenue * 100e0 END AS share
FROM cat_tot
"""

DAILY_KPIS_SQL = "WITH" + _ENRICHED + """
SELECT * FROM report
"""

REPORT_ORDER_SQL = "WITH" + _ENRICHED + """
SELECT row_number() OVER (ORDER BY date, country, product_category)
           AS position, *
FROM report
"""

DROPPED_ORDERS_AUDIT_SQL = "WITH" + _ENRICHED + """,
flagged AS (
    SELECT o.order_id, o.line_no, o.exported_at, o.shop_id, CAST(o.order_date AS DATE) AS date,
           EXISTS (SELECT 1 FROM shops s WHERE s.shop_id = o.shop_id) AS has_shop,
           EXISTS (SELECT 1 FROM shops s JOIN rates r ON r.currency = s.currency
                   WHERE s.shop_id = o.shop_id AND r.date = CAST(o.order_date AS DATE)) AS has_rate,
           EXISTS (SELECT 1 FROM ad_costs c
                   WHERE c.shop_id = o.shop_id AND c.date = CAST(o.order_date AS DATE)) AS has_cost
    FROM order_lines o
)
SELECT order_id, line_no, exported_at, shop_id, date,
       CASE WHEN NOT has_shop THEN 'no_shop' WHEN NOT has_rate THEN 'no_rate' ELSE 'no_cost' END AS reason
FROM flagged
WHERE NOT (has_shop AND has_rate AND has_cost)
"""

RATE_GAPS_REPORT_SQL = "WITH" + _ENRICHED + """,
bounds AS (SELECT min(CAST(order_date AS DATE)) AS lo, max(CAST(order_date AS DATE)) AS hi FROM order_lines),
days AS (SELECT CAST(g.d AS DATE) AS date FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) g(d)),
codes AS (SELECT DISTINCT currency FROM shops WHERE currency IS NOT NULL),
gaps AS (
    SELECT d.date, c.currency,
           CASE WHEN NOT EXISTS (SELECT 1 FROM rates r WHERE r.date = d.date) THEN 'no_date'
                WHEN NOT EXISTS (SELECT 1 FROM rates r WHERE r.date = d.date AND r.currency = c.currency)
                    THEN 'not_quoted'
                WHEN NOT EXISTS (SELECT 1 FROM rates r WHERE r.date = d.date AND r.currency = c.currency
                                 AND r.conversion_rate IS NOT NULL) THEN 'null_rate'
           END AS gap
    FROM days d CROSS JOIN codes c
),
affected AS (SELECT date, currency, count(*) AS n FROM lines_s GROUP BY date, currency)
SELECT g.date, g.currency, g.gap, coalesce(a.n, 0) AS affected_lines
FROM gaps g LEFT JOIN affected a ON a.date = g.date AND a.currency = g.currency
WHERE g.gap IS NOT NULL
"""

DUPLICATE_COST_KEYS_SQL = """
SELECT date, shop_id, count(*) AS rows, count(DISTINCT adv_cost_local_currency) AS distinct_amounts,
       min(adv_cost_local_currency) AS min_cost, max(adv_cost_local_currency) AS max_cost
FROM ad_costs GROUP BY date, shop_id HAVING count(*) >= 2
"""

DUPLICATE_SHOP_IDS_SQL = """
SELECT shop_id, count(*) AS rows, count(DISTINCT shop_name) AS distinct_names,
       count(DISTINCT currency) AS distinct_currencies
FROM shops WHERE shop_id IS NOT NULL GROUP BY shop_id HAVING count(*) >= 2
"""

CURRENCY_LABEL_PROFILE_SQL = f"""
SELECT o.discount_currency, any_value({_CLEAN_LABEL}) AS clean_label, count(*) AS lines
FROM order_lines o GROUP BY o.discount_currency
"""

UNUSED_AD_SPEND_SQL = "WITH" + _ENRICHED + """
SELECT c.date, c.shop_id, c.country, c.adv_cost_local_currency, c.adv_cost_eur
FROM costs_c c
WHERE NOT EXISTS (SELECT 1 FROM lines_r l WHERE l.date = c.date AND l.shop_id = c.shop_id)
"""

REPEATED_ORDER_LINES_SQL = """
SELECT order_id, line_no, count(*) AS rows, count(DISTINCT exported_at) AS exports,
       count(DISTINCT revenue_before_discount) AS distinct_revenues,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
       CASE WHEN count(DISTINCT exported_at) > 1 THEN 'correction' ELSE 'copy' END AS kind
FROM order_lines GROUP BY order_id, line_no HAVING count(*) >= 2
"""

_LATEST_LINES = """
latest_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY exported_at DESC) = 1
)"""

LATEST_ORDER_LINES_SQL = "WITH" + _LATEST_LINES + """
SELECT * FROM latest_lines
"""

if _ENRICHED.count("FROM order_lines o JOIN") != 1:
    raise RuntimeError("the enrichment SQL must read order_lines exactly once")
DAILY_KPIS_LATEST_LINES_SQL = "WITH" + _LATEST_LINES + "," + _ENRICHED.replace(
    "FROM order_lines o JOIN", "FROM latest_lines o JOIN") + """
SELECT * FROM report
"""

REJECTED_REPLIES_SQL = """
SELECT response_id, source, status_code,
       CASE WHEN NOT coalesce(json_valid(payload), false)
                 OR json_type(CAST(payload AS JSON)) <> 'OBJECT' THEN 'not_json'
            WHEN json_type(CAST(payload AS JSON) -> '$.quotes') IS DISTINCT FROM 'OBJECT' THEN 'no_quotes'
            WHEN source <> 'EUR' THEN 'other_base'
       END AS reason
FROM rate_responses
WHERE NOT coalesce(json_valid(payload), false)
   OR json_type(CAST(payload AS JSON)) <> 'OBJECT'
   OR json_type(CAST(payload AS JSON) -> '$.quotes') IS DISTINCT FROM 'OBJECT'
   OR source <> 'EUR'
"""

# The common table expressions above, for SQL that builds on the rate table or the
# enriched lines.
RATE_TABLE_CTES = _RATES
ENRICHMENT_CTES = _ENRICHED

REFERENCE_SQL = {
    "order_date_bounds": ORDER_DATE_BOUNDS_SQL,
    "distinct_currencies": DISTINCT_CURRENCIES_SQL,
    "currency_list": CURRENCY_LIST_SQL,
    "daily_country_totals": DAILY_COUNTRY_TOTALS_SQL,
    "daily_category_revenue": DAILY_CATEGORY_REVENUE_SQL,
    "cost_revenue_ratio": COST_REVENUE_RATIO_SQL,
    "category_revenue_share": CATEGORY_REVENUE_SHARE_SQL,
    "net_revenue": NET_REVENUE_SQL,
    "report_order": REPORT_ORDER_SQL,
    "dropped_orders_audit": DROPPED_ORDERS_AUDIT_SQL,
    "rate_gaps_report": RATE_GAPS_REPORT_SQL,
    "duplicate_cost_keys": DUPLICATE_COST_KEYS_SQL,
    "duplicate_shop_ids": DUPLICATE_SHOP_IDS_SQL,
    "currency_label_profile": CURRENCY_LABEL_PROFILE_SQL,
    "unused_ad_spend": UNUSED_AD_SPEND_SQL,
    "country_from_shop_name": COUNTRY_FROM_SHOP_NAME_SQL,
    "strip_punctuation": STRIP_PUNCTUATION_SQL,
    "strip_whitespace": STRIP_WHITESPACE_SQL,
    "normalize_currency_label": NORMALIZE_CURRENCY_LABEL_SQL,
    "to_calendar_date": TO_CALENDAR_DATE_SQL,
    "to_double": TO_DOUBLE_SQL,
    "rename_positional": RENAME_POSITIONAL_SQL,
    "rename_substring": RENAME_SUBSTRING_SQL,
    "drop_columns": DROP_COLUMNS_SQL,
    "rate_table": RATE_TABLE_SQL,
    "enrich_orders": ENRICH_ORDERS_SQL,
    "daily_kpis": DAILY_KPIS_SQL,
    "join_costs_shops": JOIN_COSTS_SHOPS_SQL,
    "join_costs_rates": JOIN_COSTS_RATES_SQL,
    "cost_to_base": COST_TO_BASE_SQL,
    "select_columns": SELECT_COLUMNS_SQL,
    "join_orders_shops": JOIN_ORDERS_SHOPS_SQL,
    "resolve_local_currency": RESOLVE_LOCAL_CURRENCY_SQL,
    "join_orders_rates": JOIN_ORDERS_RATES_SQL,
    "discount_to_base": DISCOUNT_TO_BASE_SQL,
    "join_orders_costs": JOIN_ORDERS_COSTS_SQL,
    "join_category_totals": JOIN_CATEGORY_TOTALS_SQL,
    "scan_rate_history": SCAN_RATE_HISTORY_SQL,
    "extract_quotes": EXTRACT_QUOTES_SQL,
    "flatten_rates": FLATTEN_RATES_SQL,
    "add_identity_rate": ADD_IDENTITY_RATE_SQL,
    "unpivot_rates": UNPIVOT_RATES_SQL,
    "tag_base_currency": TAG_BASE_CURRENCY_SQL,
    "round_measures": ROUND_MEASURES_SQL,
    "repeated_order_lines": REPEATED_ORDER_LINES_SQL,
    "latest_order_lines": LATEST_ORDER_LINES_SQL,
    "daily_kpis_latest_lines": DAILY_KPIS_LATEST_LINES_SQL,
    "rejected_replies": REJECTED_REPLIES_SQL,
}
