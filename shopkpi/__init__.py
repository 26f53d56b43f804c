"""Daily revenue and advertising-cost KPIs for shops that sell in several currencies.

The package is a set of composable Spark DataFrame operators:

* ``functions``  -- Column -> Column helpers (label cleaning, dates, money math, rounding)
* ``operators``  -- DataFrame -> DataFrame steps (renames, rates, joins, aggregates, audits)
* ``sources``    -- readers for shop-list text, order/cost workbooks and stored rate replies
* ``sinks``      -- publishing the report table and its CSV copy
* ``plans``      -- the end-to-end jobs (rate table, enrichment, KPI report, merges)
* ``streaming``  -- Structured Streaming variants that survive restarts

Every function is pure: it takes DataFrames (and plain parameters) and returns a lazy
DataFrame, so Catalyst sees the whole plan.
"""

BASE_CURRENCY = "EUR"
